"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(19, 2)
TOTAL_TYPE = DecimalType(29, 2)
EXCHANGE_RATE_TYPE = DecimalType(24, 15)


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by `where`, returning 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, _column(amount))
    return zero_if_null(F.sum(filtered_amount)).cast(TOTAL_TYPE)


def difference(left: Column | str, right: Column | str) -> Column:
    """Return `left - right`, treating nulls as 0."""
    return (zero_if_null(left) - zero_if_null(right)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is null or 0."""
    return F.try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def convert_currency(amount: Column | str, rate: Column | str) -> Column:
    """Return `amount * rate`, rounded once to cents (half away from zero).

    The full product needs a precision of 44, which Spark would reduce to 38 before rounding to
    cents. The rate is therefore split into its integer and fractional parts: both products fit
    and have the same sign, and only the fractional one needs rounding.
    """
    amount, rate = _column(amount), _column(rate)
    frac_part = (rate % 1).cast(
        DecimalType(EXCHANGE_RATE_TYPE.scale, EXCHANGE_RATE_TYPE.scale)
    )
    int_part = (rate - frac_part).cast(
        DecimalType(EXCHANGE_RATE_TYPE.precision - EXCHANGE_RATE_TYPE.scale, 0)
    )
    return (amount * int_part + F.round(amount * frac_part, AMOUNT.scale)).cast(
        TOTAL_TYPE
    )
