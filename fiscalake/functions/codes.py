"""Budget record codes and the column expressions that interpret them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The `ciclo` value for spending, and its `fase` values in lifecycle order.
SPENDING = "G"
COMMITMENT = "C"
ACCRUAL = "D"
PAYMENT_ORDER = "G"
PAYMENT = "P"

# The `cod_doc` values of movements that certify funds.
CERTIFYING_DOCUMENTS = ("086", "000")

# Funding source code for funds entrusted by another entity, which do not count as the institution's spending.
ENTRUSTED_FUNDS = "88"

# Default area code for amounts not assigned to an area.
NO_AREA = "0000"

NATIONAL_CURRENCY = "S/."


def is_spending(*phases: str) -> Column:
    """Check whether a row belongs to the spending cycle and, if given, to one of `phases`."""
    in_cycle = F.col("ciclo") == SPENDING
    return in_cycle & F.col("fase").isin(*phases) if phases else in_cycle


def is_accrual() -> Column:
    """Check whether a phase, movement or line of a spending file is accrued spending."""
    return is_spending(ACCRUAL)


def is_certifying() -> Column:
    """Check whether a certificate movement reserves or releases funds."""
    return F.col("cod_doc").isin(*CERTIFYING_DOCUMENTS)


def expense_class(classifier_code: Column | str) -> Column:
    """Return the top-level class (first two characters) of a dotted classifier code."""
    return F.substring(classifier_code, 1, 2)


def area_or_default(area_code: Column | str) -> Column:
    """Return the area code, or `NO_AREA` if it is null."""
    return F.coalesce(area_code, F.lit(NO_AREA))


def year_number(year_col: str = "ano_eje") -> Column:
    """Cast the fiscal year to an integer, returning null if it is malformed."""
    return F.col(year_col).try_cast("int")
