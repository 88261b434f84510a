"""Strict casts that fail on invalid values, like a database bulk load."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

# Spark's built-in cast would also accept '2024' and '2024-01-05 or so' as dates.
_FULL_DATE_PATTERN = r"^\s*\d{4}-\d{1,2}-\d{1,2}([ T][\d:.]+)?\s*$"


def strict_cast(
    value: Column, source_type: DataType, target_type: DataType, label: str
) -> Column:
    """Cast `value`, failing the job with an error that includes `label` and the value if it is invalid.

    Fractional values are rejected as integers, and partial dates as dates. Decimals are rounded to
    the target scale. The result does not depend on `spark.sql.ansi.enabled`.
    """
    if source_type == target_type:
        return value
    result = value.try_cast(target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        result = F.when(result == value, result)
    elif isinstance(source_type, StringType) and isinstance(target_type, DateType):
        result = F.when(value.rlike(_FULL_DATE_PATTERN), result)
    error_message = F.concat(
        F.lit(f"{label}: not a valid {target_type.simpleString()}: "),
        value.cast("string"),
    )
    return F.when(value.isNotNull(), F.coalesce(result, F.raise_error(error_message)))
