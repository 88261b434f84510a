"""Row filters applied to raw records during a load, before any renaming or cleaning."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fiscalake.operators.projection import quoted

# A row-level predicate: a Spark condition, or a Python function that takes the record as a dict.
RowPredicate = Column | Callable[[dict[str, Any]], bool]

# Maps each Python type to the Spark column types it can be compared with.
_COMPARABLE_TYPES = {
    str: StringType,
    bool: BooleanType,
    int: NumericType,
    float: NumericType,
    Decimal: NumericType,
    date: DateType,
    datetime: (TimestampNTZType, TimestampType),
}


@dataclass(frozen=True)
class YearWindow:
    """An inclusive range of fiscal years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the year window is reversed: {self.first} to {self.last}"
            )

    @classmethod
    def ending(cls, last: int, years_back: int = 2) -> YearWindow:
        """Return the window covering `last` and the `years_back` years before it."""
        return cls(last - years_back, last)

    @property
    def texts(self) -> list[str]:
        """The years as strings, as stored in the records. An explicit list excludes values such as '2023x'."""
        return [str(year) for year in range(self.first, self.last + 1)]


def build_allowlist_condition(
    schema: StructType, allowlist: Mapping[str, Collection | None]
) -> Column:
    """Build a condition requiring each field in `allowlist` to exist, be non-null and have an allowed value.

    `None` in place of a list accepts any non-null value. Names are case-sensitive and types are not
    coerced: the string '2' does not equal the number 2. An empty allowlist keeps every row.
    """
    condition = F.lit(True)
    for name, values in allowlist.items():
        if name not in schema.names:
            return F.lit(False)
        column = F.col(quoted(name))
        condition &= column.isNotNull()
        if values is not None:
            data_type = schema[name].dataType
            condition &= column.isin(
                [
                    v
                    for v in values
                    if isinstance(data_type, _COMPARABLE_TYPES.get(type(v), ()))
                ]
            )
    return condition


def count_filter_results(
    df: DataFrame, filters: Mapping[str, Mapping[str, Collection | None]]
) -> DataFrame:
    """Count `rows_kept` and `rows_rejected` for each named allowlist in a single pass."""
    match_counts = (
        F.struct(
            F.lit(name).alias("filter_name"),
            F.count_if(build_allowlist_condition(df.schema, allowlist)).alias(
                "rows_kept"
            ),
        )
        for name, allowlist in filters.items()
    )
    return (
        df.agg(F.array(*match_counts).alias("kept"), F.count("*").alias("all_rows"))
        .select(F.inline("kept"), "all_rows")
        .selectExpr("filter_name", "rows_kept", "all_rows - rows_kept AS rows_rejected")
    )


def build_row_condition(df: DataFrame, predicate: RowPredicate | None) -> Column:
    """Convert `predicate` to a filter condition on `df`.

    Prefer a Spark condition, which runs in the JVM and supports predicate pushdown. A Python
    function runs as a UDF and receives every field of every record in Arrow batches.
    """
    if predicate is None:
        return F.lit(True)
    if isinstance(predicate, Column):
        return predicate
    column_names = df.columns

    @F.udf(BooleanType(), useArrow=True)
    def evaluate_predicate(*values):
        return bool(predicate(dict(zip(column_names, values))))

    return evaluate_predicate(*map(quoted, column_names))
