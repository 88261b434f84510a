"""Map records to a target schema: select and rename columns, normalize nulls and cast types.

Source tables are wide, so these operators pass Spark one SQL expression per column, which is
much faster to build than a tree of `Column` objects. Catalyst collapses them into one projection.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fiscalake.functions.casts import strict_cast

# Strings that represent a missing value.
NULL_MARKERS = ("", "None", "\\N")


def quoted(name: str) -> str:
    """Quote a column name so that Spark reads it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select exactly `columns` from `df`, in the given order."""
    return df if df.columns == columns else df.selectExpr(*map(quoted, columns))


def project(
    df: DataFrame, columns: Sequence[str], field_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Select `columns` in order, each from its source field in `field_map` or the field of the same name.

    Field lookup is case-sensitive, one field may map to several columns, and a missing field
    yields a null string column. Output names are lowercased to match database case folding.
    """
    source_columns = set(df.columns)

    def build_source_expr(column: str) -> str:
        field = (field_map or {}).get(column, column)
        return quoted(field) if field in source_columns else "CAST(NULL AS STRING)"

    return df.selectExpr(
        *(
            f"{build_source_expr(column)} AS {quoted(column.lower())}"
            for column in columns
        )
    )


def normalize_nulls(
    df: DataFrame,
    null_markers: Sequence[str] = NULL_MARKERS,
    skip: Collection[str] = (),
) -> DataFrame:
    """Replace strings that exactly match one of `null_markers` with null, except in the `skip` columns.

    Whitespace and case are left unchanged.
    """
    markers_sql = ", ".join(map(literal, null_markers))

    def build_normalized_expr(field: StructField) -> str:
        name = quoted(field.name)
        if (
            not markers_sql
            or field.name in skip
            or not isinstance(field.dataType, StringType)
        ):
            return name
        return f"IF({name} IN ({markers_sql}), NULL, {name}) AS {name}"

    return df.selectExpr(*map(build_normalized_expr, df.schema))


def conform_to_schema(
    df: DataFrame, target_schema: StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Conform `df` to the columns and types of `target_schema`, matching names case-insensitively.

    Target columns missing from the input are filled from `defaults`, or with null. An input
    column missing from the target raises immediately; an invalid cast or a null in a
    non-nullable column fails the job at execution time.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if len(source_fields) < len(df.schema):
        raise ValueError(f"the input names a column twice: {df.columns}")
    if extra_columns := source_fields.keys() - {
        name.lower() for name in target_schema.names
    }:
        raise ValueError(
            f"the target has no column named {', '.join(sorted(extra_columns))}"
        )

    def conform_column(target_field: StructField) -> Column:
        if source_field := source_fields.get(target_field.name.lower()):
            value = strict_cast(
                F.col(quoted(source_field.name)),
                source_field.dataType,
                target_field.dataType,
                target_field.name,
            )
        else:
            value = F.lit((defaults or {}).get(target_field.name)).cast(
                target_field.dataType
            )
        return (
            value
            if target_field.nullable
            else F.coalesce(
                value, F.raise_error(f"{target_field.name}: must not be null")
            )
        )

    if changed_columns := {
        field.name: conform_column(field)
        for field in target_schema
        if source_fields.get(field.name.lower()) != field
    }:
        df = df.withColumns(changed_columns)
    return select_columns(df, target_schema.names)
