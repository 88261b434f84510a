"""Staging table audits: column profiling, key uniqueness and referential integrity."""

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.money import total, total_or_zero
from fiscalake.functions.sketches import DISTINCT_SKETCH_BITS, group_by_salted
from fiscalake.operators.projection import literal, quoted
from fiscalake.operators.totals import union_by_name
from fiscalake.staging.tables import KEYS, PARENT_TABLES

# Maximum number of columns profiled per scan, to keep Spark's generated code small enough to compile.
_COLUMNS_PER_SCAN = 32


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column.

    Each column is scanned once, and each task emits only one small HyperLogLog sketch for it.
    """

    def build_sketch_sql(expr: str) -> str:
        return f"hll_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {DISTINCT_SKETCH_BITS})"

    def build_stats_sql(index: int, column: str) -> str:
        counts_sql = f"zeroifnull(sum(n)), zeroifnull(sum(n - filled[{index}]))"
        return f"struct({literal(column)}, {counts_sql}, hll_sketch_estimate(hll_union_agg(sketches[{index}])))"

    def profile_columns(name: str, columns: Sequence[str]) -> DataFrame:
        partial_aggs = group_by_salted(tables[name]).agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"array({', '.join(f'count({quoted(column)})' for column in columns)}) AS filled"
            ),
            F.expr(
                f"array({', '.join(build_sketch_sql(quoted(column)) for column in columns)}) AS sketches"
            ),
        )
        return partial_aggs.selectExpr(
            f"array({', '.join(starmap(build_stats_sql, enumerate(columns)))}) AS figures"
        ).selectExpr(
            f"{literal(name)} AS table_name",
            "inline(figures) AS (column_name, row_count, null_count, distinct_estimate)",
        )

    return union_by_name(
        profile_columns(name, df.columns[start : start + _COLUMNS_PER_SCAN])
        for name, df in tables.items()
        for start in range(0, len(df.columns), _COLUMNS_PER_SCAN)
    )


def audit_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single-row summary of a table's null, duplicate and conflicting keys.

    A key conflicts if its rows differ in any column. Rows are compared by a 64-bit hash of their
    values and null flags, so only keys and hashes are shuffled, regardless of table width. Hashes are
    compared only within a key, so the chance of missing a conflict is 2^-64 regardless of table size.
    """
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, df.columns))
    key_stats = (
        df.selectExpr(*key_cols, f"xxhash64({hash_args}) AS _content")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("_rows"),
            F.expr("min(_content) < max(_content) AS _conflict"),
        )
    )
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    return key_stats.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        f"coalesce(sum(IF({key_not_null}, 0, _rows)), 0) AS null_key_rows",
        f"count_if({key_not_null}) AS distinct_keys",
        f"count_if({key_not_null} AND _rows > 1) AS repeated_keys",
        f"count_if({key_not_null} AND _conflict) AS conflicting_keys",
    )


def duplicate_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `audit_key` on each record table with its expected unique key."""
    return union_by_name(
        audit_key(df, KEYS[name]).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a single row with the child row count, orphan row count and total orphan amount.

    Both tables are unioned and grouped by key in one aggregation, so a parent's many children collapse to one row.
    """
    combined_df = union_by_name(
        [
            child_df.select(*key_cols, "monto_nacional", F.lit(True).alias("_child")),
            parent_df.select(*key_cols),
        ]
    )
    key_stats = combined_df.groupBy(*key_cols).agg(
        F.count("_child").alias("_children"),
        F.count("*").alias("_rows"),
        total("monto_nacional").alias("_amount"),
    )
    is_orphan = F.expr(
        " OR ".join(["_children = _rows", *(f"{name} IS NULL" for name in key_cols)])
    )
    return key_stats.agg(
        F.coalesce(F.sum("_children"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(is_orphan, F.col("_children"))), F.lit(0)).alias(
            "orphan_rows"
        ),
        total_or_zero("_amount", is_orphan).alias("orphan_amount"),
    )


def orphan_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `count_orphans` on each of the six foreign keys from a detail table to its header, phase or movement."""
    return union_by_name(
        count_orphans(tables[child], tables[parent], KEYS[parent]).select(
            F.lit(child).alias("child_table"), "*"
        )
        for child, parent in PARENT_TABLES.items()
    )
