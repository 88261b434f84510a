"""Aggregations and running totals that avoid processing a whole group in a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalake.functions.money import TOTAL_TYPE, total
from fiscalake.scratch import materialize


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def totals_by(
    df: DataFrame, *keys: Column | str, amount: Column | str = "monto_nacional"
) -> DataFrame:
    """Return the `row_count` and total `amount` for each group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), total(amount).alias("amount")
    )


def sum_tables_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum several tables by the same keys, returning one row per key found in any of them.

    Each input has the key columns and its own amount columns. A total is null if its input has no values
    for that key. This replaces a chain of null-safe full outer joins with one shuffle of partial sums.
    """
    combined_df = union_by_name(dfs)
    return combined_df.groupBy(*keys).agg(
        *(total(name).alias(name) for name in combined_df.columns if name not in keys)
    )


def group_for_lookup(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with optional `aggregates`, for use with a skewed join on the same keys.

    The join and the aggregation would normally share a partitioning, which prevents adaptive query
    execution from splitting a skewed key. Grouping by a struct of the keys gives each its own shuffle.
    """
    key_struct = F.struct(*keys).alias("_key")
    grouped_df = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return grouped_df.select("_key.*", *grouped_df.columns[1:])


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount: str,
    output_col: str = "running_total",
) -> DataFrame:
    """Add the inclusive cumulative sum of `amount` within each group, ordered by `order_cols`.

    A plain window would sort each group in one task. Instead, rows are split into range partitions of
    similar size, and each partition's running total is offset by the totals of the preceding
    partitions. `order_cols` must be unique within a group, and `amount` must not be null.
    """
    # Range boundaries are sampled, so materialize the partitioning before anything depends on it.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    ).withColumn("_group", F.struct(*group_cols))
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(total(amount).alias("_subtotal"))
        .select(
            "_group",
            "_slice",
            F.sum("_subtotal").over(offset_window).cast(TOTAL_TYPE).alias("_carried"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(
            "_within", F.sum(amount).over(cumulative_window).cast(TOTAL_TYPE)
        )
        .join(offsets_df, ["_group", "_slice"])
        .select(
            *df.columns,
            (F.col("_within") + F.coalesce("_carried", F.lit(0)))
            .cast(TOTAL_TYPE)
            .alias(output_col)
        )
    )
