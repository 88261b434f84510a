"""Top-N selection and deduplication per group, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    Spark plans a filtered row number as a window group limit on both sides of the shuffle (for `n`
    up to `spark.sql.optimizer.windowGroupLimitThreshold`), so each task shuffles at most `n`
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggregates: Column,
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_cols` values. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order.
    `extra_aggregates` are computed over all rows of each key.
    """
    sort_cols = [
        *order_cols,
        *(name for name in df.columns if name not in (*keys, *order_cols)),
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols)).alias("_winner"), *extra_aggregates
    )
    return latest_df.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns),
        *latest_df.columns[len(keys) + 1 :],
    )
