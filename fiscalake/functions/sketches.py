"""Helpers for single-pass, fixed-memory approximate aggregations."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4_096

# Merge fan-in: the number of per-task sketches combined in one partial merge.
_SKETCHES_PER_MERGE = 1_024


def group_by_salted(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and a salt derived from the partition ID; the caller then merges across salts.

    Each input task builds one sketch per group. With a single-stage merge, one task would receive all
    of a group's sketches, and their number grows with the input.
    """
    return df.withColumn(
        "_lane", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    ).groupBy(*keys, "_lane")
