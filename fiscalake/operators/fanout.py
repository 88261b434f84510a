"""Skew-aware many-to-many joins.

Adaptive query execution (AQE) sizes tasks by their input. A key with a few thousand rows on each side has a
small input but produces millions of rows, so it must be detected by counting and salted across a grid of tasks.
"""

from collections.abc import Mapping, Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fiscalake.operators.totals import union_by_name

# Only the top N skewed keys are salted. Each remaining key produces less than 1/N of the output.
_MAX_SKEWED_KEYS = 500

# A key with at most this many rows on one side has low fan-out, so Spark's own skew handling is sufficient.
_SMALL_KEY_MAX_ROWS = 8

# Estimated size of a joined row, used to convert Spark's advisory partition size to a row count.
_ESTIMATED_ROW_BYTES = 64

# Grid cells per task. Cells are hash partitioned, so many are needed to distribute the load evenly.
_CELLS_PER_TASK = 32


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner join two DataFrames on the shared columns `keys`, salting skewed keys across tasks.

    Eagerly counts rows per key on both sides in a single pass over the key columns. If given, `counted` replaces
    `left` for counting and should be a cheaper plan with a similar key distribution. Uses a plain join if no key
    is skewed. Standard join semantics apply in both cases: duplicates multiply and null keys never match.
    """
    key_hash = F.xxhash64(*keys)
    sides = {"l": left if counted is None else counted, "r": right}
    if (key_types := left.select(*keys).dtypes) != right.select(*keys).dtypes:
        raise ValueError(
            f"both sides must have the keys {key_types}, since equal values of other types hash apart"
        )
    counts = _count_rows_per_side(
        {side: df.select(*keys) for side, df in sides.items()}, key_hash.alias("key")
    )
    skewed_keys = _find_skewed_keys(
        counts.where(F.least("l", "r") > _SMALL_KEY_MAX_ROWS), F.col("l") * F.col("r")
    )
    return spread_join(
        left,
        right,
        list(keys),
        key_hash,
        {row.key: (row.l, row.r) for row in skewed_keys},
    )


def join_phases_and_lines(
    movements: DataFrame,
    phases: DataFrame,
    lines: DataFrame,
    movement_keys: Sequence[str],
    counted: DataFrame,
) -> DataFrame:
    """Join movements to their phases and lines, salting skewed keys across tasks.

    The phase join key is `movement_keys` without its last column. Rows per key are counted eagerly,
    using `counted` in place of `movements`; it may be a cheaper plan with a similar key distribution.
    """
    phase_keys = list(movement_keys[:-1])
    sides = {
        "m": counted.select(*movement_keys),
        "p": phases.select(*phase_keys),
        "l": lines.select(*movement_keys),
    }
    phase_hash = F.xxhash64(*phase_keys)
    # Phase-level counts are cheaper to compute and almost always enough to rule out skew.
    if not _find_skewed_keys(
        _count_rows_per_side(sides, phase_hash), F.expr("p * m * greatest(l, 1)")
    ):
        return movements.join(phases, phase_keys).join(lines, list(movement_keys))
    counts = (
        _count_rows_per_side(sides, phase_hash.alias("phase"), movement_keys[-1])
        .groupBy("phase")
        .agg(
            F.sum("p").alias("p"),
            F.sum("m").alias("m"),
            F.expr("max_by(struct(m, l), m * l) AS worst"),
        )
    )
    skewed_keys = _find_skewed_keys(
        counts, F.expr("p * greatest(m, worst.m * worst.l)")
    )
    with_phase = spread_join(
        movements,
        phases,
        phase_keys,
        phase_hash,
        {row.phase: (row.m, row.p) for row in skewed_keys},
    )
    sizes = {row.phase: (row.p * row.worst.m, row.worst.l) for row in skewed_keys}
    return spread_join(with_phase, lines, list(movement_keys), phase_hash, sizes)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    tag: Column,
    sizes: Mapping[int, tuple[float, float]],
) -> DataFrame:
    """Inner join two DataFrames, applying two-dimensional salting to skewed keys.

    `tag` is a hash of join key columns, and `sizes` maps its skewed values to (left, right) row counts.
    For each skewed key, left records are distributed over the rows of a salt grid and right records over its
    columns, so each pair joins in exactly one cell. Inaccurate sizes affect performance but not the result.
    """
    spark = left.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = _rows_per_task(spark)
    grids = {
        key_hash: _choose_grid_shape(*counts, num_partitions, rows_per_task)
        for key_hash, counts in sizes.items()
        if min(counts) > _SMALL_KEY_MAX_ROWS
    }
    grids = {key_hash: shape for key_hash, shape in grids.items() if shape != (1, 1)}
    if not grids:
        return left.join(right, keys)
    is_skewed = tag.isin(*grids)
    grid_shape = F.expr(
        f"map({', '.join(f'{key_hash}L, array{shape}' for key_hash, shape in grids.items())})"
    )[tag]

    def salt_skewed_rows(df: DataFrame, axis: int) -> DataFrame:
        # Salting by row ID distributes even exact duplicates. Sorting first keeps salts deterministic on task retry.
        sorted_df = df.where(is_skewed).sortWithinPartitions(*df.columns)
        return (
            sorted_df.withColumn(
                f"_axis{axis}",
                (F.monotonically_increasing_id() + F.spark_partition_id())
                % grid_shape[axis],
            )
            .withColumn(
                f"_axis{1 - axis}",
                F.explode(F.sequence(F.lit(0).cast("long"), grid_shape[1 - axis] - 1)),
            )
            .repartition(num_partitions, *keys, "_axis0", "_axis1")
        )

    salted_join_df = (
        salt_skewed_rows(left, 0)
        .join(salt_skewed_rows(right, 1), [*keys, "_axis0", "_axis1"])
        .drop("_axis0", "_axis1")
    )
    return (
        left.where(~is_skewed)
        .join(right.where(~is_skewed), keys)
        .unionByName(salted_join_df)
    )


def _count_rows_per_side(
    sides: Mapping[str, DataFrame], *group_cols: Column | str
) -> DataFrame:
    """Count each side's rows per group, skipping keys with any null. Uses doubles so count products don't overflow."""
    combined_df = union_by_name(
        keys_df.dropna().withColumn("_side", F.lit(i))
        for i, keys_df in enumerate(sides.values())
    )
    return combined_df.groupBy(*group_cols).agg(
        *(
            F.expr(f"double(count_if(_side = {i})) AS {side}")
            for i, side in enumerate(sides)
        )
    )


def _find_skewed_keys(counts: DataFrame, output_rows: Column) -> list[Row]:
    """Return the top keys whose `output_rows` exceeds the per-task row target, largest first."""
    return (
        counts.where(output_rows > _rows_per_task(counts.sparkSession))
        .orderBy(output_rows.desc())
        .take(_MAX_SKEWED_KEYS)
    )


def _choose_grid_shape(
    left_rows: float, right_rows: float, num_partitions: int, rows_per_task: int
) -> tuple[int, int]:
    """Return the (rows, columns) shape of the salt grid that minimizes row replication."""
    num_cells = ceil(
        _CELLS_PER_TASK * min(left_rows * right_rows / rows_per_task, num_partitions)
    )
    grid_rows = min(ceil(sqrt(num_cells * left_rows / right_rows)), num_cells)
    return grid_rows, ceil(num_cells / grid_rows)


def _rows_per_task(spark: SparkSession) -> int:
    advisory_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    size_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)
    return max(1, size_bytes // _ESTIMATED_ROW_BYTES)
