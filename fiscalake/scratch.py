"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fiscalake.paths import SharedPath
from fiscalake.session import TUNING, defaults, is_local


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a new, empty folder below `spark.checkpoint.dir`; it goes when the application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.gettempdir()
    return str(SharedPath(spark, root).new_session_folder(f"fiscalake-{label}"))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage, fixes the result of any sampling, and gives the optimizer accurate
    size statistics, which it uses to decide whether to broadcast the data.
    """
    spark = rows.sparkSession
    output_dir = f"{create_scratch_dir(spark, label)}/rows"
    with defaults(spark, TUNING):
        rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        label,
    )
    return df, observation.get
