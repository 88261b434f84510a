"""Append-only streaming jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fiscalake.functions.codes import is_accrual
from fiscalake.operators.filters import YearWindow
from fiscalake.plans.spending import SAME_MOVEMENT
from fiscalake.sources.dbf import DbfArchive
from fiscalake.sources.dbf.scan import scan_table
from fiscalake.staging.spec import TableSpec
from fiscalake.streaming.running import LiveTable, append_stream

# Default number of state partitions that each movement's lines are salted across.
DEFAULT_NUM_SHARDS = 4


def ingest_arriving_files(
    archive: DbfArchive,
    spec: TableSpec,
    schema: StructType,
    years: YearWindow,
    location: str,
    every: str | None = None,
) -> LiveTable:
    """Stage a spec's dBase files as they arrive, tagging each record with its delivery in `entrega`.

    The schema cannot be inferred from files that have not arrived, so `schema` declares the fields to decode.
    """
    extended_spec = replace(
        spec,
        columns=["entrega", *spec.columns],
        field_map={"entrega": "_delivery", **spec.field_map},
    )
    return append_stream(
        extended_spec.stage(scan_table(archive, spec.source, schema), years),
        location,
        every,
    )


def join_movements_and_lines(
    expediente_secuencia: DataFrame,
    expediente_meta: DataFrame,
    location: str,
    every: str | None = None,
    shards: int = DEFAULT_NUM_SHARDS,
) -> LiveTable:
    """Match accrued movements to their lines with a stream-stream join, regardless of arrival order.

    Lines are salted across `shards` state partitions and each movement is replicated to all of them,
    which avoids skew from movements with very many lines. `shards` must not change when resuming
    from a `location`.
    """
    movements_df = expediente_secuencia.where(is_accrual()).select(
        *SAME_MOVEMENT, "sec_ejec", "fecha_autorizacion"
    )
    line_cols = ["id_clasificador", "sec_func", "monto_nacional"]
    lines_df = expediente_meta.where(is_accrual()).select(*SAME_MOVEMENT, *line_cols)
    # Including the partition ID also spreads duplicate lines, and keeps the salt stable across task retries.
    salt = F.pmod(F.hash(*line_cols, F.spark_partition_id()), shards)
    joined_df = movements_df.withColumn(
        "shard", F.explode(F.lit(list(range(shards))))
    ).join(lines_df.withColumn("shard", salt), [*SAME_MOVEMENT, "shard"])
    output_cols = [
        "ano_eje",
        "sec_ejec",
        "expediente",
        "secuencia",
        "correlativo",
        "fecha_autorizacion",
        *line_cols,
    ]
    return append_stream(joined_df.select(*output_cols), location, every)
