"""Incremental maintenance of the spending mart from four input streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.operators.totals import union_by_name
from fiscalake.plans import spending
from fiscalake.streaming.running import LiveTable, recompute_stream


def spending_mart(
    expediente: DataFrame,
    expediente_fase: DataFrame,
    expediente_secuencia: DataFrame,
    expediente_meta: DataFrame,
    clasificador: DataFrame,
    location: str,
    every: str | None = None,
) -> LiveTable:
    """Keep a table equal to `dm_expediente` of all rows so far; `clasificador` is a fixed table.

    A late header moves lines from one area to another, which a streaming join could not take
    back. So every file that a micro-batch touches is assembled anew, by the nightly plan.
    """
    streams = {
        "areas": spending.file_areas(expediente),
        "phases": spending.certified_phases(expediente_fase),
        "movements": spending.accrued_movements(expediente_secuencia),
        "lines": spending.accrued_lines(expediente_meta),
    }
    combined_df = union_by_name(
        df.withColumn("part", F.lit(name)) for name, df in streams.items()
    )

    def build_mart(history_df: DataFrame) -> DataFrame:
        inputs = {
            name: history_df.where(F.col("part") == name).select(*df.columns)
            for name, df in streams.items()
        }
        return spending.assemble_spending_mart(**inputs, clasificador=clasificador)

    valid_df = combined_df.dropna(subset=spending.FILE_JOIN_KEY)
    return recompute_stream(
        valid_df,
        spending.FILE_JOIN_KEY,
        build_mart,
        location,
        every,
        history_layout=["part"],
    )
