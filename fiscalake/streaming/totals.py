"""Streaming aggregates and alerts over late, duplicate and corrected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import is_accrual, is_certifying
from fiscalake.functions.money import TOTAL_TYPE, zero_if_null, total, total_or_zero
from fiscalake.operators.ranking import get_latest_records
from fiscalake.plans.certificates import CERTIFICATE_JOIN_KEY
from fiscalake.scratch import materialize
from fiscalake.sinks.keyed import document_key_range
from fiscalake.staging.tables import CERTIFICATE_KEY, FILE_KEY, KEYS, VERSION_ORDER
from fiscalake.streaming.running import LiveTable, recompute_stream, upsert_stream

# Valid values of `mes_ctb`, the month in which a phase is booked.
BOOKING_MONTHS = [f"{month:02d}" for month in range(1, 13)]


def monthly_accruals(
    expediente_secuencia: DataFrame, location: str, every: str | None = None
) -> LiveTable:
    """Maintain the count and sum of accruals per unit and month, dropping duplicates however late they arrive."""
    totals_df = (
        expediente_secuencia.where(is_accrual() & F.col("fecha_doc").isNotNull())
        .select(*FILE_KEY, "secuencia", "correlativo", "fecha_doc", "monto_nacional")
        .dropDuplicates()
        .groupBy("sec_ejec", F.trunc("fecha_doc", "month").alias("month_start"))
        .agg(
            F.count("*").alias("movement_count"),
            total("monto_nacional").alias("accrued"),
        )
    )
    return upsert_stream(
        totals_df, ["sec_ejec", "month_start"], F.year("month_start"), location, every
    )


def certified_totals(
    certificado_secuencia: DataFrame, location: str, every: str | None = None
) -> LiveTable:
    """Maintain the total per certificate, using the latest version of each certifying movement."""
    movement_key = KEYS["certificado_secuencia"]

    def compute_totals(history_df: DataFrame) -> DataFrame:
        return (
            get_latest_records(history_df, movement_key, VERSION_ORDER)
            .groupBy(*CERTIFICATE_KEY)
            .agg(
                F.count("*").alias("movement_count"),
                total("monto_nacional").alias("certified"),
            )
        )

    movements_df = (
        certificado_secuencia.where(is_certifying())
        .dropna(subset=movement_key)
        .select(*movement_key, *VERSION_ORDER)
    )
    return recompute_stream(
        movements_df, CERTIFICATE_KEY, compute_totals, location, every
    )


def overspending_alerts(
    expediente_fase: DataFrame,
    certificado_secuencia: DataFrame,
    location: str,
    every: str | None = None,
) -> LiveTable:
    """Track certificates whose streamed accruals exceed their certified amount, with the first month overspent.

    `certificado_secuencia` is a static table. The state holds twelve monthly sums per certificate, which
    is enough to update or retract an alert when an accrual or reduction arrives late.
    """
    certified_df = materialize(
        certificado_secuencia.where(is_certifying())
        .groupBy(*CERTIFICATE_JOIN_KEY)
        .agg(total_or_zero("monto_nacional").alias("certified")),
        "certified",
    )
    # A month without accruals has a null sum, which distinguishes it from a month that nets to 0.
    monthly_sums = [
        total(F.when(F.col("mes_ctb") == month, zero_if_null("monto_nacional")))
        for month in BOOKING_MONTHS
    ]
    monthly_df = (
        expediente_fase.where(
            is_accrual()
            & F.col("mes_ctb").isin(BOOKING_MONTHS)
            & F.col("certificado").isNotNull()
        )
        .groupBy(*CERTIFICATE_JOIN_KEY)
        .agg(F.array(*monthly_sums).alias("months"))
    )

    def sum_accruals_through(month: Column) -> Column:
        zero = F.lit(0).cast(TOTAL_TYPE)
        return F.aggregate(
            F.slice("months", 1, month),
            zero,
            lambda acc, x: (acc + zero_if_null(x)).cast(TOTAL_TYPE),
        )

    def is_overspent(monthly_sum: Column, index: Column) -> Column:
        return monthly_sum.isNotNull() & (
            sum_accruals_through(index + 1) > F.col("certified")
        )

    first_month = F.get(
        F.lit(BOOKING_MONTHS),
        F.array_position(F.transform("months", is_overspent), True).cast("int") - 1,
    )

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.join(certified_df, CERTIFICATE_JOIN_KEY)
            .withColumn("accrued", sum_accruals_through(F.size("months")))
            .where(F.col("accrued") > F.col("certified"))
            .select(
                *CERTIFICATE_JOIN_KEY,
                "certified",
                "accrued",
                first_month.alias("first_month"),
            )
        )

    return upsert_stream(
        monthly_df,
        CERTIFICATE_JOIN_KEY,
        document_key_range(*CERTIFICATE_JOIN_KEY),
        location,
        every,
        build_alerts,
    )
