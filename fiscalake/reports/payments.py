"""Reports tracking spending files from commitment to payment. Each first aggregates movements per file."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalake.functions.codes import (
    ACCRUAL,
    COMMITMENT,
    PAYMENT,
    PAYMENT_ORDER,
    is_spending,
)
from fiscalake.functions.money import difference, total, total_or_zero
from fiscalake.staging.tables import FILE_KEY

_UNIT_KEY = ["ano_eje", "sec_ejec"]
_STAGES = {
    "committed": COMMITMENT,
    "accrued": ACCRUAL,
    "ordered": PAYMENT_ORDER,
    "paid": PAYMENT,
}


def first_date(phase: str) -> Column:
    """Return an aggregate expression for the earliest document date of the movements in `phase`."""
    return F.min(F.when(F.col("fase") == phase, F.col("fecha_doc")))


def _amount(phase: str) -> Column:
    return total_or_zero("monto_nacional", F.col("fase") == phase)


def filter_file_movements(expediente_secuencia: DataFrame, *phases: str) -> DataFrame:
    """Return spending movements in the given phases, dropping rows with a null in `FILE_KEY`."""
    return expediente_secuencia.where(is_spending(*phases)).dropna(subset=FILE_KEY)


def phase_funnel(expediente_secuencia: DataFrame) -> DataFrame:
    """Sum each stage's amount and count the files that reached it and all earlier stages, per year and unit."""
    stages = list(_STAGES)
    file_totals = (
        filter_file_movements(expediente_secuencia, *_STAGES.values())
        .groupBy(*FILE_KEY)
        .agg(
            *(_amount(phase).alias(stage) for stage, phase in _STAGES.items()),
            *(
                F.bool_or(F.col("fase") == phase).alias(f"is_{stage}")
                for stage, phase in _STAGES.items()
            ),
        )
    )

    def is_complete_through(stage: str) -> Column:
        return F.expr(
            " AND ".join(
                f"is_{required_stage}"
                for required_stage in stages[: stages.index(stage) + 1]
            )
        )

    return file_totals.groupBy(*_UNIT_KEY).agg(
        *(total(stage).alias(stage) for stage in stages),
        *(
            F.count_if(is_complete_through(stage)).alias(f"files_{stage}")
            for stage in stages
        ),
    )


def payment_lead_time(expediente_secuencia: DataFrame) -> DataFrame:
    """Summarize the days from a spending file's first accrual to its first payment, per year and unit.

    The median and 90th percentile are exact. They are computed from a histogram of lead times,
    which avoids sorting or collecting a unit's individual files.
    """
    histogram = (
        filter_file_movements(expediente_secuencia, ACCRUAL, PAYMENT)
        .groupBy(*FILE_KEY)
        .agg(F.datediff(first_date(PAYMENT), first_date(ACCRUAL)).alias("days"))
        .where(F.col("days") >= 0)
        .groupBy(*_UNIT_KEY, "days")
        .agg(F.count("*").alias("files"))
    )
    unit_window = Window.partitionBy(*_UNIT_KEY)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("files").over(unit_window.orderBy("days")),
            "all_files": F.sum("files").over(unit_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("all_files") * percent, F.col("days"))
        )

    return cumulative_counts.groupBy(*_UNIT_KEY).agg(
        F.sum("files").alias("file_count"),
        (F.sum(F.col("days") * F.col("files")) / F.sum("files")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def unpaid_accrual_ageing(expediente_secuencia: DataFrame, closing: date) -> DataFrame:
    """Summarize spending files with an unpaid balance as of `closing` per unit, bucketed by days since first accrual."""
    age = F.col("age")
    age_band = (
        F.when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 365, "91-365")
        .otherwise("366+")
    )
    return (
        filter_file_movements(expediente_secuencia, ACCRUAL, PAYMENT)
        .where(F.col("fecha_doc") <= closing)
        .groupBy(*FILE_KEY)
        .agg(
            F.datediff(F.lit(closing), first_date(ACCRUAL)).alias("age"),
            difference(_amount(ACCRUAL), _amount(PAYMENT)).alias("unpaid"),
        )
        .where(age.isNotNull() & (F.col("unpaid") > 0))
        .groupBy("sec_ejec", age_band.alias("age_band"))
        .agg(F.count("*").alias("file_count"), total("unpaid").alias("unpaid"))
    )
