"""Audits for out-of-order and late-arriving movements."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalake.functions.codes import ACCRUAL, COMMITMENT, PAYMENT, PAYMENT_ORDER
from fiscalake.functions.money import ratio
from fiscalake.operators.totals import totals_by
from fiscalake.reports.payments import first_date, filter_file_movements
from fiscalake.staging.tables import FILE_KEY

_PHASES_IN_ORDER = (COMMITMENT, ACCRUAL, PAYMENT_ORDER, PAYMENT)


def phase_order_violations(expediente_secuencia: DataFrame) -> DataFrame:
    """Return spending file phases that started before their prerequisite phase.

    For example, a payment order dated before the accrual pays for something that was not yet received.
    """
    transitions = (
        F.struct(
            F.lit(phase).alias("fase"),
            first_date(phase).alias("first_date"),
            F.lit(required_phase).alias("required_fase"),
            first_date(required_phase).alias("required_date"),
        )
        for required_phase, phase in pairwise(_PHASES_IN_ORDER)
    )
    return (
        filter_file_movements(expediente_secuencia, *_PHASES_IN_ORDER)
        .groupBy(*FILE_KEY)
        .agg(F.array(*transitions).alias("steps"))
        .select(*FILE_KEY, F.inline("steps"))
        .withColumn("days_early", F.datediff("required_date", "first_date"))
        .where(F.col("days_early") > 0)
    )


def arrival_delays(expediente_secuencia: DataFrame) -> DataFrame:
    """Aggregate each year's movements by the delay in calendar months from document date to arrival.

    `share_arrived` is the cumulative share of the year's dated movements that arrived within `months_late`.
    It shows how long monthly totals keep changing, and therefore the lookback window a refresh needs.
    """
    delay_months = F.months_between(
        F.trunc("fecha_bd_oracle", "month"), F.trunc("fecha_doc", "month")
    ).cast("int")
    dated_movements = expediente_secuencia.dropna(
        subset=["fecha_doc", "fecha_bd_oracle"]
    )
    delays = totals_by(
        dated_movements,
        "ano_eje",
        F.greatest(delay_months, F.lit(0)).alias("months_late"),
    )
    year_window = Window.partitionBy("ano_eje")
    row_count = F.sum("row_count")
    return delays.withColumn(
        "share_arrived",
        ratio(
            row_count.over(year_window.orderBy("months_late")),
            row_count.over(year_window),
        ),
    )
