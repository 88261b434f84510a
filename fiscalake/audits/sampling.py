"""Audit sampling of spending files."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import is_accrual
from fiscalake.functions.money import total
from fiscalake.operators.totals import running_total
from fiscalake.staging.tables import FILE_KEY


def audit_sample(
    expediente_secuencia: DataFrame,
    start: Decimal = Decimal(12_500),
    interval: Decimal = Decimal(50_000),
) -> DataFrame:
    """Select a deterministic monetary-unit sample of each year's spending files.

    A running total is computed in key order over files with a positive accrued amount. A file is selected
    if its range of that total contains a sampling point, `start + n * interval` for an integer n >= 0; `hits`
    counts those points. A file whose amount is at least `interval` is therefore always selected.
    """
    if not 0 < start <= interval:
        raise ValueError("the first sampling point must lie within the first interval")

    def count_points_up_to(cumulative_amount: Column) -> Column:
        return F.call_function(
            "div", cumulative_amount + F.lit(interval - start), F.lit(interval)
        )

    file_totals = (
        expediente_secuencia.where(is_accrual())
        .dropna(subset=FILE_KEY)
        .groupBy(*FILE_KEY)
        .agg(total("monto_nacional").alias("accrued"))
        .where(F.col("accrued") > 0)
    )
    year_col, *order_cols = FILE_KEY
    range_end = F.col("running_total")
    return (
        running_total(file_totals, [year_col], order_cols, "accrued")
        .withColumn(
            "hits",
            count_points_up_to(range_end)
            - count_points_up_to(range_end - F.col("accrued")),
        )
        .where(F.col("hits") > 0)
    )
