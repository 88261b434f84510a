"""Reports on accrued spending over time and across the dimensions of the spending mart."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalake.functions.codes import is_accrual, year_number
from fiscalake.functions.money import AMOUNT, TOTAL_TYPE, ratio, total, total_or_zero
from fiscalake.functions.sketches import QUANTILE_SKETCH_SIZE, group_by_salted

MONTHS = range(1, 13)

# Amounts below this magnitude have at most 15 digits, so they round-trip through a double without loss.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def monthly_spending_to_date(dm_expediente: DataFrame) -> DataFrame:
    """Return monthly spending, the running total and its share of the annual total, in 12 rows per year and area.

    Spending authorised before its fiscal year is assigned to January. Spending that is authorised after
    its fiscal year or has no date is assigned to December.
    """
    authorisation_year = F.year("fecha_autorizacion")
    month = (
        F.when(authorisation_year == year_number(), F.month("fecha_autorizacion"))
        .when(authorisation_year < year_number(), MONTHS[0])
        .otherwise(MONTHS[-1])
    )
    keys = ["ano_eje", "area_siaf"]
    monthly_df = dm_expediente.groupBy(*keys, month.alias("month_no")).agg(
        total("monto_nacional").alias("accrued")
    )
    monthly_totals = F.array(
        *(
            total_or_zero("accrued", F.col("month_no") == month_no)
            for month_no in MONTHS
        )
    )
    return (
        monthly_df.groupBy(*keys)
        .agg(monthly_totals.alias("calendar"), total("accrued").alias("year_total"))
        .select(*keys, "year_total", F.posexplode("calendar").alias("index", "accrued"))
        .withColumn(
            "accrued_to_date",
            F.sum("accrued")
            .over(Window.partitionBy(*keys).orderBy("index"))
            .cast(TOTAL_TYPE),
        )
        .select(
            *keys,
            (F.col("index") + 1).alias("month_no"),
            "accrued",
            "accrued_to_date",
            ratio("accrued_to_date", "year_total").alias("share_of_year"),
        )
    )


def spending_year_over_year(dm_expediente: DataFrame) -> DataFrame:
    """Compare spending per area and expense class with the immediately preceding fiscal year."""
    previous_year_window = (
        Window.partitionBy("area_siaf", "generica")
        .orderBy(year_number())
        .rangeBetween(-1, -1)
    )
    return (
        dm_expediente.groupBy("ano_eje", "area_siaf", "generica")
        .agg(total_or_zero("monto_nacional").alias("accrued"))
        .withColumn("previous_accrued", F.max("accrued").over(previous_year_window))
        .withColumn(
            "growth",
            ratio(
                F.col("accrued") - F.col("previous_accrued"), F.abs("previous_accrued")
            ),
        )
    )


def spending_cube(dm_expediente: DataFrame) -> DataFrame:
    """Return line count, distinct file count and spending for all 16 grouping sets of year, area, source and class.

    `level_mask` is a bitmask of the rolled-up dimensions: year (8), area (4), source (2) and class (1).
    Lines are pre-aggregated by spending file before the cube expands them. Each file belongs to one year, so
    file counts are additive across years and the year is rolled up after the expensive distinct count.
    """
    dimensions = ["area_siaf", "fuente_siaf", "generica"]
    sum_exprs = [
        F.sum("line_count").alias("line_count"),
        total("accrued").alias("accrued"),
    ]
    yearly_df = (
        dm_expediente.withColumn("fuente_siaf", F.trim("fuente_siaf"))
        .groupBy("ano_eje", "expediente", *dimensions)
        .agg(F.count("*").alias("line_count"), total("monto_nacional").alias("accrued"))
        .groupingSets(
            [
                ["ano_eje", *subset]
                for size in range(4)
                for subset in combinations(dimensions, size)
            ],
            "ano_eje",
            *dimensions,
        )
        .agg(
            F.grouping_id().alias("level_mask"),
            F.count_distinct("expediente").alias("file_count"),
            *sum_exprs,
        )
    )
    group_cols = ["level_mask", *dimensions]
    return (
        yearly_df.groupingSets(
            [["ano_eje", *group_cols], group_cols], "ano_eje", *group_cols
        )
        .agg(
            F.grouping("ano_eje").alias("all_years"),
            F.sum("file_count").alias("file_count"),
            *sum_exprs,
        )
        .withColumn(
            "level_mask", (F.col("level_mask") + 8 * F.col("all_years")).cast("int")
        )
        .select(
            "level_mask", "ano_eje", *dimensions, "line_count", "file_count", "accrued"
        )
    )


def approx_amount_quantiles(
    expediente_meta: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the accrual line count and approximate amount percentiles per classifier.

    Each percentile is an amount that occurs in that classifier. The KLL sketch stores doubles, so when it
    selects an amount that exceeds double precision, a second scan recovers the exact value. That scan
    skips data files that contain no such amounts.
    """
    accruals_df = expediente_meta.where(is_accrual()).dropna(
        subset=["id_clasificador", "monto_nacional"]
    )
    amount = F.col("monto_nacional")
    sketch = F.kll_sketch_agg_double(amount.cast("double"), QUANTILE_SKETCH_SIZE)
    merged_sketch = F.expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})")
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit([percent / 100 for percent in percents])
    )
    estimates_df = (
        group_by_salted(accruals_df, "id_clasificador")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("id_clasificador")
        .agg(F.sum("rows").alias("line_count"), quantiles.alias("quantiles"))
        .select(
            "id_clasificador",
            "line_count",
            F.posexplode("quantiles").alias("index", "estimate"),
        )
    )
    large_amounts_df = (
        accruals_df.where(
            (amount >= _MAX_EXACT_DOUBLE_AMOUNT) | (amount <= -_MAX_EXACT_DOUBLE_AMOUNT)
        )
        .groupBy("id_clasificador", amount.cast("double").alias("estimate"))
        .agg(F.min(amount).alias("exact"))
    )
    value = F.coalesce("exact", F.col("estimate").try_cast(AMOUNT))
    return (
        estimates_df.join(large_amounts_df, ["id_clasificador", "estimate"], "left")
        .groupBy("id_clasificador", "line_count")
        .agg(
            *(
                F.max(F.when(F.col("index") == i, value)).alias(f"p{percent}")
                for i, percent in enumerate(percents)
            )
        )
    )
