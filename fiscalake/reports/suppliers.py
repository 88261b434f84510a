"""Supplier reports: exact rankings, and estimates from fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import is_accrual, is_spending
from fiscalake.functions.money import ratio, total, total_or_zero
from fiscalake.functions.sketches import DISTINCT_SKETCH_BITS, group_by_salted
from fiscalake.operators.ranking import top_n_per_group

_UNIT_KEY = ["ano_eje", "sec_ejec"]


def supplier_accruals(expediente_fase: DataFrame) -> DataFrame:
    """Return the accrual phases with a non-null supplier ID (`ruc`)."""
    return expediente_fase.where(is_accrual() & F.col("ruc").isNotNull())


def top_suppliers(expediente_fase: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top suppliers by accrued amount per year and unit, with their share of its supplier accruals."""
    accruals_df = supplier_accruals(expediente_fase).dropna(subset=_UNIT_KEY)
    supplier_totals_df = accruals_df.groupBy(*_UNIT_KEY, "ruc").agg(
        total_or_zero("monto_nacional").alias("accrued"),
        F.count_distinct("expediente").alias("file_count"),
    )
    # Aggregate the total separately: a window would shuffle all of a unit's suppliers into one task.
    unit_totals_df = accruals_df.groupBy(*_UNIT_KEY).agg(
        total("monto_nacional").alias("unit_total")
    )
    return (
        top_n_per_group(
            supplier_totals_df, _UNIT_KEY, [F.desc("accrued"), "ruc"], top_n
        )
        .join(unit_totals_df, _UNIT_KEY)
        .select(
            *_UNIT_KEY,
            "place",
            "ruc",
            "accrued",
            "file_count",
            ratio("accrued", "unit_total").alias("share"),
        )
    )


def approx_distinct_suppliers(expediente_fase: DataFrame) -> DataFrame:
    """Estimate the distinct supplier count per year and unit; a null unit or year marks a rollup total.

    HyperLogLog sketches are built once at the unit level and merged to compute the totals.
    """
    sketches_df = group_by_salted(
        expediente_fase.where(is_spending()).dropna(subset=[*_UNIT_KEY, "ruc"]),
        *_UNIT_KEY,
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("ruc", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    return sketches_df.rollup(*_UNIT_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("supplier_estimate"),
    )


def approx_frequent_suppliers(
    expediente_fase: DataFrame, share: float = 0.005
) -> DataFrame:
    """Return every supplier that appears in at least `share` of all accruals, and none below `share / 2`.

    A frequent-items sketch is built in a single pass. Its count error is at most `3.5 / max_tracked` of the
    total row count, which is well within the margin on either side of the filter threshold.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(40 / share)
    sketches_df = group_by_salted(supplier_accruals(expediente_fase)).agg(
        F.expr(f"approx_top_k_accumulate(ruc, {max_tracked}) AS sketch"),
        F.count("*").alias("rows"),
    )
    estimates_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS frequent"
        ),
        F.sum("rows").alias("total_rows"),
    )
    return estimates_df.select(
        F.inline("frequent").alias("ruc", "count_estimate"), "total_rows"
    ).where(F.col("count_estimate") >= 0.75 * share * F.col("total_rows"))
