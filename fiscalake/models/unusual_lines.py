"""Rank accrued lines by anomaly score to prioritize them for audit."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.money import AMOUNT
from fiscalake.models.effects import EffectsModel
from fiscalake.operators.totals import running_total
from fiscalake.scratch import materialize

LINE_KEY = ["ano_eje", "sec_ejec", "expediente", "secuencia", "correlativo"]
PEER_GROUP_KEY = ("area_siaf", "fuente_siaf", "siaf_id_clasificador")

# The expected amount depends first on the classifier, then on area and funding source, then on all three.
FACTORS = [("siaf_id_clasificador",), ("area_siaf", "fuente_siaf"), PEER_GROUP_KEY]

# Pseudo-count of typical lines added to each group, so that an outlier in a small group
# cannot dominate its own baseline.
SHRINKAGE = 20.0

# Prior spread for a classifier with no history: amounts within a factor of e of the expected amount.
_PRIOR_SPREAD = 1.0

# Converts a mean absolute deviation to a standard deviation.
_DEVIATION_TO_SIGMA = math.sqrt(math.pi / 2)


def score_lines(dm_expediente: DataFrame) -> DataFrame:
    """Compute the `expected_amount` and anomaly `score` of each distinct line.

    Amounts are compared on a log scale, using the absolute value for reductions. The score is the number
    of standard deviations by which a line exceeds the expected value for its area, source and
    classifier. The deviation is estimated per classifier from absolute residuals, which are less
    sensitive to outliers than squared residuals. A zero or null amount gets a null score.
    """
    trimmed_df = dm_expediente.withColumn("fuente_siaf", F.trim("fuente_siaf")).select(
        *LINE_KEY, *PEER_GROUP_KEY, "monto_nacional"
    )
    lines_df = materialize(trimmed_df.distinct(), "lines").withColumn(
        "size", F.log(F.abs("monto_nacional"))
    )
    model = EffectsModel.fit(lines_df, "size", FACTORS, SHRINKAGE) or EffectsModel(
        0.0, {}
    )
    residuals_df = model.predict(lines_df, "expected").withColumns(
        {
            "residual": F.col("size") - F.col("expected"),
            "classifier": F.struct("siaf_id_clasificador"),
        }
    )
    deviation_sum = F.zeroifnull(F.sum(F.abs("residual"))) * _DEVIATION_TO_SIGMA
    spread = (deviation_sum + SHRINKAGE * _PRIOR_SPREAD) / (
        F.count("residual") + SHRINKAGE
    )
    spreads_df = materialize(
        residuals_df.groupBy("classifier").agg(spread.alias("spread")), "spreads"
    )
    return residuals_df.join(spreads_df, "classifier").select(
        *LINE_KEY,
        *PEER_GROUP_KEY,
        "monto_nacional",
        F.exp("expected").try_cast(AMOUNT).alias("expected_amount"),
        F.round(F.col("residual") / F.col("spread"), 4).alias("score"),
    )


def unusual_spending_lines(
    dm_expediente: DataFrame, count: int | None = None
) -> DataFrame:
    """Rank lines within each year by descending score, nulls last, and store the rank in `place`.

    Each year is range-partitioned and ranked in parallel. If `count` is set, return only the top `count` per year.
    """
    scored_df = materialize(score_lines(dm_expediente), "scored")
    keyed_df = scored_df.withColumns(
        {"_usual": F.coalesce(-F.col("score"), F.lit(math.inf)), "_one": F.lit(1)}
    )
    ranked_df = running_total(
        keyed_df,
        ["ano_eje"],
        ["_usual", *LINE_KEY[1:], *PEER_GROUP_KEY, "monto_nacional"],
        "_one",
        "place",
    )
    ranked_df = ranked_df.select(
        "ano_eje", F.col("place").cast("long"), *scored_df.columns[1:]
    )
    return ranked_df if count is None else ranked_df.where(F.col("place") <= count)
