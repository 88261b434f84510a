"""Forecast each unit's full-year accrued spending as of the end of June."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalake.functions.codes import is_accrual, year_number
from fiscalake.functions.money import total_or_zero
from fiscalake.scratch import materialize_with_metrics

# Features known for a unit in June: accrued amount, movement count and mean second-half total in other years.
PREDICTORS = ["first_half", "first_half_count", "usual_second_half"]

# A few large amounts can dominate a short history. The shrinkage factor is 0.5 at this many movements.
SHRINKAGE_MOVEMENT_COUNT = 2_000


def half_years(expediente_secuencia: DataFrame, year: int) -> DataFrame:
    """Compute the `PREDICTORS` and the `second_half` target per unit and fiscal year, up to and including `year`."""
    is_first_half = F.col("fecha_doc") <= F.make_date(
        year_number(), F.lit(6), F.lit(30)
    )
    totals = (
        expediente_secuencia.where(is_accrual() & (year_number() <= year))
        .dropna(subset=["sec_ejec", "fecha_doc"])
        .groupBy("ano_eje", "sec_ejec")
        .agg(
            total_or_zero("monto_nacional", is_first_half).alias("first_half"),
            F.count_if(is_first_half).alias("first_half_count"),
            F.count("*").alias("movements"),
            total_or_zero("monto_nacional").alias("actual_total"),
            total_or_zero("monto_nacional", ~is_first_half).alias("second_half"),
        )
    )
    # Avoid target leakage: the mean excludes each row's own second half and that of `year`.
    past_second_half = F.when(year_number() < year, F.col("second_half"))
    unit_window = Window.partitionBy("sec_ejec")
    other_years_total = F.sum(past_second_half).over(unit_window) - F.coalesce(
        past_second_half, F.lit(0)
    )
    other_years_count = F.count(past_second_half).over(
        unit_window
    ) - past_second_half.isNotNull().cast("int")
    return totals.withColumn(
        "usual_second_half",
        F.try_divide(other_years_total.cast("double"), other_years_count),
    )


def fit_ratios(train_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Fit a ratio estimator of `second_half` per usable predictor, returning its ratio and inverse-MSE weight."""
    moment_exprs = [
        "avg(x) AS x",
        "avg(y) AS y",
        "avg(x * x) AS xx",
        "avg(x * y) AS xy",
        "avg(y * y) AS yy",
    ]
    moments = (
        train_df.select(
            F.col("second_half").cast("double").alias("y"),
            *(F.col(p).cast("double") for p in PREDICTORS),
        )
        .unpivot("y", PREDICTORS, "predictor", "x")
        .dropna()
        .groupBy("predictor")
        .agg(*map(F.expr, moment_exprs))
    )
    estimators = {}
    for row in moments.collect():
        ratio = row.y / row.x if row.x > 0 else 0.0
        estimators[row.predictor] = (
            ratio,
            1 / max(row.yy - 2 * ratio * row.xy + ratio**2 * row.xx, 1.0),
        )
    return dict(sorted(estimators.items()))


def year_end_forecast(expediente_secuencia: DataFrame, year: int) -> DataFrame:
    """Forecast each unit's total for `year` as its first half plus a predicted second half.

    Each predictor is scaled by its historical ratio, and the predictions are averaged with inverse-MSE
    weights. Unlike multiple regression, this stays stable with only a few units. The less history
    there is, the more the forecast shrinks towards the first-half total.
    """
    past_movements = F.zeroifnull(
        F.sum(F.when(year_number() < year, F.col("movements")))
    )
    features, metrics = materialize_with_metrics(
        half_years(expediente_secuencia, year), "half-years", history=past_movements
    )
    shrinkage_factor = metrics["history"] ** 2 / (
        metrics["history"] ** 2 + SHRINKAGE_MOVEMENT_COUNT**2
    )
    estimators = fit_ratios(features.where(year_number() < year))
    weighted_sum = F.lit(0.0)
    total_weight = F.lit(0.0)
    for predictor, (ratio, weight) in estimators.items():
        weighted_sum += F.coalesce(
            F.col(predictor).cast("double") * (ratio * weight), F.lit(0.0)
        )
        total_weight += F.when(F.col(predictor).isNotNull(), weight).otherwise(0.0)
    forecast = F.round(
        F.col("first_half").cast("double")
        + shrinkage_factor * F.try_divide(weighted_sum, total_weight),
        2,
    )
    return features.where((year_number() == year) & F.lit(bool(estimators))).select(
        "sec_ejec", "first_half", "actual_total", forecast.alias("forecast_total")
    )
