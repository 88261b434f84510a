"""Predict the delay between a spending file's accrual and its payment order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import ACCRUAL, PAYMENT_ORDER, year_number
from fiscalake.models.effects import EffectsModel
from fiscalake.reports.payments import first_date, filter_file_movements
from fiscalake.staging.tables import FILE_KEY

FACTORS = [("tipo_operacion",), ("sec_ejec",), ("size_band",)]


def build_delay_examples(
    expediente: DataFrame, expediente_secuencia: DataFrame
) -> DataFrame:
    """Return each file's `actual_days` label and the features known as of its first accrual date."""
    is_dated_accrual = (F.col("fase") == ACCRUAL) & F.col("fecha_doc").isNotNull()
    first_accrual = F.min(
        F.when(is_dated_accrual, F.struct("fecha_doc", "monto_nacional"))
    )
    delays_df = (
        filter_file_movements(expediente_secuencia, ACCRUAL, PAYMENT_ORDER)
        .groupBy(*FILE_KEY)
        .agg(
            F.datediff(first_date(PAYMENT_ORDER), first_date(ACCRUAL)).alias(
                "actual_days"
            ),
            F.floor(F.log1p(F.abs(first_accrual["monto_nacional"]))).alias("size_band"),
        )
        .where(F.col("actual_days") >= 0)
    )
    headers_df = expediente.groupBy(*FILE_KEY).agg(
        F.min("tipo_operacion").alias("tipo_operacion")
    )
    return delays_df.join(headers_df, FILE_KEY, "left")


def predict_payment_delay(
    expediente: DataFrame, expediente_secuencia: DataFrame, year: int
) -> DataFrame:
    """Train on the files before `year` and return `predicted_days` for each file in `year`.

    Operation type, unit and first accrual size each have a multiplicative effect on the delay.
    Fitting on a log scale targets the median delay, which is robust to a few stalled files.
    """
    examples_df = build_delay_examples(expediente, expediente_secuencia)
    train_df = examples_df.where(year_number() < year).withColumn(
        "log_days", F.log1p("actual_days")
    )
    model = EffectsModel.fit(train_df, "log_days", FACTORS)
    holdout_df = examples_df.where(year_number() == year)
    predictions_df = (
        model.predict(holdout_df, "log_days")
        if model
        else holdout_df.limit(0).withColumn("log_days", F.lit(0.0))
    )
    predicted_days = F.round(F.greatest(F.expm1("log_days"), F.lit(0.0)), 3)
    return predictions_df.select(
        *FILE_KEY, "actual_days", predicted_days.alias("predicted_days")
    )
