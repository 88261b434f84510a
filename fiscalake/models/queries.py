"""Run the models on a data folder. Predictions cover the window's last year and use earlier years for training."""

from pyspark.sql import DataFrame, SparkSession

from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.models import (
    expense_class,
    forecast,
    payment_delay,
    segments,
    unusual_lines,
)
from fiscalake.operators.filters import YearWindow


def expense_class_from_text(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Predict each certificate phase's expense class from its description."""
    inputs = DataFolder(spark, data_dir, years).pick(
        ["certificado_fase", "certificado_meta", "clasificador"]
    )
    return expense_class.predict_expense_class(**inputs, year=years.last)


def payment_delay_model(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Predict the days between each spending file's accrual and its payment order."""
    tables = DataFolder(spark, data_dir, years)
    return payment_delay.predict_payment_delay(
        tables["expediente"], tables["expediente_secuencia"], years.last
    )


def year_end_forecast(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Forecast each unit's full-year accrued spending from the first half of the year."""
    return forecast.year_end_forecast(
        DataFolder(spark, data_dir, years)["expediente_secuencia"], years.last
    )


def supplier_segments(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Cluster suppliers into five segments by billing frequency, amount and number of units billed."""
    return segments.supplier_segments(
        DataFolder(spark, data_dir, years)["expediente_fase"]
    )


def unusual_spending_lines(
    spark: SparkSession,
    data_dir: str,
    years: YearWindow = DEFAULT_YEARS,
    count: int | None = None,
) -> DataFrame:
    """Rank each year's accrued lines by how unusually large they are for their area, source and classifier."""
    return unusual_lines.unusual_spending_lines(
        DataFolder(spark, data_dir, years)["dm_expediente"], count
    )
