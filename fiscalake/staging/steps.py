"""Run individual load steps to inspect their effect on a table's raw records."""

from pyspark.sql import DataFrame, SparkSession

from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.operators.filters import YearWindow, build_allowlist_condition
from fiscalake.operators.projection import normalize_nulls, project
from fiscalake.staging.tables import EXTRACT_SPECS, KEYS


def records_in_window(
    spark: SparkSession,
    data_dir: str,
    table: str = "certificado",
    years: YearWindow = DEFAULT_YEARS,
) -> DataFrame:
    """Return the raw records in the fiscal year window, with no other filter applied."""
    raw_df = DataFolder(spark, data_dir).records(table)
    return raw_df.where(
        build_allowlist_condition(raw_df.schema, {"ano_eje": years.texts})
    )


def renamed_records(
    spark: SparkSession, data_dir: str, table: str = "certificado"
) -> DataFrame:
    """Return all raw records with their target column names, without filtering or cleaning."""
    spec = EXTRACT_SPECS[table]
    return project(
        DataFolder(spark, data_dir).records(table), spec.columns, spec.field_map
    )


def unfilled_columns(
    spark: SparkSession, data_dir: str, table: str = "certificado_secuencia"
) -> DataFrame:
    """Return each raw record's key and the columns that load as null because their source field is missing."""
    spec = EXTRACT_SPECS[table]
    raw_df = DataFolder(spark, data_dir).extract(table)
    missing_columns = [
        column
        for column, field in zip(spec.columns, spec.fields)
        if field not in raw_df.columns
    ]
    return project(raw_df, [*KEYS[table], *missing_columns], spec.field_map)


def cleaned_records(
    spark: SparkSession, data_dir: str, table: str = "certificado"
) -> DataFrame:
    """Return all raw records with their source field names and blank strings normalized to null."""
    return normalize_nulls(DataFolder(spark, data_dir).records(table))
