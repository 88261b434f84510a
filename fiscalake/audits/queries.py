"""Audit queries over a data folder: either a warehouse or Parquet extracts that are staged on read."""

from pyspark.sql import DataFrame, SparkSession

from fiscalake.audits import (
    amounts,
    coverage,
    files,
    lookups,
    sampling,
    staging,
    timing,
)
from fiscalake.folder import ARCHIVE, DEFAULT_YEARS, INBOX, DataFolder
from fiscalake.operators.filters import YearWindow
from fiscalake.plans.star import MARTS
from fiscalake.sources.dbf.completeness import delivery_status
from fiscalake.staging.tables import DBASE_SPECS, KEYS


def dbf_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered dBase file against its header."""
    return files.dbf_file_audit(DataFolder(spark, data_dir).deliveries())


def dbf_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between the delivered files and their table specs."""
    return files.dbf_schema_drift(
        DataFolder(spark, data_dir).deliveries(), DBASE_SPECS.values()
    )


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery, accepted or pending, contains a valid file for every staging table."""
    return files.delivery_completeness(
        DataFolder(spark, data_dir).deliveries([ARCHIVE, INBOX]), DBASE_SPECS.values()
    )


def inbox_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table file's status per pending delivery: ok, missing, corrupt, or missing its memo file."""
    inbox = DataFolder(spark, data_dir).deliveries([INBOX])
    return delivery_status(inbox, [spec.source for spec in DBASE_SPECS.values()])


def staging_column_profile(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Compute row, null and approximate distinct counts for every staging column."""
    return staging.column_profile(DataFolder(spark, data_dir, years).pick(KEYS))


def duplicate_key_audit(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Count null, duplicate and conflicting keys in each staging table."""
    return staging.duplicate_key_audit(DataFolder(spark, data_dir, years).pick(KEYS))


def orphan_audit(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Count detail rows with no parent header, phase or movement, and sum their amounts."""
    return staging.orphan_audit(DataFolder(spark, data_dir, years))


def unknown_code_audit(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Find source, classifier and goal codes used in staging but missing from the master tables."""
    return lookups.unknown_code_audit(DataFolder(spark, data_dir, years))


def dimension_coverage(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Count mart rows whose area, source or class has no dimension match, and sum their amounts."""
    return lookups.dimension_coverage(DataFolder(spark, data_dir, years))


def shared_document_numbers(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Find certificate and file numbers shared by multiple units, which collide in the marts' joins."""
    data = DataFolder(spark, data_dir, years)
    return lookups.shared_document_numbers(
        data["certificado_secuencia"], data["expediente_secuencia"]
    )


def phase_order_violations(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Find spending file phases dated before their prerequisite phase."""
    return timing.phase_order_violations(
        DataFolder(spark, data_dir, years)["expediente_secuencia"]
    )


def arrival_delays(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate spending movements by the delay in months from document date to arrival."""
    return timing.arrival_delays(
        DataFolder(spark, data_dir, years)["expediente_secuencia"]
    )


def movement_line_reconciliation(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Find spending movements whose amount differs from the sum of their lines."""
    data = DataFolder(spark, data_dir, years)
    return amounts.movement_line_reconciliation(
        data["expediente_secuencia"], data["expediente_meta"]
    )


def certificate_mart_reconciliation(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Find certificates whose totals differ between the fact table and the detail mart."""
    data = DataFolder(spark, data_dir, years)
    return amounts.certificate_mart_reconciliation(
        data["hechos_institucional_consolidados"], data["dm_certificado"]
    )


def currency_conversion_check(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Find foreign-currency movements whose national amount is inconsistent with their exchange rate."""
    return amounts.currency_conversion_check(
        DataFolder(spark, data_dir, years)["expediente_secuencia"]
    )


def duplicate_invoices(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Find invoices accrued in more than one spending file."""
    data = DataFolder(spark, data_dir, years)
    return amounts.duplicate_invoices(
        data["expediente_fase"], data["expediente_secuencia"]
    )


def certificate_line_coverage(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Report why certificate lines are dropped from the certificate mart."""
    data = DataFolder(spark, data_dir, years)
    inputs = data.pick(
        [
            "certificado_fase",
            "certificado_secuencia",
            "certificado_meta",
            "fuente",
            "clasificador",
        ]
    )
    return coverage.certificate_line_coverage(**inputs, goals=data["goals_by_code"])


def spending_line_fanout(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Measure how much accrued spending the spending mart drops or duplicates."""
    return coverage.spending_line_fanout(
        **DataFolder(spark, data_dir, years).pick(MARTS["dm_expediente"].inputs)
    )


def audit_sample(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Select a deterministic monetary-unit sample of spending files."""
    return sampling.audit_sample(
        DataFolder(spark, data_dir, years)["expediente_secuencia"]
    )
