"""Value distributions of the marts' filter and join columns, used to measure the impact of dirty data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.functions.codes import area_or_default, expense_class, is_accrual
from fiscalake.operators.filters import YearWindow
from fiscalake.operators.graph import ancestors
from fiscalake.operators.totals import group_for_lookup, totals_by
from fiscalake.plans.dimensions import CENTRAL_ID, FACULTIES_ID, active_classifiers

# Expense class assigned to lines whose code maps to active classifiers in multiple classes.
AMBIGUOUS = "ambiguous"


def _totals_by_year(rows: DataFrame, **group_cols: Column) -> DataFrame:
    return totals_by(rows.withColumns(group_cols), "ano_eje", *group_cols)


def supplier_id_lengths(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate spending phases by supplier tax ID length, which should be 11."""
    return _totals_by_year(
        DataFolder(spark, data_dir, years)["expediente_fase"], id_length=F.length("ruc")
    )


def repeated_descriptions(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Find descriptions shared by multiple certificate phases in a year, ignoring case."""
    phases = DataFolder(spark, data_dir, years)["certificado_fase"].dropna(
        subset="glosa"
    )
    return _totals_by_year(phases, description=F.upper("glosa")).where(
        F.col("row_count") > 1
    )


def source_code_padding(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate spending phases by funding source and whether its code is padded; the mart keeps the padding."""
    phases = DataFolder(spark, data_dir, years)["expediente_fase"]
    trimmed_code = F.trim("fuente_financ")
    return _totals_by_year(
        phases, source_code=trimmed_code, padded=trimmed_code != F.col("fuente_financ")
    )


def lines_by_expense_class(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate certificate lines by expense class, counting each once; a null class means no active classifier."""
    data = DataFolder(spark, data_dir, years)
    generica = expense_class("cod_clasif")
    resolved = F.when(F.min(generica) != F.max(generica), AMBIGUOUS).otherwise(
        F.min(generica)
    )
    classes = group_for_lookup(
        active_classifiers(data["clasificador"]),
        ["id_clasificador"],
        resolved.alias("generica"),
    )
    return totals_by(
        data["certificado_meta"].join(classes, "id_clasificador", "left"),
        "ano_eje",
        "generica",
    )


def phases_by_area(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate certificate phases by their own area code; the marts use the request's area instead."""
    return _totals_by_year(
        DataFolder(spark, data_dir, years)["certificado_fase"],
        area_siaf=area_or_default("sec_area"),
    )


def modification_years(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate accruals by last-modified year; the spending mart drops those modified in another year."""
    accruals = DataFolder(spark, data_dir, years)["expediente_secuencia"].where(
        is_accrual()
    )
    return _totals_by_year(accruals, changed_in=F.year("fecha_mod"))


def document_year_gaps(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate spending movements by document year minus fiscal year."""
    movements = DataFolder(spark, data_dir, years)["expediente_secuencia"]
    return _totals_by_year(
        movements, years_after=F.year("fecha_doc") - F.col("ano_eje").cast("double")
    )


def requests_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funding requests by the organisational branch of their area.

    Descendants of the faculties node map to the faculties branch; all other known areas map to the central branch.
    """
    data = DataFolder(spark, data_dir)
    branch = (
        F.when(F.bool_or(F.col("ancestor") == FACULTIES_ID), FACULTIES_ID)
        .otherwise(CENTRAL_ID)
        .cast("long")
    )
    area_ancestors = ancestors(
        data["area"].dropna(subset="id_area"), "id_area", "id_parent_area"
    )
    branches = group_for_lookup(area_ancestors, ["id_area"], branch.alias("idsuperior"))
    requests = data["memo_requerimiento"].join(branches, "id_area")
    return requests.groupBy("id_anio", "idsuperior").agg(
        F.count("*").alias("row_count")
    )


def certifications_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count certifications by fiscal year (a string, as in the records) and the bridge's state and type filters."""
    year = F.col("id_anio").cast("string").alias("ano_eje")
    certifications = DataFolder(spark, data_dir)["vw_certificacion"]
    return certifications.groupBy(year, "esta_cert", "tipo_cert").agg(
        F.count("*").alias("row_count")
    )
