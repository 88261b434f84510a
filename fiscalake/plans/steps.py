"""Intermediate mart results, for debugging which filter or join drops or duplicates a row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.functions.codes import is_certifying
from fiscalake.functions.money import total
from fiscalake.operators.fanout import join_many_to_many
from fiscalake.operators.filters import YearWindow
from fiscalake.plans import certificates, dimensions, spending
from fiscalake.staging.tables import KEYS

_CERTIFYING_MOVEMENT_KEY = list(
    dict.fromkeys(
        [*KEYS["certificado_secuencia"], *certificates.MOVEMENT_DETAIL_COLUMNS]
    )
)


def granted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge: return granted funding requests."""
    return certificates.granted_requests(
        DataFolder(spark, data_dir)["vw_certificacion"]
    )


def requesting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge: return requests that match an area, with the area code."""
    return certificates.requesting_areas(
        **DataFolder(spark, data_dir).pick(["memo_requerimiento", "area"])
    )


def grants_with_certificate(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Bridge: count granted requests for each staged certificate that has any."""
    year = F.col("id_anio").cast("string").alias("ano_eje")
    counts = (
        granted_requests(spark, data_dir)
        .groupBy("siaf_certificado", year)
        .agg(F.count("*").alias("grants"))
    )
    return certificates.filter_by_staged_certificate(
        counts, DataFolder(spark, data_dir, years)["certificado"]
    )


def certifying_rows(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Certificate marts: return movements with a certifying document, including duplicates."""
    movements = DataFolder(spark, data_dir, years)["certificado_secuencia"]
    return movements.where(is_certifying()).select(
        *_CERTIFYING_MOVEMENT_KEY, "monto_nacional"
    )


def certified_amounts(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Certificate marts: return each certificate's amount before the fan-out to requesting areas."""
    return certificates.certified_amounts(
        DataFolder(spark, data_dir, years)["certificado_secuencia"]
    )


def certifying_movement_totals(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Certificate marts: sum the amounts of all rows for each distinct certifying movement."""
    movements = certifying_rows(spark, data_dir, years).groupBy(
        *_CERTIFYING_MOVEMENT_KEY
    )
    return movements.agg(total("monto_nacional").alias("monto"))


def certifying_lines(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Certificate marts: join lines to certifying movements, returning one row per match."""
    tables = DataFolder(spark, data_dir, years)
    join_key = certificates.MOVEMENT_JOIN_KEY
    lines = tables["certificado_meta"].select(
        *join_key, "id_clasificador", "sec_func", "monto_nacional"
    )
    movements = certificates.certifying_movements(tables["certificado_secuencia"])
    raw_movements = tables["certificado_secuencia"].where(is_certifying())
    return join_many_to_many(
        movements.select(*join_key, "sec_ejec"), lines, join_key, raw_movements
    )


def phases_with_source(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Certificate marts: return phases that match a reported funding source."""
    return certificates.phases_with_source(
        **DataFolder(spark, data_dir, years).pick(["certificado_fase", "fuente"])
    )


def lines_with_goal(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Certificate marts: join lines to goals on fiscal year and goal code."""
    tables = DataFolder(spark, data_dir, years)
    lines = tables["certificado_meta"].select(
        *certificates.MOVEMENT_JOIN_KEY, "sec_func", "monto_nacional"
    )
    return lines.join(tables["goals_by_code"], ["ano_eje", "sec_func"])


def accrued_movements(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Spending mart: return accruals, excluding those last modified outside their fiscal year."""
    return spending.accrued_movements(
        DataFolder(spark, data_dir, years)["expediente_secuencia"]
    )


def certified_phases(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Spending mart: return phases that use the institution's own funds and reference a certificate."""
    return spending.certified_phases(
        DataFolder(spark, data_dir, years)["expediente_fase"]
    )


def distinct_file_areas(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Spending mart: return the distinct header areas per year and spending file number."""
    return spending.file_areas(
        DataFolder(spark, data_dir, years)["expediente"]
    ).distinct()


def movements_by_area(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Spending mart: left join accruals to the areas of their spending file."""
    areas = distinct_file_areas(spark, data_dir, years)
    return spending.movements_by_area(accrued_movements(spark, data_dir, years), areas)


def movements_with_phase(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Spending mart: join accruals to certified phases on the phase key, returning one row per match."""
    phases = certified_phases(spark, data_dir, years)
    return join_many_to_many(
        accrued_movements(spark, data_dir, years), phases, spending.SAME_PHASE
    )


def certificates_in_use(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Certificate and spending marts: return distinct certificate keys that are certified or used in spending."""
    certified_keys = certifying_rows(spark, data_dir, years).select(
        *certificates.CERTIFICATE_JOIN_KEY
    )
    spending_keys = certified_phases(spark, data_dir, years).select(
        *certificates.CERTIFICATE_JOIN_KEY
    )
    return certified_keys.union(spending_keys).distinct()


def budget_of_main_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area dimension: return budget lines assigned to a main area."""
    tables = DataFolder(spark, data_dir)
    return tables["vw_pim"].join(
        dimensions.main_areas(tables["area"]), "id_area", "left_semi"
    )


def budget_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area dimension: sum the yearly modified budget over the direct children of each top-level area."""
    tables = DataFolder(spark, data_dir)
    branches = dimensions.build_top_level_areas(spark).selectExpr(
        "id_area AS idsuperior", "area_display_name AS branch"
    )
    area_branches = (
        tables["dm_area"]
        .select("id_area", "idsuperior")
        .distinct()
        .join(branches, "idsuperior")
    )
    budget = tables["vw_pim"].join(area_branches, "id_area")
    return budget.groupBy("id_periodo_pla", "branch").agg(
        total("monto_pim").alias("pim")
    )
