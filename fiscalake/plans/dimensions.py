"""Area, funding source and expense class dimensions, and the lookups used by the fact tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalake.operators.projection import normalize_nulls

# Top levels of the organisation hierarchy: the root and the two branches that all areas roll up to.
INSTITUTION = "INSTITUCION"
ROOT_ID = 10000
CENTRAL_ID = 11327
FACULTIES_ID = 10468
ROOT_CODE = "0000"
CENTRAL_CODE = "0001"
FACULTIES_CODE = "1000"

# Offices one level below the main areas that are reported as separate areas, and their parent ID.
PROMOTED_OFFICES = (10383, 10385, 10390, 10395)
PROMOTED_OFFICES_PARENT = 10030

# `area_name` is a hierarchical code: three characters for an area, five for its offices.
AREA_NAME_LENGTH, OFFICE_NAME_LENGTH = 3, 5

# Funding sources with this ID or higher are excluded from reporting.
FIRST_UNREPORTED_SOURCE = 6

# The `id_nivel` of classifiers that are expense classes.
CLASS_LEVEL = 2


def main_areas(area: DataFrame) -> DataFrame:
    """Return area-level rows, excluding those with a null, root or central administration code."""
    return area.where(
        (F.length("area_name") == AREA_NAME_LENGTH)
        & ~F.col("cod_siaf_area").isin(ROOT_CODE, CENTRAL_CODE)
    )


def promoted_offices(area: DataFrame) -> DataFrame:
    """Return the offices reported as separate areas, regardless of `cod_siaf_area`."""
    return area.where(
        F.col("id_area").isin(*PROMOTED_OFFICES)
        & (F.col("id_parent_area") == PROMOTED_OFFICES_PARENT)
        & (F.length("area_name") == OFFICE_NAME_LENGTH)
    )


def branch_of_area() -> Column:
    """Return an area's branch ID: `FACULTIES_ID` if that is its parent, otherwise `CENTRAL_ID`."""
    return (
        F.when(F.col("id_parent_area") == FACULTIES_ID, FACULTIES_ID)
        .otherwise(CENTRAL_ID)
        .cast("long")
    )


def build_top_level_areas(
    spark: SparkSession, institution: str = INSTITUTION
) -> DataFrame:
    """Build the three static rows at levels 0 and 1 of `dm_area`."""
    columns = (
        "id_area",
        "area_name",
        "cod_siaf_area",
        "area_display_name",
        "nivel",
        "idsuperior",
    )
    rows = [
        (ROOT_ID, "000", ROOT_CODE, institution, 0, None),
        (CENTRAL_ID, "D65", CENTRAL_CODE, "ADMINISTRACION CENTRAL", 1, ROOT_ID),
        (FACULTIES_ID, "F", FACULTIES_CODE, "FACULTADES", 1, ROOT_ID),
    ]
    literals = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(columns, row)))
        for row in rows
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*literals)))


def dm_area(area: DataFrame, institution: str = INSTITUTION) -> DataFrame:
    """Build the three-level organisation dimension: the institution, its two branches and their areas.

    Only exact duplicates are removed, so `id_area` is not guaranteed to be unique.
    """
    areas = main_areas(area).union(promoted_offices(area))
    leaf_areas = areas.select(
        "id_area",
        "area_name",
        "cod_siaf_area",
        "area_display_name",
        F.lit(2).alias("nivel"),
        branch_of_area().alias("idsuperior"),
    )
    return normalize_nulls(
        leaf_areas.union(
            build_top_level_areas(area.sparkSession, institution)
        ).distinct()
    )


def reported_sources(fuente: DataFrame) -> DataFrame:
    """Return the active funding sources included in reporting."""
    return fuente.where(
        (F.col("esta_fuente") == "1") & (F.col("id_fuente") < FIRST_UNREPORTED_SOURCE)
    )


def dm_fuente(fuente: DataFrame) -> DataFrame:
    """Build the dimension of reported funding sources, with uppercase descriptions."""
    return normalize_nulls(
        reported_sources(fuente).select(
            F.col("siaf_codigo").alias("fuente_siaf"),
            F.upper("desc_fuente").alias("desc_fuente"),
        )
    )


def dm_generica(clasificador: DataFrame) -> DataFrame:
    """Build the dimension of top-level expense classes, including inactive ones."""
    return normalize_nulls(
        clasificador.where(F.col("id_nivel") == CLASS_LEVEL).selectExpr(
            "id_clasificador AS id_generica",
            "cod_clasif AS cod_generica",
            "nomb_clasif AS nomb_generica",
        )
    )


def active_classifiers(clasificador: DataFrame) -> DataFrame:
    """Return a lookup from a line's `id_clasificador` to its dotted code, for active classifiers only."""
    active = clasificador.where(F.col("activo_clasif") == 1)
    return active.selectExpr("codigo_siaf AS id_clasificador", "cod_clasif")


def classifier_codes(clasificador: DataFrame) -> DataFrame:
    """Return all current and historical dotted codes per `id_clasificador`. A reused ID has multiple rows."""
    return clasificador.selectExpr(
        "codigo_siaf AS id_clasificador", "cod_clasif"
    ).distinct()


def goals_by_code(
    meta_institucional_siaf: DataFrame, meta_institucional: DataFrame
) -> DataFrame:
    """Build the goal lookup, which joins to lines on fiscal year and `sec_func`."""
    return meta_institucional_siaf.join(
        meta_institucional, "id_meta_institucional"
    ).selectExpr(
        "CAST(id_anio AS STRING) AS ano_eje",
        "sec_func",
        "id_meta_institucional AS idmeta",
        "nomb_met_ins",
    )
