"""Transformations for the certified funds marts.

Certificates are joined on year and number, without the executing unit, so a number shared by two
units matches the rows of both. `fiscalake.audits` measures the effect on the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import area_or_default, expense_class, is_certifying
from fiscalake.functions.money import total
from fiscalake.operators.fanout import join_phases_and_lines
from fiscalake.operators.projection import normalize_nulls
from fiscalake.operators.totals import group_for_lookup
from fiscalake.plans.dimensions import active_classifiers, reported_sources
from fiscalake.staging.tables import CERTIFICATE_KEY

REQUEST_JOIN_KEY = ["id_memo_requerimiento", "id_anio"]
CERTIFICATE_JOIN_KEY = ["ano_eje", "certificado"]
PHASE_JOIN_KEY = [*CERTIFICATE_JOIN_KEY, "secuencia"]
MOVEMENT_JOIN_KEY = [*PHASE_JOIN_KEY, "correlativo"]

# Movement columns included in the detail mart in addition to `MOVEMENT_JOIN_KEY`.
MOVEMENT_DETAIL_COLUMNS = [
    "sec_ejec",
    "cod_doc",
    "num_doc",
    "estado_envio",
    "estado_registro",
    "fecha_creacion_clt",
]

# Status and type codes that identify a granted certification.
GRANTED_STATE, GRANTED_KIND = "A", "DP"


def granted_requests(vw_certificacion: DataFrame) -> DataFrame:
    """Return granted funding requests with their certificate numbers."""
    is_granted = (F.col("esta_cert") == GRANTED_STATE) & (
        F.col("tipo_cert") == GRANTED_KIND
    )
    return vw_certificacion.where(is_granted).select(
        *REQUEST_JOIN_KEY, "siaf_certificado"
    )


def requesting_areas(memo_requerimiento: DataFrame, area: DataFrame) -> DataFrame:
    """Look up the requesting area's code for each funding request."""
    matched_requests = memo_requerimiento.join(
        area.select("id_area", "cod_siaf_area"), "id_area"
    )
    return matched_requests.select(*REQUEST_JOIN_KEY, "cod_siaf_area")


def filter_by_staged_certificate(df: DataFrame, certificado: DataFrame) -> DataFrame:
    """Keep rows whose `ano_eje` and `siaf_certificado` match a staged certificate."""
    staged_keys = certificado.selectExpr(
        "certificado AS siaf_certificado", "ano_eje"
    ).distinct()
    return df.join(staged_keys, staged_keys.columns, "left_semi")


def certificate_area_bridge(
    certificado: DataFrame,
    vw_certificacion: DataFrame,
    memo_requerimiento: DataFrame,
    area: DataFrame,
) -> DataFrame:
    """Build the bridge table from staged certificates to their distinct requesting area codes.

    Codes are not normalized, so both null and '' can appear. Requests are deduplicated
    before the join to avoid fan-out.
    """
    certificate_areas = (
        granted_requests(vw_certificacion)
        .distinct()
        .join(requesting_areas(memo_requerimiento, area).distinct(), REQUEST_JOIN_KEY)
        .selectExpr(
            "siaf_certificado", "CAST(id_anio AS STRING) AS ano_eje", "cod_siaf_area"
        )
        .distinct()
    )
    return filter_by_staged_certificate(certificate_areas, certificado)


def with_requesting_areas(df: DataFrame, bridge: DataFrame) -> DataFrame:
    """Left join the bridge, repeating each row per requesting area. Unmatched rows get the default area code."""
    areas = bridge.withColumnRenamed("siaf_certificado", "certificado")
    return df.join(areas, CERTIFICATE_JOIN_KEY, "left").withColumn(
        "cod_siaf_area", area_or_default("cod_siaf_area")
    )


def certified_amounts(certificado_secuencia: DataFrame) -> DataFrame:
    """Sum certifying movements per executing unit and certificate as `monto`."""
    movements = certificado_secuencia.where(is_certifying())
    return movements.groupBy(*CERTIFICATE_KEY).agg(
        total("monto_nacional").alias("monto")
    )


def hechos_institucional_consolidados(
    certificado_secuencia: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Build the fact table of certified amounts per year, certificate and area.

    A certificate requested by several areas reports its full amount under each of them.
    """
    facts = with_requesting_areas(
        certified_amounts(certificado_secuencia), bridge
    ).selectExpr(
        "ano_eje AS anio", "certificado AS num_certificado", "cod_siaf_area", "monto"
    )
    return normalize_nulls(facts, skip=["anio"])


def certifying_movements(certificado_secuencia: DataFrame) -> DataFrame:
    """Return certifying movements, deduplicated on the join key and the mart's detail columns."""
    return (
        certificado_secuencia.where(is_certifying())
        .select(*MOVEMENT_JOIN_KEY, *MOVEMENT_DETAIL_COLUMNS)
        .distinct()
    )


def movements_with_areas(
    certificado_secuencia: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Join certifying movements to requesting areas. The bridge is regrouped so skewed keys can be split."""
    return with_requesting_areas(
        certifying_movements(certificado_secuencia),
        group_for_lookup(bridge, bridge.columns),
    )


def phases_with_source(
    certificado_fase: DataFrame, fuente: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join phases to reported funding sources on the trimmed `fuente_financ` code."""
    sources = reported_sources(fuente).select("siaf_codigo")
    joined = certificado_fase.join(
        sources, F.trim("fuente_financ") == F.col("siaf_codigo"), how
    )
    return joined.select(*PHASE_JOIN_KEY, "glosa", "siaf_codigo")


def dm_certificado(
    certificado_fase: DataFrame,
    certificado_secuencia: DataFrame,
    certificado_meta: DataFrame,
    bridge: DataFrame,
    fuente: DataFrame,
    clasificador: DataFrame,
    goals: DataFrame,
) -> DataFrame:
    """Build the mart of certifying movement lines by area, funding source, classifier and goal.

    A line is kept only if it matches a phase with a reported source, an active classifier and a
    goal. Lines are the largest input, so they are shuffled once and enriched afterwards.
    """
    lines = certificado_meta.select(
        *MOVEMENT_JOIN_KEY, "id_clasificador", "sec_func", "monto_nacional"
    )
    movements = movements_with_areas(certificado_secuencia, bridge)
    phases = phases_with_source(certificado_fase, fuente)
    raw_movements = certificado_secuencia.where(is_certifying())
    details = (
        join_phases_and_lines(
            movements, phases, lines, MOVEMENT_JOIN_KEY, counted=raw_movements
        )
        .join(active_classifiers(clasificador), "id_clasificador")
        .join(goals, ["ano_eje", "sec_func"])
        .withColumn("generica", expense_class("cod_clasif"))
        .selectExpr(
            "ano_eje",
            "certificado AS num_certificado",
            "cod_siaf_area",
            "secuencia",
            "sec_ejec",
            "monto_nacional AS monto_clasificador",
            "siaf_codigo AS siaf_id_fuente",
            "glosa",
            "correlativo",
            "id_clasificador AS siaf_id_clasificador",
            "cod_clasif AS clasificador",
            "generica",
            "cod_doc",
            "num_doc",
            "estado_envio",
            "estado_registro",
            "fecha_creacion_clt",
            "idmeta",
            "sec_func AS codmeta",
            "nomb_met_ins",
        )
    )
    return normalize_nulls(details, skip=["ano_eje"])
