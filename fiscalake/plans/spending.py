"""Transformations for the accrued spending mart.

Spending files are joined on year and number, without the executing unit, and a movement matches
every phase with the same sequence number, regardless of cycle. These joins can duplicate
lines; `fiscalake.audits.coverage.spending_line_fanout` measures the fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import (
    ENTRUSTED_FUNDS,
    area_or_default,
    expense_class,
    is_accrual,
    year_number,
)
from fiscalake.operators.fanout import join_phases_and_lines
from fiscalake.operators.projection import normalize_nulls
from fiscalake.plans.dimensions import classifier_codes

FILE_JOIN_KEY = ["ano_eje", "expediente"]
SAME_PHASE = [*FILE_JOIN_KEY, "secuencia"]
SAME_MOVEMENT = [*SAME_PHASE, "correlativo"]


def is_unchanged_outside_fiscal_year() -> Column:
    """Return a predicate for movements that were never modified or last modified within their fiscal year."""
    return F.col("fecha_mod").isNull() | (F.year("fecha_mod") == year_number())


def file_areas(expediente: DataFrame) -> DataFrame:
    """Select the join key and area code from the spending file headers."""
    return expediente.select(*FILE_JOIN_KEY, "sec_area")


def certified_phases(expediente_fase: DataFrame) -> DataFrame:
    """Return phases that use the institution's own funds and reference a certificate."""
    uses_own_funds = F.col("fuente_financ") != ENTRUSTED_FUNDS
    return expediente_fase.where(
        uses_own_funds & F.col("certificado").isNotNull()
    ).select(*SAME_PHASE, "certificado", "certificado_secuencia", "fuente_financ")


def accrued_movements(expediente_secuencia: DataFrame) -> DataFrame:
    """Return accrual movements, excluding those last modified outside their fiscal year."""
    return expediente_secuencia.where(
        is_accrual() & is_unchanged_outside_fiscal_year()
    ).select(
        *SAME_MOVEMENT,
        "sec_ejec",
        "ciclo",
        "fase",
        "cod_doc",
        "num_doc",
        "fecha_autorizacion"
    )


def accrued_lines(expediente_meta: DataFrame) -> DataFrame:
    """Return the spending lines in the accrual phase."""
    return expediente_meta.where(is_accrual()).select(
        *SAME_MOVEMENT, "id_clasificador", "monto_nacional", "estado_envio"
    )


def movements_by_area(movements: DataFrame, areas: DataFrame) -> DataFrame:
    """Left join distinct movements to each distinct `sec_area` of their spending file.

    Deduplicating both inputs is equivalent to deduplicating the join result, and avoids
    fan-out from duplicate rows.
    """
    return movements.distinct().join(areas.distinct(), FILE_JOIN_KEY, "left")


def assemble_spending_mart(
    areas: DataFrame,
    phases: DataFrame,
    movements: DataFrame,
    lines: DataFrame,
    clasificador: DataFrame,
) -> DataFrame:
    """Join areas, phases, movements and lines into mart rows. Rows only join within the same spending file."""
    details = (
        join_phases_and_lines(
            movements_by_area(movements, areas),
            phases,
            lines,
            SAME_MOVEMENT,
            counted=movements,
        )
        .join(classifier_codes(clasificador), "id_clasificador", "left")
        .withColumns(
            {
                "area_siaf": area_or_default("sec_area"),
                "generica": expense_class("cod_clasif"),
            }
        )
        .selectExpr(
            "ano_eje",
            "sec_ejec",
            "area_siaf",
            "expediente",
            "fase",
            "secuencia",
            "correlativo",
            "ciclo",
            "certificado",
            "certificado_secuencia",
            "fecha_autorizacion",
            "fuente_financ AS fuente_siaf",
            "cod_clasif AS clasificador",
            "generica",
            "monto_nacional",
            "cod_doc",
            "num_doc",
            "estado_envio",
            "id_clasificador AS siaf_id_clasificador",
        )
    )
    return normalize_nulls(details, skip=["ano_eje"])


def dm_expediente(
    expediente: DataFrame,
    expediente_fase: DataFrame,
    expediente_secuencia: DataFrame,
    expediente_meta: DataFrame,
    clasificador: DataFrame,
) -> DataFrame:
    """Build the mart of accrued spending lines linked to a certificate, by area, source and classifier."""
    return assemble_spending_mart(
        file_areas(expediente),
        certified_phases(expediente_fase),
        accrued_movements(expediente_secuencia),
        accrued_lines(expediente_meta),
        clasificador,
    )
