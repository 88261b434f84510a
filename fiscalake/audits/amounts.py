"""Amount reconciliation and duplicate invoice detection."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import NATIONAL_CURRENCY, is_accrual
from fiscalake.functions.money import convert_currency, difference, zero_if_null
from fiscalake.operators.totals import sum_tables_by_key
from fiscalake.staging.tables import FILE_KEY, KEYS

_MOVEMENT_KEY = KEYS["expediente_secuencia"]


def _find_mismatched_totals(
    totals: DataFrame, keys: Sequence[str], status_if_missing: dict[str, str]
) -> DataFrame:
    """Return keys whose two totals differ. `status_if_missing` maps each total column to its status when null."""
    (left, left_status), (right, right_status) = status_if_missing.items()
    status = (
        F.when(F.isnull(left), left_status)
        .when(F.isnull(right), right_status)
        .otherwise("differs")
    )
    return totals.where(~F.col(left).eqNullSafe(F.col(right))).select(
        *keys,
        status.alias("status"),
        left,
        right,
        difference(left, right).alias("difference")
    )


def movement_line_reconciliation(
    expediente_secuencia: DataFrame, expediente_meta: DataFrame
) -> DataFrame:
    """Reconcile spending movements with their line totals, returning mismatches and keys missing on either side."""

    def select_amounts(df: DataFrame, alias: str) -> DataFrame:
        return df.dropna(subset=_MOVEMENT_KEY).select(
            *_MOVEMENT_KEY, zero_if_null("monto_nacional").alias(alias)
        )

    totals = sum_tables_by_key(
        _MOVEMENT_KEY,
        select_amounts(expediente_secuencia, "movement_amount"),
        select_amounts(expediente_meta, "line_amount"),
    )
    return _find_mismatched_totals(
        totals,
        _MOVEMENT_KEY,
        {"movement_amount": "no_movement", "line_amount": "no_lines"},
    )


def certificate_mart_reconciliation(
    facts: DataFrame, dm_certificado: DataFrame
) -> DataFrame:
    """Return certificates whose fact table total differs from their line total in the detail mart."""
    keys = ["anio", "num_certificado", "cod_siaf_area"]
    details = dm_certificado.withColumnRenamed("ano_eje", "anio")
    totals = sum_tables_by_key(
        keys,
        facts.select(*keys, zero_if_null("monto").alias("fact_amount")),
        details.select(
            *keys, zero_if_null("monto_clasificador").alias("detail_amount")
        ),
    )
    return _find_mismatched_totals(
        totals, keys, {"fact_amount": "no_fact", "detail_amount": "no_detail"}
    )


def currency_conversion_check(
    expediente_secuencia: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return foreign-currency movements whose national amount is not within `tolerance` of amount * exchange rate."""
    foreign_movements = expediente_secuencia.where(F.col("moneda") != NATIONAL_CURRENCY)
    return (
        foreign_movements.dropna(subset=["monto", "tipo_cambio", "monto_nacional"])
        .select(*_MOVEMENT_KEY, "moneda", "monto", "tipo_cambio", "monto_nacional")
        .withColumn("expected_amount", convert_currency("monto", "tipo_cambio"))
        .withColumn("difference", difference("monto_nacional", "expected_amount"))
        .where(F.abs("difference") > tolerance)
    )


def duplicate_invoices(
    expediente_fase: DataFrame, expediente_secuencia: DataFrame
) -> DataFrame:
    """Return invoices accrued for the same supplier and amount in more than one spending file.

    Invoice numbers are trimmed and compared case-insensitively. Files are counted per invoice, with no self-join.
    """
    phase_key = [*FILE_KEY, "secuencia"]
    invoice_key = ["ruc", "invoice", "monto_nacional"]
    suppliers = (
        expediente_fase.where(is_accrual())
        .select(*phase_key, "ruc")
        .dropna()
        .distinct()
    )
    accruals = (
        expediente_secuencia.where(is_accrual() & (F.col("monto_nacional") > 0))
        .select(
            *phase_key,
            F.upper(F.trim("num_doc")).alias("invoice"),
            "monto_nacional",
            "fecha_doc"
        )
        .where(F.col("invoice") != "")
    )
    return (
        accruals.join(suppliers, phase_key)
        .groupBy(*invoice_key)
        .agg(
            F.count_distinct(*FILE_KEY).alias("file_count"),
            F.min("fecha_doc").alias("first_date"),
            F.max("fecha_doc").alias("last_date"),
        )
        .where(F.col("file_count") > 1)
    )
