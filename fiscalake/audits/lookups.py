"""Referential integrity audits for unmatched codes and ambiguous document numbers.

Loads do not enforce foreign keys, so these audits check them instead. Rows are pre-aggregated by code
before the lookup to avoid join skew: a code on a third of the rows costs no more than a rare one.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.money import total
from fiscalake.operators.totals import union_by_name, totals_by
from fiscalake.plans.star import MARTS

# Foreign key expressions from each staging table to its master tables.
MASTER_LOOKUPS = {
    "certificado_fase": {"fuente": "trim(fuente_financ)"},
    "certificado_meta": {
        "clasificador": "id_clasificador",
        "meta_institucional": "sec_func",
    },
    "expediente_fase": {"fuente": "trim(fuente_financ)"},
    "expediente_meta": {
        "clasificador": "id_clasificador",
        "meta_institucional": "sec_func",
    },
}

# Foreign key columns from each mart with amounts to its dimensions.
DIMENSION_LOOKUPS = {
    "hechos_institucional_consolidados": {"dm_area": "cod_siaf_area"},
    "dm_certificado": {
        "dm_area": "cod_siaf_area",
        "dm_fuente": "siaf_id_fuente",
        "dm_generica": "generica",
    },
    "dm_expediente": {
        "dm_area": "area_siaf",
        "dm_fuente": "fuente_siaf",
        "dm_generica": "generica",
    },
}
_DIMENSION_KEYS = {
    "dm_area": "cod_siaf_area",
    "dm_fuente": "fuente_siaf",
    "dm_generica": "cod_generica",
}

# The budget references an expense class by id rather than by code.
_BUDGET_KEYS = {**_DIMENSION_KEYS, "dm_generica": "string(id_generica)"}


def _total_aggregates() -> list[Column]:
    return [F.sum("row_count").alias("row_count"), total("amount").alias("amount")]


def _aggregate_code_usage(
    name: str, df: DataFrame, lookups: Mapping[str, str], year_col: str, amount_col: str
) -> DataFrame:
    code_cols = [
        F.expr(code_expr).alias(lookup) for lookup, code_expr in lookups.items()
    ]
    return (
        totals_by(
            df,
            F.col(year_col).cast("string").alias("ano_eje"),
            *code_cols,
            amount=amount_col
        )
        .unpivot(["ano_eje", "row_count", "amount"], list(lookups), "lookup", "code")
        .groupBy(F.lit(name).alias("table_name"), "lookup", "ano_eje", "code")
        .agg(*_total_aggregates())
    )


def _select_lookup_codes(
    lookup: str, df: DataFrame, code_expr: str, *extra_cols: Column
) -> DataFrame:
    return df.select(
        F.lit(lookup).alias("known_in"),
        F.expr(code_expr).alias("known_code"),
        *extra_cols
    )


def _find_unmatched_codes(
    used_codes: Iterable[DataFrame],
    known_codes: Iterable[DataFrame],
    *conditions: Column
) -> DataFrame:
    return union_by_name(used_codes).join(
        union_by_name(known_codes),
        [F.expr("lookup = known_in AND code = known_code"), *conditions],
        "anti",
    )


def unknown_code_audit(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return source, classifier and goal codes used in staging but missing from the master tables.

    Each row identifies an entry to add to the master table in `lookup`, with the affected row count and amount.
    A null code groups the rows that have no code.
    """
    used_codes = (
        _aggregate_code_usage(
            name, relations[name], lookups, "ano_eje", "monto_nacional"
        )
        for name, lookups in MASTER_LOOKUPS.items()
    )
    goals = relations["goals_by_code"].dropna(subset=["ano_eje"])
    known_codes = [
        _select_lookup_codes("fuente", relations["fuente"], "siaf_codigo"),
        _select_lookup_codes("clasificador", relations["clasificador"], "codigo_siaf"),
        _select_lookup_codes(
            "meta_institucional", goals, "sec_func", F.col("ano_eje").alias("valid_in")
        ),
    ]
    return _find_unmatched_codes(
        used_codes, known_codes, F.expr("valid_in IS NULL OR valid_in = ano_eje")
    )


def dimension_coverage(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return, per code, the budgeted, certified and accrued amounts dropped when joining a mart to a dimension."""

    def get_known_codes(keys: Mapping[str, str]) -> list[DataFrame]:
        return [
            _select_lookup_codes(name, relations[name], key)
            for name, key in keys.items()
        ]

    used_codes = (
        _aggregate_code_usage(
            name, relations[name], lookups, MARTS[name].year, MARTS[name].amount
        )
        for name, lookups in DIMENSION_LOOKUPS.items()
    )
    budget_codes = _aggregate_code_usage(
        "hechos_pim",
        relations["hechos_pim"],
        _BUDGET_KEYS,
        "id_periodo_pla",
        "monto_pim",
    )
    return _find_unmatched_codes(used_codes, get_known_codes(_DIMENSION_KEYS)).union(
        _find_unmatched_codes([budget_codes], get_known_codes(_BUDGET_KEYS))
    )


def shared_document_numbers(
    certificado_secuencia: DataFrame, expediente_secuencia: DataFrame
) -> DataFrame:
    """Return certificate and file numbers with movements from multiple units in the same year.

    The marts' join keys omit the unit, so these numbers cause cross-unit matches and join fan-out.
    """

    def find_shared_numbers(movements: DataFrame, document_col: str) -> DataFrame:
        key_cols = ["ano_eje", "sec_ejec", document_col]
        return (
            totals_by(movements.dropna(subset=key_cols), *key_cols)
            .groupBy(
                F.lit(document_col).alias("document"),
                "ano_eje",
                F.col(document_col).alias("number"),
            )
            .agg(F.count("*").alias("unit_count"), *_total_aggregates())
            .where(F.col("unit_count") > 1)
        )

    return find_shared_numbers(certificado_secuencia, "certificado").union(
        find_shared_numbers(expediente_secuencia, "expediente")
    )
