"""Load spending movements, quarantining invalid rows and accounting for every source row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.jobs.ingest import ingest_table
from fiscalake.operators.filters import YearWindow
from fiscalake.operators.projection import NULL_MARKERS
from fiscalake.operators.totals import union_by_name, totals_by
from fiscalake.session import run_concurrently
from fiscalake.sinks.table import Warehouse
from fiscalake.staging.tables import EXTRACT_SPECS, KEYS

MOVEMENTS = "expediente_secuencia"
QUARANTINE = "expediente_secuencia_quarantine"
LOADED, OTHER_YEAR = "loaded", "other_year"

_SPEC = EXTRACT_SPECS[MOVEMENTS]


def _raw(column: str) -> Column:
    return F.col(_SPEC.field_map[column])


def outcome(years: YearWindow) -> Column:
    """Classify a raw movement by load outcome, using the first matching rule."""
    year = _raw("ano_eje")
    key_parts_present = [
        part.isNotNull() & ~part.isin(*NULL_MARKERS)
        for part in map(_raw, KEYS[MOVEMENTS])
    ]
    return (
        F.when(year.isNull() | ~year.rlike(r"\A[0-9]{4}\z"), "bad_year")
        .when(~year.isin(years.texts), OTHER_YEAR)
        .when(~F.least(*key_parts_present), "missing_key")
        .when(_raw("monto_nacional").isNull(), "missing_amount")
        .otherwise(LOADED)
    )


def ingest_with_quarantine(
    raw_df: DataFrame, years: YearWindow, warehouse: Warehouse
) -> DataFrame:
    """Stage valid movements and quarantine invalid ones unchanged, with their rejection reason.

    Movements outside `years` are skipped. Returns the `row_count` and `amount` per `outcome`,
    computed from the two stored tables and the skipped rows, so the totals reconcile with the
    source only if no rows were lost.
    """
    classified = raw_df.withColumn("outcome", outcome(years))
    valid = classified.where(F.col("outcome") == LOADED)
    rejected = classified.where(~F.col("outcome").isin(LOADED, OTHER_YEAR))
    run_concurrently(
        warehouse.spark,
        [
            lambda: ingest_table(valid, _SPEC, warehouse, years),
            lambda: warehouse.table(QUARANTINE).replace(rejected),
        ],
    )
    amount = _raw("monto_nacional").alias("monto_nacional")
    outcome_dfs = [
        warehouse.read(MOVEMENTS).select(
            F.lit(LOADED).alias("outcome"), "monto_nacional"
        ),
        warehouse.read(QUARANTINE).select("outcome", amount),
        classified.where(F.col("outcome") == OTHER_YEAR).select("outcome", amount),
    ]
    return totals_by(union_by_name(outcome_dfs), "outcome")
