"""Incrementally update stored tables between nightly runs, and compute the change set of a refresh."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.folder import DataFolder
from fiscalake.functions.money import total
from fiscalake.operators.filters import YearWindow
from fiscalake.operators.ranking import get_latest_records
from fiscalake.plans.star import MARTS
from fiscalake.session import run_concurrently
from fiscalake.sinks.report import LoadReport
from fiscalake.sinks.table import Table, Warehouse, require_allowed_values
from fiscalake.staging.tables import KEYS, VERSION_ORDER

YEAR = "ano_eje"
_MOVEMENT_KEY = KEYS["expediente_secuencia"]


def store_by_year(
    df: DataFrame, years: Collection[str], warehouse: Warehouse, name: str
) -> LoadReport:
    """Overwrite a table, with one partition per fiscal year in `years`.

    This enables partition pruning on the year. There is no default partition: a row with a null
    or unlisted year fails the load.
    """
    return warehouse.table(name, partition_by=[YEAR]).replace(
        require_allowed_values(df, YEAR, years)
    )


def refresh_year(
    table: Table, rebuilt: DataFrame, year: str, column: str = YEAR
) -> LoadReport:
    """Overwrite one year's partition with the matching rows of `rebuilt`, even if there are none.

    The year is a join key in the marts, so Spark pushes the filter down to the phase, movement and line scans.
    """
    return table.replace_partitions(rebuilt.where(F.col(column) == year), [year])


def refresh_marts_of_year(warehouse: Warehouse, year: int) -> list[LoadReport]:
    """Rebuild one year of every year-partitioned mart, reading only that year's stored staging rows."""
    inputs = DataFolder(warehouse.spark, str(warehouse.path), YearWindow(year, year))
    refresh_tasks = [
        partial(
            refresh_year,
            warehouse.table(name, [plan.year]),
            plan.over(inputs),
            str(year),
            plan.year,
        )
        for name, plan in MARTS.items()
        if plan.year
    ]
    return run_concurrently(warehouse.spark, refresh_tasks)


def load_movements(
    movements_df: DataFrame, warehouse: Warehouse, name: str
) -> LoadReport:
    """Write the latest version of each spending movement as the year-partitioned target for `merge_movements`.

    Rows with a null in any key column are dropped.
    """
    latest_df = get_latest_records(
        movements_df.dropna(subset=_MOVEMENT_KEY), _MOVEMENT_KEY, VERSION_ORDER
    )
    return warehouse.table(name, partition_by=[YEAR]).replace(
        latest_df.withColumn("action", F.lit("kept"))
    )


def merge_movements(batch_df: DataFrame, table: Table) -> LoadReport:
    """Upsert changed movements into the table, keeping the latest version of each key.

    Only the year partitions present in the batch are read and rewritten. In those, `action` records
    whether a key was only in the batch ('inserted'), only in the table ('kept') or in both
    ('updated'). Replaying a batch does not change which versions are retained.
    """
    batch_df = batch_df.dropna(subset=_MOVEMENT_KEY)
    years = [year for (year,) in batch_df.select(YEAR).distinct().collect()]
    existing_df = table.read().where(F.col(YEAR).isin(years)).drop("action")
    union_df = existing_df.withColumn("_new", F.lit(False)).unionByName(
        batch_df.withColumn("_new", F.lit(True))
    )
    action = (
        F.when(F.bool_and("_new"), "inserted")
        .when(F.bool_or("_new"), "updated")
        .otherwise("kept")
    )
    merged_df = get_latest_records(
        union_df, _MOVEMENT_KEY, VERSION_ORDER, action.alias("action")
    ).drop("_new")
    return table.replace_partitions(merged_df, years)


def compute_change_set(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], amount: str
) -> DataFrame:
    """Return the keys whose total `amount` was inserted, updated or deleted by a refresh.

    Key and amount comparisons are null-safe. Applying the result to the old totals yields the new ones.
    """
    is_new = F.col("_new")
    union_df = old_df.select(*keys, amount, F.lit(False).alias("_new")).union(
        new_df.select(*keys, amount, F.lit(True))
    )
    change_type = (
        F.when(F.bool_and(is_new), "insert")
        .when(F.bool_or(is_new), "update")
        .otherwise("delete")
    )
    comparison_df = union_df.groupBy(*keys).agg(
        change_type.alias("change_type"),
        total(F.when(~is_new, F.col(amount))).alias("old_amount"),
        total(F.when(is_new, F.col(amount))).alias("new_amount"),
    )
    return comparison_df.where(
        "change_type <> 'update' OR old_amount IS DISTINCT FROM new_amount"
    )
