"""Materialize marts and user-defined SQL queries."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from fiscalake.folder import QUALIFIED_NAMES
from fiscalake.operators.filters import RowPredicate, build_row_condition
from fiscalake.operators.projection import normalize_nulls, project
from fiscalake.plans.star import BRIDGE, MARTS, Plan, Relations
from fiscalake.session import run_concurrently
from fiscalake.sinks.report import LoadReport
from fiscalake.sinks.table import Table, Warehouse, WriteMode
from fiscalake.sources.query import SqlQuery
from fiscalake.staging.spec import check_targets


def build_mart(
    name: str, plan: Plan, relations: Mapping[str, DataFrame], warehouse: Warehouse
) -> LoadReport:
    """Overwrite a mart, partitioned by fiscal year if it has one so each year can be read and refreshed separately."""
    return warehouse.table(name, partition_by=[plan.year] if plan.year else []).replace(
        plan.over(relations)
    )


def build_marts(
    inputs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    marts: Mapping[str, Plan] = MARTS,
) -> list[LoadReport]:
    """Rebuild the given marts concurrently from the staging tables and master relations in `inputs`.

    A failed load leaves its mart unchanged, and its error is raised after the other loads finish.
    """
    relations = Relations(inputs)
    with ExitStack() as cleanup:
        # Persist the bridge table when several marts use it, since each write would otherwise recompute it.
        if sum(BRIDGE in plan.inputs for plan in marts.values()) > 1:
            cleanup.callback(relations[BRIDGE].persist().unpersist)
        loads = [
            partial(build_mart, name, plan, relations, warehouse)
            for name, plan in marts.items()
        ]
        return run_concurrently(warehouse.spark, loads)


def materialize_queries(
    queries: Mapping[str, str],
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame] | None = None,
    other_names: Mapping[str, str] = QUALIFIED_NAMES,
    search_path: Sequence[str] = (),
) -> list[LoadReport]:
    """Overwrite each target table with its query result, in order, so later queries can read earlier targets.

    Names are case-insensitive and take the form `table` or `schema.table`; targets that differ only by schema
    are stored separately. Queries can read `sources` and warehouse tables, the latter also through the aliases
    in `other_names`. Unqualified names are also looked up in the schemas on `search_path`.

    Malformed SQL or an unknown table name in any query raises before any table is modified. A query that
    fails later leaves its target unchanged and aborts the run.
    """
    sources = {name.lower(): df for name, df in (sources or {}).items()}
    targets = [other_names.get(name.lower(), name.lower()) for name in queries]
    check_targets([*targets, *sources])

    tables, loads = set(warehouse.names()), []
    for target, sql in zip(targets, queries.values()):
        query, aliases = SqlQuery(warehouse.spark, sql, search_path), (
            a for a, n in other_names.items() if n in tables
        )
        loads.append((target, query, query.tables_among({*sources, *tables, *aliases})))
        tables.add(target)

    def read_input(name: str) -> DataFrame:
        return (
            sources[name]
            if name in sources
            else warehouse.read(other_names.get(name, name))
        )

    return [
        store_result(
            query.over({name: read_input(name) for name in inputs}),
            warehouse.table(target),
        )
        for target, query, inputs in loads
    ]


def materialize_query(
    sql: str,
    tables: Mapping[str, DataFrame],
    target: Table,
    where: RowPredicate | None = None,
    value_map: Mapping[str, str] | None = None,
    mode: WriteMode = "replace",
) -> LoadReport:
    """Run a query over tables named `table` or `schema.table` and write the result with `store_result`."""
    return store_result(
        SqlQuery(target.spark, sql).over(tables), target, where, value_map, mode
    )


def store_result(
    result_df: DataFrame,
    target: Table,
    where: RowPredicate | None = None,
    value_map: Mapping[str, str] | None = None,
    mode: WriteMode = "replace",
) -> LoadReport:
    """Write a query result to `target`, preserving its column names, which must be unique.

    `where` filters the raw result first. `value_map` then fills each mapped column from its source column,
    or with null if the source does not exist. Finally, blank strings are converted to null.
    """
    filtered_df = result_df.where(build_row_condition(result_df, where))
    return target.write(
        normalize_nulls(project(filtered_df, result_df.columns, value_map)), mode
    )
