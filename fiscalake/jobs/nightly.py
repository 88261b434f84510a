"""The nightly pipeline: from dBase files to staging tables to marts."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from fiscalake.jobs.ingest import ingest_all
from fiscalake.jobs.marts import build_marts
from fiscalake.operators.filters import YearWindow
from fiscalake.plans.star import MARTS, Plan
from fiscalake.session import run_concurrently
from fiscalake.sinks.report import LoadReport
from fiscalake.sinks.table import Warehouse, WriteMode
from fiscalake.sources.dbf import Deliveries
from fiscalake.sources.dbf.completeness import IfIncomplete
from fiscalake.staging.spec import TableSpec
from fiscalake.staging.tables import DBASE_SPECS


def run_nightly(
    deliveries: Deliveries,
    masters: Mapping[str, DataFrame],
    years: YearWindow,
    warehouse: Warehouse,
    specs: Iterable[TableSpec] = DBASE_SPECS.values(),
    marts: Mapping[str, Plan] = MARTS,
    mode: WriteMode = "replace",
    run_number: int | None = None,
    if_incomplete: IfIncomplete = "stop",
) -> list[LoadReport]:
    """Load the staging tables from dBase files, then rebuild the marts from the stored tables.

    Marts are rebuilt only if every staging load succeeds. Each table is committed atomically, so a
    failed or interrupted run can be recovered by rerunning it (with the same `run_number` in append
    mode). Unless `if_incomplete` specifies otherwise, a delivery with a missing or corrupt file stops
    the run before any table is modified.
    """
    ingest_reports = ingest_all(
        deliveries, warehouse, years, specs, mode, run_number, if_incomplete
    )
    staging_tables = warehouse.read_all(report.table for report in ingest_reports)
    return [
        *ingest_reports,
        *build_marts({**masters, **staging_tables}, warehouse, marts),
    ]


def store_masters(
    masters: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Copy the master relations into the warehouse and return the copies.

    This way all marts see the same snapshot of the masters, any source database is read only once, Spark has
    size statistics for join planning, and reports depend only on the warehouse.
    """
    copy_tasks = [
        partial(warehouse.table(name).replace, df) for name, df in masters.items()
    ]
    run_concurrently(warehouse.spark, copy_tasks, at_once=2)
    return warehouse.read_all(masters)
