"""Load staging tables from raw records or directly from dBase files."""

import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fiscalake.operators.filters import YearWindow
from fiscalake.session import run_concurrently
from fiscalake.sinks.report import LoadReport
from fiscalake.sinks.table import Warehouse, WriteMode, check_mode
from fiscalake.sources.dbf import Deliveries
from fiscalake.sources.dbf.completeness import DeliveryCounts, IfIncomplete, admit
from fiscalake.sources.dbf.scan import DbfTable, inspect_tables
from fiscalake.staging.shared_scan import SharedScan
from fiscalake.staging.spec import TableSpec, check_specs
from fiscalake.staging.tables import DBASE_SPECS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport(LoadReport):
    """Load report for dBase ingestion, with counts of the files, non-deleted records and deliveries read."""

    files: int
    records_read: int
    deliveries: DeliveryCounts


def ingest_table(
    raw_df: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    years: YearWindow | None = None,
    mode: WriteMode = "replace",
) -> LoadReport:
    """Filter, rename, clean and cast raw records and write them to the spec's table, in one pass with no shuffle."""
    return warehouse.table(spec.name, spec.layout).write(
        spec.stage(raw_df, years), mode
    )


def ingest_all(
    deliveries: Deliveries,
    warehouse: Warehouse,
    years: YearWindow | None,
    specs: Iterable[TableSpec] = DBASE_SPECS.values(),
    mode: WriteMode = "replace",
    run_number: int | None = None,
    if_incomplete: IfIncomplete = "stop",
) -> list[IngestReport]:
    """Load one table per spec from the dBase files of all deliveries.

    The files are scanned twice regardless of the number of specs: once to read the headers, and once to decode
    and write all tables together. Memo files take one more pass if any spec needs them.

    Specs, delivery files and the types of the selected fields are validated before any table is modified,
    and a decoding error also leaves all tables unchanged. After that each table is committed independently:
    a failed load leaves its table unchanged, and its error is raised after the other loads finish.

    A delivery with a missing or corrupt file for any spec is always logged. `if_incomplete` controls whether it
    stops the run, is skipped entirely, or is partially loaded, in which case a corrupt file is still an error.

    To make appends idempotent, pass a monotonically increasing `run_number`, such as the run date. Retrying a
    failed run then loads only the tables it had not committed.
    """
    specs, start_time = list(specs), time.monotonic()
    check_mode(mode)
    check_specs(specs, years)
    (deliveries, counts), sources = _validate_deliveries(
        deliveries, {spec.source for spec in specs}, if_incomplete
    )

    scan, pending = SharedScan(deliveries, years), {}
    for spec in specs:
        table = warehouse.table(spec.name, spec.layout)
        if mode == "append" and run_number is not None and table.has_batch(run_number):
            log.warning(
                "%s: skipped, since it already holds run %d or a later one",
                spec.name,
                run_number,
            )
        else:
            pending[spec.name] = table, scan.add(
                spec, sources[spec.source], partial(table.can_adopt, mode=mode)
            )
    parts = warehouse.write_parts(scan.rows()) if pending else None

    def commit_table(spec: TableSpec) -> IngestReport:
        if spec.name not in pending:
            return IngestReport(
                spec.name,
                rows=0,
                seconds=0.0,
                files=0,
                records_read=0,
                deliveries=counts,
            )
        table, output = pending[spec.name]
        num_read, num_valid = scan.counts(output)
        if output.staged:
            report = table.adopt(
                parts.folders(output.number),
                output.staged,
                num_valid,
                start_time,
                mode,
                run_number,
            )
        else:
            report = table.write(
                scan.stage_later(output, partial(parts.read, output.number)),
                mode,
                run_number,
            )
        return IngestReport(
            report.table,
            report.rows,
            report.seconds,
            sources[spec.source].files,
            num_read,
            counts,
        )

    return run_concurrently(
        warehouse.spark, [partial(commit_table, spec) for spec in specs]
    )


def _validate_deliveries(
    deliveries: Deliveries, names: set[str], if_incomplete: IfIncomplete
) -> tuple[tuple[Deliveries, DeliveryCounts], dict[str, DbfTable]]:
    """Check the deliveries for completeness and merge their headers.

    The two steps run concurrently, except in "skip" mode, where the check determines which headers are merged.
    """
    if if_incomplete == "skip":
        check_result = admit(deliveries, names, if_incomplete)
        return check_result, inspect_tables(check_result[0], names)
    checks = [
        partial(admit, deliveries, names, if_incomplete),
        partial(inspect_tables, deliveries, names),
    ]
    return tuple(run_concurrently(deliveries.listing.sparkSession, checks))
