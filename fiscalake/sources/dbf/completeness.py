"""Check that each delivery has a valid file for every table, and handle incomplete deliveries."""

import logging
from collections.abc import Collection
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.scratch import materialize
from fiscalake.sources.dbf.deliveries import Deliveries
from fiscalake.sources.dbf.header import OK
from fiscalake.sources.dbf.memo import required_memo_name

log = logging.getLogger(__name__)

MISSING, NO_MEMO = "missing", "no_memo"

# Policy for an incomplete delivery: fail the run, skip the whole delivery, or load the files it does contain.
IfIncomplete = Literal["stop", "skip", "load"]


class DeliveryCounts(NamedTuple):
    """Counts of loaded and incomplete deliveries in a run."""

    loaded: int
    incomplete: int


class IncompleteDeliveryError(FileNotFoundError, ValueError):
    """Raised when a missing or corrupt file aborts the run, before anything is written."""

    def __init__(self, incomplete_count: int, example: str):
        super().__init__(
            f"{incomplete_count} incomplete deliveries, among them {example}"
        )
        self.counts = DeliveryCounts(0, incomplete_count)


def delivery_status(deliveries: Deliveries, names: Collection[str]) -> DataFrame:
    """Return a `status` for each delivery (`entrega`) and each table file (`nombre`) in `names`.

    The status is 'ok', 'missing', 'no_header', 'cut_short', or 'no_memo' if the file has a memo field but the
    delivery has no memo file for it. Names must match exactly. Among duplicates, an invalid file takes precedence.
    """
    return _collect_file_statuses(deliveries, names).select(
        "entrega", F.inline("files")
    )


def admit(
    deliveries: Deliveries, names: Collection[str], if_incomplete: IfIncomplete
) -> tuple[Deliveries, DeliveryCounts]:
    """Log every incomplete delivery with its invalid files, and return the deliveries to load and their counts.

    Raises if any delivery is incomplete under the 'stop' policy, or if 'skip' would leave nothing to load.
    """
    if if_incomplete not in get_args(IfIncomplete):
        raise ValueError(
            f"if_incomplete must be one of {get_args(IfIncomplete)}, not {if_incomplete!r}"
        )
    invalid_files = F.filter("files", lambda file: file.status != OK)
    errors = F.array_join(
        F.transform(
            invalid_files, lambda file: F.concat_ws(" ", file.nombre, file.status)
        ),
        ", ",
    )
    report = F.when(errors != "", F.format_string("delivery %s: %s", "entrega", errors))
    reports = _collect_file_statuses(deliveries, names).select(
        "entrega", report.alias("report")
    )
    ((total, incomplete_count, example),) = reports.selectExpr(
        "count(*)", "count(report)", "min(report)"
    ).collect()
    if incomplete_count:
        incomplete_deliveries = materialize(
            reports.dropna(subset="report"), "incomplete"
        )
        for row in incomplete_deliveries.toLocalIterator():
            log.warning("incomplete %s", row.report)
        if if_incomplete == "skip" and incomplete_count < total:
            return deliveries.without(incomplete_deliveries), DeliveryCounts(
                total - incomplete_count, incomplete_count
            )
        if if_incomplete != "load":
            raise IncompleteDeliveryError(incomplete_count, example)
    return deliveries, DeliveryCounts(total, incomplete_count)


def _collect_file_statuses(deliveries: Deliveries, names: Collection[str]) -> DataFrame:
    """Aggregate statuses into a `files` array per delivery.

    The collected sets hold only a few entries per name, regardless of how many files a delivery has.
    """
    is_table_file = F.col("nombre").isin(*names)
    has_table_stem = F.regexp_replace("nombre", r"\.[^.]*\z", "").isin(
        *(name.rpartition(".")[0] for name in names)
    )
    status_sql = f"""
        CASE WHEN NOT array_contains(tables.nombre, name) THEN '{MISSING}' ELSE coalesce(
            array_min(filter(tables, t -> t.nombre = name AND t.status <> '{OK}').status),
            IF(exists(tables, t -> t.nombre = name AND NOT array_contains(related, t.memo)), '{NO_MEMO}', '{OK}')
        ) END
    """
    table_info = F.struct("nombre", "status", required_memo_name().alias("memo"))
    return (
        # Unrelated files in the root folder, next to the delivery subfolders, do not count as a delivery.
        deliveries.listing.where(
            has_table_stem | (F.col("entrega").cast("string") != "")
        )
        .groupBy("entrega")
        .agg(
            F.collect_set(F.when(is_table_file, table_info)).alias("tables"),
            F.collect_set(F.when(has_table_stem, F.col("nombre"))).alias("related"),
            F.lit(sorted(names)).alias("names"),
        )
        .selectExpr(
            "entrega",
            f"transform(names, name -> struct(name AS nombre, {status_sql} AS status)) AS files",
        )
    )
