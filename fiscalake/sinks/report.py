"""Collect and log load metrics: row count and duration."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from fiscalake.session import TUNING, defaults

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The target table, row count and duration of a successful load."""

    table: str
    rows: int
    seconds: float


def report_load(table: str, row_count: int, start_time: float) -> LoadReport:
    """Log and return a load report. `start_time` must come from `time.monotonic()`."""
    report = LoadReport(table, row_count, time.monotonic() - start_time)
    log.info("%s: %d rows written in %.2f s", report.table, report.rows, report.seconds)
    return report


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Write `df` to files and return its row count, without a second pass over the data."""
    observation = Observation()
    with defaults(df.sparkSession, TUNING):
        write_fn(df.observe(observation, F.expr("count(*) AS rows")).write)
    return observation.get["rows"]
