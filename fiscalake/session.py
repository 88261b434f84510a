"""Spark session configuration and helpers for running loads concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results, so loads also apply them to sessions not created by `build_session`.
TUNING = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which the generated code to stage the widest table exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Every copy of an Arrow batch for Python uses off-heap memory, which is limited on executors.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

SETTINGS = {
    **TUNING,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes, many of them repeated; Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Adaptive query execution regenerates the plan description after every stage; simple mode is much faster.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "fiscalake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with `SETTINGS` and any overrides; resource sizing is left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session, and unset them on exit.

    The change is visible to other threads, so only use settings that are safe to change while a query is running.
    """
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in missing_settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, loads: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent loads concurrently so that straggler tasks do not leave the cluster idle.

    All loads finish before the first failure is raised, so no write is still in progress
    when the caller sees the error.
    """
    with defaults(spark, TUNING), ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(load)) for load in loads
        ]
    return [future.result() for future in futures]
