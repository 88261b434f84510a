"""Registry of built-in queries by name: functions whose only required arguments are `spark` and `data_dir`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from fiscalake.audits import fields
from fiscalake.audits import queries as audits
from fiscalake.jobs import queries as jobs
from fiscalake.models import queries as models
from fiscalake.plans import queries as marts
from fiscalake.plans import steps as mart_steps
from fiscalake.reports import queries as reports
from fiscalake.sinks import queries as sinks
from fiscalake.sources import queries as sources
from fiscalake.staging import queries as staging
from fiscalake.staging import steps as staging_steps
from fiscalake.streaming import queries as streams

Query = Callable[..., DataFrame]


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        p.name for p in parameters if p.default is p.empty and p.kind != p.VAR_KEYWORD
    ] == ["spark", "data_dir"]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {name: function for name, function in functions if _is_query(function)}


def takes_years(query: Query) -> bool:
    """Return whether a query accepts a year window; queries without one cover all years."""
    return any(
        p.name == "years" or p.kind == p.VAR_KEYWORD
        for p in inspect.signature(query).parameters.values()
    )


def get_description(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


STREAMS = _discover_queries(streams)
QUERIES = _discover_queries(
    jobs,
    staging,
    marts,
    sources,
    sinks,
    audits,
    reports,
    models,
    streams,
    staging_steps,
    mart_steps,
    fields,
)
