"""Load table specs from a YAML or JSON file, so that tables can be added without code changes.

defaults:
  truncate: true              # false appends
  search_path: [informes]     # optional, schemas used to resolve unqualified table names in queries
tables:                       # optional, replaces the eight default record tables
  - key: notes                # optional, a descriptive label
    source: expediente_nota.dbf
    target: notas
    filters: {ANO_EJE: __YEARS__, VIGENTE: [true], TEXTO: null}
    columns: [ANO_EJE, EXPEDIENTE, NUMERO, IMPORTE, TEXTO]
    field_map: {NUMERO: NUM_NOTA}
    types: {IMPORTE: "decimal(19,2)"}
queries:                      # optional, materialized after the marts
  - table: informes.notas_por_anio
    query: SELECT ano_eje, count(*) AS notas FROM notas GROUP BY ano_eje
"""

import json
from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass, field
from os import PathLike
from pathlib import Path
from typing import Any

from pyspark.sql.types import DataType

from fiscalake.sinks.table import WriteMode
from fiscalake.staging.spec import TableSpec, check_targets
from fiscalake.staging.tables import DBASE_SPECS


@dataclass(frozen=True)
class LoadConfig:
    """Load configuration for a run. Defaults to a full refresh of the eight record tables."""

    specs: Sequence[TableSpec] = tuple(DBASE_SPECS.values())
    mode: WriteMode = "replace"
    queries: Mapping[str, str] = field(default_factory=dict)
    search_path: Sequence[str] = ()


def _validate_section(section: Any, required: Set[str], optional: Set[str]) -> dict:
    """Validate a section's keys and return its non-null entries. A misspelled key must not silently drop a filter."""
    if not isinstance(section, Mapping):
        raise ValueError(
            f"expected a mapping with the keys {sorted(required | optional)}, not {section!r}"
        )
    if unknown := section.keys() - required - optional:
        raise ValueError(f"unknown keys in the configuration: {sorted(unknown)}")
    options = {key: value for key, value in section.items() if value is not None}
    if missing := required - options.keys():
        raise ValueError(f"missing keys in the configuration: {sorted(missing)}")
    return options


def _parse_table_spec(entry: Any) -> TableSpec:
    options = _validate_section(
        entry, {"source", "target", "columns"}, {"key", "filters", "field_map", "types"}
    )
    options.pop("key", None)
    declared_types = {
        column: DataType.fromDDL(ddl)
        for column, ddl in options.pop("types", {}).items()
    }
    spec = TableSpec(**options)
    # Record table columns inherit their default types, which the marts depend on.
    default_types = DBASE_SPECS[spec.name].types if spec.name in DBASE_SPECS else {}
    inherited_types = {
        column: default_types[column.lower()]
        for column in spec.columns
        if column.lower() in default_types
    }
    return TableSpec(**options, types=inherited_types | declared_types)


def parse_config(document: Any) -> LoadConfig:
    """Validate a parsed document and build a `LoadConfig`. Declared types require an active Spark session."""
    sections = _validate_section(document, set(), {"defaults", "tables", "queries"})
    defaults = _validate_section(
        sections.get("defaults", {}), set(), {"truncate", "search_path"}
    )
    truncate = defaults.get("truncate", True)
    search_path = defaults.get("search_path", [])
    if not isinstance(truncate, bool):
        raise ValueError(f"truncate must be true or false, not {truncate!r}")
    if not isinstance(search_path, list) or not all(
        isinstance(schema, str) for schema in search_path
    ):
        raise ValueError(f"search_path must be a list of schemas, not {search_path!r}")
    queries = [
        _validate_section(entry, {"table", "query"}, set())
        for entry in sections.get("queries", [])
    ]
    specs = (
        [_parse_table_spec(entry) for entry in sections["tables"]]
        if "tables" in sections
        else LoadConfig.specs
    )
    staging_tables = {
        name for spec in specs for name in (spec.name, spec.target.lower())
    }
    check_targets([*staging_tables, *(entry["table"] for entry in queries)])
    queries_by_target = {entry["table"].lower(): entry["query"] for entry in queries}
    return LoadConfig(
        specs,
        "replace" if truncate else "append",
        queries_by_target,
        tuple(search_path),
    )


def load_config(path: str | PathLike) -> LoadConfig:
    """Load the configuration from a `.json` file or, if PyYAML is installed, a YAML file."""
    text = Path(path).read_text("utf-8")
    if Path(path).suffix == ".json":
        return parse_config(json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "reading YAML needs PyYAML; install it or write the configuration as JSON"
        ) from error
    return parse_config(yaml.safe_load(text))
