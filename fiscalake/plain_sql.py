"""Reference implementations of the queries in plain SQL for DuckDB.

The statements are in each package's `sql` folder. They favour clear correctness over speed, read the
Parquet extracts as views of the same names, and provide the expected results for the Spark tests.
A statement can reference another by file name, and the `cleaned(x)` macro converts null markers in `x` to null.
"""

import re
from functools import cache
from pathlib import Path

from fiscalake.sources.masters import MASTERS
from fiscalake.staging.plain_sql import ALL_YEARS_SQL, STAGED_SQL

MASTER_SQL = {
    name: f"SELECT {', '.join(master.column_names)} FROM {master.extract} WHERE relacion = '{name}'"
    for name, master in MASTERS.items()
    if master.extract != name
}


@cache
def _get_all_statements() -> dict[str, str]:
    file_statements = {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }
    return {**MASTER_SQL, **ALL_YEARS_SQL, **STAGED_SQL, **file_statements}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the statements that `sql` transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
        if name in _get_all_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_get_all_statements()[name]), name]
        )
    )


def inline_dependencies(sql: str) -> str:
    """Prepend the dependencies of `sql` as CTEs and expand the `cleaned(x)` macro."""
    ctes = ",\n".join(
        f"{name} AS (\n{_get_all_statements()[name]}\n)"
        for name in _resolve_dependencies(sql)
    )
    full_sql = f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
    return re.sub(
        r"\bcleaned\(([^()]+)\)", r"if(\1 IN ('', 'None', '\\N'), NULL, \1)", full_sql
    )


def get_plain_sql(name: str) -> str:
    """Return the named statement as executable SQL, with its dependencies inlined."""
    return inline_dependencies(_get_all_statements()[name])
