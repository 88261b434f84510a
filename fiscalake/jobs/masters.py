"""Load the master relations from CSV dumps, for sites without access to the master database."""

from collections.abc import Iterable
from functools import partial
from os import PathLike

from pyspark.sql.types import StructType

from fiscalake.paths import SharedPath
from fiscalake.session import run_concurrently
from fiscalake.sinks.report import LoadReport
from fiscalake.sinks.table import Warehouse
from fiscalake.sources.csv import read_csv
from fiscalake.sources.masters import MASTERS


def ingest_masters(
    dump_dir: str | PathLike, warehouse: Warehouse, names: Iterable[str] = MASTERS
) -> list[LoadReport]:
    """Overwrite each master table from `<name>.csv` in `dump_dir`, falling back to the files in `<name>/`.

    Dumps are bulk-load CSV with any line endings. Values are cast but not cleaned, so the tables match their
    sources and the marts can be built from the warehouse alone. A missing or malformed dump leaves its table
    unchanged, and its error is raised after the other loads finish.
    """
    folder = SharedPath(warehouse.spark, dump_dir)

    def load_dump(name: str, schema_ddl: str) -> LoadReport:
        dump_path = next(
            (path for path in (folder / f"{name}.csv", folder / name) if path.exists()),
            None,
        )
        if dump_path is None:
            raise FileNotFoundError(f"{folder} holds no dump of {name}")
        return warehouse.table(name).replace(
            read_csv(warehouse.spark, str(dump_path), StructType.fromDDL(schema_ddl))
        )

    return run_concurrently(
        warehouse.spark,
        [partial(load_dump, name, MASTERS[name].columns) for name in names],
    )
