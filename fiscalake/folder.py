"""Resolve every relation a query can reference from a single data folder."""

from collections.abc import Sequence
from dataclasses import replace
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fiscalake.operators.filters import YearWindow
from fiscalake.plans.star import MARTS, Codes, Relations
from fiscalake.sinks.table import Warehouse
from fiscalake.sources.arrivals import arriving_files
from fiscalake.sources.dbf.deliveries import ARCHIVE_SCHEMA, DbfArchive
from fiscalake.sources.masters import MASTERS, read_master
from fiscalake.staging.tables import EXTRACT_SPECS, source_schema

# Default fiscal years for the built-in queries.
DEFAULT_YEARS = YearWindow(2022, 2024)

# Tables of delivered dBase files: the archive holds accepted files, the inbox unvalidated ones.
ARCHIVE, INBOX = "archivo_dbf", "buzon_dbf"

# SQL schemas of the built-in relations, e.g. `core.area`. Unqualified names also resolve.
SCHEMAS = {"staging": EXTRACT_SPECS, "core": MASTERS, "marts": MARTS}
QUALIFIED_NAMES = {
    f"{schema}.{name}": name for schema, names in SCHEMAS.items() for name in names
}

# Fiscal year column of each stored table that is filtered by the year window.
_YEAR_COLUMNS = {
    **dict.fromkeys(EXTRACT_SPECS, "ano_eje"),
    **{name: plan.year for name, plan in MARTS.items() if plan.year},
}


class DataFolder(Relations):
    """The staging tables, master relations and marts of some `years`, as in `data["dm_expediente"]`.

    The folder may be a warehouse, whose stored tables are then read. It may also hold Parquet
    extracts (`<name>.parquet`) of raw records and master relations; records are then staged, and
    marts derived, as part of the plan that asks for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        years: YearWindow = DEFAULT_YEARS,
    ):
        super().__init__()
        self.spark = spark
        self.path = str(path)
        self.years = years

    def resolve(self, name: str) -> DataFrame:
        """Resolve `name` to a stored table, falling back to an extract and then to a derived relation."""
        table = Warehouse(self.spark, self.path).table(name)
        if table.exists():
            df = table.read()
            return (
                df.where(F.col(_YEAR_COLUMNS[name]).isin(self.years.texts))
                if name in _YEAR_COLUMNS
                else df
            )
        if name in EXTRACT_SPECS:
            return EXTRACT_SPECS[name].stage(self.records(name), self.years)
        if name in MASTERS:
            return read_master(self.spark, self.path, name)
        return super().resolve(name)

    def is_stored(self, name: str) -> bool:
        """Return whether the folder is a warehouse that contains this table."""
        return Warehouse(self.spark, self.path).table(name).exists()

    def narrowed(self, name: str, codes: Codes) -> DataFrame:
        """Filter an extract by `codes` before cleaning it, so the predicate can be pushed down to Parquet."""
        if not codes or name in self or self.is_stored(name):
            return self[name]
        spec = EXTRACT_SPECS[name]
        filters = {
            **spec.filters,
            **{spec.field_map[column]: values for column, values in codes.items()},
        }
        return replace(spec, filters=filters).stage(self.records(name), self.years)

    def names(self) -> set[str]:
        """Return the names of the built-in relations and any other stored tables."""
        return {
            *super().names(),
            *EXTRACT_SPECS,
            *MASTERS,
            *Warehouse(self.spark, self.path).names(),
        }

    def extract(self, name: str) -> DataFrame:
        """Read a raw extract with all of its columns."""
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")

    def records(self, table: str) -> DataFrame:
        """Read one of the eight raw record tables, with only the fields needed for staging."""
        return self.spark.read.schema(source_schema(EXTRACT_SPECS[table])).parquet(
            f"{self.path}/{table}.parquet"
        )

    def deliveries(self, archives: Sequence[str] = (ARCHIVE,)) -> DbfArchive:
        """Read the dBase files from one or more archive tables."""
        paths = (f"{self.path}/{name}.parquet" for name in archives)
        return DbfArchive.of(self.spark.read.schema(ARCHIVE_SCHEMA).parquet(*paths))

    def stream(self, table: str) -> DataFrame:
        """Return a staged stream of a record table's existing and new extract files."""
        spec = EXTRACT_SPECS[table]
        return spec.stage(self._arrivals(table, source_schema(spec)), self.years)

    def delivery_stream(self) -> DbfArchive:
        """Read the delivered dBase files as a stream."""
        return DbfArchive.of(self._arrivals(ARCHIVE, ARCHIVE_SCHEMA))

    def _arrivals(self, name: str, schema: StructType | str) -> DataFrame:
        # A file stream source requires a directory or a glob. The braces turn the path into a glob
        # that matches both single-file and directory extracts.
        return arriving_files(self.spark, schema).parquet(
            f"{self.path}/{{{name}.parquet}}"
        )
