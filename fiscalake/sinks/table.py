"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears the target directory before writing, so a failed load would lose the
existing data. Here every load is an ordinary Parquet write to its own directory, and is committed
only when a small numbered manifest file references that directory:

    <table>/data/_load=<id>/[<column>=<value>/]part-*.parquet
    <table>/_versions/<number>.json

Readers use the latest manifest, so they never see a partial load or files orphaned by an
interrupted one. A table supports only one writer at a time. This module never deletes table files;
`Table.unused_folders` lists unreferenced directories for a retention job to remove.
"""

from __future__ import annotations

import json
import time
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, fields
from functools import partial
from os import PathLike
from typing import Literal
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fiscalake.operators.projection import conform_to_schema, select_columns
from fiscalake.paths import SharedPath
from fiscalake.scratch import create_scratch_dir
from fiscalake.session import TUNING, defaults, run_concurrently
from fiscalake.sinks.report import LoadReport, write_and_count, report_load

WriteMode = Literal["replace", "append"]

# The columns that identify a row's target table and partition in a multi-table write.
PART, PARTITION = "_part", "_partition"

# Multi-table write limits: open files per task, and encoded bytes buffered per file before a row group is flushed.
_MAX_OPEN_FILES = 128
_ROW_GROUP_BYTES = 16 << 20


def check_mode(mode: str) -> None:
    """Raise `ValueError` if `mode` is not a valid `WriteMode`."""
    if mode not in ("replace", "append"):
        raise ValueError(f"the write mode must be 'replace' or 'append', not {mode!r}")


@dataclass(frozen=True)
class _Version:
    """The manifest of a table after a load. Version 0 represents a table that has never been loaded.

    `kept` lists the data directories retained from earlier loads, and `added` those written by this one: one per
    load or, in a partitioned table, one per load and partition. `batch_id` is the last committed batch.
    """

    number: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    kept: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    batch_id: int = -1

    @property
    def folders(self) -> list[str]:
        return self.kept + self.added


def _partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


class Table:
    """A versioned Parquet table. `partition_by` applies on create or replace, and is saved in the manifest."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self._partition_by = partition_by

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._current().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later loads do not affect the returned DataFrame."""
        version = self._current()
        return self._scan(version, version.folders)

    def read_last_load(self) -> DataFrame:
        """Read only the rows written by the latest load."""
        version = self._current()
        return self._scan(version, version.added)

    def read_partitions(self, values: Collection[str]) -> DataFrame:
        """Read the rows whose first partition column is in `values`. Other partitions are pruned before file listing."""
        version, values = self._current(), set(values)
        return self._scan(
            version,
            [
                folder
                for folder in version.folders
                if _partition_value(folder) in values
            ],
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has already been committed."""
        return batch_id <= self._current().batch_id

    def write(
        self, rows: DataFrame, mode: WriteMode, batch_id: int | None = None
    ) -> LoadReport:
        """Replace or append according to `mode`. Only appends need a `batch_id` to be idempotent."""
        check_mode(mode)
        return self.replace(rows) if mode == "replace" else self.append(rows, batch_id)

    def replace(self, rows: DataFrame) -> LoadReport:
        """Overwrite the table with `rows`. Empty input leaves an empty table that is still readable with its schema."""
        previous = self._current()
        return self._load(
            rows, previous, [], self._partition_by or previous.partition_by
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> LoadReport:
        """Append `rows`, conformed to the table schema by column name, without merging or deduplicating.

        Streams and numbered runs pass an increasing `batch_id`, so replaying a batch after a restart is a no-op.
        """
        previous = self._current()
        if batch_id is not None and batch_id <= previous.batch_id:
            return LoadReport(self.path.name, 0, 0.0)
        return self._load(
            self._fit(rows, previous),
            previous,
            previous.folders,
            self._layout(previous),
            batch_id,
        )

    def replace_partitions(
        self, rows: DataFrame, values: Collection[str], batch_id: int | None = None
    ) -> LoadReport:
        """Overwrite only the partitions listed in `values`, clearing any that receive no rows.

        `values` refers to the first partition column. A row outside those partitions fails the load.
        """
        previous = self._current()
        replaced_values = set(values)
        partition_cols = self._layout(previous)
        if not partition_cols:
            raise ValueError(f"{self.path} is not partitioned")
        retained_dirs = [
            folder
            for folder in previous.folders
            if _partition_value(folder) not in replaced_values
        ]
        validated_df = require_allowed_values(
            self._fit(rows, previous), partition_cols[0], values
        )
        return self._load(
            validated_df, previous, retained_dirs, partition_cols, batch_id
        )

    def can_adopt(self, schema: StructType, mode: WriteMode) -> bool:
        """Return whether files with this schema, partitioned by `partition_by`, can be committed without a rewrite."""
        previous = self._current()
        if mode == "replace" or not previous.number:
            return bool(self._partition_by) or not previous.partition_by
        return (previous.schema, list(previous.partition_by)) == (
            schema.jsonValue(),
            list(self._partition_by),
        )

    def adopt(
        self,
        folders: Sequence[SharedPath],
        schema: StructType,
        rows: int,
        start_time: float,
        mode: WriteMode,
        batch_id: int | None = None,
    ) -> LoadReport:
        """Move the `folders` written by `Warehouse.write_parts` into this table and commit them as one load."""
        previous = self._current()
        load_dir = self._new_load(previous)
        for folder in folders:
            partition_value = folder.name.partition("=")[2]
            folder.move_to(
                load_dir / f"{self._partition_by[0]}={partition_value}"
                if self._partition_by
                else load_dir
            )
        self._commit(
            load_dir,
            schema,
            previous,
            previous.folders if mode == "append" else [],
            self._partition_by,
            batch_id,
        )
        return report_load(self.path.name, rows, start_time)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned load directories. Delete them only while no load or old reader is running."""
        active_loads = {folder.partition("/")[0] for folder in self._current().folders}
        return [
            f"{self.path}/data/{load}"
            for load in (self.path / "data").children()
            if load not in active_loads
        ]

    def _current(self) -> _Version:
        manifest_path = (self.path / "_versions").last_match("*.json")
        manifest = json.loads(manifest_path.read_text()) if manifest_path else {}
        return _Version(
            **{f.name: manifest[f.name] for f in fields(_Version) if f.name in manifest}
        )

    def _layout(self, previous: _Version) -> Sequence[str]:
        return previous.partition_by if previous.number else self._partition_by

    @staticmethod
    def _fit(rows: DataFrame, previous: _Version) -> DataFrame:
        return (
            conform_to_schema(rows, StructType.fromJson(previous.schema))
            if previous.number
            else rows
        )

    def _scan(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"no table has been loaded at {self.path}")
        schema = StructType.fromJson(version.schema)
        data_dir = f"{self.path}/data"
        # The explicit schema prevents partition type inference, so a value such as '2023' stays a string.
        reader = self.spark.read.schema(schema).options(
            **({"basePath": data_dir} if folders else {})
        )
        df = reader.parquet(*(f"{data_dir}/{folder}" for folder in folders))
        return select_columns(df.drop("_load"), schema.names)

    def _load(
        self,
        rows: DataFrame,
        previous: _Version,
        retained_dirs: list[str],
        partition_cols: Sequence[str],
        batch_id: int | None = None,
    ) -> LoadReport:
        start_time = time.monotonic()
        load_dir = self._new_load(previous)
        row_count = write_and_count(
            rows,
            lambda writer: writer.partitionBy(*partition_cols).parquet(str(load_dir)),
        )
        self._commit(
            load_dir, rows.schema, previous, retained_dirs, partition_cols, batch_id
        )
        return report_load(self.path.name, row_count, start_time)

    def _new_load(self, previous: _Version) -> SharedPath:
        return self.path / "data" / f"_load=v{previous.number + 1}-{uuid4().hex[:12]}"

    def _commit(
        self,
        load_dir: SharedPath,
        schema: StructType,
        previous: _Version,
        retained_dirs: list[str],
        partition_cols: Sequence[str],
        batch_id: int | None,
    ) -> None:
        entries = load_dir.children()
        partition_dirs = [f"{load_dir.name}/{name}" for name in entries if "=" in name]
        version = _Version(
            number=previous.number + 1,
            schema=StructType(
                [StructField(f.name, f.dataType) for f in schema]
            ).jsonValue(),
            partition_by=partition_cols,
            kept=retained_dirs,
            added=[load_dir.name] if entries and not partition_cols else partition_dirs,
            batch_id=previous.batch_id if batch_id is None else batch_id,
        )
        (self.path / "_versions" / f"{version.number:010d}.json").create_text(
            json.dumps(asdict(version))
        )


def require_allowed_values(
    rows: DataFrame, column: str, values: Collection[str]
) -> DataFrame:
    """Add a lazy check to `rows` that fails the job if `column` is null or not in `values`."""
    value_str = F.col(column).cast("string")
    error_msg = F.concat(
        F.lit(f"no partition for {column} = "), F.coalesce(value_str, F.lit("null"))
    )
    return rows.withColumn(
        column,
        F.when(value_str.isin(*values), F.col(column)).otherwise(
            F.raise_error(error_msg)
        ),
    )


@dataclass(frozen=True)
class UncommittedParts:
    """The output files of a multi-table write, not yet committed to any table."""

    spark: SparkSession
    path: SharedPath

    def folders(self, part: int) -> list[SharedPath]:
        """Return the partition directories of `part`, or an empty list if it has no rows."""
        part_dir = self.path / f"{PART}={part}"
        return [part_dir / name for name in part_dir.children()]

    def read(self, part: int, schema: StructType) -> DataFrame:
        """Read the columns in `schema` from the files of `part`."""
        return self.spark.read.schema(schema).parquet(*map(str, self.folders(part)))


class Warehouse:
    """A directory of tables. Defaults to a session-scoped scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | PathLike | None = None):
        self.spark = spark
        self.path = SharedPath(spark, path or create_scratch_dir(spark, "warehouse"))

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        return Table(self.spark, f"{self.path}/{name}", partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.table(name).read()

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the current snapshots of several tables, listing their files concurrently."""
        names = list(names)
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, [partial(self.read, name) for name in names]
                ),
            )
        )

    def write_parts(self, rows: DataFrame) -> UncommittedParts:
        """Write several tables' rows in one pass, partitioned by `PART` and `PARTITION`, for `Table.adopt`.

        Files are staged in the warehouse so they can be moved by a rename. Leftovers are deleted on application exit.

        Concurrent output writers send each row directly to its partition's file. Sorting would buffer all of a task's
        rows, each as wide as all the tables combined, so a task only falls back to it at the open file limit.
        """
        staging_dir = (self.path / "_incoming").new_session_folder("load") / "rows"
        # A planned write reads the open file limit twice, and fails if another thread unsets it in between.
        with (
            defaults(
                self.spark,
                TUNING | {"spark.sql.optimizer.plannedWrite.enabled": "false"},
            ),
            defaults(
                self.spark,
                {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)},
            ),
        ):
            rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
                PART, PARTITION
            ).parquet(str(staging_dir))
        return UncommittedParts(self.spark, staging_dir)

    def names(self) -> list[str]:
        """Return the names of the tables with at least one committed load."""
        return [name for name in self.path.children() if self.table(name).exists()]
