"""Sources of delivered files: rows of an archive table, or folders on a filesystem."""

from __future__ import annotations

import math
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from copy import copy
from functools import cached_property, partial
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from fiscalake.functions.binary import byte_range
from fiscalake.operators.projection import literal
from fiscalake.scratch import materialize, materialize_with_metrics
from fiscalake.sources.arrivals import arriving_files
from fiscalake.sources.dbf.header import PREAMBLE_BYTES, parse_headers

ARCHIVE_SCHEMA = "ruta string, entrega bigint, nombre string, contenido binary"

# Maximum bytes of one file that a single task decodes, and target bytes per task when reading from a folder.
TASK_BYTES = 32 << 20
FOLDER_TASK_BYTES = 256 << 20

# An archive up to this size compresses into one or two Spark input splits, which would leave cores idle.
SMALL_ARCHIVE_BYTES = 64 << 20


class Deliveries(ABC):
    """A collection of delivered files that supports byte-range reads.

    `files` has one row per file: its path `ruta`, its delivery `entrega`, its name `nombre`, its
    `size_bytes`, and the header columns added by `parse_headers`.
    """

    files: DataFrame

    @property
    def listing(self) -> DataFrame:
        """The rows of `files`, materialized for repeated header lookups. They cannot be passed to `fetch`."""
        return self.files

    def named(self, *names: str) -> DataFrame:
        """Return the rows of `files` whose file name exactly matches one of `names`."""
        return self.files.where(F.col("nombre").isin(*names))

    @abstractmethod
    def fetch(self, ranges: DataFrame) -> DataFrame:
        """Read byte ranges into a `bytes` column. `ranges` holds rows of `files` with a `start` and a `length`."""

    def spread(self, ranges: DataFrame, sizes_by_name: Mapping[str, int]) -> DataFrame:
        """Repartition fetched ranges, given the size per file name, for work that outweighs the shuffle cost."""
        return ranges

    def without(self, excluded: DataFrame) -> Deliveries:
        """Return a copy without the deliveries whose `entrega` appears in `excluded`."""
        filtered = copy(self)
        filtered.files = self.files.join(excluded, "entrega", "left_anti")
        return filtered


class DbfArchive(Deliveries):
    """Whole files stored in the binary column of a table or stream; see `ARCHIVE_SCHEMA`."""

    def __init__(self, files: DataFrame):
        self.files = files
        self._largest = self._total = math.inf

    @classmethod
    def of(cls, archive: DataFrame) -> DbfArchive:
        """Create an archive from a table or stream with the columns of `ARCHIVE_SCHEMA`."""
        files = archive.selectExpr(
            "ruta",
            "entrega",
            "nombre",
            "bigint(length(contenido)) AS size_bytes",
            "contenido",
        )
        return cls(parse_headers(files, "contenido"))

    @classmethod
    def arriving_in(
        cls, spark: SparkSession, path: str | os.PathLike, file_name: str
    ) -> DbfArchive:
        """Stream existing and new files named `file_name` under a folder; `entrega` is their subfolder.

        Each file is read once, so it must be moved into place atomically. Spark skips empty files;
        run `delivery_status` on the same folder to detect them.
        """
        reader = arriving_files(
            spark,
            "path string, modificationTime timestamp, length bigint, content binary",
        )
        files = reader.load(
            str(path), "binaryFile", recursiveFileLookup=True, pathGlobFilter=file_name
        )
        path_parts = (
            F.split_part("path", F.lit("/"), F.lit(position)) for position in (-2, -1)
        )
        return cls.of(
            files.select("path", *path_parts, "content").toDF(
                "ruta", "entrega", "nombre", "contenido"
            )
        )

    def fetch(self, ranges: DataFrame) -> DataFrame:
        return ranges.withColumn(
            "bytes", byte_range("contenido", F.col("start"), F.col("length"))
        ).drop("contenido")

    @cached_property
    def listing(self) -> DataFrame:
        """The materialized headers only. File contents are always read from the archive itself."""
        size_aggs = {"largest": F.max("size_bytes"), "total": F.sum("size_bytes")}
        headers, metrics = materialize_with_metrics(
            self.files.drop("contenido"), "listing", **size_aggs
        )
        self._largest, self._total = metrics["largest"] or 0, metrics["total"] or 0
        return headers

    def spread(self, ranges: DataFrame, sizes_by_name: Mapping[str, int]) -> DataFrame:
        """Rebalance only the ranges of large files, since each file is a single value read by one task.

        A small archive is instead repartitioned across all cores by file name, so each task writes few tables.
        """
        if self._largest <= TASK_BYTES:
            return (
                _repartition_by_name(ranges, sizes_by_name)
                if len(sizes_by_name) > 1 and self._total <= SMALL_ARCHIVE_BYTES
                else ranges
            )
        is_large = F.col("size_bytes") > TASK_BYTES
        return ranges.where(~is_large).union(
            ranges.where(is_large).hint("rebalance", "ruta", "start")
        )

    def without(self, excluded: DataFrame) -> DbfArchive:
        listing = self.listing.join(excluded, "entrega", "left_anti")
        filtered = super().without(excluded)
        filtered.listing = listing
        return filtered


class DbfFolder(Deliveries):
    """Files under a folder accessible to every executor. Each subfolder is a delivery.

    `path` is a mounted folder or a URI supported by `pyarrow.fs` (`hdfs://`, `s3://`, `gs://`).
    Tasks read only their own byte ranges, so there is no file size limit.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._spark = spark
        self._uri = str(path) if "://" in str(path) else os.path.abspath(path)

    @cached_property
    def files(self) -> DataFrame:
        """A snapshot of the files, taken on first access. Executors list the subfolders and read the headers."""
        # Spark's built-in file listing skips empty files, which must be reported as corrupt here.
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        entries = pa.array(
            [entry.path for entry in filesystem.get_file_info(fs.FileSelector(root))],
            pa.string(),
        )
        num_partitions = max(
            1, min(len(entries), self._spark.sparkContext.defaultParallelism)
        )
        entries_df = self._spark.createDataFrame(
            pa.table({"entry": entries})
        ).repartition(num_partitions, "entry")
        schema = "ruta string, entrega string, nombre string, size_bytes bigint, header binary"
        headers = entries_df.mapInArrow(partial(_list_files, self._uri), schema)
        return materialize(parse_headers(headers, "header").drop("header"), "listing")

    def fetch(self, ranges: DataFrame) -> DataFrame:
        # Range rows are tiny, so Spark cannot infer a suitable partition count from their size.
        count, total_bytes = ranges.agg(
            F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
        ).first()
        num_partitions = max(
            1,
            min(count, self._spark.sparkContext.defaultParallelism),
            total_bytes // FOLDER_TASK_BYTES,
        )
        schema = StructType([*ranges.schema, StructField("bytes", BinaryType())])
        repartitioned = ranges.repartition(num_partitions, "ruta", "start")
        return repartitioned.mapInArrow(partial(_read_ranges, self._uri), schema)


def _repartition_by_name(
    ranges: DataFrame, sizes_by_name: Mapping[str, int]
) -> DataFrame:
    num_partitions = ranges.sparkSession.sparkContext.defaultParallelism
    offsets = accumulate(sizes_by_name.values(), initial=0)
    when_clauses = (
        f"WHEN {literal(name)} THEN {offset} + pmod(xxhash64(ruta, start), {size})"
        for (name, size), offset in zip(sizes_by_name.items(), offsets)
    )
    partition_id = f"int(CASE nombre {' '.join(when_clauses)} END * {num_partitions} div {sum(sizes_by_name.values())})"
    return ranges.repartitionById(num_partitions, F.expr(partition_id))


def _list_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list the given folder entries and read the header of every file."""
    filesystem, root = fs.FileSystem.from_uri(uri)

    def read_file_metadata(file: fs.FileInfo) -> dict:
        with filesystem.open_input_file(file.path) as stream:
            header = stream.read(PREAMBLE_BYTES)
            header += stream.read(
                max(0, int.from_bytes(header[8:10], "little") - len(header))
            )
        path = file.path.removeprefix(root).lstrip("/")
        delivery, _, name = path.rpartition("/")
        return {
            "ruta": path,
            "entrega": delivery,
            "nombre": name,
            "size_bytes": file.size,
            "header": header,
        }

    for batch in batches:
        for entry in filesystem.get_file_info(batch["entry"].to_pylist()):
            file_infos = (
                [entry]
                if entry.is_file
                else filesystem.get_file_info(
                    fs.FileSelector(entry.path, recursive=True)
                )
            )
            if rows := [
                read_file_metadata(file) for file in file_infos if file.is_file
            ]:
                yield pa.RecordBatch.from_pylist(rows)


def _read_ranges(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read byte ranges one at a time, so a task never holds more than one in memory."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for index, file_range in enumerate(
            batch.select(["ruta", "start", "length"]).to_pylist()
        ):
            data = b""
            if file_range["length"]:
                with filesystem.open_input_file(
                    f"{root}/{file_range['ruta']}"
                ) as stream:
                    data = stream.read_at(file_range["length"], file_range["start"])
                if len(data) < file_range["length"]:
                    raise ValueError(
                        f"{file_range['ruta']} has shrunk since its header was read"
                    )
            yield batch.slice(index, 1).append_column(
                "bytes", pa.array([data], pa.binary())
            )
