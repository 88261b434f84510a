"""Paths on any file system that Spark can access: HDFS, an object store or a mounted disk."""

from __future__ import annotations

from contextlib import closing
from functools import cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A wrapper for the Hadoop FileSystem operations that jobs need beyond reading and writing DataFrames."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def last_match(self, pattern: str) -> SharedPath | None:
        """Return the last child in sort order that matches a glob, or None. Only its name is fetched from the JVM."""
        matches = self._fs.globStatus((self / pattern)._path)
        return self / matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, max_bytes: int) -> bytes:
        """Read up to `max_bytes` bytes from the start of the file."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def move_to(self, target: SharedPath) -> None:
        """Move this folder to `target`, which must be on the same file system and not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"{self} could not be moved to {target}")

    def create_text(self, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise if the path already exists."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path._path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._fs.rename(temp_path._path, self._path):
            raise FileExistsError(f"{self} was created by another writer")

    def new_session_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(folder._path)
        self._fs.deleteOnExit(folder._path)
        return folder
