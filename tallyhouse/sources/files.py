"""Hadoop file system helpers for small metadata files stored alongside the data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_FILE_BYTES = 4 * 1024**2


class Location:
    """A path on any Hadoop-compatible file system, with an API similar to ``pathlib.Path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def children(self) -> list[Location]:
        """Return the directory's entries, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [self / entry.getPath().getName() for entry in entries]

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self}")

    def rename(self, target: str) -> None:
        """Move this path to ``target``, which must not exist, creating any parent directories."""
        destination = Location(self._spark, target)
        self._fs.mkdirs(destination._path.getParent())
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def new_subfolder(self) -> Iterator[Location]:
        """Create a uniquely named subdirectory and delete it only if the block succeeds."""
        temp_dir = self / uuid.uuid4().hex
        self._fs.mkdirs(temp_dir._path)
        yield temp_dir
        self._fs.delete(temp_dir._path, True)


def get_stored_bytes(table: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, using Spark's cached file listing."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )


def broadcast_if_small_files(
    table: DataFrame, limit: int = BROADCAST_FILE_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed table of at most ``limit`` bytes. Runs no Spark job."""
    total_bytes = 0
    for path in table.inputFiles():
        total_bytes += Location(table.sparkSession, path).size()
        if total_bytes > limit:
            return table
    return F.broadcast(table) if total_bytes else table
