"""File operations built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
import uuid
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.name = path.rstrip("/").rpartition("/")[2]
        self.spark = spark
        path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._path = path_class(path)
        self._files = self._path.getFileSystem(hadoop_conf)

    def child(self, name: str) -> StoragePath:
        """Return a child path, or this directory's path if ``name`` is empty."""
        return StoragePath(self.spark, f"{self.path}/{name}" if name else self.path)

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def matches(self, pattern: str) -> list[StoragePath]:
        """Return the sorted paths under this directory that match a glob pattern."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = (
            self._files.globStatus(
                StoragePath(self.spark, f"{escaped_path}/{pattern}")._path
            )
            or []
        )
        depth = pattern.count("/") + 1
        return [
            self.child("/".join(status.getPath().toString().split("/")[-depth:]))
            for status in statuses
        ]

    def fingerprint(self) -> tuple[int, ...]:
        """Return the modification time, entry count and total size, for change detection.

        The result changes when the directory is replaced or an entry is added, removed or resized.
        """
        summary = self._files.getContentSummary(self._path)
        status = self._files.getFileStatus(self._path)
        return (
            status.getModificationTime(),
            summary.getFileAndDirectoryCount(),
            summary.getLength(),
        )

    def read_bytes(self, at_most: int = 2**31 - 1) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(at_most))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename_to(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"can't rename {self.path} to {target.path}")


class ManagedFolder(StoragePath):
    """A uniquely named directory under ``parent``. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


@cache
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    """Return Hadoop's ``Path`` class and configuration, cached because Py4J class lookups are slow."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
