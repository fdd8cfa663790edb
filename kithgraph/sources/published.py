"""Result tables stored as plain Parquet directories containing only current rows, readable by any Parquet reader.

Table and partition overwrites go through a staging directory (see ``drafts.py``); appends use Spark's writer directly.
Each table supports one writer at a time. A DataFrame read before a write is stale and must be read again.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from kithgraph.sources import drafts
from kithgraph.sources.storage import StoragePath

log = logging.getLogger(__name__)

# Empty marker file that identifies a directory as safe to overwrite, guarding against a mistaken output path.
_PUBLISHED_MARKER = "_PUBLISHED"


class ReadBackError(RuntimeError):
    """Raised when the schema or row count read back does not match what was written."""


class PublishedTable:
    """A Parquet table stored at ``path``.

    Reading a table with no files returns an empty DataFrame if ``schema`` is provided, and raises otherwise.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.folder = StoragePath(spark, path)
        self._schema = StructType.fromDDL(schema) if schema else None

    def exists(self) -> bool:
        drafts.recover_interrupted_commit(self.folder)
        return self.folder.child(_PUBLISHED_MARKER).exists()

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        paths = [self.path] if self.exists() else []
        if self._schema is not None:
            df = self.spark.read.schema(self._schema).parquet(*paths)
            return df.select(*dict.fromkeys([*self._schema.names, *df.columns]))
        if not paths:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        return self.spark.read.parquet(self.path)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        verify: bool = False,
        sort_by: Sequence[str] = (),
    ) -> int:
        """Atomically overwrite the table with ``rows`` and return the number of rows written.

        With ``verify``, the staged files are read back and published only if their schema and row count match.
        """
        return self._replace(
            _rebalance_for_write(rows, partition_by, sort_by),
            [drafts.WHOLE_FOLDER],
            partition_by,
            verify,
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        column: str,
        values: Iterable[Any],
        verify: bool = False,
        sort_by: Sequence[str] = (),
    ) -> int:
        """Overwrite the partitions for the given values of a date or integer column.

        Each partition is replaced atomically, and is cleared if ``rows`` has no data for it.
        """
        folders = (
            [f"{column}={value}" for value in values]
            if self.exists()
            else [drafts.WHOLE_FOLDER]
        )
        return self._replace(
            _rebalance_for_write(rows, [column], sort_by), folders, [column], verify
        )

    def append_new(
        self,
        rows: DataFrame,
        key: str,
        existing_filter: Column | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Append rows whose ``key`` is not already in the table, making redeliveries and reruns idempotent.

        ``existing_filter`` limits the existing rows checked for matching keys, ideally to a few partitions.
        """
        if not self.exists():
            return self.replace(rows, partition_by)
        self._schema = rows.schema
        existing = (
            self.read()
            if existing_filter is None
            else self.read().where(existing_filter)
        )
        new_rows, observation = _observe_row_count(
            _rebalance_for_write(
                rows.join(existing, key, "left_anti").select(rows.columns), partition_by
            )
        )
        # Commit tasks directly to the table. With the default committer, task output from a killed job would be
        # committed by the next job, creating duplicates.
        writer = new_rows.write.option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        )
        writer.parquet(self.path, mode="append", partitionBy=list(partition_by))
        return observation.get["rows"]

    def superseded_folders(self) -> list[str]:
        """List sibling directories containing superseded files from earlier runs, for the caller to delete."""
        return drafts.superseded_folders(self.folder)

    def _replace(
        self,
        rows: DataFrame,
        folders: Sequence[str],
        partition_by: Sequence[str],
        verify: bool,
    ) -> int:
        if not self.exists() and self.folder.names():
            raise FileExistsError(
                f"{self.path} holds files, but no table that this library wrote"
            )
        with drafts.replacing(self.folder, folders) as staging_dir:
            observed_rows, observation = _observe_row_count(rows)
            self._write(observed_rows, staging_dir.path, partition_by)
            row_count = observation.get["rows"]
            if verify and (row_count or not partition_by):
                staged = self.spark.read.option("recursiveFileLookup", True).parquet(
                    staging_dir.path
                )
                expected = (rows.drop(*partition_by).dtypes, row_count)
                actual = (staged.dtypes, staged.count())
                if actual != expected:
                    raise ReadBackError(
                        f"{self.path}: wrote {expected} but read back {actual}"
                    )
            staging_dir.child(_PUBLISHED_MARKER).write_bytes(b"")
        log.info("wrote %d rows to %s", row_count, self.path)
        self._schema = rows.schema
        return row_count

    def _write(self, rows: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        rows.write.parquet(folder, partitionBy=list(partition_by))


def publish(rows: DataFrame, path: str, verify: bool = False) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame backed by the written files."""
    table = PublishedTable(rows.sparkSession, path)
    table.replace(rows, verify=verify)
    return table.read()


def _rebalance_for_write(
    rows: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance a partitioned write to avoid small files and split skewed partitions across tasks."""
    return (
        rows.hint("rebalance", *partition_by).sortWithinPartitions(
            *partition_by, *sort_by
        )
        if partition_by
        else rows
    )


def _observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows")), observation
