"""Intermediate tables materialized to the cluster's shared storage.

Iterative operators checkpoint their state as Parquet and read it back. This truncates the lineage, so losing an
executor recomputes a few steps rather than the whole run, and gives the optimizer accurate sizes for join planning.
A scratch table is deleted when its ``scratch_scope`` exits, or at application exit if it has no scope.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kithgraph.joins import broadcast_if_small
from kithgraph.sources.storage import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark decides broadcasts by file size. Disabling dictionary encoding keeps that closer to the in-memory size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "written_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(
        _create_temp_folder(spark, f"file:{tempfile.gettempdir()}", "kithgraph")
    )
    return context.getCheckpointDir()


def create_output_folder(spark: SparkSession) -> str:
    """Create a default output folder for a job with no output path. It is deleted at application exit."""
    return _create_temp_folder(spark, shared_folder(spark), "kithgraph-output")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder for intermediate files with a custom layout. It is deleted with the scratch tables."""
    folder = ManagedFolder(spark, shared_folder(spark), "kithgraph-scratch")
    folder.create()
    _schedule_removal(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables written inside the block on exit. Publish results before leaving the block."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it, avoiding recomputation."""
    return ScratchTable(rows.sparkSession).add(rows)[0]


def materialize_measured(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the given SQL aggregates in the same pass."""
    return ScratchTable(rows.sparkSession).add(rows, **metrics)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metric_values = materialize_measured(rows, rows_written="count(*)")
    return materialized, metric_values["rows_written"]


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it if it is small. See ``broadcast_if_small`` for suitable inputs."""
    return broadcast_if_small(*materialize_and_count(rows))


class ScratchTable:
    """A scratch table that is appended to in batches and read in one scan. All batches have the same columns.

    Use a stronger ``compression`` than the session default when join planning doesn't depend on the file sizes.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None) -> None:
        self._spark = spark
        self._compression = compression
        self._reader = spark.read
        self._folders: list[ManagedFolder] = []

    def add(self, rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict[str, Any]]:
        """Write a new batch and return it with the values of the given SQL aggregates over it."""
        folder = ManagedFolder(
            self._spark, shared_folder(self._spark), "kithgraph-scratch"
        )
        rows, observation = _observe_metrics(rows, metrics)
        rows.write.options(**_WRITE_OPTIONS).parquet(
            folder.path, compression=self._compression
        )
        _schedule_removal(folder)
        self._folders.append(folder)
        self._reader = self._reader.schema(rows.schema)
        return self._reader.parquet(folder.path), observation.get if metrics else {}

    def extend(
        self, rows: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``add``, but include earlier batches in the returned DataFrame."""
        _, metric_values = self.add(rows, **metrics)
        return self.read(), metric_values

    def renew(
        self, rows: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``add``, but then delete earlier batches so that an iterative job retains only its latest state."""
        result = self.add(rows, **metrics)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return result

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        return self._reader.parquet(*(folder.path for folder in self._folders))

    def clear(self) -> None:
        """Delete all batches written so far. Call only once nothing will read them again."""
        while self._folders:
            self._folders.pop().remove()


class BucketedScratchTable(ScratchTable):
    """A scratch table whose batches are bucketed by ``keys``, so grouping or joining on them needs no shuffle.

    The files are far smaller than the data in memory, so use a join hint or Spark may broadcast a batch.
    """

    def __init__(self, spark: SparkSession, keys: Sequence[str], buckets: int) -> None:
        super().__init__(spark)
        self._keys = keys
        self._buckets = buckets

    def add(self, rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict[str, Any]]:
        folder = ManagedFolder(
            self._spark, shared_folder(self._spark), "kithgraph-scratch"
        )
        folder.create()
        _schedule_removal(folder)
        self._folders.append(folder)
        return self.extend(rows, **metrics)

    def extend(
        self, rows: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Append to the last batch and return all of it. ``rows`` may add columns, which are null in existing rows."""
        spark = rows.sparkSession
        table_name = f"kithgraph_scratch_{uuid.uuid4().hex}"
        schema_ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)
        location = self._folders[-1].uri().replace("\\", "\\\\").replace("'", "\\'")
        # Bucketing requires a catalog table. This one is external, so its files and scan stay valid after the drop.
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet LOCATION '{location}'
            OPTIONS ('compression' 'zstd', 'parquet.enable.dictionary' 'false')
            CLUSTERED BY ({", ".join(self._keys)}) INTO {self._buckets} BUCKETS"""
        )
        try:
            rows, observation = _observe_metrics(rows, metrics)
            rows.write.insertInto(table_name)
            self._reader = self._reader.schema(rows.schema)
            return spark.table(table_name), observation.get if metrics else {}
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def read_last(self) -> DataFrame:
        """Read the last batch without bucketing, so tasks are evenly sized regardless of key skew."""
        return self._reader.parquet(self._folders[-1].path)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to one task per bucket, avoiding the small files of every task writing every bucket."""
        return rows.repartition(self._buckets, *self._keys)


def _observe_metrics(
    rows: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(expr(sql).alias(name) for name, sql in metrics.items())
        )
    return rows, observation


def _create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = ManagedFolder(spark, parent, prefix)
    folder.create()
    folder.remove_at_exit()
    return folder.path


def _schedule_removal(folder: ManagedFolder) -> None:
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
