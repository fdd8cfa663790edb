"""Utilities for shipping code to the executors' Python workers and limiting their batch sizes and memory use."""

from __future__ import annotations

import ctypes
import io
import math
import sys
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

from kithgraph.llm.arrays import find_runs
from kithgraph.scratch import shared_folder
from kithgraph.sources.storage import ManagedFolder, StoragePath

# Spark's default lets a batch of texts grow to 64 MB, and the executor and its worker each hold several copies.
# The executor's copies are off-heap, where memory allocated for large buffers is rarely released.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20
# A vectored read loads all texts in a row group at once, through an additional off-heap buffer.
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_worker_cache: dict[Hashable, Any] = {}
_shipped_apps: set[str] = set()
_shipping_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the executors, and limit their buffers unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if all(
        spark.conf.get(prefix + VECTORED_READS_SETTING, None) is None
        for prefix in ("", "spark.hadoop.")
    ):
        spark.conf.set(VECTORED_READS_SETTING, False)
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_apps:
            return
        package_path = Path(__file__).resolve().parents[1]
        # If the package is not a directory, it came from an archive that spark-submit has already distributed.
        if package_path.is_dir():
            folder = ManagedFolder(spark, shared_folder(spark), "kithgraph-code")
            archive = StoragePath(spark, f"{folder.path}/{folder.name}.zip")
            archive.write_bytes(_zip_package(package_path))
            folder.remove_at_exit()
            sc.addPyFile(archive.uri())
        _shipped_apps.add(sc.applicationId)


@contextmanager
def shuffles_freed_at_once(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a job ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def get_or_build_cached(key: Hashable, factory: Callable[[], Any]) -> Any:
    """Return the cached object for ``key``, building it on a miss. Each worker caches one large object at a time."""
    if key not in _worker_cache:
        free_worker_memory()
        _worker_cache[key] = factory()
    return _worker_cache[key]


def free_worker_memory() -> None:
    """Clear the cache and release unused memory. Workers are reused, and their allocators retain freed memory."""
    _worker_cache.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def compute_group_count(spark: SparkSession, total_size: int, target_size: int) -> int:
    """Return the number of hash groups of about ``target_size`` units each, with at least one group per core."""
    return max(
        math.ceil(total_size / target_size), spark.sparkContext.defaultParallelism
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by ``key`` into multi-group tables, never splitting a group across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_runs(batch[key].to_numpy())[0][-1]
        if last_group_start:
            yield pa.Table.from_batches(
                [*buffered, batch[:last_group_start]]
            ).combine_chunks()
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def rebatch_by_size(table: pa.Table) -> pa.Table:
    """Split ``table`` into batches averaging ``BATCH_BYTES``. Spark limits a worker's input batches, not its output."""
    rows_per_batch = max(1, len(table) * BATCH_BYTES // max(1, table.nbytes))
    return pa.Table.from_batches(table.to_batches(rows_per_batch), table.schema)


def _zip_package(package_path: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_path.rglob("*.py")):
            archive.write(source, source.relative_to(package_path.parent))
    return buffer.getvalue()
