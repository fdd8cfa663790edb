"""Hash-partition a corpus into blocks for multi-pass processing, with message passing between passes.

The texts are shuffled once, and every pass in the same query reuses that shuffle. Messages are batched into one
row of arrays per sender and receiver, which avoids Spark's per-row overhead for each shingle or byte.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from kithgraph.llm.arrays import (
    get_binary_buffers,
    flatten_values,
    list_column,
    list_lengths,
    find_runs,
    stable_argsort,
)
from kithgraph.llm.tasks import (
    free_worker_memory,
    compute_group_count,
    rebatch_by_size,
    prepare_workers,
)

BLOCK_BYTES = 6 << 20
# Per-row overhead on top of the text size, so that blocks of very short texts stay bounded too.
_ROW_BYTES = 64
_COUNTS_SCHEMA = "bucket int, block int, tags array<int>, counts array<int>"
_MAX_COUNT = np.iinfo(np.int32).max


class Block:
    """The documents in one block, sorted by id (nulls last) and then text so that every pass sees the same order.

    ``data`` holds the concatenated UTF-8 texts, delimited by ``offsets``. In ``ids``, nulls become the int64 maximum.
    """

    def __init__(self, rows: pa.Table) -> None:
        free_worker_memory()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.ids = pc.fill_null(self.rows["doc_id"], np.iinfo(np.int64).max).to_numpy()
        self.data, self.offsets = get_binary_buffers(self.rows["text"])


class TextBlocks:
    """Rows of ``doc_id``, ``text`` and any other columns, hash-partitioned into blocks of about ``block_bytes``.

    Hashing on both id and text prevents skew from a hot id or a large group of duplicate texts.
    """

    def __init__(self, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        prepare_workers(df.sparkSession)
        total_bytes = df.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L)"
        ).first()[0]
        self.count = compute_group_count(df.sparkSession, total_bytes or 0, block_bytes)
        self._rows = df.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        )

    def visit(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        return self._rows.groupBy("block").applyInArrow(
            lambda rows: rebatch_by_size(func(Block(rows))), schema
        )

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` on ``block`` and apply ``func`` to each block and its messages."""
        cogrouped = self._rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, received: rebatch_by_size(func(Block(rows), received)), schema
        )

    def visit_with_counts(
        self,
        key_func: Callable[[Block], np.ndarray],
        func: Callable[[Block, Callable[[np.ndarray], np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``key_func`` globally, then apply ``func`` to each block with a count lookup.

        The lookup covers the block's own keys. A key is identified by its bucket and a 32-bit tag, so occasional
        collisions can overcount but never undercount, and all blocks see the same count for a key. Each block
        pre-aggregates its counts, so even a hot key is sent once per block, and only counts above 1 are sent back.
        """
        num_buckets = self.count

        def count_local_keys(block: Block) -> pa.Table:
            codes = np.sort(_encode_keys(key_func(block), num_buckets))
            starts, counts = find_runs(codes)
            return _build_count_messages(
                codes[starts], np.full(len(starts), block.number, np.int32), counts
            )

        def apply_with_counts(block: Block, replies: pa.Table) -> pa.Table:
            replies = replies.sort_by("bucket")
            codes = np.append(_extract_key_codes(replies), np.iinfo(np.int64).max)
            counts = np.append(flatten_values(replies["counts"]), np.int32(1))

            def lookup_counts(keys: np.ndarray) -> np.ndarray:
                query_codes = _encode_keys(keys, num_buckets)
                indices = np.searchsorted(codes, query_codes)
                return np.where(
                    codes.take(indices) == query_codes, counts.take(indices), 1
                )

            return func(block, lookup_counts)

        totals = (
            self.visit(count_local_keys, _COUNTS_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(_aggregate_counts, _COUNTS_SCHEMA)
        )
        return self.deliver(totals, apply_with_counts, schema)


def _aggregate_counts(messages: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts by key and return the totals above 1 to the blocks that sent them."""
    tags = flatten_values(messages["tags"]).view(np.uint32)
    order = stable_argsort(tags)
    starts, run_lengths = find_runs(tags.take(order))
    sums = np.add.reduceat(
        flatten_values(messages["counts"]).take(order), starts, dtype=np.int64
    )
    totals = np.empty(len(tags), np.int32)
    totals[order] = np.repeat(np.minimum(sums, _MAX_COUNT), run_lengths)
    block_ids = np.repeat(messages["block"].to_numpy(), list_lengths(messages["tags"]))
    repeated = np.flatnonzero(totals > 1)
    return rebatch_by_size(
        _build_count_messages(
            _extract_key_codes(messages)[repeated],
            block_ids[repeated],
            totals[repeated],
        )
    )


def _encode_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode each key as an int64 with its bucket in the high 32 bits and its tag in the low 32 bits."""
    tag_mask = np.uint64(0xFFFFFFFF)
    return (
        ((keys >> 32) * np.uint64(num_buckets) & ~tag_mask) | (keys & tag_mask)
    ).view(np.int64)


def _extract_key_codes(messages: pa.Table) -> np.ndarray:
    buckets = np.repeat(
        messages["bucket"].to_numpy().astype(np.int64), list_lengths(messages["tags"])
    )
    return buckets << 32 | flatten_values(messages["tags"]).view(np.uint32)


def _build_count_messages(
    codes: np.ndarray, block_ids: np.ndarray, counts: np.ndarray
) -> pa.Table:
    buckets = (codes >> 32).astype(np.int32)
    starts, lengths = find_runs(buckets, block_ids)
    tags = list_column(codes.astype(np.int32), lengths)
    counts = list_column(counts.astype(np.int32), lengths)
    return pa.table(
        {
            "bucket": buckets[starts],
            "block": block_ids[starts],
            "tags": tags,
            "counts": counts,
        }
    )
