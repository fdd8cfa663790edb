"""Best-fit packing of documents into training sequences, without splitting documents that fit in one sequence.

Items are hash-partitioned across leaf nodes, and each leaf runs best-fit decreasing. Nearly full bins are finalized.
The least-filled remaining bins (1,024 per node by default) are passed up a merge tree, whose nodes pack them as items.
Two bins can merge only if one is at most half full. Best fit leaves at most one such bin per node, and that bin is
always passed to the parent.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from kithgraph.llm.arrays import binary_column, lengths_to_offsets, concat_ranges
from kithgraph.llm.tasks import prepare_workers
from kithgraph.llm.tokenizing import encode_documents
from kithgraph.scratch import ScratchTable, materialize_measured

ITEMS_PER_NODE = 16_384
FAN_IN = 16
# Bins with at most this fraction of their capacity free are not worth repacking.
NEARLY_FULL_SLACK = 0.005


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split documents longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length``, and ``ids`` as
    little-endian uint32. Only a document's first piece can be shorter than ``capacity``. Null or empty text yields
    just ``end_id``. Each row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_lengths in encode_documents(
            batches, tokenizer_path, end_id
        ):
            counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_column(token_ids, lengths_to_offsets(lengths)),
                }
            )

    input_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return input_df.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    items: DataFrame, capacity: int, items_per_node: int = ITEMS_PER_NODE
) -> DataFrame:
    """Bin-pack ``items``, adding each item's bin as ``sequence_id`` and its position in the bin as ``offset``.

    Items in a bin are contiguous from offset 0, and their lengths sum to at most ``capacity``. A null ``length`` is
    treated as 0; a negative length or one above ``capacity`` raises ``ValueError``. Duplicate rows are packed
    separately, and ties are broken by row hash so that results are deterministic. Existing ``sequence_id`` and
    ``offset`` columns are overwritten. Empty input returns an empty DataFrame.
    All columns are shuffled through the tasks, so at scale pack narrow rows and join large values back afterwards.
    """
    prepare_workers(items.sparkSession)
    items = items.drop("sequence_id", "offset")
    df = items.selectExpr("struct(*) AS item", "bigint(coalesce(length, 0)) AS fill")
    df, metrics = materialize_measured(
        df, items="count(*)", misfits=f"count_if(fill NOT BETWEEN 0 AND {capacity})"
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} items have a length outside 0 to {capacity}"
        )

    num_nodes = max(1, math.ceil(metrics["items"] / items_per_node))
    df = df.selectExpr(
        "*", "xxhash64(to_json(item)) AS bin", "0L AS offset", "true AS is_open"
    )
    df = df.withColumn("node", pmod("bin", lit(num_nodes)))
    levels = ScratchTable(items.sparkSession)
    first_node = 0
    # Bin b of node n gets the global id b * stride + n, where node ids are unique across all tree levels.
    stride = 2 * num_nodes
    while True:
        max_open_bins = 0 if num_nodes == 1 else max(1, items_per_node // FAN_IN)
        pack_node = partial(
            _pack_node,
            capacity=capacity,
            passed_on=max_open_bins,
            first_node=first_node,
            stride=stride,
        )
        packed, _ = levels.add(
            df.groupBy("node").applyInArrow(lambda table: pack_node(table), df.schema)
        )
        if num_nodes == 1:
            return (
                levels.read()
                .where("NOT is_open")
                .selectExpr("item.*", "bin AS sequence_id", "offset")
            )
        df = packed.where("is_open").withColumn("node", expr(f"node div {FAN_IN}"))
        first_node = first_node + num_nodes
        num_nodes = math.ceil(num_nodes / FAN_IN)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Apply ``pack`` to ``split_into_pieces`` output, keeping ``ids``. Each sequence's rows are adjacent and ordered.

    Only narrow rows are packed; token ids are joined back using a digest as the join key. ``pieces`` is evaluated
    twice to avoid writing a copy of all tokens to disk, so it must be deterministic.
    """
    digest_expr = (
        "unhex(sha2(concat(binary(concat_ws(':', doc_id, piece, '')), ids), 256))"
    )
    keyed = pieces.withColumn("piece_digest", expr(digest_expr))
    tokens = keyed.select("piece_digest", "ids").dropDuplicates(["piece_digest"])
    packed = (
        pack(keyed.drop("ids"), capacity)
        .join(tokens.hint("merge"), "piece_digest")
        .drop("piece_digest")
    )
    # A full piece is already a complete sequence, so it can skip the shuffle.
    is_full = col("length") == capacity
    repartitioned = (
        packed.where(~is_full)
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", "offset")
    )
    return packed.where(is_full).unionByName(repartitioned)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``ids`` and the ``lengths`` for attention masks."""
    grouped = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS parts")
    )
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    )
    return grouped.selectExpr("sequence_id", concat_ids_expr, "parts.length AS lengths")


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, largest first, to the fullest bin they fit in. Return each item's bin and offset."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_idx = bisect_left(free_capacities, size)
        if best_fit_idx == len(free_capacities):
            bin_id = num_bins
            free_capacity = capacity
            num_bins = num_bins + 1
        else:
            free_capacity = free_capacities[best_fit_idx]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_idx]
        bins[item_idx], offsets[item_idx] = bin_id, capacity - free_capacity
        if not bins_by_free_capacity[free_capacity - size]:
            insort(free_capacities, free_capacity - size)
        bins_by_free_capacity[free_capacity - size].append(bin_id)
    return bins, offsets


def _pack_node(
    rows: pa.Table, capacity: int, passed_on: int, first_node: int, stride: int
) -> pa.Table:
    """Pack individual rows at a leaf node, or the rows' existing bins at an internal node.

    Only the ``passed_on`` least-filled underfull bins stay open, which bounds the parent node's input size.
    """
    rows = rows.sort_by("bin")
    is_leaf = first_node == 0
    item_keys = np.arange(len(rows)) if is_leaf else rows["bin"].to_numpy()
    _, first_row_idx, row_to_item = np.unique(
        item_keys, return_index=True, return_inverse=True
    )
    sizes = rows["fill"].to_numpy()[first_row_idx]
    bins, offsets = best_fit_decreasing(sizes, capacity)
    bin_loads = np.bincount(bins, sizes).astype(np.int64)
    is_open = bin_loads < capacity * (1 - NEARLY_FULL_SLACK)
    is_open[np.argsort(bin_loads, kind="stable")[passed_on:]] = False
    row_to_bin = bins[row_to_item]
    return pa.table(
        {
            "item": rows["item"],
            "fill": bin_loads[row_to_bin],
            "bin": row_to_bin * stride + first_node + rows["node"][0].as_py(),
            "offset": rows["offset"].to_numpy() + offsets[row_to_item],
            "is_open": is_open[row_to_bin],
            "node": rows["node"],
        }
    )
