"""Exact substring deduplication across documents, using a distributed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in the suffix array, and only
those in the earliest document are kept. The array is partitioned by each window's *anchor* (its minimizer), the
smallest hash of a shorter substring. Equal windows have equal anchors, so no match is missed, and consecutive
windows usually share an anchor, so they are shuffled together as one *segment* of text.

1. Count anchors across the corpus. A suffix whose anchor occurs in only one document does not need sorting.
2. Shuffle the remaining segments into buckets by anchor, and deep-shallow sort each bucket's suffixes.
3. Send the positions of duplicate windows back to their source blocks, which remove them.

A hot anchor, from a very common passage, would skew its bucket. Its suffixes are first sorted and deduplicated
within their block, and each distinct window is then bucketed by its own hash. Hashes are used only for
partitioning; matches are determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kithgraph.llm.arrays import (
    HASH_MULTIPLIER,
    WORD_BYTES,
    binary_column,
    bounded_slices,
    flatten_values,
    list_column,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64,
    stable_argsort,
    find_true_runs,
    sliding_uint64_words,
)
from kithgraph.llm.blocks import BLOCK_BYTES, Block, TextBlocks
from kithgraph.llm.suffix_sort import SuffixSorter

# An anchor with more mentions than this across the corpus is treated as a hot key, as it would skew its bucket.
HOT_ANCHOR_MENTIONS = 1024
SUFFIXES_PER_MENTION = 512
SUFFIX_BATCH_SIZE = 1 << 16
HOT_SUFFIX_BATCH_SIZE = 1 << 18
_CODEC = pa.Codec("zstd")
_MIN_COMPRESSED_BYTES = 512

# Sent to a block: runs of `counts` windows at `starts` are duplicates, and each window in `echoes` is a duplicate
# if the corresponding window in `sources` is.
_MATCH_FIELDS = ["block", "starts", "counts", "echoes", "sources"]
_MATCHES_SCHEMA = "block int, starts array<int>, counts array<int>, echoes array<int>, sources array<int>"
# Sent to a bucket: a block's segments. A negative bucket passes through matches already found within the block.
_SEGMENTS_SCHEMA = f"bucket int, {_MATCHES_SCHEMA}, anchors array<int>, doc_ids array<long>, text binary"
_RESULT_SCHEMA = "text string, kept binary, n_bytes long, spans array<struct<start: long, length: long>>"


class _Segments(NamedTuple):
    """Runs of ``counts`` consecutive windows at block offsets ``starts``. The windows in a run share one anchor."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def at(self, index: np.ndarray | slice) -> _Segments:
        return _Segments(*(column[index] for column in self))

    @staticmethod
    def joined(parts: list[_Segments]) -> _Segments:
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        return _Segments(*map(np.concatenate, zip(empty, *parts)))


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowded_mentions: int = HOT_ANCHOR_MENTIONS,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Substrings are matched against the original input and never cross document boundaries. Adds or overwrites the
    columns ``n_bytes`` (input size), ``spans`` (``start`` and ``length`` of each removed range, in UTF-8 bytes) and
    ``kept`` (remaining bytes). ``text`` becomes the remaining bytes with partial characters dropped; nulls stay null.

    Duplicates within one document, or across rows with the same id, are retained. Null ids sort last. Every input
    row is returned, and empty input gives empty output. A text is never split across blocks, so its task needs
    memory proportional to its length.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    docs = docs.drop("kept", "n_bytes", "spans")
    input_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text", "struct(*) AS rest")
    input_df = input_df.withColumn("rest", input_df["rest"].dropFields("text"))
    blocks = TextBlocks(input_df, block_bytes)
    num_buckets = blocks.count

    def emit_segments(
        block: Block, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        segments = _find_segments(block, min_bytes)
        mentions = lookup_counts(segments.anchors)
        hot_windows, local_matches = _deduplicate_hot_segments(
            block, segments.at(mentions > crowded_mentions), min_bytes
        )
        candidates = _Segments.joined(
            [segments.at((mentions > 1) & (mentions <= crowded_mentions)), hot_windows]
        )
        messages = [
            _build_segment_messages(block, candidates, num_buckets, min_bytes),
            local_matches,
        ]
        return pa.concat_tables(messages, promote_options="default")

    segments_df = blocks.visit_with_counts(
        lambda block: _anchor_mentions(block, min_bytes),
        emit_segments,
        _SEGMENTS_SCHEMA,
    )
    matches_df = segments_df.groupBy("bucket").applyInArrow(
        lambda messages: _find_repeats_in_bucket(messages, min_bytes), _MATCHES_SCHEMA
    )
    schema = StructType([input_df.schema["rest"], *StructType.fromDDL(_RESULT_SCHEMA)])
    deduplicated_df = blocks.deliver(
        matches_df,
        lambda block, matches: _remove_matched_spans(block, matches, min_bytes),
        schema,
    )
    flattened_df = deduplicated_df.select("rest.*", "text", "kept", "n_bytes", "spans")
    output_columns = [*docs.columns, "kept", "n_bytes", "spans"]
    return flattened_df.select(
        *(flattened_df[flattened_df.columns.index(name)] for name in output_columns)
    )


def _find_segments(block: Block, width: int) -> _Segments:
    """Group a block's windows into runs with the same anchor, excluding windows that cross a document boundary."""
    anchor_words = max(1, width // (2 * WORD_BYTES))
    hashes_per_window = width - WORD_BYTES * anchor_words + 1
    is_window = np.ones(len(block.data), bool)
    tail_lengths = np.minimum(np.diff(block.offsets), width - 1)
    is_window[concat_ranges(block.offsets[1:] - tail_lengths, tail_lengths)] = False

    parts = []
    for offset in range(0, len(block.data) - width + 1, SUFFIX_BATCH_SIZE):
        data = block.data[offset : offset + SUFFIX_BATCH_SIZE + width - 1]
        words = (
            sliding_uint64_words(data)[: len(data) - WORD_BYTES + 1] * HASH_MULTIPLIER
        )
        hashes = words = words ^ (words >> 32)
        for word_index in range(1, anchor_words):
            hashes = (
                hashes[:-WORD_BYTES] * HASH_MULTIPLIER
                + words[word_index * WORD_BYTES :]
            )
        anchors = _sliding_minimum(hashes, hashes_per_window)
        starts, counts = find_runs(anchors, is_window[offset : offset + len(anchors)])
        parts.append(
            _Segments(offset + starts, counts, splitmix64(anchors[starts])).at(
                is_window[offset + starts]
            )
        )
    return _Segments.joined(parts)


def _anchor_mentions(block: Block, width: int) -> np.ndarray:
    """Return each document's anchors, each repeated once per ``SUFFIXES_PER_MENTION`` of its suffixes, rounded up."""
    segments = _find_segments(block, width)
    segments = segments.at(stable_argsort(segments.anchors >> 24))
    run_starts, _ = find_runs(
        segments.anchors, np.searchsorted(block.offsets, segments.starts, "right")
    )
    return np.repeat(
        segments.anchors[run_starts],
        -(-np.add.reduceat(segments.counts, run_starts) // SUFFIXES_PER_MENTION),
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _deduplicate_hot_segments(
    block: Block, segments: _Segments, width: int
) -> tuple[_Segments, pa.Table]:
    """Return the first occurrence of each distinct hot window per batch, and the local matches for the rest."""
    sorter = SuffixSorter(block.data, width)
    words = sliding_uint64_words(block.data)
    is_duplicate = np.zeros(len(block.data), bool)
    positions = concat_ranges(segments.starts, segments.counts)
    distinct_windows = []
    same_doc_copies = [positions[:0]]
    sources = [positions[:0]]
    for start in range(0, len(positions), HOT_SUFFIX_BATCH_SIZE):
        batch = positions[start : start + HOT_SUFFIX_BATCH_SIZE]
        order, class_starts = sorter.sort(batch, np.zeros(len(batch), np.int64))
        sorted_positions = batch[order]
        first_positions = np.minimum.reduceat(sorted_positions, class_starts)
        source_positions = np.repeat(
            first_positions, np.diff(class_starts, append=len(order))
        )
        is_later_doc = _doc_ids_at(block, sorted_positions) > _doc_ids_at(
            block, source_positions
        )
        is_duplicate[sorted_positions[is_later_doc]] = True
        is_same_doc_copy = ~is_later_doc & (sorted_positions != source_positions)
        same_doc_copies.append(sorted_positions[is_same_doc_copy])
        sources.append(source_positions[is_same_doc_copy])
        window_hashes = np.zeros(len(first_positions), np.uint64)
        for offset in (*range(0, width - WORD_BYTES, WORD_BYTES), width - WORD_BYTES):
            window_hashes = splitmix64(window_hashes ^ words[first_positions + offset])
        distinct_windows.append(
            _Segments(first_positions, np.ones_like(first_positions), window_hashes)
        )

    match_arrays = [
        *find_true_runs(is_duplicate),
        np.concatenate(same_doc_copies),
        np.concatenate(sources),
    ]
    match_columns = [
        list_column(values.astype(np.int32), [len(values)]) for values in match_arrays
    ]
    key_columns = np.array([-1 - block.number], np.int32), np.array(
        [block.number], np.int32
    )
    return _Segments.joined(distinct_windows), pa.table(
        [*key_columns, *match_columns], ["bucket", *_MATCH_FIELDS]
    )


def _build_segment_messages(
    block: Block, segments: _Segments, num_buckets: int, width: int
) -> pa.Table:
    bucket_ids = ((segments.anchors >> 32) % np.uint64(num_buckets)).astype(np.int32)
    order = stable_argsort(bucket_ids)
    segments, bucket_ids = segments.at(order), bucket_ids[order]
    bucket_starts, lengths = find_runs(bucket_ids)
    sizes = segments.counts + width - 1
    byte_indices = (
        concat_ranges(segments.starts[chunk], sizes[chunk])
        for chunk in bounded_slices(sizes, SUFFIX_BATCH_SIZE)
    )
    text = np.concatenate([block.data[:0], *map(block.data.take, byte_indices)])
    payloads = map(
        _maybe_compress,
        binary_column(
            text, lengths_to_offsets(sizes)[lengths_to_offsets(lengths)]
        ).to_numpy(zero_copy_only=False),
    )
    return pa.table(
        {
            "bucket": bucket_ids[bucket_starts],
            "block": np.full(len(bucket_starts), block.number, np.int32),
            "starts": list_column(segments.starts.astype(np.int32), lengths),
            "counts": list_column(segments.counts.astype(np.int32), lengths),
            "anchors": list_column(segments.anchors.astype(np.int32), lengths),
            "doc_ids": list_column(_doc_ids_at(block, segments.starts), lengths),
            "text": pa.array(payloads, pa.binary()),
        }
    )


def _find_repeats_in_bucket(messages: pa.Table, width: int) -> pa.Table:
    """Sort one bucket of the suffix array in batches of anchors, and return each block's duplicate windows."""
    if messages["bucket"][0].as_py() < 0:
        return messages.select(_MATCH_FIELDS)
    counts = flatten_values(messages["counts"]).astype(np.int64)
    doc_ids = flatten_values(messages["doc_ids"])
    message_offsets = lengths_to_offsets(list_lengths(messages["counts"]))
    text_offsets = lengths_to_offsets(counts + width - 1)
    text = b"".join(
        map(
            _maybe_decompress,
            messages["text"].to_numpy(),
            np.diff(text_offsets[message_offsets]).tolist(),
        )
    )
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), width)

    window_offsets = lengths_to_offsets(counts)
    is_duplicate = np.zeros(window_offsets[-1], bool)
    anchors = flatten_values(messages["anchors"]).view(np.uint32)
    anchor_order = stable_argsort(anchors)
    anchor_starts, anchor_sizes = find_runs(anchors[anchor_order])
    suffix_counts = np.add.reduceat(counts[anchor_order], anchor_starts)
    anchor_offsets = lengths_to_offsets(anchor_sizes)
    for chunk in bounded_slices(suffix_counts, SUFFIX_BATCH_SIZE):
        segment_indices = anchor_order[
            anchor_offsets[chunk.start] : anchor_offsets[chunk.stop]
        ]
        partition_ids = np.repeat(
            np.arange(chunk.stop - chunk.start), suffix_counts[chunk]
        )
        order, class_starts = sorter.sort(
            concat_ranges(text_offsets[segment_indices], counts[segment_indices]),
            partition_ids,
        )
        window_doc_ids = np.repeat(
            doc_ids[segment_indices], counts[segment_indices]
        ).take(order)
        min_doc_ids = np.repeat(
            np.minimum.reduceat(window_doc_ids, class_starts),
            np.diff(class_starts, append=len(order)),
        )
        is_duplicate[
            concat_ranges(
                window_offsets[segment_indices], counts[segment_indices]
            ).take(order)
        ] = (window_doc_ids > min_doc_ids)

    window_to_segment = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    first_windows, run_counts = find_runs(is_duplicate, window_to_segment)
    first_windows, run_counts = (
        first_windows[is_duplicate[first_windows]],
        run_counts[is_duplicate[first_windows]],
    )
    run_segments = window_to_segment[first_windows]
    run_starts = (
        flatten_values(messages["starts"])[run_segments]
        + first_windows
        - window_offsets[run_segments]
    )
    runs_per_message = np.diff(np.searchsorted(run_segments, message_offsets))
    match_columns = [
        list_column(values.astype(np.int32), runs_per_message)
        for values in (run_starts, run_counts)
    ]
    return pa.table(
        [messages["block"], *match_columns, messages["echoes"], messages["sources"]],
        _MATCH_FIELDS,
    )


def _maybe_compress(text: bytes) -> bytes:
    """Compress ``text`` if it meets the size threshold and the result is smaller.

    Text accounts for most of the shuffle data, and Spark's own codec compresses it poorly.
    """
    return (
        min(text, _CODEC.compress(text, asbytes=True), key=len)
        if len(text) >= _MIN_COMPRESSED_BYTES
        else text
    )


def _maybe_decompress(stored: bytes, size: int) -> bytes:
    return (
        stored if len(stored) == size else _CODEC.decompress(stored, size, asbytes=True)
    )


def _remove_matched_spans(block: Block, matches: pa.Table, width: int) -> pa.Table:
    size = len(block.data)
    is_duplicate = _coverage_mask(
        size, flatten_values(matches["starts"]), flatten_values(matches["counts"])
    )
    is_duplicate[flatten_values(matches["echoes"])] = is_duplicate[
        flatten_values(matches["sources"])
    ]
    window_starts, window_counts = find_true_runs(is_duplicate)
    is_removed = _coverage_mask(size, window_starts, window_counts + width - 1)

    boundaries = np.union1d(np.flatnonzero(np.diff(is_removed)) + 1, block.offsets)
    starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    lengths = np.diff(boundaries)[is_removed[boundaries[:-1]]]
    span_offsets = np.searchsorted(starts, block.offsets)
    starts_in_document = starts - np.repeat(block.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts_in_document, lengths], ["start", "length"]
    )
    retained_bytes = binary_column(
        block.data[~is_removed],
        block.offsets - lengths_to_offsets(lengths)[span_offsets],
    )
    texts = [
        doc_bytes.decode(errors="ignore") for doc_bytes in retained_bytes.to_pylist()
    ]
    return pa.table(
        {
            "rest": block.rows["rest"],
            "text": pa.array(
                texts, pa.string(), mask=block.rows["text"].is_null().to_numpy()
            ),
            "kept": retained_bytes,
            "n_bytes": np.diff(block.offsets),
            "spans": list_column(spans, np.diff(span_offsets)),
        }
    )


def _coverage_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is True at positions covered by any of the intervals."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, starts + lengths, np.int32(-1))
    return np.cumsum(deltas, out=deltas)[:-1] > 0


def _doc_ids_at(block: Block, positions: np.ndarray) -> np.ndarray:
    return block.ids[np.searchsorted(block.offsets, positions, "right") - 1]
