"""Count a corpus's padded word windows (n-grams) without shuffling one row per window.

Most windows occur once, and as Spark rows they would be over ten times the size of the corpus. Instead, tasks
pre-aggregate their windows and shuffle them in compressed packets, routing each window to the bucket of its shortest
prefix that is not a hot key (``crowded``). A bucket receives every window with that prefix, so it can identify the
suffixes that belong to no frequent phrase. Replacing those with padding merges most windows while preserving the count
of every frequent prefix.

If every task wrote to every bucket, packets would shrink as the corpus grows. The shuffle therefore runs in stages,
each resolving one more digit of the bucket number: after a stage, a window is in the correct range of ``span`` buckets.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from xxhash import xxh3_64_intdigest

from kithgraph.llm.arrays import (
    HASH_MULTIPLIER,
    binary_column,
    bounded_slices,
    get_binary_buffers,
    find_runs,
    splitmix64,
    stable_argsort,
)
from kithgraph.llm.tasks import free_worker_memory, compute_group_count, prepare_workers

# Windows never cross these characters.
CLAUSE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
# Bytes of input text per bucket. A prefix is hot if it starts about a tenth as many windows as a bucket holds.
BUCKET_BYTES = 3 << 20
# Sampling interval for detecting hot prefixes, and the maximum number kept. These only affect load balancing.
TEXTS_PER_SAMPLE, MAX_CROWDED = 32, 1 << 18
# Maximum number of destination buckets per task.
MAX_FAN_OUT = 256

_PACKETS_SCHEMA = "bucket long, lang string, words binary, copies binary, places binary"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{CLAUSE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(CLAUSE_DELIMITERS),
)


def word_column_names(width: int) -> list[str]:
    return [f"word_{i}" for i in range(width)]


def window_counts(
    texts: DataFrame, width: int, min_count: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Count the windows starting at each word of ``text``, returning ``lang``, ``word_column_names`` and ``copies``.

    Words are null past the end of the clause, and may be null once the prefix occurs fewer than ``min_count`` times.
    """
    spark = texts.sparkSession
    prepare_workers(spark)
    buckets = compute_group_count(
        spark,
        texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0],
        bucket_bytes,
    )
    sample = texts.where(f"pmod(xxhash64(text), {TEXTS_PER_SAMPLE}) = 0")
    partial_counts = sample.mapInArrow(
        partial(_count_repeated_prefixes, width, bucket_bytes),
        "prefix long, copies long",
    )
    prefix_counts = partial_counts.groupBy("prefix").agg(
        F.sum("copies").alias("copies")
    )
    prefix_counts = prefix_counts.where(
        col("copies") * TEXTS_PER_SAMPLE > bucket_bytes / 64
    ).orderBy(desc("copies"))
    crowded = np.array(
        [row.prefix for row in prefix_counts.limit(MAX_CROWDED).collect()], np.int64
    )

    buckets, *spans = _plan_shuffle_spans(buckets)
    packets = texts.mapInArrow(
        partial(_partition_windows, width, bucket_bytes, crowded, buckets, spans[0]),
        _PACKETS_SCHEMA,
    )
    for span, next_span in pairwise(spans):
        packets = packets.groupBy("bucket").applyInArrow(
            _make_repartitioner(width, span, next_span), _PACKETS_SCHEMA
        )
    schema = ", ".join(
        [
            *(f"{name} string" for name in ["lang", *word_column_names(width)]),
            "copies long",
        ]
    )
    return packets.groupBy("bucket").applyInArrow(
        lambda group: _prune_infrequent_windows(group, width, crowded, min_count),
        schema,
    )


def _plan_shuffle_spans(buckets: int) -> list[int]:
    """Return the rounded-up bucket count, then the span after each stage. Uses two stages, or more if fan-out requires."""
    num_stages = next(n for n in count(2) if MAX_FAN_OUT**n >= buckets)
    fan_out = min(MAX_FAN_OUT, math.ceil(buckets ** (1 / num_stages)))
    return [fan_out**remaining for remaining in range(num_stages, -1, -1)]


class _Windows(NamedTuple):
    """Dictionary-encoded windows. ``codes[0]`` indexes ``langs``; the rest index ``words``, whose first entry is empty."""

    langs: pa.Array
    words: pa.Array
    codes: list[np.ndarray]
    copies: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, width: int) -> _Windows:
        data, offsets = get_binary_buffers(batch["text"])
        texts = binary_column(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
        clauses = pc.split_pattern(texts, b"\n")
        tokens = pc.split_pattern(clauses.flatten(), b" ")
        words, codes = _dictionary_encode(tokens.flatten())
        clause_ids, codes = (
            pc.list_parent_indices(tokens).to_numpy()[codes > 0],
            codes[codes > 0],
        )
        langs = batch["lang"].dictionary_encode()
        columns = [
            langs.indices.take(pc.list_parent_indices(clauses))
            .to_numpy()
            .take(clause_ids)
        ]
        for shift in range(width):
            lead_codes, lead_clause_ids = (
                np.pad(column, (0, shift))[shift:] for column in (codes, clause_ids)
            )
            columns.append(lead_codes * (lead_clause_ids == clause_ids))
        return cls(langs.dictionary, words, columns, np.ones(len(codes), np.int64))

    @classmethod
    def of_packets(cls, packets: pa.Table, width: int) -> _Windows:
        langs, lang_codes, copies = _decode_packet_counts(packets)
        words, codes = _dictionary_encode(
            pc.split_pattern(
                pa.array([b"".join(_decompress_packets(packets["words"]))]), b" "
            ).flatten()[:-1]
        )
        return cls(
            langs,
            words,
            [lang_codes, *codes.reshape(-1, width).T],
            copies.astype(np.int64),
        )

    def distinct(self) -> _Windows:
        keys = list(map(str, range(len(self.codes))))
        table = pa.table([*self.codes, self.copies], [*keys, "copies"])
        sums = table.group_by(keys, use_threads=False).aggregate([("copies", "sum")])
        return self._replace(
            codes=[sums[key].to_numpy() for key in keys],
            copies=sums["copies_sum"].to_numpy(),
        )

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield the hashes of every window's language and prefix, for each prefix length starting at one word."""
        word_hashes = _hash_values(self.words)
        hashes = _hash_values(self.langs).take(self.codes[0])
        for word_codes in self.codes[1:]:
            hashes = splitmix64(hashes * HASH_MULTIPLIER + word_hashes.take(word_codes))
            yield hashes.view(np.int64)


def _extract_windows(
    width: int, slice_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Windows]:
    """Yield windows for ``slice_bytes`` of text at a time, buffering smaller input batches."""
    free_worker_memory()
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        *full_slices, remainder = bounded_slices(
            pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(), slice_bytes
        )
        yield from (
            _Windows.of_texts(rows[row_slice], width) for row_slice in full_slices
        )
        pending = [rows[remainder]]
    yield from (_Windows.of_texts(rows, width) for rows in pending)


def _count_repeated_prefixes(
    width: int, slice_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for windows in _extract_windows(width, slice_bytes, batches):
        for hashes in windows.prefix_hashes():
            prefixes, copies = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"prefix": prefixes, "copies": copies}).filter(
                copies > 1
            )


def _partition_windows(
    width: int,
    slice_bytes: int,
    crowded: np.ndarray,
    buckets: int,
    span: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run the first shuffle stage. Intermediate buckets depend on the partition, not the slice, so retries route identically."""
    partition_id = TaskContext.get().partitionId()
    for windows in map(
        _Windows.distinct, _extract_windows(width, slice_bytes, batches)
    ):
        *shorter_prefix_hashes, routing_hashes = windows.prefix_hashes()
        for hashes in reversed(shorter_prefix_hashes):
            routing_hashes = np.where(_is_in(hashes, crowded), routing_hashes, hashes)
        range_ids, places = np.divmod(routing_hashes % buckets, span)
        packet_keys = (range_ids * span + partition_id % span) * len(
            windows.langs
        ) + windows.codes[0]
        # Sort windows with the same first word together to improve compression.
        order = stable_argsort(
            (packet_keys * span + places) * len(windows.words) + windows.codes[1]
        )
        word_columns = [
            windows.words.take(codes.take(order)) for codes in windows.codes[1:]
        ]
        numeric_columns = (
            column.take(order) for column in (packet_keys, windows.copies, places)
        )
        yield _encode_packets(
            windows.langs,
            pc.binary_join_element_wise(*word_columns, b"", b" "),
            *numeric_columns,
            span,
        )


def _make_repartitioner(
    width: int, span: int, next_span: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a later shuffle stage, which repartitions windows by ``places`` without decoding their words."""

    def repartition(packets: pa.Table) -> pa.Table:
        bucket_id = packets["bucket"][0].as_py()
        langs, lang_codes, copies = _decode_packet_counts(packets)
        data = np.frombuffer(b"".join(_decompress_packets(packets["words"])), np.uint8)
        serialized = binary_column(
            data, np.append(0, np.flatnonzero(data == ord(" "))[width - 1 :: width] + 1)
        )
        places = np.frombuffer(
            b"".join(_decompress_packets(packets["places"])),
            np.min_scalar_type(span - 1),
        )
        range_ids, places = np.divmod(places.astype(np.int64), next_span)
        packet_keys = (
            bucket_id - bucket_id % span + range_ids * next_span + bucket_id % next_span
        ) * len(langs) + lang_codes
        order = stable_argsort(packet_keys)
        return pa.table(
            _encode_packets(
                langs,
                *(
                    column.take(order)
                    for column in (serialized, packet_keys, copies, places)
                ),
                next_span,
            )
        )

    return repartition


def _encode_packets(
    langs: pa.Array,
    serialized: pa.Array,
    packet_keys: np.ndarray,
    copies: np.ndarray,
    places: np.ndarray,
    span: int,
) -> pa.RecordBatch:
    """Compress windows into one row per packet key (destination bucket and language). Input must be sorted by that key.

    ``serialized`` windows have a space after each word, including padding. ``places`` are bucket offsets within the range.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    data, offsets = get_binary_buffers(serialized)
    starts = find_runs(packet_keys)[0]
    bounds = np.append(starts, len(packet_keys))

    def compress_slices(values: np.ndarray, slice_bounds: np.ndarray) -> pa.Array:
        return pa.array(
            [
                compress(values[start:end])
                for start, end in pairwise(slice_bounds.tolist())
            ],
            pa.binary(),
        )

    return pa.record_batch(
        {
            "bucket": packet_keys.take(starts) // len(langs),
            "lang": langs.take(packet_keys.take(starts) % len(langs)),
            "words": compress_slices(data, offsets.take(bounds)),
            "copies": compress_slices(copies.astype(np.uint32), bounds),
            "places": compress_slices(
                places.astype(np.min_scalar_type(span - 1)), bounds
            ),
        }
    )


def _decompress_packets(column: pa.ChunkedArray) -> Iterator[bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(packet.as_buffer()) for packet in column)


def _decode_packet_counts(packets: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the packets' language dictionary, and each window's language code and count."""
    copies = [
        np.frombuffer(packet, np.uint32)
        for packet in _decompress_packets(packets["copies"])
    ]
    langs = packets["lang"].combine_chunks().dictionary_encode()
    return (
        langs.dictionary,
        np.repeat(langs.indices.to_numpy(), list(map(len, copies))),
        np.concatenate(copies),
    )


def _prune_infrequent_windows(
    packets: pa.Table, width: int, crowded: np.ndarray, min_count: int
) -> pa.Table:
    """Truncate a bucket's windows to their longest frequent prefix. Hash collisions can only reduce pruning."""
    free_worker_memory()
    windows = _Windows.of_packets(packets, width)
    words = windows.words
    lang_codes = windows.codes[0]
    word_codes = np.stack(windows.codes[1:])
    lengths = np.zeros(len(lang_codes), np.int32)
    for length, hashes in enumerate(windows.prefix_hashes(), start=1):
        prefix_codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_frequent = (np.bincount(prefix_codes, windows.copies) >= min_count).take(
            prefix_codes
        )
        lengths[is_frequent | _is_in(hashes, crowded)] = length
    pruned = windows._replace(
        codes=[lang_codes, *(word_codes * (np.arange(width)[:, None] < lengths))]
    ).distinct()
    columns = [
        words.take(pa.array(codes, mask=codes == 0)).cast(pa.string())
        for codes in pruned.codes[1:]
    ]
    return pa.table(
        [pruned.langs.take(pruned.codes[0]), *columns, pruned.copies],
        ["lang", *word_column_names(width), "copies"],
    )


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a dictionary of distinct words, with the empty word first, and each input word's index into it."""
    encoded = pa.concat_arrays([pa.array([b""]), words]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, values.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint64,
    )


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(hashes, pa.array(value_set)).to_numpy(zero_copy_only=False)
