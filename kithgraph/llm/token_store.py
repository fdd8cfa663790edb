"""Storage for a corpus as one stream of token ids, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables. ``shards`` has one row per run of complete documents, holding their
ids, their lengths and the Re-Pair grammar of their tokens (see ``grammar.py``). ``index`` holds each shard's start
offset in the stream. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from kithgraph.llm.arrays import (
    binary_column,
    bounded_slices,
    list_column,
    lengths_to_offsets,
)
from kithgraph.llm.grammar import Grammar, compress
from kithgraph.llm.tasks import prepare_workers
from kithgraph.llm.tokenizing import TOKEN_ID_DTYPE, encode_documents
from kithgraph.operators.tables import with_prefix_sum

SHARDS_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet binary, left binary, right binary, rule_lengths binary, sequence binary"
)
INDEX_SCHEMA = "shard long, n_tokens long, start long"
# A shard id is the writing task's partition id shifted left by this many bits, plus a per-task sequence number.
_TASK_SHIFT = 32

_DocumentBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 19,
) -> None:
    """Tokenize each row's ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    A shard holds up to ``shard_tokens`` tokens, or a single longer document. Null or empty text is stored as just
    ``end_id``. Null document ids sort first, and rows with duplicate ids are all stored, ordered by text. Other
    columns are ignored, and empty input produces an empty store. A store must not already exist at ``path``.
    """
    spark = docs.sparkSession
    prepare_workers(spark)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_batches = _rebatch_into_shards(
            encode_documents(batches, tokenizer_path, end_id), shard_tokens
        )
        for shard_id, (doc_ids, token_ids, lengths) in enumerate(
            shard_batches, TaskContext.get().partitionId() << _TASK_SHIFT
        ):
            yield _build_shard_row(shard_id, doc_ids, lengths, token_ids)

    input_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sorted_df = input_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    writer = sorted_df.mapInArrow(build_shards, SHARDS_SCHEMA).write.option(
        "parquet.enable.dictionary", "false"
    )
    writer.parquet(f"{path}/shards", compression="none")

    shard_sizes = _read_shards(spark, path).select("shard", "n_tokens")
    index = with_prefix_sum(
        shard_sizes,
        "start",
        col("n_tokens"),
        shiftright("shard", _TASK_SHIFT),
        ["shard"],
    )
    index.write.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    prepare_workers(spark)

    def decompress_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            offsets = lengths_to_offsets(shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_column(Grammar.from_bytes(shard).expand(), offsets),
                }
            )

    shards = _read_shards(spark, path).join(
        _read_index(spark, path).drop("n_tokens"), "shard"
    )
    return shards.mapInArrow(
        decompress_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard.

    Other shards are pruned from the scan, and within a shard only the symbols that overlap the range are expanded.
    """
    prepare_workers(spark)

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            overlap_start = max(start, shard["start"])
            token_ids = Grammar.from_bytes(shard).expand(
                overlap_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [overlap_start], "ids": [token_ids.tobytes()]}
            )

    overlapping = _read_index(spark, path).where(
        f"greatest(start, {start:d}) < least(start + n_tokens, {stop:d})"
    )
    min_shard, max_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
    shards = (
        _read_shards(spark, path)
        .where(col("shard").between(min_shard, max_shard))
        .join(overlapping.drop("n_tokens"), "shard")
    )
    return shards.mapInArrow(decompress_range, "start long, ids binary")


def _rebatch_into_shards(
    encoded_batches: Iterator[_DocumentBatch], shard_tokens: int
) -> Iterator[_DocumentBatch]:
    """Rebatch the output of ``encode_documents`` into shards, filling all but the last as much as possible."""
    doc_ids, token_ids, lengths = (
        pa.array([], pa.int64()),
        np.empty(0, TOKEN_ID_DTYPE),
        np.empty(0, np.int64),
    )
    for batch_doc_ids, batch_token_ids, batch_lengths in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        token_ids, lengths = np.concatenate(
            [token_ids, batch_token_ids]
        ), np.concatenate([lengths, batch_lengths])
        offsets, (*full_chunks, remainder) = lengths_to_offsets(
            lengths
        ), bounded_slices(lengths, shard_tokens)
        yield from (
            (
                doc_ids[chunk],
                token_ids[offsets[chunk.start] : offsets[chunk.stop]],
                lengths[chunk],
            )
            for chunk in full_chunks
        )
        doc_ids, token_ids, lengths = (
            doc_ids[remainder],
            token_ids[offsets[remainder.start] :],
            lengths[remainder],
        )
    if len(lengths):
        yield doc_ids, token_ids, lengths


def _build_shard_row(
    shard_id: int, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> pa.RecordBatch:
    doc_columns = {
        "doc_ids": list_column(doc_ids, [len(lengths)]),
        "doc_lengths": list_column(lengths, [len(lengths)]),
    }
    grammar_columns = {
        name: [content] for name, content in compress(token_ids).to_bytes().items()
    }
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [len(token_ids)],
            **doc_columns,
            **grammar_columns,
        }
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
