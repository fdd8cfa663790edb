"""Tests for sequence packing: best fit matches a linear-scan reference and sequences preserve document tokens."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from kithgraph.llm import reports
from kithgraph.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack,
    split_into_pieces,
)
from kithgraph.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, create_df, read_rows


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_assigns_each_item_to_fullest_feasible_bin(seed):
    sizes = np.random.default_rng(seed).integers(0, 101, 300)
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        feasible = [load for load in bin_loads if load + size <= 100]
        bin_loads.append(
            size + (bin_loads.pop(bin_loads.index(max(feasible))) if feasible else 0)
        )
    assert sorted(np.bincount(best_fit_decreasing(sizes, 100)[0], sizes)) == sorted(
        bin_loads
    )


def test_underfull_bins_are_merged_up_the_tree(spark):
    packed = pack(
        spark.range(300).selectExpr("id", "2 AS length"), capacity=600, items_per_node=4
    )
    assert count_sequences(packed.collect(), 600) == 1


def test_tree_packing_is_near_optimal_and_deterministic(spark):
    rng = random.Random(1)
    rows = [
        (n % 2_900, min(512, math.ceil(rng.expovariate(1 / 120)))) for n in range(3_000)
    ]
    items = create_df(spark, rows, "id bigint, length bigint")
    packed = pack(items, 512, items_per_node=128).collect()
    assert sorted(row[:2] for row in packed) == sorted(rows)
    assert (
        count_sequences(packed, 512) <= 1.015 * sum(length for _, length in rows) / 512
    )
    assert sorted(
        pack(items.repartition(5), 512, items_per_node=128).collect()
    ) == sorted(packed)


def test_handles_edge_case_items_and_conflicting_columns(spark):
    items = with_conflicting_columns(
        create_df(
            spark, [(None, None), (1, 0), *[(2, 6)] * 3, (3, 10)], "n int, length int"
        )
    )
    packed = pack(items, 10).collect()
    assert (
        count_sequences(packed, 10) == 4
        and [(row.bin, row.item) for row in packed] == [("clash", "clash")] * 6
    )
    with pytest.raises(ValueError, match="1 items"):
        pack(items, 9)


@pytest.mark.parametrize("data", ["odd_corpus_dir", "medium_dir"])
def test_pieces_match_document_tokens_and_pack_efficiently(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    tokenizer = Tokenizer.from_file(get_tokenizer_path(reports.PACKING_TOKENIZER))
    for doc_id, text, *_ in read_rows(data_dir, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(range(len(token_ids), 0, -2048)[::-1]):
            start = max(0, end - 2048)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    packed = reports.packed_pieces(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in packed], expected)
    assert (
        count_sequences(packed, 2048)
        <= 1.01 * sum(row[3] for row in expected) / 2048 + 1
    )


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(None, "a b c"), (1, None), (1, None), (2, "a b c d e f g h")]
        )
    )
    packed = pack(
        split_into_pieces(
            docs, get_tokenizer_path(reports.PACKING_TOKENIZER), end_id=0, capacity=4
        ),
        4,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert sorted(row.lengths for row in sequences.values()) == [
        [1, 1, 1],
        [4],
        [4],
        [4],
    ]
    for piece in packed.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )


def test_empty_input_returns_empty_result(spark):
    assert reports.packing_layout(documents(spark, [])).isEmpty()
