"""Test suffix sorting against ``sorted`` and passage removal against a brute-force sliding-window reference."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from kithgraph.llm import reports
from kithgraph.llm.substrings import remove_repeated_passages
from kithgraph.llm.suffix_sort import SuffixSorter
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, read_rows, rows_of


def remove_spans_by_brute_force(rows, width=50):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    encoded = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(encoded, reverse=True):
        min_rank_by_window |= {
            data[start : start + width]: rank for start in range(len(data) - width + 1)
        }
    for (doc_id, _), (rank, data) in zip(rows, encoded):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                removal_mask[start : start + width] = b"x" * width
        spans = [
            (match.start(), len(match[0])) for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def run_span_removal(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], row.kept)
        for row in rows
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(strategies.integers(0, 2**32), strategies.integers(2, 90))
def test_suffixes_are_sorted_into_equivalence_classes(seed, depth):
    rng = random.Random(seed)
    phrases = [
        bytes(rng.choices(b"\x00a\x80\xff", k=rng.randint(1, 40)))
        for _ in range(rng.randint(1, 5))
    ]
    data = b"".join(rng.choices(phrases, k=30))
    positions = np.arange(max(0, len(data) - depth + 1))
    sections = positions % (seed % 3 + 1)
    order, class_starts = SuffixSorter(np.frombuffer(data, np.uint8), depth).sort(
        positions, sections
    )
    keys = [
        (sections[position], data[position : position + depth]) for position in order
    ]
    assert sorted(order) == list(positions) and keys == sorted(keys)
    assert class_starts.tolist() == [
        i for i, key in enumerate(keys) if not i or key != keys[i - 1]
    ]


@pytest.mark.parametrize("crowded_mentions", [1, 5, 10**6])
def test_edge_case_documents_match_brute_force_across_blocks(spark, crowded_mentions):
    rows = [row[:2] for row in make_edge_case_documents()]
    rows += [
        (1_000, rows[-1][1]),
        (1_001, "a" * 300_000),
        (None, rows[-2][1]),
        *[(1_002, generate_text("twice", 40))] * 2,
    ]
    actual = run_span_removal(
        documents(spark, rows), block_bytes=50_000, crowded_mentions=crowded_mentions
    )
    assert_same_rows(actual, remove_spans_by_brute_force(rows))


@pytest.mark.parametrize("width", [8, 21, 64])
def test_custom_min_bytes_matches_brute_force_on_repetitive_text(spark, width):
    rng = random.Random(width)
    phrases = [generate_text(n, rng.randint(1, 9), "yb") for n in range(12)]
    rows = [(n, "".join(rng.choices(phrases, k=rng.randrange(12)))) for n in range(80)]
    actual = run_span_removal(
        documents(spark, rows), min_bytes=width, crowded_mentions=20
    )
    assert_same_rows(actual, remove_spans_by_brute_force(rows, width))


def test_fifty_byte_matches_respect_document_boundaries_and_preserve_other_columns(
    spark,
):
    passage = generate_text(5, 30)[:49]
    rows = [(1, passage + "é"), (2, f"<{passage}è>"), (3, passage), (4, "é"), (5, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_repeated_passages(docs)
    assert sorted(
        (row.doc_id, row.text, row.kept, row.block) for row in deduplicated_df.collect()
    ) == [
        (1, passage + "é", (passage + "é").encode(), "clash"),
        (2, "<>", b"<\xa8>", "clash"),
        (3, passage, passage.encode(), "clash"),
        (4, "é", "é".encode(), "clash"),
        (5, None, b"", "clash"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_passage_digests_match_brute_force_and_scan_input_once(spark, small_dir):
    digests_df = reports.repeated_passage_digests(spark, small_dir)
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in remove_spans_by_brute_force(
            [row[:2] for row in read_rows(small_dir, "documents")]
        )
    ]
    assert_same_rows(rows_of(digests_df), expected)
    assert (
        get_executed_plan(digests_df).partition("Initial Plan")[0].count("FileScan")
        == 1
    )
