"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from kithgraph import joins
from kithgraph.llm import jaccard, reports, reports_sql
from kithgraph.llm.blocks import TextBlocks
from kithgraph.llm.jaccard import drop_near_duplicates, jaccard_join
from kithgraph.llm.tiles import select_probes, compare_in_cells, deduplicate_tiles
from tests.brute_force import label_components
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, simulate_executor_loss, rows_of


def get_shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    }


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def make_borderline_texts():
    """Generate near-duplicate groups straddling the similarity thresholds, and a chain with disjoint endpoints."""
    texts = [
        make_near_duplicate(generate_text(size, size), n, n % 5 * size // 90)
        for size in (60, 150, 4_000)
        for n in range(25)
    ]
    words = generate_text("chain", 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    return texts + [" ".join(words[:length]) for length in range(1, 40)]


@pytest.mark.parametrize("data", ["odd_corpus_dir", "medium_dir"])
def test_groups_match_reference_sql(request, spark, data):
    data_dir = request.getfixturevalue(data)
    groups = reports.near_duplicate_groups(spark, data_dir)
    assert_matches_corpus_sql(groups, data_dir, reports_sql.NEAR_DUPLICATE_GROUPS)


@pytest.mark.parametrize(
    "threshold, width, broadcast_rows",
    [(0.8, 5, joins.MAX_BROADCAST_ROWS), (0.9, 2, 0)],
)
def test_matches_brute_force_with_small_blocks_and_cells_despite_executor_loss(
    spark, monkeypatch, threshold, width, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    materialize = jaccard.materialize
    monkeypatch.setattr(
        jaccard,
        "materialize",
        lambda df: simulate_executor_loss(spark) or materialize(df),
    )
    monkeypatch.setattr(jaccard, "PARTNER_GROWTH", 2)
    rows = [(n * 37 % 211, text) for n, text in enumerate(make_borderline_texts())]
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b, 1)
        for a, b in combinations(shingles, 2)
        if jaccard_similarity(shingles[a], shingles[b]) >= threshold
    ]
    labels = label_components(shingles, edges)
    result = jaccard_join(
        documents(spark, rows), threshold, width, block_bytes=30_000, cell_side=4
    )
    assert_same_rows(
        rows_of(result.documents),
        [(doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles],
    )
    assert all(
        score == jaccard_similarity(shingles[src], shingles[dst]) >= threshold
        for src, dst, score in rows_of(result.links)
    )


@pytest.mark.parametrize("changes", [1, 6])
def test_large_near_duplicate_group_is_linked_through_original(spark, changes):
    original = generate_text("hot", 300)
    result = jaccard_join(
        documents(
            spark,
            [
                (n, make_near_duplicate(original, n, changes * (n < 600)))
                for n in range(1_200)
            ],
        )
    )
    assert set(rows_of(result.documents, "component_id")) == {(0,)}
    assert sorted(rows_of(result.links, "src", "dst")) == [(n, 600) for n in range(600)]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (8, None),
        (9, None),
        (2, text_b),
        (1, text_b.upper()),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, 5, 5, 8, 9, 1]
    )


def test_id_with_two_texts_merges_both_duplicate_groups(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    result = jaccard_join(
        documents(
            spark,
            [
                (3, text_a),
                (5, text_a),
                (5, text_b),
                (5, text_b.upper()),
                (7, text_b),
                (9, "x"),
            ],
        )
    )
    assert sorted(rows_of(result.documents, "doc_id", "component_id")) == [
        (3, 3),
        *[(5, 3)] * 3,
        (7, 3),
        (9, 9),
    ]


def test_keeps_tiles_that_differ_only_in_a_duplicate_id(spark):
    postings = [(1, 5), (1, 5), (1, 7), (2, 6), (2, 6), (2, 7), (3, 7), (3, 6), (3, 6)]
    assert set(
        rows_of(
            deduplicate_tiles(create_df(spark, postings, "tile bigint, id bigint")),
            "tile",
        )
    ) == {(1,), (2,)}


def test_texts_with_skewed_id_are_distributed_across_blocks(spark):
    blocks = TextBlocks(
        documents(
            spark, [(n if n % 3 else 0, generate_text(n, 20)) for n in range(3_000)]
        ),
        20_000,
    )
    sizes = rows_of(
        blocks.visit(lambda block: pa.table({"size": [len(block.ids)]}), "size long")
    )
    assert max(sizes)[0] < 2 * 3_000 / blocks.count


def test_empty_input_returns_empty_result(spark):
    result = jaccard_join(documents(spark, []))
    assert result.documents.isEmpty() and result.links.isEmpty()


def test_each_probe_member_pair_is_compared_once_in_a_bounded_cell(spark):
    def emit_pairs(cells):
        rows = cells.to_pylist()
        sizes = Counter(row["cell"] for row in rows)
        pairs = [
            (a, b)
            for a in rows
            for b in rows
            if a["cell"] == b["cell"] and a["as_probe"] and not b["as_probe"]
        ]
        columns = zip(*[(a["id"], b["id"], sizes[a["cell"]]) for a, b in pairs])
        yield from (
            [pa.record_batch(list(map(pa.array, columns)), ["probe", "member", "size"])]
            if pairs
            else []
        )

    members = [(1, n, max(n, 69)) for n in range(100)] + [(2, n, 0) for n in range(50)]
    probed_df = select_probes(
        create_df(spark, members, "tile bigint, id bigint, party bigint")
    )
    comparisons = rows_of(
        compare_in_cells(
            probed_df, emit_pairs, "probe long, member long, size long", cell_side=10
        )
    )
    assert sorted(row[:2] for row in comparisons) == [
        (probe, member) for probe in range(70, 100) for member in range(100)
    ]
    assert max(row[2] for row in comparisons) < 40
