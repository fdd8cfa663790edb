"""Tests for Merkle manifests against reference trees built level by level."""

import pytest

from kithgraph.llm import manifest as manifests
from kithgraph.llm import merkle_log
from kithgraph.llm.manifest import Manifest, build_manifest, verify_rows, attach_proofs
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.merkle import (
    compute_root_from_proof,
    hash_leaf,
    build_tree_levels,
    build_rows_with_proofs,
)
from tests.support import assert_same_rows, create_df, rows_of

# Synthetic test data: trees of varying sizes. Two of the names sort in opposite orders in UTF-8 and UTF-16.
TREE_SIZES = {"": 1, "-": 2, "1:a": 3, "～": 8, "🦊": 9, "big": 333}
ROWS = make_edge_case_documents() + [
    (1000 * size + n, f"text {n}", lang, None, n or None)
    for lang, size in TREE_SIZES.items()
    for n in range(size)
]
EDGE_CASE_KEY_ROWS = [
    (None, "a", "xa", "web", 1),
    (None, "b", "xa", "web", 1),
    ROWS[40],
    (ROWS[41][0], "other", "big", "", 5),
]


@pytest.fixture(scope="module")
def manifest(spark):
    """Build a manifest with four nodes per builder, so the largest tree needs five tiers."""
    docs = with_conflicting_columns(
        create_df(spark, ROWS + EDGE_CASE_KEY_ROWS, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "0 AS leaf")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merkle_log, "BUILDER_LEVELS", 2)
        return build_manifest(docs)


def plain(row):
    return tuple(
        [tuple(step) for step in value] if isinstance(value, list) else value
        for value in row
    )


def test_log_matches_postorder_traversal(manifest):
    levels = build_tree_levels(
        [
            leaf
            for row, leaf, *_ in build_rows_with_proofs(ROWS + EDGE_CASE_KEY_ROWS)
            if row[2] == "big"
        ]
    )

    def traverse(level, index):
        children = [
            child
            for child in (2 * index, 2 * index + 1)
            if level and child < len(levels[level - 1])
        ]
        return [
            *(node for child in children for node in traverse(level - 1, child)),
            levels[level][index],
        ]

    log_entries = rows_of(manifest.log.where("tree = '3:big'"), "position", "digest")
    assert sorted(log_entries) == list(enumerate(traverse(len(levels) - 1, 0)))


@pytest.mark.parametrize("shared_from", [1, manifests.SHARED_FROM_LEVEL])
def test_every_entry_has_expected_inclusion_proof(manifest, monkeypatch, shared_from):
    monkeypatch.setattr(manifests, "SHARED_FROM_LEVEL", shared_from)
    expected = build_rows_with_proofs(ROWS + EDGE_CASE_KEY_ROWS)
    actual = rows_of(
        attach_proofs(manifest, manifest.entries), "key", "leaf", "subroot", "proof"
    )
    assert_same_rows(
        map(plain, actual),
        [(row[0], leaf, subroot, proof) for row, leaf, subroot, _, proof in expected],
    )
    assert manifest.root == expected[0][3]


def test_reloaded_manifest_verifies_only_original_rows(spark, manifest, tmp_path):
    manifest.write(str(tmp_path))
    original = ROWS[-5]
    # Deliberately corrupt each field in turn, ending with the ID.
    corrupted = [
        (*original[:i], value, *original[i + 1 :])
        for i, value in [(1, "x"), (2, None), (3, ""), (4, 0)]
    ]
    input_df = create_df(
        spark,
        [*ROWS, *EDGE_CASE_KEY_ROWS, *corrupted, (-77, *original[1:])],
        DOCUMENTS_SCHEMA,
    )
    results = verify_rows(Manifest.read(spark, str(tmp_path)), input_df).collect()
    _, leaf, subroot, root, proof = next(
        entry
        for entry in build_rows_with_proofs(ROWS + EDGE_CASE_KEY_ROWS)
        if entry[0] == original
    )
    rejected = [
        (
            original[0],
            leaf,
            subroot,
            root,
            proof,
            compute_root_from_proof(hash_leaf(row), proof),
            False,
        )
        for row in corrupted
    ]
    rejected += [(-77, None, None, root, None, None, False)]
    assert_same_rows([plain(row) for row in results if not row.verified], rejected)
    assert sum(row.verified for row in results) == len(ROWS + EDGE_CASE_KEY_ROWS)


def test_root_is_independent_of_row_order_and_builder_size(spark, manifest):
    shuffled_df = create_df(
        spark, EDGE_CASE_KEY_ROWS + ROWS[::-1], DOCUMENTS_SCHEMA
    ).repartition(5)
    assert build_manifest(shuffled_df).root == manifest.root


def test_single_row_root_equals_leaf_hash(spark):
    docs = create_df(spark, ROWS[:1], DOCUMENTS_SCHEMA)
    leaf = hash_leaf(ROWS[0])
    assert rows_of(verify_rows(build_manifest(docs), docs)) == [
        (ROWS[0][0], leaf, leaf, leaf, [], leaf, True)
    ]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    empty_manifest = build_manifest(create_df(spark, [], DOCUMENTS_SCHEMA))
    assert empty_manifest.root is None
    assert rows_of(
        verify_rows(empty_manifest, create_df(spark, ROWS[:1], DOCUMENTS_SCHEMA)),
        "verified",
    ) == [(False,)]
