"""Tests for cap filters against exhaustive decoding, and embedding deduplication against all-pairs comparison."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from kithgraph.llm import cap_filters, reports
from kithgraph.llm.cap_filters import CapFilters, normalize_rows
from kithgraph.llm.embeddings import find_embedding_duplicates
from tests.brute_force import label_components
from tests.support import assert_same_rows, read_rows, rows_of

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def cluster_by_brute_force(ids, vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    labels = label_components(
        ids, [(ids[i], ids[j], 1) for i, j in zip(*np.nonzero(adjacency))]
    )
    return [
        (n, int(row.sum()) - 1, labels[n], labels[n] == n)
        for n, row in zip(ids, adjacency)
    ]


def test_list_decoding_returns_exactly_the_codewords_above_threshold():
    filters = CapFilters(
        dimension=20, blocks=3, words_per_block=12, height=0.3, codes=1, seed=1
    )
    (scores,) = filters.block_scores(
        normalize_rows(np.random.default_rng(0).standard_normal((50, 20)))
    )
    dot_products = (
        scores[0][:, :, None, None]
        + scores[1][:, None, :, None]
        + scores[2][:, None, None, :]
    )
    expected = np.nonzero(dot_products.reshape(50, -1) >= 0.3)
    assert len(expected[0]) > 100 and set(
        zip(*cap_filters._list_decode(scores, 0.3))
    ) == set(zip(*expected))


@pytest.mark.parametrize(
    "dimension, vector_count", [(3, 100), (64, 50_000), (200, 10**9)]
)
def test_recall_at_threshold_holds_across_dataset_sizes(dimension, vector_count):
    rng = np.random.default_rng(dimension)
    filters = CapFilters.design(
        dimension, vector_count, threshold=0.95, recall=0.99, seed=0
    )
    vectors = normalize_rows(rng.standard_normal((600, dimension)))
    left, right = (
        set(zip(*filters.decode(batch)))
        for batch in (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
    )
    assert len({row for row, _ in left & right}) >= 0.97 * 600


@pytest.mark.parametrize("mean_cosine", [0.5, 0.7])
def test_anisotropic_vectors_yield_few_candidate_pairs_and_high_recall(mean_cosine):
    rng, count = np.random.default_rng(1), 3_000
    mean_vector = normalize_rows(rng.standard_normal(64)) * math.sqrt(
        mean_cosine / (1 - mean_cosine)
    )
    vectors = normalize_rows(mean_vector + rng.standard_normal((count, 64)) / 8)
    filters = CapFilters.design(
        64, count, threshold=0.95, recall=0.999, seed=0, sample=vectors[:1024]
    )
    rows, tile_ids = filters.decode(vectors)
    members = defaultdict(list)
    for row, tile_id in zip(rows.tolist(), tile_ids.tolist()):
        members[tile_id].append(row)
    assert len(
        {pair for tile in members.values() for pair in combinations(tile, 2)}
    ) < 0.01 * math.comb(count, 2)
    similar = zip(*filters.decode(make_vectors_at_cosine(vectors[:600], 0.95, rng)))
    assert (
        len({row for row, tile_id in similar if row in members[tile_id]}) >= 0.99 * 600
    )


@pytest.mark.parametrize("cell_side", [8, 512])
def test_clusters_duplicates_and_chains_match_brute_force(spark, cell_side):
    rng = np.random.default_rng(7)
    base_vectors = normalize_rows(rng.standard_normal((300, 64)))
    clusters = [
        make_vectors_at_cosine(
            np.repeat(base_vectors[[n]], size, axis=0),
            rng.uniform(min_cosine, 1, (size, 1)),
            rng,
        )
        for n, (size, min_cosine) in enumerate([(200, 0.999), (80, 0.94), (40, 0.97)])
    ]
    chain = [base_vectors[3:4]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    borderline = [
        make_vectors_at_cosine(base_vectors[10:40], cosine, rng)
        for cosine in (0.95 + 1e-9, 0.95 - 1e-9)
    ]
    vectors = np.vstack(
        [
            base_vectors,
            *clusters,
            *chain,
            *borderline,
            clusters[1][:20],
            1e200 * base_vectors[50:55],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = spark.createDataFrame(list(zip(ids, vectors.tolist())), SCHEMA)
    result_df = find_embedding_duplicates(
        embeddings_df, recall=0.999_999, cell_side=cell_side
    )
    assert_same_rows(rows_of(result_df), cluster_by_brute_force(ids, vectors))


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    rows = [
        *enumerate(invalid * 2),
        (None, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e-200, 2e-200]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0]), (24, [3.0]), (25, [4.0])]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS fingerprint", "3 AS kept", "4 AS tile"
    )
    singletons = [(n, 0, n, True) for n in [*range(12), None, 22, 23]]
    duplicates = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert_same_rows(
        rows_of(find_embedding_duplicates(embeddings_df)), singletons + duplicates
    )


def test_empty_input_returns_empty_result(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_report_matches_brute_force_on_medium_dataset(spark, medium_dir):
    ids, vectors, _ = zip(*read_rows(medium_dir, "embeddings"))
    assert_same_rows(
        rows_of(reports.embedding_groups(spark, medium_dir)),
        cluster_by_brute_force(ids, np.array(vectors)),
    )
