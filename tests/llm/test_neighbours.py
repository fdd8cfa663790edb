"""Tests for approximate nearest neighbour search against brute-force exact search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm import neighbours, reports
from kithgraph.llm.neighbours import build_neighbour_graph, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, read_rows, rows_of


def make_embeddings_df(spark, rows, element_type=pa.float32()):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(element_type))}
        )
    )


def find_exact_neighbours(rows, queries, k=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float64)
    results = []
    for query_id, query, *_ in queries:
        distances = np.sqrt(
            np.square(vectors - np.array(query, np.float64)).sum(axis=1)
        )
        nearest = {}
        for index in np.lexsort([ids, distances]):
            if ids[index] != query_id and len(nearest) < k:
                nearest.setdefault(int(ids[index]), float(distances[index]))
        results += [
            (query_id, rank, *entry) for rank, entry in enumerate(nearest.items(), 1)
        ]
    return results


def compute_recall(actual, expected):
    scores = {(row[0], row[2]): row[3] for row in expected}
    hits = [row for row in actual if (row[0], row[2]) in scores]
    assert len(actual) == len(expected) and all(
        math.isclose(row[3], scores[row[0], row[2]]) for row in hits
    )
    return len(hits) / len(expected)


def test_recall_across_blocks_with_duplicates_and_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_NODES", 1_000)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(5_000, 16))
    centre = rng.normal(size=16)
    vectors = np.vstack(
        [
            base_vectors,
            np.tile(base_vectors[0], (3_000, 1)),
            centre + 1e-3 * rng.normal(size=(1_000, 16)),
        ]
    )
    rows = list(enumerate(rng.permutation(vectors).astype(np.float32).tolist()))
    unseen_queries = list(
        enumerate(rng.normal(size=(60, 16)).astype(np.float32).tolist(), start=-60)
    )
    graph = build_neighbour_graph(make_embeddings_df(spark, rows))
    actual = rows_of(
        nearest_neighbours(
            graph, make_embeddings_df(spark, rows[::50] + unseen_queries), beam=32
        )
    )
    assert graph.blocks >= 6 and graph.members.count() == len(rows)
    assert (
        compute_recall(
            [row for row in actual if row[0] >= 0],
            find_exact_neighbours(rows, rows[::50]),
        )
        > 0.98
    )
    assert (
        compute_recall(
            [row for row in actual if row[0] < 0],
            find_exact_neighbours(rows, unseen_queries),
        )
        > 0.95
    )

    nodes = rows_of(graph.nodes)
    nearest = defaultdict(set)
    for node, _, neighbour, _ in find_exact_neighbours(nodes, nodes[::40], k=5):
        nearest[node].add(neighbour)
    adjacency = dict(rows_of(graph.circles, "node", "others"))
    assert (
        np.mean(
            [
                len(expected & set(adjacency[node])) / 5
                for node, expected in nearest.items()
            ]
        )
        > 0.95
    )


def test_recall_for_unseen_queries_across_many_isolated_clusters(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(400, 16))

    def make_noisy_rows(points, first_id):
        return list(
            enumerate(
                (points + 0.02 * rng.normal(size=points.shape))
                .astype(np.float32)
                .tolist(),
                first_id,
            )
        )

    rows = make_noisy_rows(np.repeat(centres, 30, axis=0), 0)
    unseen_queries = make_noisy_rows(centres[:100], -100)
    result_df = nearest_neighbours(
        build_neighbour_graph(make_embeddings_df(spark, rows)),
        make_embeddings_df(spark, unseen_queries),
    )
    assert (
        compute_recall(rows_of(result_df), find_exact_neighbours(rows, unseen_queries))
        > 0.95
    )


def test_handles_ties_edge_case_rows_and_conflicting_columns(spark):
    valid = [(n, [float(n % 4), float(n // 4 % 3), 1.0]) for n in range(40)]
    valid += [
        (5, [9.0, 9.0, 9.0]),
        valid[7],
        (-1, [3.0, 0.0, 0.0]),
        (2**62, [2.0**126, -0.0, 0.0]),
    ]
    invalid = [
        (100, None),
        (101, []),
        (102, [0.0, -0.0, 0.0]),
        (103, [1.0, None, 1.0]),
        (None, [1.0, 1.0, 1.0]),
    ]
    invalid += [(104, [math.nan, 1.0, 1.0]), (105, [1.0, 1.0, -math.inf, 1.0])]
    rows = [*valid[:-2], (-1, [3.0]), valid[-1], *invalid]
    vectors = with_conflicting_columns(make_embeddings_df(spark, rows)).selectExpr(
        "*", "0 AS vector", "0 AS query_id"
    )
    result_df = nearest_neighbours(
        build_neighbour_graph(vectors), vectors.where("NOT vec_id <=> 5")
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(
        rows_of(result_df),
        find_exact_neighbours(
            valid, [row for row in dict(valid).items() if row[0] != 5]
        ),
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_handles_fewer_than_k_candidates(spark, count):
    rows = [(n, [1 + n * 1e-12, 2.0]) for n in range(count)]
    vectors = make_embeddings_df(spark, rows, pa.float64())
    assert_same_rows(
        rows_of(nearest_neighbours(build_neighbour_graph(vectors), vectors)),
        find_exact_neighbours(rows, rows),
    )


def test_recall_on_medium_dataset(spark, medium_dir):
    rows = read_rows(medium_dir, "embeddings")
    expected = find_exact_neighbours(rows, [row for row in rows if row[0] % 100 == 0])
    assert (
        compute_recall(rows_of(reports.nearest_embeddings(spark, medium_dir)), expected)
        >= 0.98
    )
