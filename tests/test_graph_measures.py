"""Test graph transformations and the large-graph code path for components, triangles, PageRank and message passing."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithgraph import PropertyGraph
from kithgraph.operators import components
from kithgraph.plans import social
from tests import brute_force
from tests.made_up import random_edges
from tests.support import create_graph, create_id_df, read_rows, rows_of

EDGES = random_edges(seed=3, vertices=30, pairs=60) + [
    ("v03", "v03", 2),
    ("v09", "v00", 1),
    ("v09", "v00", 1),
]
VERTEX_IDS = sorted({endpoint for edge in EDGES for endpoint in edge[:2]} | {"alone"})


def build_transition_matrix(ids, edges):
    """Build the damped transition matrix that maps ranks to each vertex's total incoming contribution."""
    weights = np.zeros((len(ids), len(ids)))
    for src, dst, weight in edges:
        weights[ids.index(dst), ids.index(src)] += weight
    out_weights = weights.sum(axis=0)
    return 0.85 * weights / np.where(out_weights > 0, out_weights, 1)


def normalize_ranks(ids, ranks):
    return dict(zip(ids, ranks * len(ids) / ranks.sum()))


def solve_exact_pagerank(ids, edges):
    return normalize_ranks(
        ids,
        np.linalg.solve(
            np.eye(len(ids)) - build_transition_matrix(ids, edges),
            np.full(len(ids), 0.15),
        ),
    )


def test_graph_transformations(spark):
    edges = create_graph(
        spark,
        [("a", "b", 2), ("b", "a", 1), ("b", "b", 1), ("b", "c", 3), ("c", "ghost", 1)],
    ).edges
    graph = PropertyGraph(create_id_df(spark, "abc"), edges).closed()
    assert rows_of(graph.counts()) == [(3, 4)]
    assert sorted(rows_of(graph.simple(F.min("cost")).edges)) == [
        ("a", "b", 1),
        ("b", "c", 3),
    ]
    assert sorted(rows_of(graph.filter_edges("cost = 3").undirected().edges)) == [
        ("b", "c", 3),
        ("c", "b", 3),
    ]
    assert sorted(rows_of(graph.filter_vertices("id <> 'a'").reversed().edges)) == [
        ("b", "b", 1),
        ("c", "b", 3),
    ]
    assert rows_of(graph.without(create_id_df(spark, "b")).counts()) == [(2, 0)]
    with pytest.raises(ValueError, match="'src' and 'dst'"):
        graph.with_edges(edges.drop("dst"))


def test_long_chain_converges_in_few_contraction_rounds(spark, monkeypatch):
    chain = [f"n{i}" for i in random.Random(5).sample(range(10_000), 3_000)]
    edges = [(*pair, 1) for pair in pairwise(chain)]
    seeds, original_leaders = [], components._leaders
    monkeypatch.setattr(
        components,
        "_leaders",
        lambda adjacency, seed: seeds.append(seed) or original_leaders(adjacency, seed),
    )
    labels = components.connected_components(create_graph(spark, edges))
    assert rows_of(components.component_sizes(labels)) == [(min(chain), 3_000)]
    assert len(seeds) <= 8


def test_connected_components_with_hub_vertex(spark, as_on_a_cluster):
    edges = EDGES[:25] + [(f"t{i}", f"t{i + 1}", 1) for i in range(20)]
    graph = create_graph(spark, edges, lone=VERTEX_IDS)
    ids = {endpoint for edge in edges for endpoint in edge[:2]} | set(VERTEX_IDS)
    assert dict(
        rows_of(components.connected_components(graph))
    ) == brute_force.label_components(ids, edges)


def test_weighted_pagerank_ignores_invalid_weights(spark, odd_dir):
    ids = [row[0] for row in read_rows(odd_dir, "users")]
    edges = [
        (src, dst, weight)
        for src, dst, _, weight in read_rows(odd_dir, "friendships")
        if src in ids and dst in ids and weight is not None and 0 < weight < np.inf
    ]
    ranks_df = social.weighted_pagerank_converged(spark, odd_dir)
    assert dict(rows_of(ranks_df)) == pytest.approx(
        solve_exact_pagerank(ids, edges), rel=1e-3
    )
