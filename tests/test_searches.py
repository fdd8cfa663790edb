"""Tests that compare path searches with brute-force enumeration, using the code path for large graphs with hubs."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kithgraph.operators import frontier, paths
from kithgraph.operators.brokerage import compute_pair_dependencies
from kithgraph.operators.dominators import find_dominators
from kithgraph.operators.frontier import build_per_id_searches
from kithgraph.operators.reach import count_sources_by_distance
from kithgraph.plans import introductions, introductions_sql
from tests import brute_force
from tests.made_up import random_edges
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_graph,
    create_id_df,
    simulate_executor_loss,
    rows_of,
)

TAIL_EDGES = [(f"t{i}", f"t{i + 1}", 1) for i in range(9)] + [
    ("v05", "t0", 1),
    ("v01", "t7", 20),
]
EDGES = random_edges(seed=1, vertices=24, pairs=40) + TAIL_EDGES
ARCS = brute_force.build_adjacency(EDGES)
ORIGINS = ["v00", "v05", "v11", "t9", "alone"]
TARGETS = ["v02", "v05", "v17", "v23", "t4", "t7", "alone"]
ALL_PATHS = {
    (origin, target): simple_paths
    for origin in ORIGINS
    for target, simple_paths in brute_force.enumerate_simple_paths(
        ARCS, origin, 6
    ).items()
    if target in TARGETS
}

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def graph(spark):
    return create_graph(spark, EDGES, lone=["alone"]).undirected()


@pytest.fixture
def origins(spark):
    return create_id_df(spark, ORIGINS)


@pytest.fixture
def targets(spark):
    return create_id_df(spark, TARGETS)


def test_shortest_paths(graph, origins, targets):
    result_df = paths.shortest_paths(graph, build_per_id_searches(origins), targets)
    expected = [
        (*pair, *min(entry[1:] for entry in candidates))
        for pair, candidates in ALL_PATHS.items()
    ]
    assert_same_rows(rows_of(result_df, "origin", "id", "hops", "path"), expected)


def test_cheapest_paths_respect_hop_limit(graph, origins, targets):
    result_df = paths.cheapest_paths(
        graph, build_per_id_searches(origins), "cost", targets
    )
    expected = [(*pair, *candidates[0]) for pair, candidates in ALL_PATHS.items()]
    assert_same_rows(
        rows_of(result_df, "origin", "id", "total", "hops", "path"), expected
    )
    assert (
        ALL_PATHS["v05", "t7"][0][0]
        > brute_force.compute_min_costs(ARCS, "v05", 8)["t7"]
    )


def test_cheapest_path_can_traverse_shortest_path_edge_in_reverse(spark):
    graph = create_graph(
        spark, [("o", "a", 9), *((*pair, 1) for pair in ["ab", "ox", "xy", "yb"])]
    ).undirected()
    result_df = paths.shortest_paths_with_min_cost(
        graph, create_id_df(spark, "o"), "cost", create_id_df(spark, "ab"), max_hops=4
    )
    assert sorted(rows_of(result_df, "id", "path", "total")) == [
        ("a", ["o", "a"], 4),
        ("b", ["o", "a", "b"], 3),
    ]


def test_multi_job_search_survives_executor_loss(spark, graph, monkeypatch):
    materialize = frontier.materialize_measured
    monkeypatch.setattr(
        frontier,
        "materialize_measured",
        lambda df, **metrics: simulate_executor_loss(spark)
        or materialize(df, **metrics),
    )
    result_df = paths.cheapest_paths(
        graph, create_id_df(spark, ["v05"]), "cost", max_hops=8
    )
    simulate_executor_loss(spark)
    assert dict(rows_of(result_df, "id", "total")) == brute_force.compute_min_costs(
        ARCS, "v05", 8
    )


def test_count_shortest_paths(graph, origins, targets):
    result_df = paths.count_shortest_paths(
        graph, build_per_id_searches(origins), "cost", targets
    )
    shortest = {
        pair: brute_force.filter_shortest_paths(candidates)
        for pair, candidates in ALL_PATHS.items()
    }
    expected = [
        (*pair, len(candidates), *candidates[0])
        for pair, candidates in shortest.items()
    ]
    assert_same_rows(
        rows_of(result_df, "origin", "id", "path_count", "total", "hops", "path"),
        expected,
    )


def test_all_shortest_paths_follow_direction_and_ignore_parallel_edges(spark):
    edges = [
        "ab",
        "ab",
        "ac",
        "bd",
        "cd",
        "de",
        "df",
        "ez",
        "fz",
        "za",
        "ey",
        "yz",
        "xd",
    ]
    graph = create_graph(spark, [(*edge, 1) for edge in edges])
    result_df = paths.all_shortest_paths(
        graph, create_id_df(spark, ["a"]), create_id_df(spark, ["z", "x"])
    )
    assert sorted("".join(row.path) for row in result_df.collect()) == [
        "abdez",
        "abdfz",
        "acdez",
        "acdfz",
    ]
    assert paths.all_shortest_paths(
        graph, create_id_df(spark, ["a"]), create_id_df(spark, ["z"]), max_hops=3
    ).isEmpty()


def test_count_sources_by_distance_at_64_bit_word_boundaries(spark, graph):
    indices = {
        "v01": -(2**63),
        "v02": -1,
        "v03": 0,
        "v05": 63,
        "v06": 64,
        "v07": 65,
        "t3": 2**63 - 1,
    }
    result_df = count_sources_by_distance(
        graph,
        create_df(spark, list(indices.items()), "id string, number bigint"),
        max_hops=3,
    )
    counts, min_indices = Counter(), {}
    for source, index in indices.items():
        for vertex_hops in brute_force.compute_hop_distances(ARCS, source).items():
            if vertex_hops[1] <= 3:
                counts[vertex_hops] += 1
                min_indices.setdefault(vertex_hops, index)
    totals_df = result_df.groupBy("id", "hops").agg(
        F.sum("source_count"), F.min("least_number")
    )
    assert_same_rows(
        rows_of(totals_df), [(*key, counts[key], min_indices[key]) for key in counts]
    )


@pytest.mark.parametrize("max_hops", [1, 3, 6])
def test_pair_dependencies_match_brute_force_betweenness(
    graph, origins, targets, max_hops
):
    expected = [
        (origin, *dependency)
        for origin in ORIGINS
        for dependency in brute_force.compute_betweenness(
            ARCS, origin, TARGETS, max_hops
        ).items()
    ]
    assert_same_rows(
        rows_of(compute_pair_dependencies(graph, origins, targets, max_hops)), expected
    )


def test_tried_chain_review_matches_sql_for_all_failure_types(spark, odd_dir):
    review_df = introductions.tried_chain_review(spark, odd_dir).drop("best_path")
    assert_matches_sql(review_df, odd_dir, introductions_sql.TRIED_CHAIN_VERDICTS)


@pytest.mark.parametrize("max_hops", [2, 6])
def test_dominators_are_vertices_whose_removal_makes_target_unreachable(
    spark, graph, max_hops
):
    def get_reachable(removed):
        adjacency = brute_force.build_adjacency(
            (a, b, 1) for a in ARCS for b in ARCS[a] if removed not in (a, b)
        )
        sources = {"v05", "v07"} - {removed}
        return {
            target
            for source in sources
            for target in brute_force.compute_min_costs(adjacency, source, max_hops)
        }

    expected = [
        (target, vertex)
        for vertex in ARCS
        for target in get_reachable(None) - get_reachable(vertex) - {vertex}
    ]
    assert_same_rows(
        rows_of(
            find_dominators(
                graph, create_id_df(spark, ["v05", "v07"]), graph.vertices, max_hops
            )
        ),
        expected,
    )


def test_rejects_negative_costs(spark):
    with pytest.raises(PySparkException, match="must not be negative"):
        paths.cheapest_paths(
            create_graph(spark, [("a", "b", -1)]),
            create_id_df(spark, ["a"]),
            "cost",
            max_hops=1,
        )


def test_rejects_edge_attribute_that_collides_with_state_column(graph, origins):
    with pytest.raises(ValueError, match="total"):
        paths.cheapest_paths(
            graph.select_edges(col("cost").alias("total")), origins, "total"
        )
