"""Test that large-graph searches bucket their state to avoid shuffles and delete stale state from disk."""

import re

import pyarrow.parquet as pq
import pytest

from kithgraph.operators import adjacency, buckets, paths
from kithgraph.operators.frontier import build_per_id_searches
from tests.support import (
    assert_same_rows,
    create_graph,
    create_id_df,
    get_executed_plan,
    rows_of,
)

RING_EDGES = [(f"v{i}", f"v{(i + 1) % 120}", 1) for i in range(120)]


@pytest.fixture
def ring(spark):
    return create_graph(spark, RING_EDGES).undirected()


@pytest.fixture
def start(spark):
    return create_id_df(spark, ["v0"])


@pytest.fixture
def without_shuffled_states(as_on_a_cluster, monkeypatch):
    """Assert that the test persists search states after the initial seed state, and that none of them shuffles."""
    original_keep = adjacency.Adjacency.keep
    plans = []
    monkeypatch.setattr(
        adjacency.Adjacency,
        "keep",
        lambda *args: plans.append(get_executed_plan(args[1])) or original_keep(*args),
    )
    yield
    assert plans[1:] and not any(re.search(r"\bExchange ", plan) for plan in plans[1:])


def test_search_cleans_up_intermediate_state(
    spark, ring, start, as_on_a_cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "kithgraph.scratch.shared_folder", lambda spark: f"file:{tmp_path}"
    )
    initial_table_count = spark.sql("SHOW TABLES").count()
    assert paths.cheapest_paths(ring, start, "cost", max_hops=3).count() == 7
    scratch_tables = tmp_path.glob("kithgraph-scratch-*")
    assert (
        sum(
            any(
                "path" in pq.read_schema(file).names for file in table.glob("*.parquet")
            )
            for table in scratch_tables
        )
        == 1
    )
    assert spark.sql("SHOW TABLES").count() == initial_table_count


def test_wide_frontier_over_hubs_matches_small_graph_mode(request, spark, monkeypatch):
    graph = create_graph(
        spark, RING_EDGES + [("hub", f"v{i}", 1 + i % 3) for i in range(0, 120, 2)]
    ).undirected()
    searches = build_per_id_searches(create_id_df(spark, ["v1", "hub"]))
    targets = create_id_df(spark, ["hub", "v1", "v3", "v61"])
    expected = rows_of(paths.cheapest_paths(graph, searches, "cost", targets, 4))
    request.getfixturevalue("as_on_a_cluster")
    monkeypatch.setattr(buckets, "MIN_ROWS_PER_FILE", 0)
    assert len(expected) == 8
    assert_same_rows(
        rows_of(paths.cheapest_paths(graph, searches, "cost", targets, 4)), expected
    )


def test_cheapest_paths_to_targets(spark, ring, start, without_shuffled_states):
    paths_df = paths.cheapest_paths(
        ring, start, "cost", create_id_df(spark, ["v2", "v3"]), 2
    )
    assert rows_of(paths_df) == [("v2", 2, 2, ["v0", "v1", "v2"])]


def test_shortest_paths_from_every_vertex(ring, without_shuffled_states):
    assert paths.shortest_paths(
        ring, build_per_id_searches(ring.vertices), max_hops=2
    ).count() == 5 * len(RING_EDGES)


def test_fractional_costs(ring, start, without_shuffled_states):
    paths_df = paths.cheapest_paths(ring, start, "cost / 4", max_hops=2)
    assert rows_of(paths_df.where("id = 'v2'")) == [("v2", 0.5, 2, ["v0", "v1", "v2"])]


def test_shortest_paths_with_min_cost(ring, start, without_shuffled_states):
    paths_df = paths.shortest_paths_with_min_cost(ring, start, "cost", max_hops=2)
    assert rows_of(paths_df.where("id = 'v2'"), "path", "total") == [
        (["v0", "v1", "v2"], 2)
    ]
