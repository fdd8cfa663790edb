"""Tests that jobs shuffle and store only the rows and columns their results require."""

import datetime
import re

import pytest

from kithgraph import PropertyGraph
from kithgraph.operators import (
    adjacency,
    paths,
    patterns,
)
from kithgraph.plans import accounts, openings
from kithgraph.plans.activity import extract_contacts
from kithgraph.scratch import BucketedScratchTable
from kithgraph.sources.schemas import SCHEMAS
from tests.support import (
    assert_same_rows,
    deliver,
    create_df,
    create_graph,
    create_id_df,
    get_executed_plan,
    rows_of,
    write_tables,
)

RING_EDGES = [(f"v{number}", f"v{(number + 1) % 120}", 1) for number in range(120)]


@pytest.fixture
def crossings(as_on_a_cluster, monkeypatch):
    """Record the number of rows returned by `Adjacency.expand` at each hop."""
    original_expand = adjacency.Adjacency.expand
    row_counts = []

    def spy_expand(*args):
        expanded_df = original_expand(*args).localCheckpoint()
        row_counts.append(expanded_df.count())
        return expanded_df

    monkeypatch.setattr(adjacency.Adjacency, "expand", spy_expand)
    return row_counts


@pytest.fixture
def ring(spark):
    return create_graph(spark, RING_EDGES).undirected()


@pytest.fixture
def start(spark):
    return create_id_df(spark, ["v0"])


@pytest.fixture
def arrivals(as_on_a_cluster, monkeypatch):
    """Capture the rows that searches write to scratch tables during edge traversal."""
    original_extend = BucketedScratchTable.extend
    written_rows = []

    def spy_extend(table, rows, **metrics):
        written_rows.extend(rows.collect() if "crowded" in rows.columns else ())
        return original_extend(table, rows, **metrics)

    monkeypatch.setattr(BucketedScratchTable, "extend", spy_extend)
    return written_rows


def test_cheapest_paths_avoids_backtracking_and_drops_edge_columns(
    ring, start, arrivals
):
    result = paths.cheapest_paths(ring, start, "cost / 4", max_hops=2)
    assert rows_of(result.where("id = 'v2'")) == [("v2", 0.5, 2, ["v0", "v1", "v2"])]
    assert len(arrivals) == 4 and not {"src", "cost"} & set(arrivals[0].asDict())


def test_indirect_path_endpoints_are_looked_up_once(spark, tmp_path, monkeypatch):
    # The names are synthetic test data.
    staff = [(1, None, None, None, None), (2, "Bo", None, None, None)]
    customers = [(1, "Cy", None, None, None)]
    connections = [
        (1, "Staff", 2, "Staff", None, None),
        (2, "Staff", 1, "Customer", None, None),
    ]
    data_dir = write_tables(
        tmp_path, staff=staff, customers=customers, connections=connections
    )
    original_label_paths = paths.label_paths
    label_inputs = []
    monkeypatch.setattr(
        accounts,
        "label_paths",
        lambda *args, into: label_inputs.append(args[0])
        or original_label_paths(*args, into),
    )
    result = accounts.find_indirect_paths(
        accounts.read_account_graph(spark, data_dir), 2
    )
    assert rows_of(result, "path_nodes") == [(["Staff:?", "Staff:Bo", "Customer:Cy"],)]
    assert rows_of(label_inputs[0], "path") == [(["S:2"],)]


def test_stored_contacts_are_deduplicated_without_shuffle(spark):
    calls = [
        (
            number % 5,
            datetime.datetime(2025, 1, 1),
            "CALL",
            "a",
            ["b", "c", "b"],
            5,
            None,
        )
        for number in range(15)
    ]
    interactions = create_df(spark, calls, SCHEMAS["interactions"]).repartition(3)
    result = extract_contacts(interactions, stored=True)
    assert "Exchange" not in get_executed_plan(result) and result.count() == 10
    assert_same_rows(rows_of(result), rows_of(extract_contacts(interactions)))


def test_edges_are_shuffled_twice_regardless_of_pattern_edge_count(spark, monkeypatch):
    vertices = create_df(
        spark, [("a", 1), ("b", 2), ("c", None)], "id string, size int"
    )
    graph = PropertyGraph(
        vertices, create_df(spark, ["ab", "ba", "bc"], "src string, dst string")
    )
    forward_edge = patterns.PatternEdge("x", "y")
    reverse_edge = patterns.PatternEdge("y", "x")
    patterns_by_name = {
        "mutual": patterns.Pattern(
            {"x": "size = 1", "y": "true"}, [forward_edge, reverse_edge]
        ),
        "one way": patterns.Pattern(
            {"x": "size > 0", "y": "true"},
            [forward_edge, patterns.PatternEdge("y", "x", absent=True)],
        ),
    }
    original_join = patterns.hot_key_join
    lookup_dfs = []
    monkeypatch.setattr(
        patterns,
        "hot_key_join",
        lambda *args: lookup_dfs.append(args[1]) or original_join(*args),
    )
    assert sorted(rows_of(openings.find_pattern_matches(graph, patterns_by_name))) == [
        ("mutual", "a", "b"),
        ("one way", "b", "c"),
    ]
    assert sum("id" in df.columns for df in lookup_dfs) == 2


def test_label_paths_avoids_partial_collect_list_before_shuffle(spark):
    names_df = create_df(
        spark, [("a", "first"), ("b", "second")], "id string, name string"
    )
    paths_df = create_df(
        spark, [(1, ["b", "a", "x"]), (2, None)], "key int, path array<string>"
    )
    result = paths.label_paths(
        paths_df, ["key"], names_df, names_df["name"], into="names"
    )
    assert not re.search(
        r"Exchange[^\n]*\n[^\n]*partial_collect_list", get_executed_plan(result)
    )
    assert dict(rows_of(result, "key", "names")) == {
        1: ["second", "first", None],
        2: None,
    }


def test_adjacency_edges_are_stored_as_zstd_parquet(ring):
    with adjacency.Adjacency(ring.edges) as adj:
        assert adj.edges.count() == 2 * len(RING_EDGES)
        assert all(name.endswith(".zstd.parquet") for name in adj.edges.inputFiles())


def test_shortest_path_is_propagated_once_when_cost_later_decreases(
    spark, start, arrivals
):
    graph = create_graph(spark, [*RING_EDGES, ("v0", "v2", 5)]).undirected()
    result = paths.shortest_paths_with_min_cost(graph, start, "cost", max_hops=3)
    assert rows_of(result.where("id = 'v3'")) == [("v3", 2, ["v0", "v2", "v3"], 3)]
    assert [row.path for row in arrivals if row.id == "v3"] == [["v0", "v2"], None]


def test_undirected_path_steps_match_one_edge_in_both_directions(spark):
    edges = create_graph(spark, [("a", "b", 3), ("a", "a", 1)]).edges
    result = paths.explode_path_steps(
        create_df(spark, [(["a", "b", "a", None],)], "path array<string>"),
        edges,
        undirected=True,
    )
    assert sorted(rows_of(result)) == [
        (1, "a", "b", 3),
        (2, "b", "a", 3),
        (3, "a", None, None),
    ]
