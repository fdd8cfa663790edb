"""Tests for strongly connected components, checked against Tarjan's algorithm, and the org chart rollup built on them."""

import random
import sys
from collections import Counter

import pytest

from kithgraph import PublishedTable
from kithgraph.operators import strong
from kithgraph.plans import accounts, social
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_graph,
    read_rows,
    rows_of,
    write_tables,
)


def compute_tarjan_scc(ids, edges):
    adjacency = brute_force.build_adjacency(
        [(*edge[:2], 1) for edge in edges], undirected=False
    )
    discovery_index = {}
    stack = []
    labels = {}
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 3 * len(ids) + 1_000))

    def visit(vertex):
        stack_pos = len(stack)
        lowlink = discovery_index.setdefault(vertex, len(discovery_index))
        stack.append(vertex)
        for neighbor in adjacency[vertex]:
            if neighbor not in labels:
                lowlink = min(
                    lowlink,
                    (
                        discovery_index[neighbor]
                        if neighbor in discovery_index
                        else visit(neighbor)
                    ),
                )
        if lowlink == discovery_index[vertex]:
            labels.update(dict.fromkeys(stack[stack_pos:], min(stack[stack_pos:])))
            del stack[stack_pos:]
        return lowlink

    for vertex in ids:
        if vertex not in discovery_index:
            visit(vertex)
    return labels


def test_scc_matches_tarjan_on_chained_cycles_with_shortcuts(spark, as_on_a_cluster):
    cycle_edges = [
        (f"{prefix}{n}", f"{prefix}{(n + 1) % 3}", 1)
        for prefix in "abcd"
        for n in range(3)
    ]
    edges = [
        *cycle_edges,
        ("a1", "b0", 1),
        ("b1", "x", 1),
        ("x", "x", 1),
        ("x", "c2", 1),
        ("c0", "d0", 1),
        ("a0", "d2", 1),
    ]
    graph = create_graph(spark, edges * 2, lone=["alone"])
    assert dict(rows_of(strong.strong_components(graph))) == compute_tarjan_scc(
        [row.id for row in graph.vertices.collect()], edges
    )


def test_user_components_and_condensation_graph_match_tarjan(
    spark, medium_dir, tmp_path
):
    ids = {row[0] for row in read_rows(medium_dir, "users")}
    edges = [
        row[:2]
        for row in read_rows(medium_dir, "friendships")
        if ids.issuperset(row[:2])
    ]
    labels = compute_tarjan_scc(ids, edges)
    condensed_edges = {
        (labels[src], labels[dst]) for src, dst in edges if labels[src] != labels[dst]
    }
    sizes, out_degrees, in_degrees = Counter(labels.values()), *(
        Counter(edge[endpoint] for edge in condensed_edges) for endpoint in (0, 1)
    )
    expected = [
        (user, label, sizes[label], in_degrees[label], out_degrees[label])
        for user, label in labels.items()
    ]
    assert_same_rows(
        rows_of(social.strongly_connected_components(spark, medium_dir, str(tmp_path))),
        expected,
    )
    assert_same_rows(
        rows_of(PublishedTable(spark, f"{tmp_path}/strong_links").read()),
        condensed_edges,
    )
    assert_same_rows(
        rows_of(PublishedTable(spark, f"{tmp_path}/strong_components").read()),
        sizes.items(),
    )


@pytest.mark.parametrize("second_boss", [False, True])
def test_large_reporting_cycle_rolls_up_to_one_team(
    spark, tmp_path, monkeypatch, second_boss
):
    rng, staff = random.Random(1), range(2_000)
    reporting_edges = [(n, (n + 1) % len(staff)) for n in staff] + [
        (n, rng.choice(staff)) for n in staff if second_boss
    ]
    connections = [
        (src, "Staff", dst, "Staff", "REPORTS_TO", 1.0) for src, dst in reporting_edges
    ]
    data_dir = write_tables(
        tmp_path,
        staff=[(n, *[None] * 4) for n in staff],
        customers=[(n, *[None] * 4) for n in range(500)],
        connections=connections
        + [(n, "Staff", n % 500, "Customer", "MET", 1.0) for n in staff],
    )
    original_gathered_sets = accounts.gathered_sets
    original_advance = strong.advance
    gathered_dfs = []
    advance_calls = []
    monkeypatch.setattr(
        accounts,
        "gathered_sets",
        lambda *args: gathered_dfs.append(original_gathered_sets(*args))
        or gathered_dfs[0],
    )
    monkeypatch.setattr(
        strong,
        "advance",
        lambda *args: advance_calls.append(args) or original_advance(*args),
    )
    teams = accounts.org_chart_rollup(spark, data_dir).drop("boss_count")
    assert_same_rows(rows_of(teams), [(n, None, True, 2_000, 500) for n in staff])
    assert gathered_dfs[0].count() < 60 and len(advance_calls) < 20
