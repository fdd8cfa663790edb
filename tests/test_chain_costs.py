"""Test chains with fractional costs. Tied totals can differ by rounding error, so any optimal chain is accepted."""

import datetime
import math
from itertools import pairwise

import pytest

from kithgraph.plans import introductions, weighting
from tests import brute_force
from tests.support import assert_same_rows, rows_of


def assert_optimal_chains(rows, cost_col, network, arcs):
    assert {
        (row.staff_id, row.customer_id): row[cost_col] for row in rows
    } == pytest.approx(network.warmest_totals(arcs))
    for row in rows:
        assert (row.path[0], row.path[-1]) == (row.staff_id, row.customer_id) and len(
            row.path
        ) <= 7
        assert sum(arcs[src][dst] for src, dst in pairwise(row.path)) == pytest.approx(
            row[cost_col]
        )


def test_decayed_warmest_paths(spark, odd_dir):
    def compute_decayed_cost(strength, confirmed_on):
        if confirmed_on is None:
            return 5
        return 5 - (5 - strength) * 0.5 ** (
            max((datetime.date(2026, 1, 1) - confirmed_on).days, 0) / 730
        )

    network = brute_force.ReferenceNetwork(odd_dir)
    arcs = brute_force.build_adjacency(
        (src, dst, compute_decayed_cost(*attrs)) for src, dst, *attrs in network.rows
    )
    rows = weighting.decayed_warmest_paths(spark, odd_dir).collect()
    assert_optimal_chains(rows, "decayed_total", network, arcs)
    assert all(row.hops == len(row.path) - 1 for row in rows)


def test_hub_damped_paths(spark, odd_dir):
    network = brute_force.ReferenceNetwork(odd_dir)

    def get_hub_penalty(vertex):
        is_context = network.types[vertex] in ("COMPANY", "EVENT", "SCHOOL")
        return max(0, math.log2(len(network.arcs[vertex]) / 8)) if is_context else 0

    damped_edges = [
        (src, dst, cost + get_hub_penalty(dst))
        for src, costs in network.arcs.items()
        for dst, cost in costs.items()
    ]
    rows = weighting.hub_damped_paths(spark, odd_dir, max_neighbours=8).collect()
    assert_optimal_chains(
        rows,
        "damped_total",
        network,
        brute_force.build_adjacency(damped_edges, undirected=False),
    )
    assert {
        (row.staff_id, row.customer_id): row.plain_total for row in rows
    } == network.warmest_totals(network.arcs)
    assert any(row.damped_total > row.plain_total for row in rows)


def test_top_paths_match_brute_force_on_edge_case_data(spark, odd_dir):
    network = brute_force.ReferenceNetwork(odd_dir)
    expected = [
        (staff_id, customer_id, rank, total, hops, path[::-1])
        for customer_id in network.key_customers
        for staff_id, candidates in brute_force.enumerate_simple_paths(
            network.arcs, customer_id, 6
        ).items()
        for rank, (total, hops, path) in enumerate(candidates[:3], 1)
        if staff_id in network.staff
    ]
    assert_same_rows(
        rows_of(introductions.nightly_top_paths(spark, odd_dir).drop("snapshot_date")),
        expected,
    )
