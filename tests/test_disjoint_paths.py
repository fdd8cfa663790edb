"""Test vertex-disjoint path pairs against a minimum-cost flow reference for each source and target."""

import math
import random

import pytest
from kithgraph.plans import introductions
from tests import brute_force
from tests.support import rows_of


def compute_min_cost_flow_totals(arcs, source, target):
    """Return the minimum costs of one and two units of flow with unit vertex capacities, each None if infeasible."""
    residual = {
        ((src, "out"), (dst, "in")): cost
        for src in arcs
        for dst, cost in arcs[src].items()
    }
    residual |= {
        ((vertex, "in"), (vertex, "out")): 0
        for vertex in arcs
        if vertex not in (source, target)
    }
    totals = [0]
    while len(totals) < 3:
        shortest = {(source, "out"): (0, None)}
        improved = True
        while improved:
            improved = False
            for (tail, head), cost in residual.items():
                if (
                    tail in shortest
                    and shortest[tail][0] + cost < shortest.get(head, [math.inf])[0]
                ):
                    shortest[head], improved = (shortest[tail][0] + cost, tail), True
        if (head := (target, "in")) not in shortest:
            break
        totals.append(totals[-1] + shortest[head][0])
        while tail := shortest[head][1]:
            residual[head, tail], head = -residual.pop((tail, head)), tail
    return tuple([*totals, None, None][1:3])


def assert_optimal_path_pairs(rows, arcs, sources, targets):
    flow_costs = {
        (src, dst): compute_min_cost_flow_totals(arcs, src, dst)
        for src in sources
        for dst in targets
        if src != dst
    }
    assert {row[:2]: row[2:4] for row in rows} == {
        pair: totals for pair, totals in flow_costs.items() if totals[0]
    }
    assert len(rows) == len({row[:2] for row in rows}) and any(row[3] for row in rows)
    for source, target, _, pair_total, first, second in rows:
        if pair_total is None:
            assert first is second is None
            continue
        totals = [
            sum(arcs[src][dst] for src, dst in zip(path, path[1:]))
            for path in (first, second)
        ]
        assert (first[0], first[-1]) == (second[0], second[-1]) == (
            source,
            target,
        ) and first != second
        assert len({*first, *second}) == len(first) + len(second) - 2
        assert sum(totals) == pair_total and totals == sorted(totals)


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_independent_chains_match_min_cost_flow(request, spark, data):
    data_dir = request.getfixturevalue(data)
    network = brute_force.ReferenceNetwork(data_dir)
    rows = rows_of(introductions.independent_chains(spark, data_dir))
    assert_optimal_path_pairs(rows, network.arcs, network.staff, network.key_customers)


def test_empty_network_has_no_chains(spark, empty_dir):
    assert introductions.independent_chains(spark, empty_dir).isEmpty()
