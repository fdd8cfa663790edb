"""Test approximate algorithms against exact results."""

import bisect
from collections import Counter
from itertools import accumulate, product

import pytest

from kithgraph import PropertyGraph
from kithgraph.operators.brokerage import estimate_betweenness
from kithgraph.plans import activity, activity_sql, social, social_sql, structure
from tests import brute_force
from tests.support import (
    create_graph,
    create_id_df,
    read_rows,
    rows_of,
    run_sql,
    settings,
)

ALTERNATE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def count_reachable_by_hop_limit(arcs, source, max_hops):
    counts_by_distance = Counter(
        brute_force.compute_hop_distances(arcs, source).values()
    )
    return list(accumulate(counts_by_distance[hops] for hops in range(max_hops + 1)))


def load_friend_adjacency(data_dir):
    return brute_force.build_adjacency(
        run_sql(
            data_dir, f"WITH {social_sql.NEIGHBOURS_CTE} SELECT *, 1 FROM neighbours"
        )[1]
    )


def test_staff_reach_is_within_tolerance_and_deterministic(spark, medium_dir):
    network = brute_force.ReferenceNetwork(medium_dir)
    rows = sorted(rows_of(structure.approx_staff_reach(spark, medium_dir)))
    actual = {(staff_id, limit): reach for staff_id, limit, reach in rows}
    assert len(rows) == 4 * len(network.staff)
    for staff_id in network.staff:
        estimates = [actual[staff_id, limit] for limit in (1, 2, 3, 4)]
        assert estimates == pytest.approx(
            count_reachable_by_hop_limit(network.arcs, staff_id, 4)[1:], rel=0.1
        )
        assert estimates == sorted(estimates)
    with settings(spark, ALTERNATE_PARTITION_CONF):
        assert sorted(rows_of(structure.approx_staff_reach(spark, medium_dir))) == rows


def test_separation_profile(spark, medium_dir):
    arcs = load_friend_adjacency(medium_dir)
    users = read_rows(medium_dir, "users")
    exact = [
        sum(counts)
        for counts in zip(
            *(count_reachable_by_hop_limit(arcs, user[0], 10) for user in users)
        )
    ]
    limits, user_counts, pair_counts = zip(
        *sorted(rows_of(social.approx_separation_profile(spark, medium_dir)))
    )
    assert limits == tuple(range(1, 11)) and set(user_counts) == {len(users)}
    assert list(pair_counts) == pytest.approx(exact[1:], rel=0.07) and list(
        pair_counts
    ) == sorted(pair_counts)


def test_distinct_contacts(spark, medium_dir):
    exact = {
        row[:2]: row[2]
        for row in run_sql(medium_dir, activity_sql.EXACT_DISTINCT_CONTACTS)[1]
    }
    estimates = {
        row[:2]: row[2]
        for row in rows_of(activity.approx_distinct_contacts(spark, medium_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.03)


def test_feature_quantiles(spark, medium_dir):
    columns, pairs = run_sql(medium_dir, activity_sql.INTERACTION_FEATURES)
    quantiles = activity.approx_feature_quantiles(spark, medium_dir).collect()
    assert {(row.feature, row.pct) for row in quantiles} == set(
        product(activity.FEATURES, (20, 40, 60, 80))
    )
    for row in quantiles:
        values = sorted(pair[columns.index(row.feature)] for pair in pairs)
        assert row.pair_count == len(values) and row.cut_point in values
        assert (
            100 * bisect.bisect_left(values, row.cut_point) / len(values) <= row.pct + 1
        )
        assert (
            100 * bisect.bisect_right(values, row.cut_point) / len(values)
            >= row.pct - 1
        )


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_broker_scores(request, spark, data):
    data_dir = request.getfixturevalue(data)
    network = brute_force.ReferenceNetwork(data_dir)
    betweenness = sum(
        (
            brute_force.compute_betweenness(network.arcs, s, network.customers, 6)
            for s in network.staff
        ),
        Counter(),
    )
    exact = {
        vertex: betweenness[vertex] / (len(network.staff) * len(network.customers))
        for vertex in network.types
    }
    estimates = dict(rows_of(structure.approx_broker_scores(spark, data_dir)))
    assert estimates == pytest.approx(exact, abs=0.04)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.05)
    assert all(estimates[vertex] == 0 for vertex in exact if not exact[vertex])


def test_betweenness_sum_in_small_graph_with_few_connected_pairs(spark):
    component_ids = range(40)
    edges = [
        edge
        for n in component_ids
        for edge in [(f"s{n}", f"m{n}", 1), (f"m{n}", f"c{n}", 1)]
    ]
    staff, customers = (
        create_id_df(spark, [f"{prefix}{n}" for n in component_ids]) for prefix in "sc"
    )
    scores_df = estimate_betweenness(
        create_graph(spark, edges).undirected(),
        staff,
        customers,
        max_hops=2,
        samples=100,
    )
    assert sum(row.score for row in scores_df.collect()) == pytest.approx(1 / 40)


@pytest.mark.parametrize(
    "islands, behind_one_source", [(20_000, 0), (20_000, 20_000), (0, 0)]
)
def test_betweenness_sum_in_large_sparse_graph(spark, islands, behind_one_source):
    size = 300_000
    chain_edges = spark.range(islands).selectExpr(
        f"stack(2, id, id + {size}, id + {size}, id + {2 * size}) AS (src, dst)"
    )
    hub_edges = spark.range(behind_one_source).selectExpr(
        f"{size}L", f"id + {2 * size + islands}"
    )
    graph = PropertyGraph(
        spark.range(3 * size), chain_edges.union(hub_edges)
    ).undirected()
    scores_df = estimate_betweenness(
        graph, spark.range(size), spark.range(2 * size, 3 * size), max_hops=2
    )
    assert scores_df.selectExpr("sum(score)").first()[0] * size**2 == pytest.approx(
        islands + behind_one_source, rel=0.1
    )


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_communities_are_connected_and_have_higher_modularity_than_cities(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    arcs = load_friend_adjacency(data_dir)
    cities = {row[0]: row[3] for row in read_rows(data_dir, "users")}
    rows = rows_of(social.social_communities(spark, data_dir))
    labels = {user: community for user, community, _ in rows}
    intra_community_edges = [
        (src, dst, 1) for src in arcs for dst in arcs[src] if labels[src] == labels[dst]
    ]
    assert labels == brute_force.label_components(cities, intra_community_edges)
    assert brute_force.compute_modularity(
        arcs, labels
    ) > brute_force.compute_modularity(arcs, cities)
    assert {row[1:] for row in rows} == set(Counter(labels.values()).items())


def test_estimates_on_empty_input(spark, empty_dir):
    assert sorted(rows_of(social.approx_separation_profile(spark, empty_dir, 2))) == [
        (1, 0, 0.0),
        (2, 0, 0.0),
    ]
    assert rows_of(social.approx_triangle_total(spark, empty_dir)) == [
        (0, 0, 0.0, None)
    ]
    assert structure.approx_broker_scores(spark, empty_dir).isEmpty()
    assert activity.approx_feature_quantiles(spark, empty_dir).isEmpty()
    assert social.social_communities(spark, empty_dir).isEmpty()
