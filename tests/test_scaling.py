"""Scalability tests: skewed keys are spread across partitions, and scans and shuffles process only the data needed."""

import datetime
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, spark_partition_id

from kithgraph.joins import hot_key_join
from kithgraph.operators.adjacency import Adjacency
from kithgraph.operators.paths import hop_counts
from kithgraph.operators.tables import (
    build_report_grid,
    top_per_key,
    aggregate_prior_events,
)
from kithgraph.plans import activity, social, weighting
from tests.support import (
    assert_same_rows,
    create_df,
    create_graph,
    create_id_df,
    get_executed_plan,
    rows_of,
    settings,
)


def test_hub_edges_are_spread_across_partitions(spark, as_on_a_cluster):
    edges_df = spark.range(9_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS src", "id AS dst"
    )
    with Adjacency(edges_df) as adjacency:
        expanded_df = adjacency.expand(spark.range(1))
        sizes = [
            row["count"]
            for row in expanded_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 4_500 and len(sizes) > 1 and max(sizes) < 0.7 * 4_500


def test_small_hub_reached_by_many_searches_is_spread_across_partitions(
    spark, as_on_a_cluster
):
    edges_df = spark.range(60_000).selectExpr(
        "IF(id < 1000, 0, id) AS src", "id AS dst"
    )
    state_df = spark.range(1_000).selectExpr("id DIV 1000 AS id", "id AS origin")
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}), Adjacency(
        edges_df, None, state_df.count
    ) as adjacency:
        sizes = [
            row["count"]
            for row in adjacency.expand(state_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(sizes) == 1_000_000 and max(sizes) < 2 * 1_000_000 / 4


def test_search_expands_only_frontier_and_stops_when_it_is_empty(
    spark, as_on_a_cluster, monkeypatch
):
    expand, frontier_sizes = Adjacency.expand, []
    monkeypatch.setattr(
        Adjacency,
        "expand",
        lambda *args: frontier_sizes.append(args[1].count()) or expand(*args),
    )
    graph = create_graph(
        spark, [(*edge, 1) for edge in zip("abcdefghijkl", "bcaefghijkld")]
    )
    assert sorted(
        rows_of(hop_counts(graph, create_id_df(spark, "a"), max_hops=50))
    ) == [("a", 0), ("b", 1), ("c", 2)]
    assert frontier_sizes == [1, 1, 1]


def test_iterations_do_not_reshuffle_or_sort_cached_edges(spark, as_on_a_cluster):
    with Adjacency(
        spark.range(900).selectExpr("id AS src", "(id * 7) % 900 AS dst")
    ) as adjacency:
        state_df = spark.range(900).selectExpr("id", "1 AS mass")
        for _ in range(3):
            state_df = (
                adjacency.expand(state_df)
                .groupBy("id")
                .agg(F.sum("mass").alias("mass"))
            )
        plan = get_executed_plan(state_df)
        assert sum(row.mass for row in state_df.collect()) == 900
    assert len(re.findall(r"Exchange hashpartitioning\(id#", plan)) == 3
    assert not re.search(
        r"(Exchange|Sort \[)[^\n]*\n([^\n]*Filter[^\n]*\n)?[^\n]*InMemoryTableScan",
        plan,
    )
    assert not adjacency.edges.is_cached


def test_final_hops_prune_edges_that_cannot_reach_a_target(spark):
    graph = create_graph(spark, [(*edge, 1) for edge in ["oa", "ob", "oc", "ba", "cb"]])
    with Adjacency(graph.edges, targets=create_id_df(spark, "a")) as adjacency:
        reached = [
            adjacency.expand(create_id_df(spark, "o"), hops_left).collect()
            for hops_left in range(3)
        ]
    assert [sorted(row.id for row in rows) for rows in reached] == [
        ["a"],
        ["a", "b"],
        ["a", "b", "c"],
    ]


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id", "CASE WHEN id % 10 > 0 THEN 0 WHEN id > 0 THEN id END AS key"
    )
    counts_df = df.groupBy("key").agg(count("*").alias("size"))
    means_df = (
        hot_key_join(df, counts_df, "key")
        .groupBy("key")
        .agg(expr("sum(id) / max(size) AS mean"))
    )
    low_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, low_thresholds):
        means = dict(means_df.collect())
    assert "skew=true" in get_executed_plan(means_df)
    assert means == {0: 15_000} | {key: key for key in range(10, 30_000, 10)}


def test_top_per_key_limits_rows_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 2
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial", get_executed_plan(top_df), re.DOTALL
    )
    assert sorted(rows_of(top_df)) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]


def test_report_grid_uses_shuffle_join(spark):
    grid_df = build_report_grid(
        spark.range(50).toDF("row"), spark.range(3).toDF("column")
    )
    assert not re.search("Broadcast|Cartesian", get_executed_plan(grid_df))
    assert sorted(rows_of(grid_df)) == [
        (row, column) for row in range(50) for column in range(3)
    ]


def test_aggregates_only_strictly_earlier_events_across_hour_boundaries(spark):
    times = [
        datetime.datetime(2025, 3, 9) + datetime.timedelta(minutes=25 * step)
        for step in range(-4, 9)
    ]
    events = [("busy", ts, value, value) for value, ts in enumerate(times * 2)] + [
        ("other", times[0], 100, 100)
    ]
    lookups = [("busy", ts) for ts in times] + [
        ("busy", times[3]),
        ("quiet", times[5]),
        (None, times[5]),
    ]
    result_df = aggregate_prior_events(
        create_df(spark, lookups, "key string, at timestamp_ntz"),
        create_df(
            spark, events, "key string, at timestamp_ntz, total int, largest int"
        ),
        ["key"],
        "at",
        {"total": "sum", "largest": "max"},
    )
    expected = []
    for key, ts in lookups:
        prior_values = [
            event[2] for event in events if event[0] == key and event[1] < ts
        ]
        expected.append(
            (
                key,
                ts,
                sum(prior_values) if prior_values else None,
                max(prior_values, default=None),
            )
        )
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize(
    "report, unread",
    [
        (social.neighbour_messages, ["name", "city", "since"]),
        (social.top_cities_by_friendships, ["name", "age", "weight"]),
        (activity.interaction_features, ["subject"]),
        (weighting.decayed_strengths, ["name", "rel", "region"]),
    ],
)
def test_unused_columns_are_pruned(spark, odd_dir, report, unread):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schemas = " ".join(
            re.findall(r"ReadSchema: (.*)", get_executed_plan(report(spark, odd_dir)))
        )
    assert read_schemas and not any(f"{column}:" in read_schemas for column in unread)


def test_strength_filter_is_pushed_down_to_scan(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(strength,5)" in get_executed_plan(
            weighting.decayed_strengths(spark, odd_dir)
        )
