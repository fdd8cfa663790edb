"""Adjust for stale ties and high-degree contexts (hubs), both of which make paths look warmer than they are."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kithgraph.functions.weights import decayed_strength
from kithgraph.graph import PropertyGraph
from kithgraph.operators.frontier import MAX_HOPS
from kithgraph.operators.hubs import cap_hubs, add_hub_penalties
from kithgraph.operators.vectors import distances
from kithgraph.plans.network import (
    IS_CONTEXT,
    IS_KEY_CUSTOMER,
    IS_STAFF,
    SNAPSHOT_DATE,
    to_staff_paths,
    read_network,
    read_ties,
    filter_valid_ties,
    find_warmest_chains,
)
from kithgraph.scratch import materialize
from kithgraph.session import run_concurrently

HALF_LIFE_DAYS = 730
HUB_DEGREE_THRESHOLD = 20


def compute_decayed_ties(
    network: PropertyGraph, as_of: datetime.date, half_life_days: int
) -> PropertyGraph:
    """Aggregate valid ties to one edge per vertex pair, with its minimum ``strength`` and ``decayed_strength``."""
    decayed = decayed_strength(
        col("strength"), col("confirmed_on"), as_of, half_life_days
    )
    return filter_valid_ties(network).simple(
        F.min("strength").alias("strength"), F.min(decayed).alias("decayed_strength")
    )


def decayed_strengths(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = SNAPSHOT_DATE,
    half_life_days: int = HALF_LIFE_DAYS,
) -> DataFrame:
    """Decay each tie by the time since it was last confirmed, so that stale ties rank as weaker."""
    return compute_decayed_ties(
        read_network(spark, data_dir), as_of, half_life_days
    ).edges


def decayed_warmest_paths(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = SNAPSHOT_DATE,
    half_life_days: int = HALF_LIFE_DAYS,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Find the warmest paths from staff to key customers using time-decayed strengths."""
    graph = compute_decayed_ties(
        read_network(spark, data_dir), as_of, half_life_days
    ).undirected()
    paths = find_warmest_chains(graph, "decayed_strength", max_hops)
    return paths.selectExpr(
        "staff_id", "customer_id", "total AS decayed_total", "hops", "path"
    )


def hub_capped_ties(
    spark: SparkSession, data_dir: str, max_neighbours: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return the ties left after limiting high-degree events, schools and companies to their strongest ties."""
    graph = read_ties(spark, data_dir)
    return cap_hubs(
        graph.with_edges(materialize(graph.edges)),
        IS_CONTEXT,
        "strength",
        max_neighbours,
    )


def hub_damped_paths(
    spark: SparkSession,
    data_dir: str,
    max_neighbours: int = HUB_DEGREE_THRESHOLD,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Find the warmest paths with a penalty on high-degree contexts, alongside the lowest unpenalised total."""
    base_graph = read_ties(spark, data_dir)
    graph = add_hub_penalties(
        base_graph.with_edges(materialize(base_graph.edges)), IS_CONTEXT, max_neighbours
    )
    damped_paths, baseline_costs = run_concurrently(
        spark,
        lambda: find_warmest_chains(graph, "strength + toll", max_hops),
        lambda: distances(
            graph,
            graph.ids(IS_KEY_CUSTOMER),
            {"plain": "strength"},
            graph.ids(IS_STAFF),
            max_hops,
        ),
    )
    return damped_paths.join(
        to_staff_paths(baseline_costs), ["staff_id", "customer_id"]
    ).selectExpr(
        "staff_id",
        "customer_id",
        "total AS damped_total",
        "double(plain) AS plain_total",
        "path",
    )
