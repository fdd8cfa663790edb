"""Structural reports on the introduction network: components, brokers, organisations and hop limit trade-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from kithgraph.functions.weights import WEAKEST_STRENGTH
from kithgraph.joins import hot_key_join
from kithgraph.operators.brokerage import (
    NUM_SAMPLES,
    estimate_betweenness,
    compute_pair_dependencies,
)
from kithgraph.operators.components import connected_components
from kithgraph.operators.degrees import neighbour_counts
from kithgraph.operators.dominators import find_dominators
from kithgraph.operators.frontier import MAX_HOPS, build_per_id_searches
from kithgraph.operators.neighbourhoods import neighbourhood_sizes
from kithgraph.operators.paths import cheapest_paths
from kithgraph.operators.tables import union_all
from kithgraph.operators.vectors import distances, distances_by_limit
from kithgraph.plans.network import (
    IS_CUSTOMER,
    IS_KEY_CUSTOMER,
    IS_STAFF,
    to_staff_paths,
    read_ties,
)
from kithgraph.plans.organisations import OrganisationStore, ties_with_organisations
from kithgraph.scratch import materialize, create_output_folder


def network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each connected component. No path exists between staff and customers in different components."""
    graph = read_ties(spark, data_dir)
    graph = graph.with_edges(materialize(graph.edges))
    return (
        connected_components(graph)
        .join(neighbour_counts(graph.edges), "id", "left")
        .groupBy("component")
        .agg(
            expr("count(*) AS vertex_count"),
            expr("coalesce(sum(neighbours), 0) DIV 2 AS tie_count"),
            expr(f"count_if({IS_STAFF}) AS staff_count"),
            expr(f"count_if({IS_CUSTOMER}) AS customer_count"),
            expr(f"count_if({IS_KEY_CUSTOMER}) AS key_customer_count"),
        )
    )


def shortest_versus_warmest(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compare each pair's shortest and warmest (lowest-cost) paths to show where more hops give a better introduction."""
    graph = read_ties(spark, data_dir).undirected()
    # Encode each ordering as a two-digit cost in this base: the primary sort key, then the tiebreaker.
    base = WEAKEST_STRENGTH * max_hops + 1
    costs = {"shortest": f"{base} + strength", "warmest": f"strength * {base} + 1"}
    path_costs = distances(
        graph, graph.ids(IS_KEY_CUSTOMER), costs, graph.ids(IS_STAFF), max_hops
    )
    return to_staff_paths(path_costs).selectExpr(
        "staff_id",
        "customer_id",
        f"int(shortest DIV {base}) AS shortest_hops",
        f"double(shortest % {base}) AS shortest_strength",
        f"int(warmest % {base}) AS warmest_hops",
        f"double(warmest DIV {base}) AS warmest_strength",
        f"warmest DIV {base} < shortest % {base} AS differs",
    )


def hop_limit_tradeoff(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compare staff reached and path cost at each hop limit against an unbounded search, per key customer."""
    graph = read_ties(spark, data_dir).undirected()
    customers = graph.ids(IS_KEY_CUSTOMER)
    path_costs = distances_by_limit(
        graph, customers, "strength", graph.ids(IS_STAFF), max_hops
    )
    hop_limit_expr = f"explode(sequence(1, {max_hops})) AS hop_limit"
    connected = path_costs.where("hop_limit IS NULL").selectExpr(
        "origin", "id", "total AS settled", hop_limit_expr
    )
    comparison = connected.join(path_costs, ["origin", "id", "hop_limit"], "left")
    return (
        union_all([comparison, customers.selectExpr("id AS origin", hop_limit_expr)])
        .groupBy(col("origin").alias("customer_id"), "hop_limit")
        .agg(
            expr("count(total) AS staff_reached"),
            expr("avg(total) AS avg_strength"),
            expr("count(settled) AS staff_connected"),
            expr("count_if(total = settled) AS staff_optimal"),
        )
    )


def connecting_points(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Score intermediate people and contexts by their share of the shortest paths from staff to each key customer."""
    graph = read_ties(spark, data_dir).undirected()
    dependencies = compute_pair_dependencies(
        graph, graph.ids(IS_KEY_CUSTOMER), graph.ids(IS_STAFF), max_hops
    )
    return dependencies.join(graph.vertices, "id").selectExpr(
        "origin AS customer_id", "id", "type", "score"
    )


def indispensable_contacts(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Find the dominators: people and contexts whose removal alone makes a customer unreachable from all staff."""
    graph = read_ties(spark, data_dir).undirected()
    dominators = find_dominators(
        graph, graph.ids(IS_STAFF), graph.ids(IS_CUSTOMER), max_hops
    ).toDF("customer_id", "id")
    at_risk_counts = dominators.groupBy("id").agg(count("*").alias("customers_at_risk"))
    return hot_key_join(
        dominators, graph.vertices.select("id", "type").join(at_risk_counts, "id"), "id"
    )


def approx_broker_scores(
    spark: SparkSession,
    data_dir: str,
    max_hops: int = MAX_HOPS,
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Estimate each vertex's betweenness centrality over the shortest paths between all staff and all customers."""
    graph = read_ties(spark, data_dir).undirected()
    return estimate_betweenness(
        graph, graph.ids(IS_STAFF), graph.ids(IS_CUSTOMER), max_hops, samples
    )


def approx_staff_reach(
    spark: SparkSession, data_dir: str, max_hops: int = 4
) -> DataFrame:
    """Estimate each staff member's neighbourhood size at each hop limit."""
    graph = read_ties(spark, data_dir).undirected()
    return neighbourhood_sizes(
        graph, max_hops, of=graph.ids(IS_STAFF)
    ).withColumnRenamed("id", "staff_id")


def organisation_partitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the network partitioned by organisation and report partition sizes and edge cuts from the stored tables."""
    store = OrganisationStore(spark, out_dir or create_output_folder(spark))
    store.load(read_ties(spark, data_dir))
    cut_edges = store.crossing_ties.read()
    cut_endpoints = cut_edges.selectExpr(
        "stack(2, organisation, src, dst_organisation, dst) AS (organisation, id)"
    )
    metric_inputs = [
        store.vertices.read().selectExpr("organisation", "true AS is_vertex"),
        store.internal_ties.read().selectExpr("organisation", "true AS is_internal"),
        cut_endpoints.groupBy("organisation", "id").agg(count("*").alias("crossings")),
    ]
    return (
        union_all(metric_inputs)
        .groupBy("organisation")
        .agg(
            expr("count(is_vertex) AS vertex_count"),
            expr("count(is_internal) AS internal_ties"),
            expr("coalesce(sum(crossings), 0) AS crossing_ties"),
            expr("count(crossings) AS boundary_vertices"),
        )
    )


def paths_within_organisation(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Find the warmest paths between all staff and all customers of each organisation, using only internal ties.

    The searches stay partitioned by vertex, so one very large organisation doesn't end up in a single task.
    """
    graph = read_ties(spark, data_dir)
    internal = (
        ties_with_organisations(graph)
        .where("organisation = dst_organisation")
        .select("src", "dst", "strength")
    )
    staff = build_per_id_searches(graph.ids(IS_STAFF), "staff_id")
    paths = cheapest_paths(
        graph.with_edges(internal).undirected(),
        staff,
        "strength",
        graph.ids(IS_CUSTOMER),
        max_hops,
    )
    return paths.join(graph.vertices.where(IS_CUSTOMER), "id").selectExpr(
        "organisation",
        "staff_id",
        "id AS customer_id",
        "total AS total_strength",
        "hops",
        "path",
    )
