"""Shortest and warmest introduction paths (chains) from staff members to customers.

A path's cost is the sum of its tie strengths; the warmest path is the one with the lowest cost.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from kithgraph.functions.chains import chain_text, hop_tag, id_and_name
from kithgraph.graph import PropertyGraph
from kithgraph.joins import hot_key_join
from kithgraph.operators.alternatives import top_k_first_steps, top_k_paths
from kithgraph.operators.degrees import neighbour_counts
from kithgraph.operators.disjoint import disjoint_path_pairs
from kithgraph.operators.frontier import MAX_HOPS
from kithgraph.operators.labels import LabelIndex, build_label_index
from kithgraph.operators.paths import (
    cheapest_paths,
    count_shortest_paths,
    label_paths,
    explode_path_steps,
    shortest_paths_with_min_cost,
)
from kithgraph.operators.tables import build_report_grid
from kithgraph.operators.vectors import cheapest_distances, distances
from kithgraph.plans.network import (
    IS_CONTEXT,
    IS_CUSTOMER,
    IS_KEY_CUSTOMER,
    IS_PERSON,
    IS_STAFF,
    SNAPSHOT_DATE,
    to_staff_paths,
    build_key_customer_searches,
    read_network,
    read_ties,
    filter_valid_ties,
    ties,
    find_warmest_chains,
)
from kithgraph.scratch import materialize, create_output_folder, scratch_scope
from kithgraph.sources.inputs import read_table
from kithgraph.sources.keyed import BucketedTable, LookupTable
from kithgraph.sources.published import PublishedTable

MAX_ALTERNATIVES = 3
PAIR_KEYS = ["staff_id", "customer_id"]
DISTANCE_VECTORS_SCHEMA = "customer_id string, id string, dist double, hops int"


def introduction_report(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Report the shortest path and lowest total cost for every staff/key customer pair, including unreachable ones."""
    graph = read_ties(spark, data_dir).undirected()
    searches = build_key_customer_searches(graph)
    paths = to_staff_paths(
        shortest_paths_with_min_cost(
            graph, searches, "strength", graph.ids(IS_STAFF), max_hops
        )
    )
    return (
        build_report_grid(_select_staff_names(graph), _select_key_customer_names(graph))
        .join(_with_path_labels(paths, graph), PAIR_KEYS, "left")
        .select(
            "staff_id",
            "staff_name",
            "customer_id",
            "customer_name",
            "hops",
            hop_tag(col("hops")).alias("tag"),
            "path",
            chain_text("labels").alias("chain"),
            coalesce("total", lit(math.inf)).alias("total_strength"),
        )
    )


def warm_introductions(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Rank each staff member's reachable key customers by ascending cost, with the lowest-cost path to each."""
    graph = read_ties(spark, data_dir).undirected()
    rank_window = Window.partitionBy("staff_id").orderBy("total", "customer_id")
    paths = _with_path_labels(find_warmest_chains(graph, "strength", max_hops), graph)
    return (
        hot_key_join(paths, _select_key_customer_names(graph), "customer_id")
        .join(_select_staff_names(graph), "staff_id")
        .select(
            "staff_id",
            "staff_name",
            "customer_id",
            "customer_name",
            col("total").alias("total_strength"),
            "hops",
            "path",
            chain_text("labels").alias("chain"),
            row_number().over(rank_window).alias("warmth_rank"),
        )
    )


def warm_chain_steps(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Explode each lowest-cost staff/key customer path into steps with their endpoints, relationship and strength."""
    strongest_tie = expr("min(struct(strength, rel)) AS tie")
    tie_graph = (
        filter_valid_ties(read_network(spark, data_dir))
        .simple(strongest_tie)
        .select_edges("tie.*")
    )
    graph = tie_graph.with_edges(materialize(tie_graph.edges))
    paths = find_warmest_chains(
        graph.select_edges("strength").undirected(), "strength", max_hops
    )
    steps = explode_path_steps(paths, graph.edges, undirected=True)
    return (
        PropertyGraph(graph.vertices, steps)
        .triplets()
        .selectExpr(
            "edge.staff_id",
            "edge.customer_id",
            "edge.step",
            "src.id AS from_id",
            "src.name AS from_name",
            "dst.id AS to_id",
            "dst.name AS to_name",
            "edge.rel",
            "edge.strength",
            "edge.hops",
            "edge.total AS total_strength",
        )
    )


def tried_chain_review(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Validate each manually chosen path against the network and compare it with the best path for its endpoints."""
    tie_graph = read_ties(spark, data_dir)
    graph = tie_graph.with_edges(materialize(tie_graph.edges))
    requests = read_table(spark, data_dir, "intro_requests").where(
        "size(tried_chain) >= 2"
    )
    attempts = materialize(requests.select("request_id", "tried_chain").distinct())
    steps = explode_path_steps(
        attempts.toDF("request_id", "path"), graph.edges, undirected=True
    )
    strengths = steps.groupBy("request_id").agg(
        expr(
            "IF(count(strength) = count(*), double(sum(strength)), NULL) AS tried_strength"
        )
    )
    endpoints = attempts.selectExpr(
        "request_id", "tried_chain[0] AS src", "element_at(tried_chain, -1) AS dst"
    )
    endpoint_ids = endpoints.selectExpr("explode(array(src, dst)) AS id")
    index = build_label_index(
        graph.undirected(), "strength", max_hops, only_for=endpoint_ids
    )
    best_paths = index.paths(endpoints.where("src <> dst"))
    verdict_expr = """CASE
        WHEN tried_strength IS NULL THEN 'broken'
        WHEN total < tried_strength THEN 'warmer_exists'
        ELSE 'none_warmer' END AS verdict"""
    comparison = hot_key_join(endpoints, best_paths, ["src", "dst"], "left").join(
        strengths, "request_id"
    )
    return comparison.selectExpr(
        "request_id",
        "tried_strength",
        "total AS best_strength",
        "hops AS best_hops",
        "path AS best_path",
        verdict_expr,
    )


def pair_distance_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Write ``pair_labels``, an all-pairs lowest-cost path index, and look up each request's distance in it.

    Includes requests for non-key customers. ``total_strength`` and ``hops`` are null when there is no path.
    """
    path = f"{out_dir or create_output_folder(spark)}/pair_labels"
    with scratch_scope():
        build_label_index(
            read_ties(spark, data_dir).undirected(), "strength", max_hops
        ).write(path)
    requests = (
        read_table(spark, data_dir, "intro_requests")
        .select("request_id", *PAIR_KEYS)
        .distinct()
    )
    path_costs = LabelIndex.read(spark, path).distances(
        requests.selectExpr("staff_id AS src", "customer_id AS dst")
    )
    return hot_key_join(
        requests,
        path_costs.toDF(*PAIR_KEYS, "total_strength", "hops"),
        PAIR_KEYS,
        "left",
    )


def independent_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost pair of vertex-disjoint paths for each staff member and key customer, with no hop limit.

    The paths share no intermediary, so one refusal can't block both. Both are null if no such pair exists.
    A direct tie counts as one path.
    """
    graph = read_ties(spark, data_dir).undirected()
    return disjoint_path_pairs(
        graph, graph.ids(IS_KEY_CUSTOMER), "strength", graph.ids(IS_STAFF)
    ).selectExpr(
        "id AS staff_id",
        "origin AS customer_id",
        "total AS single_strength",
        "pair_total AS pair_strength",
        "reverse(first_path) AS first_path",
        "reverse(second_path) AS second_path",
    )


def nightly_top_paths(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_date: datetime.date = SNAPSHOT_DATE,
    chains: int = MAX_ALTERNATIVES,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Publish the top-k paths for each staff/key customer pair to one date partition of ``top_paths``.

    A rerun overwrites only that partition. Returns the partition as read back from the table.
    """
    graph = read_ties(spark, data_dir).undirected()
    paths = top_k_paths(
        graph,
        graph.ids(IS_KEY_CUSTOMER),
        "strength",
        chains,
        graph.ids(IS_STAFF),
        max_hops,
    )
    snapshot = to_staff_paths(paths).select(
        lit(snapshot_date).alias("snapshot_date"),
        *PAIR_KEYS,
        col("rank").alias("path_rank"),
        col("total").alias("total_strength"),
        "hops",
        "path",
    )
    table = PublishedTable(spark, f"{out_dir or create_output_folder(spark)}/top_paths")
    table.replace_partitions(snapshot, "snapshot_date", [snapshot_date])
    return table.read().where(col("snapshot_date") == snapshot_date)


def get_distance_vector_table(spark: SparkSession, out_dir: str) -> LookupTable:
    """Return the distance vector table; ``lookup(customer_id)`` reads only that customer's files."""
    return LookupTable(
        spark, f"{out_dir}/distance_vectors", "customer_id", DISTANCE_VECTORS_SCHEMA
    )


def get_warm_path_table(spark: SparkSession, out_dir: str) -> BucketedTable:
    """Return the table of ``total_strength`` and ``hops`` per reachable pair, maintained by ``stream_path_refresh``."""
    return BucketedTable(spark, f"{out_dir}/warm_paths", PAIR_KEYS)


def compute_distance_vectors(
    graph: PropertyGraph, customers: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return ``customer_id``, ``id``, ``dist`` and ``hops`` for every vertex reachable from each given customer."""
    path_costs = cheapest_distances(
        graph.undirected(), customers, "strength", max_hops=max_hops
    )
    return path_costs.selectExpr("origin AS customer_id", "id", "total AS dist", "hops")


def key_customer_distance_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Store the weighted distance from each key customer to every reachable vertex for later lookups."""
    graph = read_ties(spark, data_dir)
    table = get_distance_vector_table(spark, out_dir or create_output_folder(spark))
    table.replace(compute_distance_vectors(graph, graph.ids(IS_KEY_CUSTOMER), max_hops))
    return table.read()


def single_source_distances(
    spark: SparkSession,
    data_dir: str,
    source_id: str | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Compute the weighted distance from one source to every vertex, using infinity for unreachable vertices.

    The source defaults to the staff member with the highest degree.
    """
    graph, source = _read_graph_and_source(spark, data_dir, source_id)
    reachable = distances(graph, source, {"dist": "strength"}, max_hops=max_hops)
    return (
        graph.vertices.where(lit(not source.isEmpty()))
        .join(reachable, "id", "left")
        .select("id", "name", "type", coalesce("dist", lit(math.inf)).alias("dist"))
    )


def single_source_warmest_paths(
    spark: SparkSession,
    data_dir: str,
    source_id: str | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Find the lowest-cost path from one source to every reachable vertex.

    The source defaults to the staff member with the highest degree.
    """
    graph, source = _read_graph_and_source(spark, data_dir, source_id)
    paths = cheapest_paths(graph, source, "strength", max_hops=max_hops).join(
        graph.vertices, "id"
    )
    return paths.selectExpr(
        "id", "name", "type", "total AS total_strength", "hops", "path"
    )


def best_staff_per_customer(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Find the staff member with the lowest-cost path to each customer, key or not, in one multi-source search."""
    graph = read_ties(spark, data_dir).undirected()
    best_paths = cheapest_paths(
        graph, graph.ids(IS_STAFF), "strength", graph.ids(IS_CUSTOMER), max_hops
    )
    return (
        graph.vertices.where(IS_CUSTOMER)
        .join(best_paths, "id", "left")
        .selectExpr(
            "id AS customer_id",
            "priority",
            "path[0] AS staff_id",
            "total AS total_strength",
            "hops",
            "path",
        )
    )


def personal_tie_paths(
    spark: SparkSession, data_dir: str, max_hops: int = 4
) -> DataFrame:
    """Find shortest paths through people only, excluding ``MET_AT`` edges and event, school and company vertices."""
    person_graph = (
        read_network(spark, data_dir)
        .filter_edges("rel <> 'MET_AT'")
        .filter_vertices(IS_PERSON)
    )
    graph = ties(person_graph).undirected()
    paths = count_shortest_paths(
        graph,
        build_key_customer_searches(graph),
        "strength",
        graph.ids(IS_STAFF),
        max_hops,
    )
    return to_staff_paths(paths).selectExpr(
        *PAIR_KEYS, "hops", "path_count", "total AS total_strength", "path"
    )


def mutual_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count common neighbours and pick the lowest-cost one for each staff/key customer pair with no direct tie."""
    graph = read_ties(spark, data_dir)
    edges = graph.with_edges(materialize(graph.edges)).undirected().edges

    def select_role_edges(condition: str, role: str) -> DataFrame:
        role_edges = hot_key_join(
            edges, graph.ids(condition), {"src": "id"}, "left_semi"
        )
        return role_edges.selectExpr(
            f"src AS {role}_id", "dst AS via_id", f"strength AS {role}_strength"
        )

    customer_edges = select_role_edges(IS_KEY_CUSTOMER, "customer")
    context_flags = graph.vertices.selectExpr(
        "id AS via_id", f"{IS_CONTEXT} AS is_context"
    )
    # The join fans out to staff x key customers per common neighbour, but there are few key customers.
    paths = hot_key_join(
        select_role_edges(IS_STAFF, "staff"),
        customer_edges.join(context_flags, "via_id"),
        "via_id",
    )
    return (
        paths.groupBy(PAIR_KEYS)
        .agg(
            expr("count(*) AS mutual_count"),
            expr("count_if(is_context) AS context_count"),
            expr(
                "min(struct(double(staff_strength + customer_strength) AS best_strength, via_id)) AS best"
            ),
        )
        .join(
            customer_edges.withColumnRenamed("via_id", "staff_id"),
            PAIR_KEYS,
            "left_anti",
        )
        .select(*PAIR_KEYS, "mutual_count", "context_count", "best.*")
    )


def introducer_options(
    spark: SparkSession,
    data_dir: str,
    options: int = MAX_ALTERNATIVES,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """For each staff member, rank the top-k neighbours of each key customer who could make the final introduction."""
    graph = read_ties(spark, data_dir).undirected()
    ranked = top_k_first_steps(
        graph,
        graph.ids(IS_KEY_CUSTOMER),
        "strength",
        options,
        graph.ids(IS_STAFF),
        max_hops,
    )
    return to_staff_paths(ranked).selectExpr(
        *PAIR_KEYS,
        "rank AS option_rank",
        "via AS introducer_id",
        "total AS total_strength",
    )


def _select_staff_names(graph: PropertyGraph) -> DataFrame:
    return graph.vertices.where(IS_STAFF).selectExpr(
        "id AS staff_id", "name AS staff_name"
    )


def _select_key_customer_names(graph: PropertyGraph) -> DataFrame:
    return graph.vertices.where(IS_KEY_CUSTOMER).selectExpr(
        "id AS customer_id", "name AS customer_name"
    )


def _with_path_labels(chains: DataFrame, graph: PropertyGraph) -> DataFrame:
    return label_paths(chains, PAIR_KEYS, graph.vertices, id_and_name(), into="labels")


def _read_graph_and_source(
    spark: SparkSession, data_dir: str, source_id: str | None
) -> tuple[PropertyGraph, DataFrame]:
    """Return the undirected tie graph and the source id as a one-row DataFrame, empty if the vertex doesn't exist."""
    graph = read_ties(spark, data_dir)
    if source_id is not None:
        return graph.undirected(), graph.ids(col("id") == source_id)
    graph = graph.with_edges(materialize(graph.edges))
    staff_degrees = graph.ids(IS_STAFF).join(
        neighbour_counts(graph.edges), "id", "left"
    )
    return graph.undirected(), materialize(
        staff_degrees.orderBy(desc("neighbours"), "id").limit(1).select("id")
    )
