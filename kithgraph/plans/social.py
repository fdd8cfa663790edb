"""Social graph analytics: user statistics, influence, connectivity and clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc,
    expr,
    struct,
    when,
)

from kithgraph.functions.weights import is_finite, is_positive_weight
from kithgraph.graph import PropertyGraph
from kithgraph.joins import hot_key_join
from kithgraph.operators import components, degrees, triangles
from kithgraph.operators import pagerank as ranking
from kithgraph.operators.communities import modularity_communities
from kithgraph.operators.neighbourhoods import neighbourhood_sizes
from kithgraph.operators.strong import condense_graph, strong_components
from kithgraph.scratch import materialize, create_output_folder
from kithgraph.sources.inputs import read_table
from kithgraph.sources.published import publish

RANK_DECIMALS = 5
TOP_INFLUENCER_COUNT = 25


def build_social_graph(users: DataFrame, friendships: DataFrame) -> PropertyGraph:
    """Build the directed friendship graph, dropping dangling edges but keeping duplicates and self-loops."""
    return PropertyGraph(
        users, friendships.withColumnsRenamed({"src_id": "src", "dst_id": "dst"})
    ).closed()


def read_social_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return build_social_graph(
        read_table(spark, data_dir, "users"), read_table(spark, data_dir, "friendships")
    )


def rank_users(
    graph: PropertyGraph,
    iterations: int = ranking.ITERATIONS,
    reset: float = ranking.RESET,
) -> DataFrame:
    """Return each user's ``id``, ``name``, ``city`` and ``pagerank``, rounded to five decimal places."""
    ranks = ranking.pagerank(graph, iterations, reset)
    return graph.vertices.join(ranks, "id").select(
        "id", "name", "city", F.round("pagerank", RANK_DECIMALS).alias("pagerank")
    )


def get_top_influencers(
    graph: PropertyGraph, user_ranks: DataFrame, count: int = TOP_INFLUENCER_COUNT
) -> DataFrame:
    """Return the top ``count`` users from ``rank_users`` with their degrees, breaking ties by ascending id."""
    sort_order = [desc("pagerank"), "id"]
    top_users = materialize(user_ranks.orderBy(sort_order).limit(count))
    return top_users.join(
        degrees.degrees(graph, of=top_users).drop("degree"), "id"
    ).orderBy(sort_order)


def count_user_triangles(graph: PropertyGraph) -> DataFrame:
    """Count triangles per user, returning ``id``, ``name``, ``city`` and ``triangles``."""
    return triangles.triangle_counts(graph).select("id", "name", "city", "triangles")


def social_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and distinct friendships in the graph."""
    counts = _deduplicate_friendships(read_social_graph(spark, data_dir)).counts()
    return counts.toDF("user_count", "friendship_count")


def users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per city, sorted by descending count."""
    counts = (
        read_table(spark, data_dir, "users")
        .groupBy("city")
        .agg(F.count("*").alias("user_count"))
    )
    return counts.orderBy(desc("user_count"), "city")


def friendship_weight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean of the finite weights in the raw friendship rows."""
    weight = when(is_finite(col("weight")), col("weight"))
    return read_table(spark, data_dir, "friendships").agg(
        F.count("*").alias("edge_count"),
        F.count(weight).alias("weight_count"),
        F.min(weight).alias("min_w"),
        F.max(weight).alias("max_w"),
        avg(weight).alias("avg_w"),
    )


def top_cities_by_friendships(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the cities whose users have the most distinct outgoing friendships."""
    pairs = (
        read_table(spark, data_dir, "friendships")
        .selectExpr("src_id AS src", "dst_id AS dst")
        .distinct()
    )
    friendships = PropertyGraph(read_table(spark, data_dir, "users"), pairs).triplets()
    city_counts = friendships.groupBy(col("src.city").alias("city")).agg(
        F.count("*").alias("outgoing_friendships")
    )
    return city_counts.orderBy(
        desc("outgoing_friendships"), asc_nulls_last("city")
    ).limit(count)


def city_friendship_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and mutual friendships by source and destination city."""
    # Aggregate to one row per pair with a flag for each direction to detect mutual friendships without a self-join.
    pairs = (
        read_table(spark, data_dir, "friendships")
        .dropna(subset=["src_id", "dst_id"])
        .groupBy(
            expr("least(src_id, dst_id) AS src"),
            expr("greatest(src_id, dst_id) AS dst"),
        )
        .agg(
            expr("any(src_id <= dst_id) AS forwards"),
            expr("any(src_id > dst_id) AS backwards"),
        )
    )
    directed_edges = (
        PropertyGraph(read_table(spark, data_dir, "users").select("id", "city"), pairs)
        .triplets()
        .selectExpr(
            "stack(2, src.city, dst.city, edge.forwards, dst.city, src.city, edge.backwards)"
            " AS (src_city, dst_city, seen)",
            "edge.forwards AND edge.backwards AS mutual",
        )
    )
    flows = (
        directed_edges.where("seen")
        .groupBy("src_city", "dst_city")
        .agg(
            F.count("*").alias("friendship_count"),
            count_if("mutual").alias("mutual_count"),
        )
    )
    outgoing_total = F.sum("friendship_count").over(Window.partitionBy("src_city"))
    return flows.withColumn("src_share", col("friendship_count") / outgoing_total)


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's in-degree, out-degree and total degree."""
    return degrees.degrees(read_social_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by in-degree and by out-degree, to identify hubs and skew before running heavier jobs."""
    distribution = degrees.degree_distribution(read_social_graph(spark, data_dir))
    return distribution.withColumnRenamed("vertex_count", "user_count")


def neighbour_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and edge-weighted mean age of each user's neighbours in either direction."""

    def build_age_message(endpoint: str) -> Column:
        return struct(f"{endpoint}.age", "edge.weight")

    age = col("message.age")
    weight = col("message.weight")
    valid_weight = when(age.isNotNull() & is_positive_weight(weight), weight)
    return degrees.aggregate_messages(
        read_social_graph(spark, data_dir),
        F.count("*").alias("message_count"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
        (F.sum(age * valid_weight) / F.sum(valid_weight)).alias("weighted_age"),
        to_src=build_age_message("dst"),
        to_dst=build_age_message("src"),
    )


def pagerank(
    spark: SparkSession,
    data_dir: str,
    iterations: int = ranking.ITERATIONS,
    reset: float = ranking.RESET,
) -> DataFrame:
    """Compute each user's unweighted PageRank with a fixed number of iterations."""
    return rank_users(read_social_graph(spark, data_dir), iterations, reset)


def top_influencers(
    spark: SparkSession, data_dir: str, count: int = TOP_INFLUENCER_COUNT
) -> DataFrame:
    """Return the users with the highest PageRank, with their in- and out-degrees."""
    graph = read_social_graph(spark, data_dir)
    return get_top_influencers(graph, rank_users(graph), count)


def weighted_pagerank_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-3
) -> DataFrame:
    """Run edge-weighted PageRank until every rank is within ``tolerance`` of its converged value."""
    graph = read_social_graph(spark, data_dir).filter_edges(
        is_positive_weight(col("weight"))
    )
    return ranking.converged_pagerank(graph, tolerance, weight=col("weight"))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user with the smallest id in their weakly connected component."""
    return components.connected_components(read_social_graph(spark, data_dir)).select(
        "id", "component"
    )


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each weakly connected component, largest first."""
    return components.component_sizes(connected_components(spark, data_dir)).orderBy(
        desc("size"), "component"
    )


def strongly_connected_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each user's strongly connected component, with its size and incoming and outgoing link counts.

    Publishes the condensation graph (a DAG of the components) as ``strong_components`` and ``strong_links``.
    """
    out_dir = out_dir or create_output_folder(spark)
    graph = read_social_graph(spark, data_dir)
    labels = strong_components(graph)
    condensation = condense_graph(graph, labels)
    sizes = publish(
        condensation.vertices.toDF("component", "component_size"),
        f"{out_dir}/strong_components",
    )
    links = publish(condensation.edges, f"{out_dir}/strong_links")
    grouped_endpoints = links.selectExpr(
        "stack(2, dst, true, src, false) AS (component, is_in)"
    ).groupBy("component")
    link_counts = grouped_endpoints.agg(
        expr("count_if(is_in) AS links_in"), expr("count_if(NOT is_in) AS links_out")
    )
    return hot_key_join(
        labels, sizes.join(link_counts, "component", "left").fillna(0), "component"
    )


def social_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to modularity-based communities using only friendships. Each is labelled by its smallest id."""
    members = materialize(modularity_communities(read_social_graph(spark, data_dir)))
    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    return hot_key_join(members, sizes, "community")


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that each user belongs to."""
    return count_user_triangles(read_social_graph(spark, data_dir))


def clustering_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average local clustering coefficient per city, over users with at least two neighbours."""
    users = triangles.triangle_counts(read_social_graph(spark, data_dir))
    return users.groupBy("city").agg(
        expr("count(*) AS user_count"),
        expr("count_if(neighbours >= 2) AS eligible_count"),
        expr("sum(triangles) AS triangle_corners"),
        expr(
            "avg(try_divide(2 * triangles, neighbours * (neighbours - 1d))) AS avg_clustering"
        ),
    )


def approx_triangle_total(
    spark: SparkSession, data_dir: str, relative_error: float = 0.01
) -> DataFrame:
    """Estimate the triangle count and transitivity (global clustering coefficient) from a sample of friendships."""
    totals = triangles.estimated_triangles(
        read_social_graph(spark, data_dir), relative_error
    )
    return totals.withColumn(
        "transitivity", expr("try_divide(3 * triangles, wedge_count)")
    )


def approx_separation_profile(
    spark: SparkSession, data_dir: str, max_hops: int = 10
) -> DataFrame:
    """Estimate the number of ordered user pairs reachable within each hop count, to help choose hop limits."""
    sizes = neighbourhood_sizes(
        read_social_graph(spark, data_dir).simple().undirected(), max_hops
    )
    hop_limits = spark.range(1, max_hops + 1, numPartitions=1).selectExpr(
        "int(id) AS hop_limit", "0L AS reach"
    )
    return (
        sizes.unionByName(hop_limits, allowMissingColumns=True)
        .groupBy("hop_limit")
        .agg(expr("count(id) AS user_count"), expr("sum(double(reach)) AS pair_count"))
    )


def _deduplicate_friendships(graph: PropertyGraph) -> PropertyGraph:
    return graph.with_edges(graph.edges.select("src", "dst").distinct())
