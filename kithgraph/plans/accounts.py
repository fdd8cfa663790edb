"""Account graph reports on direct and indirect connections between staff and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    element_at,
    expr,
    lit,
)

from kithgraph.functions.chains import type_and_name
from kithgraph.functions.ids import extract_id_number, typed_id
from kithgraph.graph import PropertyGraph, both_ways
from kithgraph.joins import hot_key_join
from kithgraph.operators.frontier import MAX_HOPS, NO_LIMIT, build_per_id_searches
from kithgraph.operators.paths import (
    all_shortest_paths,
    hop_counts,
    label_paths,
    nearest_sources,
    shortest_paths,
)
from kithgraph.operators.reach import (
    gathered_sets,
    assign_source_numbers,
    count_sources_by_distance,
)
from kithgraph.operators.strong import condense_graph, strong_components
from kithgraph.operators.tables import build_report_grid, union_all
from kithgraph.scratch import materialize
from kithgraph.session import run_concurrently
from kithgraph.sources.inputs import read_table, read_tables
from kithgraph.sources.schemas import ACCOUNT_TABLES

# Id prefix per vertex type, so that staff and customer ids can't collide.
ID_PREFIXES = {"Staff": "S", "Customer": "C"}
IS_STAFF = "node_type = 'Staff'"
IS_CUSTOMER = "node_type = 'Customer'"


def build_account_vertices(staff: DataFrame, customers: DataFrame) -> DataFrame:
    """Union staff and customers into one table with a prefixed ``id``, ``node_type`` and the columns of both."""
    return union_all(
        [
            _with_typed_id(staff, "Staff", "staff_id"),
            _with_typed_id(customers.distinct(), "Customer", "customer_id"),
        ]
    )


def build_account_edges(connections: DataFrame) -> DataFrame:
    """Add prefixed ``src`` and ``dst`` ids to ``connections``. Endpoints of an unknown type get a null id."""
    endpoints = {
        side: typed_id(col(f"{side}_type"), col(f"{side}_id"), ID_PREFIXES)
        for side in ("src", "dst")
    }
    return connections.withColumns(endpoints)


def build_account_graph(
    staff: DataFrame, customers: DataFrame, connections: DataFrame
) -> PropertyGraph:
    """Build the undirected graph of staff and customers, dropping dangling edges."""
    edges = build_account_edges(connections).select(
        "src", "dst", "rel_type", "strength"
    )
    return (
        PropertyGraph(build_account_vertices(staff, customers), edges)
        .closed()
        .undirected()
    )


def read_account_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return build_account_graph(**read_tables(spark, data_dir, ACCOUNT_TABLES))


def find_indirect_paths(graph: PropertyGraph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Find one shortest path for each staff-customer pair that is within ``max_hops`` but not directly connected.

    Indirect pairs are selected by filtering on ``hops > 1``, so only pairs that the search reaches are generated.
    """
    paths = shortest_paths(
        graph, build_per_id_searches(graph.ids(IS_STAFF)), max_hops=max_hops
    )
    indirect = _filter_to_customers(paths).where("hops > 1")
    inner_paths = indirect.withColumn(
        "path", expr("slice(path, 2, greatest(hops - 1, 0))")
    )
    labelled_paths = label_paths(
        inner_paths,
        ["origin", "id"],
        graph.vertices,
        type_and_name(),
        into="inner_nodes",
    )
    staff = graph.vertices.where(IS_STAFF).selectExpr(
        "id AS origin", "staff_id", "name AS staff_name", "department"
    )
    customers = graph.vertices.where(IS_CUSTOMER).selectExpr(
        "id", "customer_id", "name AS customer_name", "segment"
    )
    # Look up the endpoints separately to avoid reshuffling the path labels, which make up most of each row.
    endpoints = hot_key_join(
        hot_key_join(indirect.select("origin", "id"), staff, "origin"), customers, "id"
    )
    first = type_and_name(lit("Staff"), "staff_name")
    last = type_and_name(lit("Customer"), "customer_name")
    path_nodes = concat(array(first), "inner_nodes", array(last)).alias("path_nodes")
    return labelled_paths.join(endpoints, ["origin", "id"]).select(
        "staff_id",
        "staff_name",
        "department",
        "customer_id",
        "customer_name",
        "segment",
        "hops",
        path_nodes,
    )


def count_pairs_by_hops(chains: DataFrame) -> DataFrame:
    """Return ``pair_count`` by ``hops``. The input must have one path per pair."""
    return chains.groupBy("hops").agg(count("*").alias("pair_count"))


def unify_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff and customers as one vertex table with prefixed ids and department or segment as ``node_group``."""
    vertices = build_account_vertices(
        read_table(spark, data_dir, "staff"), read_table(spark, data_dir, "customers")
    )
    return vertices.select(
        "id", "name", "node_type", coalesce("department", "segment").alias("node_group")
    )


def mirror_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connections as deduplicated undirected edges with prefixed ids, one row per direction."""
    edges = build_account_edges(read_table(spark, data_dir, "connections")).dropna(
        subset=["src", "dst"]
    )
    return both_ways(edges.select("src", "dst", "rel_type", "strength")).distinct()


def connection_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw connections by endpoint types and relationship type."""
    keys = ["src_type", "dst_type", "rel_type"]
    counts = (
        read_table(spark, data_dir, "connections")
        .groupBy(keys)
        .agg(count("*").alias("connection_count"))
    )
    return counts.orderBy(keys)


def touchpoint_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report direct staff coverage by segment and industry. Uncovered customers need an introduction."""
    graph = read_account_graph(spark, data_dir)
    edges = materialize(graph.edges.select("src", "dst"))

    def get_neighbors(ids: DataFrame) -> DataFrame:
        return (
            hot_key_join(edges, ids, {"src": "id"}, "left_semi")
            .selectExpr("dst AS id")
            .distinct()
        )

    customers = graph.vertices.where(IS_CUSTOMER)
    covered = materialize(
        get_neighbors(graph.ids(IS_STAFF)).join(customers, "id", "left_semi")
    )
    return (
        customers.join(covered.withColumn("covered", lit(True)), "id", "left")
        .join(
            get_neighbors(covered).withColumn("knows_covered", lit(True)), "id", "left"
        )
        .groupBy("segment", "industry")
        .agg(
            expr("count(*) AS customer_count"),
            expr("count(covered) AS covered_count"),
            expr("count(*) - count(covered) AS uncovered_count"),
            expr("count_if(covered IS NULL AND knows_covered) AS via_customer_count"),
            expr("count(covered) / count(*) AS covered_share"),
        )
    )


def indirect_paths(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return one shortest path for each indirectly connected staff-customer pair."""
    return find_indirect_paths(read_account_graph(spark, data_dir), max_hops)


def hop_histogram(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Count indirectly connected staff-customer pairs by hop distance."""
    graph = read_account_graph(spark, data_dir)
    staff_counts = _count_staff_by_distance(
        graph, _assign_staff_numbers(graph), max_hops
    ).where("hops > 1")
    return (
        staff_counts.groupBy("hops")
        .agg(F.sum("source_count").alias("pair_count"))
        .orderBy("hops")
    )


def predicate_shortest_paths(
    spark: SparkSession,
    data_dir: str,
    source_condition: str = "department = 'Product'",
    target_condition: str = "segment = 'Major'",
    link_filter: str = "rel_type IS DISTINCT FROM 'EMAILED'",
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return all shortest paths from staff matching one SQL predicate to customers matching another."""
    graph = read_account_graph(spark, data_dir).filter_edges(link_filter)
    sources = graph.ids(expr(IS_STAFF) & expr(source_condition))
    targets = graph.ids(expr(IS_CUSTOMER) & expr(target_condition))
    return _format_paths(all_shortest_paths(graph, sources, targets, max_hops))


def farthest_pair_paths(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return all shortest paths for the farthest indirect pair within ``max_hops``, breaking ties by smallest ids."""
    graph = read_account_graph(spark, data_dir)
    staff = _assign_staff_numbers(graph)
    indirect = _count_staff_by_distance(graph, staff, max_hops).where("hops > 1")
    farthest = materialize(
        indirect.orderBy(desc("hops"), "least_number", extract_id_number("id")).limit(1)
    )
    staff_member = staff.join(
        farthest.selectExpr("least_number AS number"), "number", "left_semi"
    )
    return _format_paths(
        all_shortest_paths(graph, staff_member, farthest.select("id"), max_hops)
    )


def nearest_staff_by_department(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return each customer's nearest staff member per department, as the person to ask for an introduction."""
    graph = read_account_graph(spark, data_dir)
    staff = graph.vertices.where(IS_STAFF).select("id", "department", "staff_id")
    nearest = _filter_to_customers(
        nearest_sources(graph, staff, "staff_id", max_hops=max_hops)
    )
    return nearest.select(
        extract_id_number("id").alias("customer_id"), "department", "hops", "staff_id"
    )


def department_segment_reach(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Count direct, indirect and unreached staff-customer pairs by department and customer segment."""
    graph = read_account_graph(spark, data_dir)
    customers = graph.vertices.where(IS_CUSTOMER)
    grid = build_report_grid(
        graph.vertices.where(IS_STAFF)
        .groupBy("department")
        .agg(count("*").alias("staff")),
        customers.groupBy("segment").agg(count("*").alias("customers")),
    )
    staff_counts = _count_staff_by_distance(
        graph, _assign_staff_numbers(graph, "department"), max_hops
    )
    return (
        union_all([grid, staff_counts.join(customers.select("id", "segment"), "id")])
        .groupBy("department", "segment")
        .agg(
            expr("max(staff * customers) AS pair_count"),
            expr("sum(IF(hops = 1, source_count, 0)) AS direct_pairs"),
            expr("sum(IF(hops > 1, source_count, 0)) AS indirect_pairs"),
            expr(
                "max(staff * customers) - sum(coalesce(source_count, 0)) AS unreached_pairs"
            ),
            expr(
                "sum(IF(hops > 1, hops * source_count, NULL)) / sum(IF(hops > 1, source_count, NULL)) AS avg_hops"
            ),
        )
    )


def referral_reach(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Count the customers that each customer referred, directly or transitively."""
    customers = (
        read_table(spark, data_dir, "customers")
        .selectExpr("customer_id AS id")
        .distinct()
    )
    referrals = (
        read_table(spark, data_dir, "connections")
        .where(
            "rel_type = 'REFERRED' AND src_type = 'Customer' AND dst_type = 'Customer'"
        )
        .selectExpr("src_id AS src", "dst_id AS dst")
    )
    # Reverse the edges so that each referrer is reached from all of its descendants.
    graph = PropertyGraph(customers, referrals).closed().reversed()
    descendants = count_sources_by_distance(
        graph, assign_source_numbers(customers, "id"), max_hops=max_hops
    )
    return (
        descendants.where("hops > 0")
        .groupBy(col("id").alias("customer_id"))
        .agg(
            expr("sum(IF(hops = 1, source_count, 0)) AS direct_referrals"),
            expr("sum(source_count) AS reach"),
            expr("max(hops) AS depth"),
        )
    )


def org_chart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's position in the hierarchy, with their team's size and distinct customer contacts.

    A team is the employee plus all direct and indirect reports. Employees may have several managers, and the
    hierarchy may contain cycles; ``level`` is null when there is no path to a root (an employee with no manager).
    All members of a cycle share a team, so teams are computed once per strongly connected component.
    """
    tables = read_tables(spark, data_dir, ACCOUNT_TABLES)
    staff = tables["staff"].selectExpr("staff_id AS id")
    edges = tables["connections"].where(
        "rel_type = 'REPORTS_TO' AND src_type = 'Staff' AND dst_type = 'Staff'"
    )
    hierarchy = PropertyGraph(
        staff, edges.selectExpr("src_id AS src", "dst_id AS dst").where("src <> dst")
    ).closed()
    hierarchy = hierarchy.with_edges(materialize(hierarchy.edges.distinct()))
    manager_counts = hierarchy.edges.groupBy(col("src").alias("id")).agg(
        count("*").alias("boss_count")
    )
    components, levels = run_concurrently(
        spark,
        lambda: strong_components(hierarchy),
        lambda: hop_counts(
            hierarchy.reversed(),
            staff.join(manager_counts, "id", "left_anti"),
            max_hops=NO_LIMIT,
        ),
    )
    condensed = condense_graph(hierarchy, components)

    contacts = build_account_graph(**tables).edges.where(
        col("src").startswith(ID_PREFIXES["Staff"])
        & col("dst").startswith(ID_PREFIXES["Customer"])
    )
    contact_items = contacts.select(
        extract_id_number("src"), extract_id_number("dst"), lit(False)
    )
    items = hot_key_join(
        staff.selectExpr("id", "id AS item", "true AS is_staff").union(contact_items),
        components,
        "id",
    )
    bitsets = gathered_sets(
        condensed, materialize(items.selectExpr("component AS id", "item", "is_staff"))
    )
    team_counts = bitsets.groupBy("id").agg(
        expr("sum(IF(is_staff, bit_count(members), 0)) AS team_size"),
        expr("sum(IF(is_staff, 0, bit_count(members))) AS team_customers"),
    )
    staff_teams = hot_key_join(
        components, team_counts.join(condensed.vertices, "id"), {"component": "id"}
    )
    return (
        staff_teams.join(manager_counts, "id", "left")
        .join(levels, "id", "left")
        .selectExpr(
            "id AS staff_id",
            "coalesce(boss_count, 0) AS boss_count",
            "hops AS level",
            "size > 1 AS in_cycle",
            "team_size",
            "team_customers",
        )
    )


def _with_typed_id(df: DataFrame, node_type: str, key: str) -> DataFrame:
    return df.withColumns(
        {
            "id": typed_id(lit(node_type), col(key), ID_PREFIXES),
            "node_type": lit(node_type),
        }
    )


def _filter_to_customers(results: DataFrame) -> DataFrame:
    """Filter search results to customers.

    Most vertices are customers, so passing them as search targets would cost more than it saves.
    """
    return results.where(col("id").startswith(ID_PREFIXES["Customer"]))


def _assign_staff_numbers(graph: PropertyGraph, *group_cols: str) -> DataFrame:
    staff = graph.vertices.where(IS_STAFF).select("id", *group_cols, "staff_id")
    return assign_source_numbers(staff, *group_cols, "staff_id").drop("staff_id")


def _count_staff_by_distance(
    graph: PropertyGraph, staff: DataFrame, max_hops: int
) -> DataFrame:
    return _filter_to_customers(
        count_sources_by_distance(graph, staff, max_hops=max_hops)
    )


def _format_paths(paths: DataFrame) -> DataFrame:
    return paths.select(
        extract_id_number(element_at("path", 1)).alias("staff_id"),
        extract_id_number(element_at("path", -1)).alias("customer_id"),
        "hops",
        array_join("path", ",").alias("path"),
    )
