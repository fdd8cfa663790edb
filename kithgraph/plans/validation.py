"""Count data quality violations in the social and account tables before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from kithgraph.operators.quality import count_faults, vertex_faults, with_known_ends
from kithgraph.operators.tables import union_all
from kithgraph.plans.accounts import (
    ID_PREFIXES,
    build_account_vertices,
    build_account_edges,
)
from kithgraph.sources.inputs import read_tables
from kithgraph.sources.schemas import ACCOUNT_TABLES, SOCIAL_TABLES

_KNOWN_TYPES = ", ".join(f"'{name}'" for name in ID_PREFIXES)
_HAS_DANGLING_ENDPOINT = (
    "(src IS NOT NULL AND NOT src_known) OR (dst IS NOT NULL AND NOT dst_known)"
)

FRIENDSHIP_CHECKS = {
    "null_end": "src_id IS NULL OR dst_id IS NULL",
    "dangling_end": _HAS_DANGLING_ENDPOINT,
    "self_loop": "src_id = dst_id",
    "bad_weight": "weight NOT BETWEEN 0 AND 1",
}
CONNECTION_CHECKS = {
    "null_end": "src_id IS NULL OR dst_id IS NULL OR src_type IS NULL OR dst_type IS NULL",
    "dangling_end": _HAS_DANGLING_ENDPOINT,
    "self_loop": "src_id = dst_id AND src_type = dst_type",
    "bad_weight": "strength NOT BETWEEN 0 AND 1",
    "unknown_type": f"src_type NOT IN ({_KNOWN_TYPES}) OR dst_type NOT IN ({_KNOWN_TYPES})",
}


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows per input table and check: missing values, duplicates, unknown types, dangling endpoints."""
    return build_validation_report(
        **read_tables(spark, data_dir, SOCIAL_TABLES + ACCOUNT_TABLES)
    )


def build_validation_report(
    users: DataFrame,
    friendships: DataFrame,
    staff: DataFrame,
    customers: DataFrame,
    connections: DataFrame,
) -> DataFrame:
    """Return ``bad_rows`` per ``table_name`` and ``check_name``. A row counts towards every check that it fails."""
    friendship_edges = _with_duplicate_count(friendships).selectExpr(
        "*", "src_id AS src", "dst_id AS dst"
    )
    connection_edges = build_account_edges(_with_duplicate_count(connections))
    reports = {
        "users": vertex_faults(users, "id"),
        "staff": vertex_faults(staff, "staff_id"),
        "customers": vertex_faults(customers, "customer_id"),
        "friendships": _count_edge_violations(
            friendship_edges, users, FRIENDSHIP_CHECKS
        ),
        "connections": _count_edge_violations(
            connection_edges,
            build_account_vertices(staff, customers),
            CONNECTION_CHECKS,
        ),
    }
    return union_all(
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )


def _with_duplicate_count(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def _count_edge_violations(
    edges: DataFrame, vertices: DataFrame, checks: dict[str, str]
) -> DataFrame:
    # Vertex ids may be duplicated (one of the checks), so deduplicate them to avoid join fan-out.
    flagged_edges = with_known_ends(edges, vertices.select("id").distinct())
    violation_exprs = {
        name: f"IF({condition}, copies, 0)" for name, condition in checks.items()
    }
    return count_faults(
        flagged_edges, {**violation_exprs, "repeated_row": "copies - 1"}
    )
