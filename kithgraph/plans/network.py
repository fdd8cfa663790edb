"""Shared constants for the introduction network, and helpers that validate and deduplicate its edges into ties."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import reverse

from kithgraph.functions.weights import VALID_STRENGTH
from kithgraph.graph import PropertyGraph
from kithgraph.operators.frontier import build_per_id_searches
from kithgraph.operators.paths import cheapest_paths
from kithgraph.sources.inputs import read_table

# Default as-of date of the network tables; jobs can override it.
SNAPSHOT_DATE = datetime.date(2026, 1, 1)

IS_STAFF = "type = 'STAFF'"
IS_CUSTOMER = "type = 'CUSTOMER'"
IS_KEY_CUSTOMER = "type = 'CUSTOMER' AND priority = 'KEY'"
IS_PERSON = "type IN ('STAFF', 'CUSTOMER', 'PERSON')"
IS_CONTEXT = "type IN ('COMPANY', 'EVENT', 'SCHOOL')"

# Allowed relationship types for an edge.
RELATIONSHIPS = ("COLLEAGUE", "EX_COLLEAGUE", "ALUMNI", "MET_AT", "BOARD", "FRIEND")


def read_network(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Read the raw vertices and edges, including invalid rows."""
    return PropertyGraph(
        read_table(spark, data_dir, "net_vertices"),
        read_table(spark, data_dir, "net_edges"),
    )


def filter_valid_ties(network: PropertyGraph) -> PropertyGraph:
    """Keep edges that have a valid strength and connect two distinct, known vertices."""
    return network.filter_edges(f"{VALID_STRENGTH} AND src <> dst").closed()


def ties(network: PropertyGraph) -> PropertyGraph:
    """Deduplicate valid edges to one per vertex pair, with ``src < dst`` and the minimum ``strength``."""
    return filter_valid_ties(network).simple(F.min("strength").alias("strength"))


def read_ties(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return ties(read_network(spark, data_dir))


def build_key_customer_searches(graph: PropertyGraph) -> DataFrame:
    """Build one search per key customer. Ties are undirected and there are far fewer key customers than staff, so
    searches start at the customer and ``to_staff_paths`` reverses the resulting paths.
    """
    return build_per_id_searches(graph.ids(IS_KEY_CUSTOMER))


def to_staff_paths(search_results: DataFrame) -> DataFrame:
    """Rename the endpoints to ``staff_id`` and ``customer_id``; reverse any ``path`` to start at the staff member."""
    pairs = search_results.withColumnsRenamed(
        {"id": "staff_id", "origin": "customer_id"}
    )
    return (
        pairs.withColumn("path", reverse("path"))
        if "path" in search_results.columns
        else pairs
    )


def find_warmest_chains(graph: PropertyGraph, cost: str, max_hops: int) -> DataFrame:
    """Find the lowest-cost path for each reachable staff/key customer pair. The graph must be undirected."""
    return to_staff_paths(
        cheapest_paths(
            graph,
            build_key_customer_searches(graph),
            cost,
            graph.ids(IS_STAFF),
            max_hops,
        )
    )
