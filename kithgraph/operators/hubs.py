"""Prevent high-degree vertices (hubs) from dominating paths. Edge tables here store each undirected pair once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from kithgraph.functions.ids import ordered_pair
from kithgraph.functions.weights import hub_penalty
from kithgraph.graph import PropertyGraph
from kithgraph.joins import hot_key_join
from kithgraph.operators.degrees import neighbour_counts
from kithgraph.operators.tables import top_per_key
from kithgraph.scratch import materialize


def find_hubs(
    graph: PropertyGraph, candidates: Column | str, max_neighbours: int
) -> DataFrame:
    """Return ``id`` and ``neighbours`` for the candidate vertices whose neighbour count exceeds ``max_neighbours``."""
    high_degree_vertices = neighbour_counts(graph.edges).where(
        col("neighbours") > max_neighbours
    )
    return materialize(
        high_degree_vertices.join(graph.ids(candidates), "id", "left_semi")
    )


def cap_hubs(
    graph: PropertyGraph, candidates: Column | str, cost: str, max_neighbours: int
) -> DataFrame:
    """Limit each hub to its cheapest edges and return the remaining edges: ``src``, ``dst``, the cost and ``at_hub``.

    Ties are broken by the smaller neighbour id. An edge between two hubs is retained only if both select it.
    """
    hubs = find_hubs(graph, candidates, max_neighbours)
    hub_out_edges = hot_key_join(
        graph.undirected().edges, hubs, {"src": "id"}, "left_semi"
    )
    flagged_edges = hot_key_join(
        hub_out_edges,
        hubs.selectExpr("id", "true AS between_hubs"),
        {"dst": "id"},
        "left",
    )
    capped_edges = (
        top_per_key(flagged_edges, ["src"], [cost, "dst"], max_neighbours)
        .groupBy(*ordered_pair("src", "dst"), cost, "between_hubs")
        .agg(count("*").alias("keepers"))
        .where("keepers = IF(between_hubs, 2, 1)")
    )
    non_hub_edges = graph.without(hubs).edges.select(
        "src", "dst", cost, lit(False).alias("at_hub")
    )
    return non_hub_edges.union(capped_edges.select("src", "dst", cost, lit(True)))


def add_hub_penalties(
    graph: PropertyGraph, candidates: Column | str, max_neighbours: int
) -> PropertyGraph:
    """Return the undirected graph with a ``toll`` on each edge: its destination's hub penalty, or 0 for a non-hub."""
    hubs = find_hubs(graph, candidates, max_neighbours)
    penalties = hubs.select(
        "id", hub_penalty(col("neighbours"), max_neighbours).alias("toll")
    )
    return graph.with_edges(
        hot_key_join(graph.undirected().edges, penalties, {"dst": "id"}, "left").fillna(
            0.0, ["toll"]
        )
    )
