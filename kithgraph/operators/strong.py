"""Strongly connected components and graph condensation.

Each vertex finds two pivots: the minimum-hash vertex that reaches it, and the minimum-hash vertex that it reaches.
If they are equal, the pivot belongs to its component and that component is resolved. Vertices in any other component
share both pivots, so edges whose endpoints have different pivots are dropped, and the rest are searched again with a
new hash seed. This is forward-backward decomposition (Fleischer, Hendrickson and Pinar, 2000) with all pivots
processed at once. No component is ever collected in one place.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kithgraph.graph import PropertyGraph
from kithgraph.joins import hot_key_join
from kithgraph.operators.adjacency import Adjacency
from kithgraph.operators.components import component_sizes
from kithgraph.operators.frontier import advance, build_merge, previous_value_expr
from kithgraph.operators.tables import union_all
from kithgraph.scratch import materialize

HOPS_BETWEEN_JUMPS = 3


def strong_components(graph: PropertyGraph) -> DataFrame:
    """Label each vertex ``id`` with its ``component``: the smallest id in its strongly connected component."""
    edges = materialize(graph.edges.select("src", "dst").where("src <> dst").distinct())
    resolved_dfs = [edges.selectExpr("src AS id", "dst AS pivot").limit(0)]
    for seed in count():
        bidirectional_edges = _trim_acyclic_edges(edges).selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (src, dst, is_forward)"
        )
        with Adjacency(bidirectional_edges) as adjacency:
            if not adjacency.edge_count:
                break
            pivots = _find_pivots(adjacency, seed)
            resolved_dfs.append(
                pivots.where("above = below").selectExpr("id", "above AS pivot")
            )
            forward_edges = adjacency.edges.where("is_forward").selectExpr(
                "src", "id AS dst"
            )
            triplets = PropertyGraph(
                pivots.where("above <> below"), forward_edges
            ).triplets()
            edges = materialize(
                triplets.where(
                    "src.above = dst.above AND src.below = dst.below"
                ).select("edge.*")
            )

    members = union_all(resolved_dfs)
    labels = hot_key_join(
        members, members.groupBy("pivot").agg(F.min("id").alias("smallest")), "pivot"
    )
    labelled = graph.vertices.select("id").join(labels, "id", "left")
    return materialize(labelled.selectExpr("id", "coalesce(smallest, id) AS component"))


def condense_graph(graph: PropertyGraph, labels: DataFrame) -> PropertyGraph:
    """Contract each component of ``labels`` into one vertex with a ``size``, deduplicating the edges between them."""
    triplets = PropertyGraph(labels, graph.edges.select("src", "dst")).triplets()
    component_edges = (
        triplets.selectExpr("src.component AS src", "dst.component AS dst")
        .where("src <> dst")
        .distinct()
    )
    return PropertyGraph(
        component_sizes(labels).withColumnRenamed("component", "id"), component_edges
    )


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that can't be on a cycle because ``src`` has no incoming edges or ``dst`` has no outgoing edges."""
    dst_ids, src_ids = (
        edges.selectExpr(f"{endpoint} AS id").distinct() for endpoint in ("dst", "src")
    )
    return hot_key_join(
        hot_key_join(edges, dst_ids, {"src": "id"}, "left_semi"),
        src_ids,
        {"dst": "id"},
        "left_semi",
    )


def _find_pivots(adjacency: Adjacency, seed: int) -> DataFrame:
    """For each ``id``, find the minimum-hash vertex that reaches it (``above``) and that it reaches (``below``).

    Pointer jumping between batches of hops avoids traversing a long chain or cycle one edge at a time.
    """
    pivot_exprs = {
        "above": f"min_by(above, IF(stay OR is_forward, xxhash64(above, {seed}), NULL))",
        "below": f"min_by(below, IF(stay OR NOT is_forward, xxhash64(below, {seed}), NULL))",
    }
    merge = build_merge(
        [],
        **pivot_exprs,
        fresh=" OR ".join(
            f"{sql} <> {previous_value_expr(column)}"
            for column, sql in pivot_exprs.items()
        ),
    )
    state = (
        adjacency.edges.select("id")
        .distinct()
        .selectExpr("id", "id AS above", "id AS below", "true AS fresh")
    )
    while True:
        pivot_lookup = state = advance(adjacency, state, merge, HOPS_BETWEEN_JUMPS)
        if state.where("fresh").isEmpty():
            return state.drop("fresh")
        for column in pivot_exprs:
            joined = hot_key_join(
                state,
                pivot_lookup.selectExpr("id", f"{column} AS further"),
                {column: "id"},
            )
            state = joined.withColumns(
                {column: col("further"), "fresh": expr(f"fresh OR further <> {column}")}
            )
            state = state.drop("further")
