"""Hop-limited dominators: vertices that lie on every bounded-length path from a set of sources to a target."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kithgraph.graph import PropertyGraph
from kithgraph.operators.frontier import (
    MAX_HOPS,
    build_merge,
    bfs_aggregates,
    propagate,
    previous_value_expr,
)


def find_dominators(
    graph: PropertyGraph,
    sources: DataFrame,
    targets: DataFrame,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """For each reachable target ``id``, return every other vertex (``dominator``) on all paths to it within ``max_hops``.

    Uses a single multi-source traversal: each vertex holds the intersection of the paths found so far and propagates
    it whenever it shrinks. All dominators lie on every shortest path, so each is at a different distance from the
    sources, and the set can be stored as one column per distance.
    """
    distance = bfs_aggregates()["hops"]
    column_names = [f"at_{hops}" for hops in range(max_hops + 1)]
    intersection_exprs = {
        name: f"CASE WHEN {distance} = {hops} THEN id "
        f"WHEN count({name}) = count(*) AND min({name}) = max({name}) THEN min({name}) END"
        for hops, name in enumerate(column_names)
    }
    size = " + ".join(
        f"int({expr} IS NOT NULL)" for expr in intersection_exprs.values()
    )
    merge = build_merge(
        [],
        hops=distance,
        **intersection_exprs,
        size=size,
        fresh=f"NOT ({size}) <=> {previous_value_expr('size')}",
    )
    initial_exprs = [
        f"IF({hops} = 0, id, NULL) AS {name}" for hops, name in enumerate(column_names)
    ]
    seeds = sources.selectExpr("id", *initial_exprs, "1 AS size")
    dominator_sets = propagate(graph.select_edges(), seeds, merge, targets, max_hops)
    return dominator_sets.selectExpr(
        "id", f"explode(array({', '.join(column_names)})) AS dominator"
    ).where("dominator <> id")
