"""Shortest and cheapest paths for many sources at once.

``sources`` has a vertex ``id`` and any columns that identify the search (see ``frontier.get_search_columns``);
those columns are included in the result. ``targets`` is a table of ``id``; without it all vertices are reported.
A ``path`` lists vertex ids starting at the source. Ties between paths are broken by sort order, so
results don't depend on partitioning or on retries.

The state has a row per search and vertex reached, so search from the side that has fewer vertices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from kithgraph.functions.weights import validate_cost
from kithgraph.graph import PropertyGraph
from kithgraph.joins import hot_key_join
from kithgraph.operators.adjacency import Adjacency, Step, unchanged
from kithgraph.operators.frontier import (
    MAX_HOPS,
    MergeFunction,
    advance,
    min_cost_aggregates,
    build_merge,
    bfs_aggregates,
    get_search_columns,
    propagate,
)
from kithgraph.scratch import materialize

_MIN_PATH_EXPR = "array_append(min(path), id)"


def hop_counts(
    graph: PropertyGraph,
    sources: DataFrame,
    targets: DataFrame | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return the minimum hop count to each reachable target: ``id``, ``hops``."""
    search_columns = get_search_columns(sources)
    return propagate(
        graph.select_edges(),
        sources,
        build_merge(search_columns, **bfs_aggregates()),
        targets,
        max_hops,
        search_columns,
    )


def shortest_paths(
    graph: PropertyGraph,
    sources: DataFrame,
    targets: DataFrame | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return a path with the fewest edges to each reachable target: ``id``, ``hops``, ``path``."""
    merge = build_merge(
        get_search_columns(sources), **bfs_aggregates(path=_MIN_PATH_EXPR)
    )
    return _propagate_paths(graph.select_edges(), sources, merge, targets, max_hops)


def shortest_paths_with_min_cost(
    graph: PropertyGraph,
    sources: DataFrame,
    cost: Column | str,
    targets: DataFrame | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return ``shortest_paths`` plus the minimum ``total`` cost within ``max_hops``, possibly from a longer path."""
    aggregates = (
        bfs_aggregates(path=_MIN_PATH_EXPR)
        | min_cost_aggregates()
        | {"is_new": "NOT any(stay)"}
    )

    def clear_resent_paths(messages: DataFrame) -> DataFrame:
        """Null out the path of rows resent because their total decreased, as that path was already propagated."""
        return messages.withColumn("path", expr("IF(stay OR is_new, path, NULL)")).drop(
            "src", "is_new"
        )

    # Avoid _propagate_paths' cycle filter: the cheapest path may continue to a vertex on the row's shortest path.
    seeds = sources.selectExpr(
        "*", "array(id) AS path", "0d AS total", "true AS is_new"
    )
    search_columns = get_search_columns(sources)
    state = propagate(
        _select_edge_costs(graph, cost),
        seeds,
        build_merge(search_columns, **aggregates),
        targets,
        max_hops,
        search_columns,
        step=clear_resent_paths,
    )
    return state.drop("is_new")


def nearest_sources(
    graph: PropertyGraph,
    sources: DataFrame,
    by: str,
    targets: DataFrame | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return each target's ``hops`` from the nearest source, and the minimum of ``by`` among its nearest sources."""
    search_columns = get_search_columns(sources.drop(by))
    merge = build_merge(search_columns, **bfs_aggregates(**{by: f"min({by})"}))
    return propagate(
        graph.select_edges(), sources, merge, targets, max_hops, search_columns
    )


def count_shortest_paths(
    graph: PropertyGraph,
    sources: DataFrame,
    cost: Column | str,
    targets: DataFrame | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Count the minimum-hop paths (``hops``, ``path_count``) and return the cheapest of them (``total``, ``path``).

    Parallel edges count as different paths.
    """
    aggregates = bfs_aggregates(
        path_count="sum(path_count)",
        best="min(struct(best.total + cost AS total, array_append(best.path, id) AS path))",
    )
    seeds = sources.selectExpr(
        "*", "1L AS path_count", "struct(0d AS total, array(id) AS path) AS best"
    )
    search_columns = get_search_columns(sources)
    state = propagate(
        _select_edge_costs(graph, cost),
        seeds,
        build_merge(search_columns, **aggregates),
        targets,
        max_hops,
        search_columns,
    )
    return state.select("*", "best.*").drop("best")


def cheapest_paths(
    graph: PropertyGraph,
    sources: DataFrame,
    cost: Column | str,
    targets: DataFrame | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return the cheapest path within ``max_hops``, breaking ties by length: ``id``, ``total``, ``hops``, ``path``.

    Uses Bellman-Ford, expanding only the rows that improved in the previous hop. ``cost`` may reference the edge
    attributes and the search columns, so each search can have its own edge weights. A search skips any edge whose
    cost is null.
    """
    keys = ["id", *get_search_columns(sources)]
    total = col("total") + when(col("stay"), 0).otherwise(validate_cost(cost))
    best = expr(
        "min(struct(total, hops + int(NOT stay) AS hops, path, NOT stay AS fresh)) AS best"
    )
    path = "IF(best.fresh, array_append(best.path, id), best.path) AS path"

    def add_edge_cost(messages: DataFrame) -> DataFrame:
        return messages.select(
            *keys, total.alias("total"), "hops", "path", "stay"
        ).where("total IS NOT NULL")

    def merge(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy(keys)
            .agg(best)
            .selectExpr(*keys, "best.total", "best.hops", path, "best.fresh")
        )

    return _propagate_paths(
        graph,
        sources.selectExpr("*", "0d AS total"),
        merge,
        targets,
        max_hops,
        add_edge_cost,
    )


def all_shortest_paths(
    graph: PropertyGraph,
    sources: DataFrame,
    targets: DataFrame,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return all paths of the overall minimum length from any source to any target: ``hops``, ``path``.

    One breadth-first search, deepened until it reaches a target, finds the length. The paths are then enumerated
    backwards through its layers, so every partial path is completed and the work scales with the size of the result.
    """
    merge = build_merge([], **bfs_aggregates())
    depths = sources.selectExpr("id", "0 AS hops", "true AS fresh").distinct()
    hops_searched = 0
    with Adjacency(graph.select_edges().edges.distinct()) as adjacency:
        while True:
            batch_hops = min(max(1, 2 * hops_searched), max_hops - hops_searched)
            depths, hops_searched = (
                advance(adjacency, depths, merge, batch_hops),
                hops_searched + batch_hops,
            )
            reached_targets = depths.join(targets, "id", "left_semi")
            min_hops = reached_targets.selectExpr("min(hops)").first()[0]
            if min_hops is not None or hops_searched == max_hops:
                break
        triplets = PropertyGraph(
            depths, adjacency.edges.selectExpr("src", "id AS dst")
        ).triplets()
        predecessor_edges = triplets.where("dst.hops = src.hops + 1").selectExpr(
            "dst.id AS src", "src.id AS dst"
        )
        # The number of partial paths per vertex is unbounded.
        reverse_adjacency = Adjacency(
            predecessor_edges, rows_per_vertex=lambda: math.inf
        )

    paths = reached_targets.where(col("hops") == min_hops).selectExpr(
        "id", "hops", "array(id) AS path"
    )
    with reverse_adjacency:
        for _ in range(min_hops or 0):
            paths = reverse_adjacency.expand(paths).selectExpr(
                "id", "hops", "array_prepend(path, id) AS path"
            )
        return materialize(paths.drop("id"))


def label_paths(
    rows: DataFrame, keys: list[str], vertices: DataFrame, label: Column, into: str
) -> DataFrame:
    """Add an array column ``into`` with the ``label`` of each vertex in ``path``. ``keys`` must be unique in ``rows``.

    A null path gives null. Only the keys are carried through the label join, so ``rows`` is read twice.
    """
    path_vertices = rows.selectExpr(*keys, "posexplode(path) AS (position, stop)")
    labelled = hot_key_join(
        path_vertices,
        vertices.select("id", label.alias("label")),
        {"stop": "id"},
        "left",
    )
    ordered_labels = expr("sort_array(collect_list(struct(position, label))).label")
    # Repartition first: a path's labels are spread across tasks, so partial aggregation would only build singleton lists.
    path_labels = (
        labelled.repartition(*keys).groupBy(keys).agg(ordered_labels.alias(into))
    )
    return rows.join(path_labels, keys, "left").select(*rows.columns, into)


def explode_path_steps(
    rows: DataFrame, edges: DataFrame, undirected: bool = False
) -> DataFrame:
    """Explode each ``path`` into one row per 1-based ``step``, with its ``src``, ``dst`` and edge attributes.

    Parallel edges produce one row each, and a step with no matching edge has null attributes. ``undirected`` edges
    must be stored once, with ``src < dst``, and match steps in both directions.
    """
    steps_expr = "transform(slice(path, 2, size(path)), (next, n) -> struct(n + 1 AS step, path[n] AS src, next AS dst))"
    steps = rows.selectExpr("*", f"inline({steps_expr})").drop("path")
    if not undirected:
        return hot_key_join(steps, edges, ["src", "dst"], "left")
    keyed_steps = steps.selectExpr(
        "*",
        "IF(src < dst, src, dst) AS lower_end",
        "IF(src < dst, dst, src) AS upper_end",
    )
    return hot_key_join(
        keyed_steps, edges, {"lower_end": "src", "upper_end": "dst"}, "left"
    ).drop("lower_end", "upper_end")


def _propagate_paths(
    graph: PropertyGraph,
    seeds: DataFrame,
    merge: MergeFunction,
    targets: DataFrame | None,
    max_hops: int,
    step: Step = unchanged,
) -> DataFrame:
    """Run ``propagate`` while tracking each row's ``path``. Paths with a cycle are never optimal, so they are pruned."""

    def step_without_cycles(messages: DataFrame) -> DataFrame:
        return step(messages.where("stay OR NOT array_contains(path, id)")).drop("src")

    search_columns = get_search_columns(seeds)
    return propagate(
        graph,
        seeds.selectExpr("*", "array(id) AS path"),
        merge,
        targets,
        max_hops,
        search_columns,
        step=step_without_cycles,
    )


def _select_edge_costs(graph: PropertyGraph, cost: Column | str) -> PropertyGraph:
    return graph.select_edges(validate_cost(cost).alias("cost")).filter_edges(
        "cost IS NOT NULL"
    )
