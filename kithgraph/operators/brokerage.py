"""Betweenness centrality over shortest paths between two vertex sets. Graphs must be undirected and simple."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, least, lit, pmod, xxhash64

from kithgraph.functions.draws import uniform_draw, weighted_draw
from kithgraph.graph import PropertyGraph
from kithgraph.joins import hot_key_join
from kithgraph.operators.adjacency import Adjacency
from kithgraph.operators.frontier import (
    MAX_HOPS,
    advance,
    build_per_id_searches,
    build_merge,
    bfs_aggregates,
    previous_value_expr,
)
from kithgraph.operators.neighbourhoods import sources_within_reach
from kithgraph.operators.tables import union_all, with_prefix_sum
from kithgraph.scratch import (
    ScratchTable,
    materialize,
    materialize_and_count,
    materialize_measured,
)
from kithgraph.session import run_concurrently

# 1,600 samples bound the standard error of each score at 0.0125.
NUM_SAMPLES = 1_600
# Target relative standard error for the sum of all scores.
SUM_ERROR = 0.025
# Pair sampling is inefficient if less than this fraction of pairs have intermediate vertices on their shortest paths.
MIN_USEFUL_PAIR_RATIO = 0.1


def compute_pair_dependencies(
    graph: PropertyGraph,
    origins: DataFrame,
    targets: DataFrame,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Compute the dependency ``score`` per ``origin`` and vertex ``id``: the fraction of shortest paths to a target
    on which it is an intermediate vertex, summed over all targets.

    Uses Brandes' algorithm: count paths forward, then accumulate dependencies backward, without enumerating paths.
    """
    seeds = build_per_id_searches(origins).selectExpr(
        "*", "1d AS paths", "0 AS hops", "true AS fresh"
    )
    forward_merge = build_merge(["origin"], **bfs_aggregates(paths="sum(paths)"))
    # ``credit`` is a vertex's dependency per incoming shortest path, accumulated from downstream targets.
    backward_merge = build_merge(
        ["origin"],
        paths=previous_value_expr("paths"),
        own=previous_value_expr("own"),
        credit=f"coalesce({previous_value_expr('credit')}, sum(IF(stay, 0, own + credit)))",
        fresh="any(stay AND credit IS NULL)",
    )
    with Adjacency(
        graph.select_edges().edges, rows_per_vertex=origins.count
    ) as adjacency:
        path_counts = advance(adjacency, seeds, forward_merge, max_hops)
        with_target_flag = hot_key_join(
            path_counts, targets.selectExpr("id", "true AS is_target"), "id", "left"
        )
        pending = with_target_flag.selectExpr(
            "*",
            "IF(is_target, 1 / paths, 0) AS own",
            "double(NULL) AS credit",
            "true AS stay",
        )
        distances = iter(range(max_hops - 1, 0, -1))

        def merge_parent_level(messages: DataFrame) -> DataFrame:
            parent_level = pending.where(f"hops = {next(distances)}")
            return backward_merge(union_all([messages, parent_level])).where(
                "own + credit > 0"
            )

        dependencies = backward_merge(pending.where(f"hops = {max_hops} AND own > 0"))
        if max_hops > 1:
            dependencies = advance(
                adjacency,
                dependencies,
                merge_parent_level,
                max_hops - 1,
                stop_early=False,
            )
    return dependencies.where("credit > 0").selectExpr(
        "origin", "id", "paths * credit AS score"
    )


def estimate_betweenness(
    graph: PropertyGraph,
    sources: DataFrame,
    targets: DataFrame,
    max_hops: int = MAX_HOPS,
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Estimate a ``score`` per vertex ``id``: the fraction of shortest paths through it, averaged over all
    source-target pairs. The sample grows until the sum of the scores has a relative error within ``SUM_ERROR``.

    Samples pairs and one shortest path per pair (Riondato and Kornaropoulos, "Fast Approximation of Betweenness
    Centrality through Sampling", WSDM 2014), so the sample size doesn't grow with the graph. If most pairs are
    disconnected, falls back to sampling sources with all their paths, using every source in the worst case.
    """
    graph = graph.with_edges(materialize(graph.edges.select("src", "dst")))
    sides = run_concurrently(
        sources.sparkSession,
        lambda: _assign_random_positions(sources, 0),
        lambda: _assign_random_positions(targets, 1),
    )
    pair_count = math.prod(count for _, count in sides)
    partial_scores = [graph.vertices.selectExpr("id", "0d AS score")]
    if pair_count:
        estimates = _estimate_by_pair_sampling(graph.edges, sides, max_hops, samples)
        if estimates is None:
            estimates = _estimate_by_source_sampling(
                graph, sources, targets, max_hops, samples
            )
            estimates = estimates.withColumn("score", col("score") / float(pair_count))
        partial_scores.append(estimates)
    # Round away differences caused by floating-point summation order, so that reruns are reproducible.
    score = expr("least(double(float(sum(score))), 1d) AS score")
    return union_all(partial_scores).groupBy("id").agg(score)


def _estimate_by_pair_sampling(
    edges: DataFrame, sides: list[tuple[DataFrame, int]], max_hops: int, samples: int
) -> DataFrame | None:
    """Return partial scores, or None if too few sampled pairs have a shortest path with intermediate vertices."""
    degrees = materialize(
        edges.groupBy(col("src").alias("id")).agg(F.count("*").alias("degree"))
    )
    with Adjacency(
        hot_key_join(edges, degrees, {"dst": "id"}), rows_per_vertex=lambda: samples
    ) as adjacency:
        while True:
            path_interiors, metrics = materialize_measured(
                _sample_shortest_paths(
                    adjacency,
                    _sample_pairs(sides, samples).join(degrees, "id"),
                    max_hops,
                ),
                useful="count_if(size(inside) > 0)",
                total="sum(size(inside))",
                squares="sum(size(inside) * size(inside))",
            )
            if metrics["useful"] < MIN_USEFUL_PAIR_RATIO * samples:
                return None
            required_samples = (
                samples * metrics["squares"] / metrics["total"] ** 2 - 1
            ) / SUM_ERROR**2
            if required_samples <= samples:
                by_vertex = path_interiors.selectExpr("explode(inside) AS id").groupBy(
                    "id"
                )
                return by_vertex.agg((F.count("*") / samples).alias("score"))
            samples = math.ceil(1.25 * required_samples)


def _estimate_by_source_sampling(
    graph: PropertyGraph,
    sources: DataFrame,
    targets: DataFrame,
    max_hops: int,
    samples: int,
) -> DataFrame:
    """Return partial scores whose sum per vertex estimates its total dependency over all pairs.

    Each source is sampled with probability proportional to the number of targets it reaches, and weighted by the
    inverse of that probability. Sources that reach no target cost nothing, and high-reach sources are always included.
    """
    source_reach, metrics = materialize_measured(
        sources_within_reach(graph, targets, sources, max_hops), total="sum(reach)"
    )
    while True:
        probability = least(
            col("reach") * (samples / (metrics["total"] or 1)), lit(1.0)
        )
        sampled = source_reach.withColumn("chance", probability).where(
            uniform_draw("id") < col("chance")
        )
        dependencies = hot_key_join(
            compute_pair_dependencies(graph, sampled.select("id"), targets, max_hops),
            sampled,
            {"origin": "id"},
        )
        weighted = dependencies.withColumn("score", expr("score / chance"))
        per_source = weighted.groupBy("origin", "chance").agg(
            F.sum("score").alias("score")
        )
        total, variance = per_source.selectExpr(
            "sum(score)", "sum((1 - chance) * score * score)"
        ).first()
        if samples >= (metrics["total"] or 0) or (
            total and variance <= (SUM_ERROR * total) ** 2
        ):
            return weighted.select("id", "score")
        samples *= 4


def _assign_random_positions(ids: DataFrame, side: int) -> tuple[DataFrame, int]:
    """Return the ids with their ``side`` and position (``place``) in a pseudorandom order, and the row count."""
    ids, count = materialize_and_count(ids.select("id", lit(side).alias("side")))
    sort_key = xxhash64("id", "side")
    bucket = pmod(sort_key, lit(math.isqrt(count) + 1))
    return (
        materialize(with_prefix_sum(ids, "place", lit(1), bucket, [sort_key, "id"])),
        count,
    )


def _sample_pairs(sides: list[tuple[DataFrame, int]], samples: int) -> DataFrame:
    """Sample evenly distributed pairs, returning one row (``sample``, ``side``, ``id``) per endpoint.

    Cycles through both randomly ordered sets in lockstep, shifting by one whenever the sequence would repeat.
    """
    (sources, source_count), (targets, target_count) = sides
    period = min(math.lcm(source_count, target_count), samples)
    positions_sql = (
        f"array(id % {source_count}, (id + id DIV {period}) % {target_count})"
    )
    positions = sources.sparkSession.range(samples).selectExpr(
        "id AS sample", f"posexplode({positions_sql}) AS (side, place)"
    )
    return positions.join(sources.union(targets), ["side", "place"]).drop("place")


def _sample_shortest_paths(
    adjacency: Adjacency, endpoints: DataFrame, max_hops: int
) -> DataFrame:
    """Return the intermediate vertices (``inside``) of one uniformly sampled shortest path per connected pair.

    Runs a bidirectional BFS that always expands the side with fewer outgoing edges, so the frontiers usually meet
    at a hub without enumerating its neighbours.
    """
    labels = ScratchTable(endpoints.sparkSession)
    outcomes = ScratchTable(endpoints.sparkSession)
    aggregates = bfs_aggregates(
        paths="sum(paths)",
        degree="max(degree)",
        path="array_append(min_by(path, draw), id)",
    )
    merge = build_merge(["sample", "side"], **aggregates)
    sampling_key = weighted_draw(col("paths"), "sample", "src", "id")
    frontier, _ = labels.add(
        endpoints.selectExpr("*", "0 AS hops", "1d AS paths", "array(id) AS path")
    )
    for hops_left in reversed(range(max_hops + 1)):
        outcome, metrics = outcomes.add(
            _intersect_frontiers(frontier), searching="count(moving_side)"
        )
        if not hops_left or not metrics["searching"]:
            break
        active_searches = outcome.where("moving_side IS NOT NULL").drop("inside")
        visited = labels.read().join(active_searches, "sample")
        current_frontier = visited.where("hops = depths[side]")
        messages = adjacency.expand(
            current_frontier.where("side = moving_side")
            .select(frontier.columns)
            .drop("degree")
        )
        candidates = [
            messages.withColumn("draw", sampling_key),
            visited.where("side = moving_side"),
        ]
        merged = merge(union_all(candidates).withColumn("stay", isnull("draw")))
        newly_visited, _ = labels.add(merged.where("fresh").select(frontier.columns))
        frontier = newly_visited.unionByName(
            current_frontier.where("side <> moving_side").select(newly_visited.columns)
        )
    return outcomes.read().where("inside IS NOT NULL").select("inside")


def _intersect_frontiers(frontier: DataFrame) -> DataFrame:
    """For each sample, return a path if its frontiers intersect, or else the side to expand if neither is empty."""
    target_frontier = frontier.where("side = 1").selectExpr(
        "sample", "id", "paths AS far_paths", "reverse(path) AS far_path"
    )
    intersections = (
        frontier.where("side = 0")
        .join(target_frontier, ["sample", "id"])
        .select(
            "sample",
            weighted_draw(expr("paths * far_paths"), "sample", "id").alias("draw"),
            expr("concat(slice(path, 1, hops), far_path) AS path"),
        )
    )
    sampled_paths = intersections.groupBy("sample").agg(
        expr("min_by(path, draw) AS path")
    )
    frontier_stats = frontier.groupBy("sample").agg(
        expr(
            "int(sum(IF(side = 1, degree, NULL)) < sum(IF(side = 0, degree, NULL))) AS cheaper_side"
        ),
        expr(
            "array(max(IF(side = 0, hops, NULL)), max(IF(side = 1, hops, NULL))) AS depths"
        ),
    )
    return frontier_stats.join(sampled_paths, "sample", "left").selectExpr(
        "sample",
        "depths",
        "slice(path, 2, greatest(size(path) - 2, 0)) AS inside",
        "IF(path IS NULL, cheaper_side, NULL) AS moving_side",
    )
