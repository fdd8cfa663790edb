"""Weakly connected components by randomised contraction.

Minimum-label propagation needs as many iterations as the graph's diameter. Instead, each vertex is contracted into
the nearby vertex with the smallest hash, and this repeats on the contracted graph until no edges remain
(Bögeholz, Brand and Todor, "In-database Connected Component Analysis", ICDE 2020). Each round shrinks the graph by a
constant factor regardless of its topology, and no component is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from kithgraph.graph import PropertyGraph
from kithgraph.joins import broadcast_if_small, hot_key_join
from kithgraph.operators.adjacency import Adjacency
from kithgraph.scratch import materialize, materialize_and_count

MERGE_RADIUS = 4


def connected_components(graph: PropertyGraph) -> DataFrame:
    """Return the vertices with ``component`` set to the smallest id in their weakly connected component."""
    labelled = graph.vertices.join(component_labels(graph.edges), "id", "left")
    return labelled.withColumn("component", coalesce("component", "id"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Return the vertex count (``size``) of each ``component``."""
    return labels.groupBy("component").agg(F.count("*").alias("size"))


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` for every vertex that shares an edge with another vertex."""
    merges: list[tuple[DataFrame, int]] = []
    adjacency = _build_closed_neighbourhoods(edges)
    while adjacency.edge_count or not merges:
        with adjacency:
            merges.append(materialize_and_count(_leaders(adjacency, seed=len(merges))))
            pairs = adjacency.edges.where("src < id").selectExpr("src", "id AS dst")
            adjacency = _build_closed_neighbourhoods(
                _relabel_edges(pairs, broadcast_if_small(*merges[-1]))
            )

    roots, count = merges.pop()
    for merge, vertex_count in reversed(merges):
        roots = apply_merges(merge, broadcast_if_small(roots, count))
        count = vertex_count
    roots = materialize(roots) if merges else roots
    min_ids = broadcast_if_small(
        roots.groupBy("component").agg(F.min("id").alias("smallest")), count
    )
    return hot_key_join(roots, min_ids, "component").selectExpr(
        "id", "smallest AS component"
    )


def component_merges(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Map each component (``id``) merged by ``new_edges`` to its new ``component``, traversing only those affected.

    Edges with an unlabelled endpoint are ignored.
    """
    return component_labels(_relabel_edges(new_edges, labels))


def apply_merges(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap the components in ``labels`` using ``merges``, leaving unmatched components unchanged."""
    merged = hot_key_join(
        labels,
        merges.withColumnRenamed("component", "merged"),
        {"component": "id"},
        "left",
    )
    return merged.selectExpr("id", "coalesce(merged, component) AS component")


def _build_closed_neighbourhoods(edges: DataFrame) -> Adjacency:
    """Build an adjacency with every edge in both directions and a self-loop on each endpoint."""
    arcs = edges.where("src <> dst").selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
    )
    return Adjacency(arcs.distinct())


def _leaders(adjacency: Adjacency, seed: int) -> DataFrame:
    """Set each vertex's ``component`` to the vertex with the smallest hash within ``MERGE_RADIUS`` hops."""
    min_by_hash = expr(f"min_by(component, xxhash64(component, {seed})) AS component")
    leaders = (
        adjacency.edges.withColumnRenamed("src", "component")
        .groupBy("id")
        .agg(min_by_hash)
    )
    for _ in range(MERGE_RADIUS - 1):
        leaders = adjacency.expand(leaders).groupBy("id").agg(min_by_hash)
    return leaders


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        PropertyGraph(labels, edges)
        .triplets()
        .selectExpr("src.component AS src", "dst.component AS dst")
    )
