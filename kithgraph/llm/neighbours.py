"""Approximate nearest-neighbour search by Euclidean distance, using a graph built with NN-descent.

A neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures", WWW 2011). Every node starts with random links. In each iteration, its
*neighbourhood* (its neighbours and nearest reverse neighbours) is joined with their vectors, the members are compared
pairwise, and each keeps its shortest links. Queries then traverse the graph with a greedy beam search.

Tight clusters end up disconnected, so a search could neither enter nor leave them. To prevent this, every node also
keeps one link per iteration as a *shortcut*. Early shortcuts are long-range, and later ones progressively shorter.

A single graph covers all vectors. Nodes are hash-partitioned into blocks of bounded size, and each vector is sent to a
block once, however many of the block's neighbourhoods contain it. Identical vectors are deduplicated into one node, so
duplicates neither skew tasks nor fill up neighbourhoods.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    explode,
    expr,
    lit,
    shiftright,
    size,
)

from kithgraph.joins import hot_key_join
from kithgraph.llm.neighbour_lists import (
    LISTS_SCHEMA,
    POSITION_BITS,
    VISITS_SCHEMA,
    Links,
    local_join,
    compute_visit_distances,
    next_visits,
    number_block,
    random_links,
)
from kithgraph.llm.tasks import (
    compute_group_count,
    prepare_workers,
    shuffles_freed_at_once,
)
from kithgraph.operators.tables import top_per_key
from kithgraph.scratch import ScratchTable, materialize

# Maximum nodes per block, reduced if the vectors of the block's neighbourhoods could exceed VALUES_PER_BLOCK values.
BLOCK_NODES = 8192
VALUES_PER_BLOCK = 1 << 25
MIN_BLOCK_NODES = 256
QUERIES_PER_BLOCK = 128

_VALID_VECTOR_SQL = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index over vectors of length ``dimensions``, partitioned into ``blocks`` blocks.

    - ``nodes``: each distinct ``vector`` with its ``node`` ID
    - ``members``: the mapping from ``vec_id`` to ``node``
    - ``circles``: each ``node`` with its neighbours (``others``) and their ``distances``, nearest first, and
      its ``shortcuts``
    """

    nodes: DataFrame
    members: DataFrame
    circles: DataFrame
    dimensions: int
    blocks: int


def build_neighbour_graph(
    vectors: DataFrame,
    degree: int = 24,
    convergence_threshold: float = 0.9,
    seed: int = 0,
) -> NeighbourGraph:
    """Index the ``embedding`` of every ``vec_id``, keeping ``degree`` forward and ``degree`` reverse links per node.

    Iterates until the fraction of unchanged links reaches ``convergence_threshold``. Rows are skipped if their ID is
    null, or their vector is null, empty, all zeros or contains a null or non-finite value. Shorter vectors are
    zero-padded. Other columns are ignored, and empty input yields an empty graph. The result is deterministic for a
    fixed number of cores.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    valid_vectors = vectors.select("vec_id", "embedding").where(_VALID_VECTOR_SQL)
    dimensions = valid_vectors.selectExpr("coalesce(max(size(embedding)), 1)").first()[
        0
    ]
    padded = _pad_vectors(valid_vectors, dimensions)
    max_block_size = min(BLOCK_NODES, VALUES_PER_BLOCK // (2 * degree * dimensions))
    encoded_nodes, blocks = _assign_node_ids(
        padded, MIN_BLOCK_NODES, max(MIN_BLOCK_NODES, max_block_size)
    )
    nodes = encoded_nodes.drop("code")
    members = materialize(
        hot_key_join(padded, nodes, "vector").select("node", "vec_id")
    )

    state = ScratchTable(spark)
    shortcuts = ScratchTable(spark)
    neighbourhoods = _init_random_neighbourhoods(nodes, blocks, degree, seed)
    with shuffles_freed_at_once(spark):
        while True:
            neighbourhoods, link_counts = state.renew(
                neighbourhoods,
                all="sum(size(fresh))",
                old="sum(size(array_remove(fresh, true)))",
            )
            shortcuts.add(
                neighbourhoods.selectExpr(
                    "node",
                    f"get(others, least({degree}, size(others)) - 1) AS farthest",
                )
            )
            if (
                not link_counts["all"]
                or link_counts["old"] >= convergence_threshold * link_counts["all"]
            ):
                break
            neighbourhoods = _run_nn_descent_round(
                encoded_nodes.drop("vector"), neighbourhoods, degree
            )
    node_shortcuts = (
        shortcuts.read()
        .groupBy("node")
        .agg(expr("sort_array(collect_set(farthest)) AS shortcuts"))
    )
    neighbourhoods, _ = state.renew(
        neighbourhoods.drop("fresh").join(node_shortcuts.hint("shuffle_hash"), "node")
    )
    return NeighbourGraph(nodes, members, neighbourhoods, dimensions, blocks)


def nearest_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int = 10, beam: int = 256
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query's ``embedding``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact distance in double precision, and
    ties go to the smaller ID. Results exclude the query's own ``vec_id``, and include all other IDs if there are at
    most ``k``. An ID with several vectors, in the graph or the queries, counts once, at its minimum distance. Queries
    that are invalid for indexing or have more dimensions than the graph return no rows. A wider ``beam`` improves
    recall at proportional cost.
    """
    if beam <= k:
        raise ValueError("the beam must be wider than k")
    prepare_workers(queries.sparkSession)
    valid_queries = queries.select("vec_id", "embedding").where(
        f"{_VALID_VECTOR_SQL} AND size(embedding) <= {graph.dimensions}"
    )
    padded = _pad_vectors(valid_queries, graph.dimensions).withColumnRenamed(
        "vec_id", "query_id"
    )
    query_nodes = _assign_node_ids(padded, 1, QUERIES_PER_BLOCK)[0].drop("code")
    beams = _beam_search(graph, query_nodes, beam)

    # Beams are sorted in single precision, so include all candidates tied at the cutoff in the exact rescoring.
    cutoff = f"distances[least({k + 1}, size(distances)) - 1]"
    candidates = beams.selectExpr(
        "node",
        f"explode(filter(others, (other, i) -> distances[i] <= {cutoff})) AS other",
    )
    candidates = hot_key_join(
        candidates, graph.nodes.toDF("other", "found"), "other"
    ).join(query_nodes, "node")
    diffs = "zip_with(vector, found, (x, y) -> double(x) - double(y))"
    scored = candidates.selectExpr(
        "node",
        "other",
        f"sqrt(aggregate({diffs}, 0d, (sum, x) -> sum + x * x)) AS score",
    )
    smallest_ids = top_per_key(
        graph.members.distinct(), ["node"], ["vec_id"], k + 1
    ).selectExpr("node AS other", "vec_id")
    query_ids = hot_key_join(padded, query_nodes, "vector").select("query_id", "node")
    matches = hot_key_join(
        query_ids, hot_key_join(scored, smallest_ids, "other"), "node"
    ).where("vec_id <> query_id")
    nearest = matches.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return top_per_key(nearest, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _init_random_neighbourhoods(
    nodes: DataFrame, blocks: int, degree: int, seed: int
) -> DataFrame:
    """Sample random links within two independent hash partitionings, which together connect all nodes."""
    replicated = nodes.selectExpr("*", "explode(array(0, 1)) AS deal")
    groups = replicated.withColumn(
        "block", expr(f"pmod(xxhash64(node, deal, {seed}), {blocks})")
    ).groupBy("deal", "block")

    def sample_links(group: pa.Table) -> pa.Table:
        links = random_links(
            group, math.ceil(degree / 2), 2 * seed + group["deal"][0].as_py()
        )
        return links.both_ways().nearest(2 * degree).as_lists()

    return _merge_neighbour_lists(
        groups.applyInArrow(sample_links, LISTS_SCHEMA),
        lambda links: links.nearest(2 * degree),
    )


def _run_nn_descent_round(
    codes: DataFrame, neighbourhoods: DataFrame, degree: int
) -> DataFrame:
    """Run one NN-descent iteration. A node's forward links are the first ``degree`` entries of its neighbourhood."""
    required_nodes = neighbourhoods.select(
        _block_id("node"), explode("others").alias("node")
    ).distinct()
    # Force shuffle hash joins: these tables grow with the input, but Spark would broadcast them based on file size.
    codes_with_radius = codes.join(
        neighbourhoods.select("node", _radius(degree)).hint("shuffle_hash"), "node"
    )
    members = required_nodes.join(codes_with_radius.hint("shuffle_hash"), "node")
    candidates = _group_by_block(neighbourhoods.drop("distances")).cogroup(
        members.groupBy("block")
    )
    candidates = candidates.applyInArrow(
        lambda block, block_members: local_join(block, block_members)
        .nearest(degree)
        .as_lists(),
        LISTS_SCHEMA,
    )
    selected = _merge_neighbour_lists(
        _truncate_and_mark_visited(neighbourhoods, degree).union(candidates),
        lambda links: links.nearest(degree).both_ways().nearest(2 * degree),
    )
    return _merge_neighbour_lists(selected, lambda links: links.nearest(2 * degree))


def _beam_search(graph: NeighbourGraph, query_nodes: DataFrame, beam: int) -> DataFrame:
    """Expand the unvisited (``fresh``) nodes in each query's beam until none remain, and return the final beams.

    The entry points are the first nodes of a block chosen by hashing the query vector, plus any exact vector match.
    """
    spark = query_nodes.sparkSession
    entry_points = query_nodes.selectExpr(
        f"pmod(xxhash64(vector), {graph.blocks}) AS block", "node"
    ).withColumn(
        "others",
        expr(
            f"sequence(shiftleft(block, {POSITION_BITS}), shiftleft(block, {POSITION_BITS}) + {beam - 1})"
        ),
    )
    exact_matches = query_nodes.join(
        graph.nodes.withColumnRenamed("node", "twin"), "vector"
    )
    visits = entry_points.union(
        exact_matches.select(_block_id("twin"), "node", array("twin"))
    )
    adjacency_by_block = _group_by_block(
        graph.circles.selectExpr("node", "concat(others, shortcuts) AS others")
    )
    state = ScratchTable(spark)
    beams = spark.createDataFrame([], LISTS_SCHEMA).limit(0)
    with shuffles_freed_at_once(spark):
        while True:
            bounds = query_nodes.join(beams, "node", "left").select(
                "node", "vector", _radius(beam)
            )
            candidates = _group_by_block(graph.nodes).cogroup(
                visits.join(bounds, "node").groupBy("block")
            )
            candidates = candidates.applyInArrow(
                lambda block, block_visits: compute_visit_distances(block, block_visits)
                .nearest(beam)
                .as_lists(),
                LISTS_SCHEMA,
            )
            beams = _merge_neighbour_lists(
                _truncate_and_mark_visited(beams, beam).union(candidates),
                lambda links: links.nearest(beam),
            )
            beams, metrics = state.renew(
                beams, open="count_if(array_contains(fresh, true))"
            )
            if not metrics["open"]:
                return beams
            frontier = beams.selectExpr(
                "node", "explode(filter(others, (other, i) -> fresh[i])) AS other"
            )
            visits = adjacency_by_block.cogroup(
                _group_by_block(frontier, "other")
            ).applyInArrow(next_visits, VISITS_SCHEMA)


def _pad_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    zeros = array_repeat(lit(0), dimensions - size("embedding")).cast(
        dict(df.dtypes)["embedding"]
    )
    return df.select(
        col("vec_id").cast("long"), concat("embedding", zeros).alias("vector")
    )


def _assign_node_ids(
    df: DataFrame, min_block_size: int, most: int
) -> tuple[DataFrame, int]:
    """Deduplicate vectors into nodes and return them with the number of blocks.

    Each block holds roughly ``min_block_size`` to ``most`` nodes.
    """
    table = ScratchTable(df.sparkSession)
    distinct, metrics = table.add(df.select("vector").distinct(), vectors="count(*)")
    blocks = max(
        1,
        min(
            metrics["vectors"] // min_block_size,
            compute_group_count(df.sparkSession, metrics["vectors"], most),
        ),
    )
    groups = distinct.withColumn(
        "block", expr(f"pmod(xxhash64(vector, 1), {blocks})")
    ).groupBy("block")
    schema = f"node long, vector {distinct.dtypes[0][1]}, code binary"
    return table.renew(groups.applyInArrow(number_block, schema))[0], blocks


def _merge_neighbour_lists(
    adjacency: DataFrame, select_links: Callable[[Links], Links]
) -> DataFrame:
    return _group_by_block(adjacency).applyInArrow(
        lambda block: select_links(Links.of(block)).as_lists(), LISTS_SCHEMA
    )


def _truncate_and_mark_visited(adjacency: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` links of each adjacency list and clear their ``fresh`` flags."""
    truncated_cols = [
        F.slice(name, 1, limit).alias(name) for name in ("others", "distances")
    ]
    return adjacency.select("node", *truncated_cols).withColumn(
        "fresh", array_repeat(lit(False), size("others"))
    )


def _radius(limit: int) -> Column:
    return expr(f"coalesce(get(distances, {limit - 1}), float('inf')) AS radius")


def _block_id(node: str) -> Column:
    return shiftright(node, POSITION_BITS).alias("block")


def _group_by_block(df: DataFrame, node: str = "node") -> GroupedData:
    return df.select("*", _block_id(node)).groupBy("block")
