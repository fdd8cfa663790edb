"""Detect near-duplicate embeddings by joining on spherical-cap filters and verifying cosine similarity.

Identical vectors are deduplicated before the search. If a vector's largest filter is dense, the vector is compared with
one random member of it, the *pivot*. Vectors within half the threshold angle of a pivot are all linked to each other,
so a dense cluster is counted without pairwise comparisons. Every other pair that shares a filter is verified once, in
the first filter it shares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, xxhash64

from kithgraph.joins import hot_key_join
from kithgraph.llm.arrays import (
    flatten_values,
    list_column,
    list_lengths,
    lengths_to_offsets,
    find_runs,
)
from kithgraph.llm.cap_filters import CapFilters, normalize_rows
from kithgraph.llm.tasks import prepare_workers
from kithgraph.llm.tiles import (
    CELL_SIDE,
    select_probes,
    compare_in_cells,
    deduplicate_tiles,
)
from kithgraph.operators.components import component_labels
from kithgraph.scratch import materialize, materialize_lookup

VECTOR_BATCH_SIZE = 1024
# Number of vectors sampled to centre the filters.
VECTOR_SAMPLE_SIZE = 1024
# A filter with more members than this is dense. Its members are joined to the pivot in shards of about this size.
DENSE_CLUSTER_SIZE = 32
# Keeps the members of a pivot's cluster strictly within the threshold angle despite rounding errors.
_EPSILON = 1e-9
_VALID_VECTOR_SQL = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    cell_side: int = CELL_SIDE,
) -> DataFrame:
    """Link vectors whose ``embedding``s have a cosine similarity of at least ``threshold``, in double precision.

    Returns one row per ``vec_id`` with ``n_links`` (its number of direct links), ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether that id is its own). Pairs below the threshold are never linked. A
    pair exactly at the threshold is found with probability ``recall``, closer pairs with higher probability, and
    identical vectors always.

    A vector has no links if it is null, empty or zero, has a null or non-finite component, or has a null id. Vectors
    of different dimensions are never linked. Rows that share an id are deduplicated, with a hash of the vector
    deciding which is used. Other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(vectors.sparkSession)
    fingerprint = f"if({_VALID_VECTOR_SQL}, struct(xxhash64(0, embedding), xxhash64(1, embedding)), NULL) AS fingerprint"
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding", fingerprint)
    ids = materialize(
        rows.groupBy("vec_id").agg(F.max("fingerprint").alias("fingerprint"))
    )
    copy_counts = ids.groupBy("fingerprint").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    distinct = materialize(
        copy_counts.join(
            rows.drop("vec_id").dropDuplicates(["fingerprint"]), "fingerprint"
        )
    )

    members = materialize(
        deduplicate_tiles(_assign_tiles(distinct, threshold, recall, seed))
    )
    clustered = materialize(_cluster_by_pivot(distinct, members, threshold))
    assignments = members.join(clustered, "id", "left").selectExpr(
        "tile", "id", "coalesce(party, id) AS party"
    )
    candidates = materialize(select_probes(assignments))
    details = (
        candidates.groupBy("id")
        .agg(collect_list("tile").alias("tiles"))
        .join(distinct.drop("fingerprint"), "id")
    )
    verify = partial(_verify_cells, threshold=threshold)
    matches = compare_in_cells(
        candidates.join(details, "id"),
        verify,
        "id long, links long, dst long",
        cell_side,
    )
    matches = materialize(matches)

    edges = matches.selectExpr("id AS src", "dst").union(
        clustered.select("id", "party")
    )
    results = (
        distinct.select("fingerprint", "id", "copies")
        .join(clustered.select("id", "party_size"), "id", "left")
        .join(matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(component_labels(edges), "id", "left")
    )
    return hot_key_join(ids, results, "fingerprint", "left").selectExpr(
        "vec_id",
        "coalesce(party_size, copies, 1) - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, id, vec_id) AS component_id",
        "vec_id <=> coalesce(component, id, vec_id) AS kept",
    )


def _assign_tiles(
    distinct: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Return one ``id``, ``tile`` row for each filter that a vector passes."""
    dim_counts = (
        distinct.groupBy(F.size("embedding")).count().where("count > 1").collect()
    )
    sample = [
        row.embedding
        for row in distinct.orderBy(xxhash64("id")).limit(VECTOR_SAMPLE_SIZE).collect()
    ]
    filters_by_dim = {
        dim: CapFilters.design(
            dim,
            count,
            threshold,
            recall,
            seed,
            [vec for vec in sample if len(vec) == dim],
        )
        for dim, count in dim_counts
    }

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, batch in _batch_by_dimension(batches):
            if dim in filters_by_dim:
                rows, tiles = filters_by_dim[dim].decode(
                    _unit_vectors(batch["embedding"])
                )
                counts = np.bincount(rows, minlength=len(batch))
                yield pa.record_batch(
                    {"id": batch["id"], "tiles": list_column(tiles, counts)}
                )

    tile_lists = materialize(
        distinct.select("id", "embedding").mapInArrow(
            decode, "id long, tiles array<long>"
        )
    )
    return tile_lists.select("id", explode("tiles").alias("tile"))


def _cluster_by_pivot(
    distinct: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Return ``id``, ``party`` and ``party_size`` (including duplicates) for the vectors close to their pivot.

    Vectors close to the same pivot form a cluster, and ``party`` is its smallest id. Any other vector is a singleton.
    """
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON

    def filter_near_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, batch in _batch_by_dimension(batches):
            cosines = (
                _unit_vectors(batch["embedding"])
                * _unit_vectors(batch["pivot_embedding"])
            ).sum(axis=1)
            yield batch.select(["id", "copies", "pivot"]).filter(
                cosines >= half_angle_cosine
            )

    dense_members = members.where(col("tile_size") > DENSE_CLUSTER_SIZE)
    pivots = materialize_lookup(
        dense_members.groupBy("tile").agg(expr("min_by(id, xxhash64(id)) AS pivot"))
    )
    largest_tile = expr("max(struct(tile_size, tile, pivot)) AS fullest")
    assignments = (
        hot_key_join(dense_members, pivots, "tile").groupBy("id").agg(largest_tile)
    )
    shard = (
        f"pmod(xxhash64(id, 1), fullest.tile_size DIV {DENSE_CLUSTER_SIZE}) AS shard"
    )
    assignments = materialize(assignments.selectExpr("id", "fullest.pivot", shard))
    shards = assignments.select("pivot", "shard").distinct()
    shards = hot_key_join(
        shards,
        distinct.selectExpr("id", "embedding AS pivot_embedding"),
        {"pivot": "id"},
    )
    pairs = assignments.join(distinct.drop("fingerprint"), "id").join(
        shards, ["pivot", "shard"]
    )
    near_pivot = materialize(
        pairs.mapInArrow(filter_near_pivot, "id long, copies long, pivot long")
    )
    clusters = near_pivot.groupBy("pivot").agg(
        F.min("id").alias("party"), F.sum("copies").alias("party_size")
    )
    return hot_key_join(near_pivot, materialize_lookup(clusters), "pivot").select(
        "id", "party", "party_size"
    )


def _verify_cells(cells: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield the link count and the smallest connected id for each vector that has links within a cell."""
    ids, cluster, copies, is_probe, as_probe, tile = (
        cells[name].to_numpy()
        for name in ("id", "party", "copies", "is_probe", "as_probe", "tile")
    )
    values = flatten_values(cells["embedding"])
    value_offsets = lengths_to_offsets(list_lengths(cells["embedding"]))
    links = np.zeros(len(cells), np.int64)
    min_ids = ids.copy()
    for start, size in zip(*find_runs(cells["cell"].to_numpy())):
        stop = start + size
        split = size - np.count_nonzero(as_probe[start:stop])
        members = slice(start, start + split)
        probes = slice(start + split, stop)
        normalized = normalize_rows(
            values[value_offsets[start] : value_offsets[stop]].reshape(size, -1)
        )
        linked = (normalized[:split] @ normalized[split:].T >= threshold) & (
            cluster[members, None] != cluster[probes]
        )
        if not linked.any():
            continue
        # Probes are also members, so each pair of probes appears twice. Keep only one ordering.
        linked &= ~is_probe[members, None] | (ids[members, None] < ids[probes])
        earlier_tiles = _earlier_tile_membership(
            cells["tiles"][start:stop], tile[start]
        )
        linked &= earlier_tiles[:split] @ earlier_tiles[split:].T == 0
        links[members], links[probes] = (
            linked @ copies[probes],
            copies[members] @ linked,
        )
        min_ids[members], min_ids[probes] = _propagate_min_labels(
            linked, ids[members], ids[probes]
        )
    yield pa.record_batch({"id": ids, "links": links, "dst": min_ids}).filter(links > 0)


def _earlier_tile_membership(tiles: pa.ChunkedArray, current_tile: int) -> np.ndarray:
    """Return a 0/1 membership matrix with one row per vector and one column per tile before ``current_tile``."""
    rows = np.repeat(np.arange(len(tiles)), list_lengths(tiles))
    tile_ids = flatten_values(tiles)
    unique_tiles, columns = np.unique(
        tile_ids[tile_ids < current_tile], return_inverse=True
    )
    matrix = np.zeros((len(tiles), len(unique_tiles)), np.float32)
    matrix[rows[tile_ids < current_tile], columns] = 1
    return matrix


def _propagate_min_labels(
    linked: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label through the bipartite adjacency matrix ``linked`` until convergence."""
    sentinel = np.iinfo(np.int64).max
    while True:
        col_labels = np.minimum(
            col_labels, np.where(linked, row_labels[:, None], sentinel).min(axis=0)
        )
        new_row_labels = np.minimum(
            row_labels, np.where(linked, col_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_row_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_row_labels


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dims = list_lengths(batch["embedding"])
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            for start in range(0, len(rows), VECTOR_BATCH_SIZE):
                yield dim, rows.slice(start, VECTOR_BATCH_SIZE)


def _unit_vectors(column: pa.Array) -> np.ndarray:
    return normalize_rows(flatten_values(column).reshape(len(column), -1))
