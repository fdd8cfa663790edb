"""Exact Jaccard similarity self-join on word shingles, for clustering near-duplicate documents.

*Prefix and length filters.* With shingles sorted by ascending corpus frequency, two similar documents share a shingle
in their prefixes, and their sizes fall in the same or adjacent geometric bands. A tile is a (shingle, band) bucket.

*Bitmap filter.* Each shingle flips one hashed bit of its document's bitmap. Every bit in which two bitmaps differ
implies a shingle found in only one of them, so the Hamming distance gives an upper bound on their overlap (Sandes,
Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations").

*Verification.* Candidate pairs that pass the filters are verified by intersecting their sorted shingle arrays.

*Iteration.* The first round compares each tile's members with its leader, the member with the most common shingles.
Later rounds only compare documents in different components, best candidates first, until no candidates remain. The
resulting links yield the same connected components as the full set of links, without enumerating every pair in a
cluster of near-duplicates.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit
from xxhash import xxh3_128_digest

from kithgraph.joins import broadcast_if_small, hot_key_join
from kithgraph.llm.arrays import (
    bounded_slices,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from kithgraph.llm.blocks import BLOCK_BYTES, Block, TextBlocks
from kithgraph.llm.shingles import shingle_sets
from kithgraph.llm.tiles import (
    CELL_SIDE,
    select_leaders,
    select_probes,
    compare_in_cells,
    deduplicate_tiles,
)
from kithgraph.operators.components import apply_merges, component_labels
from kithgraph.scratch import (
    ScratchTable,
    materialize,
    materialize_and_count,
    materialize_lookup,
)

BITMAP_BITS = 1024
# Factor by which the per-document candidate limit grows each round, while unverified candidates remain.
PARTNER_GROWTH = 16
PAIR_BATCH_SIZE = 1 << 15

# Values of the ``untried`` column, which records the candidates that a pair's probe deferred: none, only those in the
# components (``party``) already being compared, or some in other components.
_NOTHING, _SAME_PARTIES, _OTHER_PARTIES = range(3)
_IS_PENDING_SQL = (
    f"untried = {_OTHER_PARTIES} OR (untried = {_SAME_PARTIES} AND NOT is_link)"
)
_PAIRS_SCHEMA = "src long, dst long, untried long"
_SETS_SCHEMA = (
    "doc_id long, n_shingles long, n_shared long, commonness float, digest binary, "
    "prefix array<long>, bitmap binary, shared binary"
)


@dataclass(frozen=True)
class NearDuplicates:
    """The result of ``jaccard_join``.

    - ``documents``: ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row
    - ``links``: ``src``, ``dst`` and ``similarity`` of enough verified pairs of distinct sets to connect each component
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
    cell_side: int = CELL_SIDE,
) -> NearDuplicates:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    See ``shingle_sets`` for how the sets are built. Rows whose ``text`` is null or has no words are never linked.
    Neither are rows with a null ``doc_id``, which get a null component. Rows with duplicate ids are all returned and
    are linked as one document. Other columns are ignored, and empty input gives empty results. Texts are never
    truncated, and each set is shuffled as a single value of eight bytes per shingle.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    blocks = TextBlocks(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), block_bytes
    )
    sets = materialize(
        blocks.visit_with_counts(
            lambda block: shingle_sets(block.data, block.offsets, shingle_words)[0],
            partial(_build_set_signatures, width=shingle_words, least=min_similarity),
            _SETS_SCHEMA,
        )
    )
    # Deduplicate identical sets before the join, using the smallest id as the representative.
    eligible = sets.where("prefix IS NOT NULL").withColumnRenamed("doc_id", "id")
    representatives = materialize_lookup(
        eligible.groupBy("digest").agg(F.min("id").alias("id"))
    )
    members = _assign_tiles(
        eligible.join(representatives, ["digest", "id"], "left_semi"), min_similarity
    )
    id_mapping = hot_key_join(
        sets.select("doc_id", "n_shingles", "digest"), representatives, "digest", "left"
    )
    links, labels = _find_links_and_components(
        eligible,
        members,
        _duplicate_id_edges(sets, id_mapping),
        min_similarity,
        cell_side,
    )

    documents = hot_key_join(
        id_mapping.withColumn("id", coalesce("id", "doc_id")), labels, "id", "left"
    )
    component_expr = "if(doc_id IS NULL, NULL, coalesce(component, id)) AS component_id"
    return NearDuplicates(
        documents.selectExpr("doc_id", "n_shingles", component_expr), links
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest ``doc_id`` in each component found by ``jaccard_join``."""
    duplicates = jaccard_join(docs, threshold, shingle_words).documents.where(
        "component_id <> doc_id"
    )
    duplicates = materialize_lookup(duplicates.select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _duplicate_id_edges(sets: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return edges from each duplicated ``doc_id`` to its rows' representatives, connecting their components."""
    duplicate_ids = sets.groupBy("doc_id").count().where("count > 1")
    return hot_key_join(id_mapping, duplicate_ids, "doc_id", "left_semi").selectExpr(
        "doc_id AS src", "id AS dst"
    )


def _find_links_and_components(
    sets: DataFrame,
    members: DataFrame,
    extra_edges: DataFrame,
    least: Fraction,
    cell_side: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links, and the ``id`` and ``component`` of every document in them or in ``extra_edges``."""
    signatures = sets.select("id", "n_shingles", "n_shared", "bitmap")
    results = ScratchTable(sets.sparkSession)

    def run_round(
        candidates: DataFrame, partners: int
    ) -> tuple[DataFrame, dict[str, int]]:
        with_signatures = candidates.drop("commonness", "component", "is_pending").join(
            signatures, "id"
        )
        pairs = compare_in_cells(
            with_signatures,
            partial(_generate_candidate_pairs, least, partners),
            _PAIRS_SCHEMA,
            cell_side,
        )
        pairs, pair_count = materialize_and_count(
            pairs.groupBy("src", "dst").agg(F.max("untried").alias("untried"))
        )
        candidate_ids = broadcast_if_small(
            pairs.selectExpr("explode(array(src, dst)) AS id"), 2 * pair_count
        )
        verified = _verify_pairs(
            pairs, sets.join(candidate_ids, "id", "left_semi"), least
        )
        return results.add(
            verified,
            links="count_if(is_link)",
            unfinished=f"count_if({_IS_PENDING_SQL})",
        )

    def read_links() -> DataFrame:
        return results.read().where("is_link").select("src", "dst", "similarity")

    run_round(
        select_leaders(members.withColumn("party", col("id")), by="commonness"),
        partners=sys.maxsize,
    )
    labels = materialize_lookup(
        component_labels(read_links().drop("similarity").union(extra_edges))
    )
    partners, flagged = PARTNER_GROWTH, members.withColumn("is_pending", lit(True))
    while True:
        labelled = flagged.join(labels, "id", "left").withColumn(
            "party", coalesce("component", "id")
        )
        round_results, metrics = run_round(
            select_probes(labelled, "is_pending IS NOT NULL"), partners
        )
        if metrics["links"]:
            labels = _merge_components(
                labels, round_results.where("is_link").select("src", "dst")
            )
        if not metrics["unfinished"]:
            return read_links(), labels
        pending = round_results.where(_IS_PENDING_SQL).selectExpr(
            "explode(array(src, dst)) AS id", "true AS is_pending"
        )
        partners, flagged = partners * PARTNER_GROWTH, members.join(
            pending.distinct(), "id", "left"
        )


def _merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``labels`` updated with new links, contracting each existing component to a single vertex."""
    for endpoint in ("src", "dst"):
        labelled = hot_key_join(links, labels, {endpoint: "id"}, "left")
        links = labelled.withColumn(endpoint, coalesce("component", endpoint)).drop(
            "component"
        )
    merges = materialize_lookup(component_labels(links))
    return materialize_lookup(
        apply_merges(labels, merges).union(merges.join(labels, "id", "left_anti"))
    )


def _assign_tiles(sets: DataFrame, least: Fraction) -> DataFrame:
    """Assign each document to the tiles of its prefix, in its own size band (``at_home``) and in the band below."""
    # Widen the bands slightly so that rounding errors can't put similar sizes two bands apart.
    band_expr = f"floor(ln(n_shingles) / {math.log(1.001 / least)}D)"
    prefix_tiles = deduplicate_tiles(
        sets.select("id", "n_shingles", "commonness", explode("prefix").alias("tile"))
    )
    tile_expr = f"stack(2, xxhash64(tile, {band_expr}), true, xxhash64(tile, {band_expr} - 1), false) AS (tile, at_home)"
    return materialize(prefix_tiles.selectExpr("id", "commonness", tile_expr))


def _build_set_signatures(
    block: Block,
    count_of: Callable[[np.ndarray], np.ndarray],
    width: int,
    least: Fraction,
) -> pa.Table:
    """Build one signature row per document.

    The prefix, bitmap and shingle array are populated only for the first occurrence of each set that could have a
    match. Shingles unique to one document can't contribute to an overlap, so they are excluded from all three.
    """
    shingles, offsets = shingle_sets(block.data, block.offsets, width)
    frequencies = count_of(shingles)
    sizes = np.diff(offsets)
    shared_counts = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    min_overlaps = -(-sizes * least.numerator // least.denominator)
    has_id = block.rows["doc_id"].is_valid().to_numpy()
    prefix_lengths = np.where(has_id & (sizes > 0), shared_counts - min_overlaps + 1, 0)

    digests = [
        xxh3_128_digest(shingles[start:stop])
        for start, stop in zip(offsets[:-1], offsets[1:])
    ]
    prefixes, bitmaps, arrays = ([None] * len(sizes) for _ in range(3))
    for row in {
        digests[row]: row for row in np.flatnonzero(prefix_lengths > 0)[::-1]
    }.values():
        span = slice(offsets[row], offsets[row + 1])
        shared = shingles[span][frequencies[span] > 1].view(np.int64)
        shared_freqs = frequencies[span][frequencies[span] > 1]
        prefixes[row] = shared[
            np.argsort(shared_freqs, kind="stable")[: prefix_lengths[row]]
        ]
        bitmaps[row] = np.packbits(
            np.bincount(shared % BITMAP_BITS, minlength=BITMAP_BITS) & 1
        ).tobytes()
        arrays[row] = shared.tobytes()
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_shingles": sizes,
            "n_shared": shared_counts,
            "commonness": (
                np.diff(lengths_to_offsets(frequencies)[offsets]) / np.maximum(sizes, 1)
            ).astype(np.float32),
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "bitmap": pa.array(bitmaps, pa.binary()),
            "shared": pa.array(arrays, pa.binary()),
        }
    )


def _generate_candidate_pairs(
    least: Fraction, partners: int, cells: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Pair each probe with up to ``partners`` members of its cell that pass the bitmap filter."""
    ids, components, in_own_band, sizes, shared_counts, is_probe = (
        cells[name].to_numpy()
        for name in ("id", "party", "at_home", "n_shingles", "n_shared", "as_probe")
    )
    bitmaps = (
        get_binary_buffers(cells["bitmap"])[0].view(np.uint64).reshape(len(cells), -1)
    )
    cell_starts, cell_sizes = find_runs(cells["cell"].to_numpy())
    member_counts = np.add.reduceat(~is_probe, cell_starts, dtype=np.int64)
    member_starts = np.repeat(cell_starts, cell_sizes)
    pair_counts = np.where(is_probe, np.repeat(member_counts, cell_sizes), 0)

    for batch_slice in bounded_slices(pair_counts, PAIR_BATCH_SIZE):
        probe = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), pair_counts[batch_slice]
        )
        member = concat_ranges(member_starts[batch_slice], pair_counts[batch_slice])
        is_eligible = (components[member] != components[probe]) & (
            in_own_band[member] | in_own_band[probe]
        )
        member = member[is_eligible]
        probe = probe[is_eligible]
        min_distance = np.bitwise_count(bitmaps[member] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        min_distance = np.maximum(
            min_distance, np.abs(shared_counts[member] - shared_counts[probe])
        )
        max_overlap = (shared_counts[member] + shared_counts[probe] - min_distance) // 2
        min_union = sizes[member] + sizes[probe] - max_overlap
        is_candidate = max_overlap * least.denominator >= min_union * least.numerator
        probe = probe[is_candidate]
        member = member[is_candidate]
        selected, untried = _select_top_candidates(
            probe, components[member], (max_overlap / min_union)[is_candidate], partners
        )
        endpoints = ids[member[selected]], ids[probe[selected]]
        yield pa.record_batch(
            {
                "src": np.minimum(*endpoints),
                "dst": np.maximum(*endpoints),
                "untried": untried,
            }
        )


def _select_top_candidates(
    probes: np.ndarray, components: np.ndarray, upper_bounds: np.ndarray, partners: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs to verify and the ``untried`` status of each.

    Each probe selects up to ``partners`` pairs, starting with the top-ranked candidate from every component.
    """
    order = np.lexsort([-upper_bounds, components, probes])
    _, component_sizes = find_runs(probes[order], components[order])
    ranks = concat_ranges(np.zeros_like(component_sizes), component_sizes)
    by_rank = np.lexsort([-upper_bounds[order], ranks, probes[order]])
    order, ranks = order[by_rank], ranks[by_rank]
    starts, counts = find_runs(probes[order])
    n_selected = np.minimum(counts, partners)
    component_counts = np.add.reduceat(ranks == 0, starts, dtype=np.int64)
    untried = np.select(
        [component_counts > n_selected, counts > n_selected],
        [_OTHER_PARTIES, _SAME_PARTIES],
        _NOTHING,
    )
    selected = concat_ranges(starts, n_selected)
    # If a component's top-ranked candidate is a link, its remaining candidates are redundant.
    return order[selected], np.where(
        ranks[selected] == 0, np.repeat(untried, n_selected), _NOTHING
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Add each pair's exact ``similarity`` and an ``is_link`` flag for whether it meets the threshold ``least``."""

    def compute_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap = np.fromiter(
                map(_intersection_size, batch["src_shared"], batch["dst_shared"]),
                np.int64,
            )
            union = (
                batch["src_size"].to_numpy() + batch["dst_size"].to_numpy() - overlap
            )
            result = {
                "similarity": overlap / union,
                "is_link": overlap * least.denominator >= union * least.numerator,
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("src", "dst", "untried")} | result
            )

    for endpoint in ("src", "dst"):
        endpoint_sets = sets.selectExpr(
            "id", f"n_shingles AS {endpoint}_size", f"shared AS {endpoint}_shared"
        )
        pairs = hot_key_join(pairs, endpoint_sets, {endpoint: "id"})
    return pairs.mapInArrow(
        compute_similarity, f"{_PAIRS_SCHEMA}, similarity double, is_link boolean"
    )


def _intersection_size(one: pa.BinaryScalar, other: pa.BinaryScalar) -> int:
    """Return the size of the intersection of two sorted arrays."""
    left = np.frombuffer(one.as_buffer(), np.uint64)
    right = np.frombuffer(other.as_buffer(), np.uint64)
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
