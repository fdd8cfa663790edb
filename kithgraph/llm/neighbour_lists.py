"""Per-task routines for building and searching a nearest-neighbour graph.

Each vector is a *node* whose ID encodes its block and its position in that block. Tasks exchange adjacency lists as
``LISTS_SCHEMA`` rows: a node's neighbours (``others``), nearest first, with a ``fresh`` flag for unprocessed links.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kithgraph.llm.arrays import (
    binary_column,
    get_binary_buffers,
    flatten_values,
    list_column,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
)

POSITION_BITS = 20
LISTS_SCHEMA = (
    "node long, others array<long>, distances array<float>, fresh array<boolean>"
)
VISITS_SCHEMA = "block long, node long, others array<long>"
# Nearest candidates proposed to each member of a neighbourhood. Each node belongs to dozens of neighbourhoods.
CANDIDATES_PER_NEIGHBOURHOOD = 2

_POSITION_MASK = (1 << POSITION_BITS) - 1
_NEIGHBOURHOOD_BATCH_SIZE = 64
_QUANTIZATION_LEVELS = np.iinfo(np.int16).max
_MAX_DISTANCE = np.finfo(np.float32).max


class Links(NamedTuple):
    """Directed links from ``node`` to ``other``, stored as parallel arrays."""

    node: np.ndarray = np.empty(0, np.int64)
    other: np.ndarray = np.empty(0, np.int64)
    distance: np.ndarray = np.empty(0, np.float32)
    fresh: np.ndarray = np.empty(0, bool)

    @classmethod
    def new(
        cls, node: np.ndarray, other: np.ndarray, sq_distances: np.ndarray
    ) -> Links:
        distance = (
            np.sqrt(np.maximum(sq_distances, 0))
            .clip(max=_MAX_DISTANCE)
            .astype(np.float32)
        )
        return cls(node, other, distance, np.ones(len(node), bool))

    @classmethod
    def of(cls, adjacency: pa.Table) -> Links:
        node = np.repeat(
            adjacency["node"].to_numpy(), list_lengths(adjacency["others"])
        )
        return cls(
            node,
            flatten_values(adjacency["others"]),
            flatten_values(adjacency["distances"]),
            flatten_values(adjacency["fresh"]),
        )

    @classmethod
    def joined(cls, parts: Iterable[Links]) -> Links:
        return cls(*map(np.concatenate, zip(cls(), *parts)))

    def at(self, selector: np.ndarray) -> Links:
        return Links(*(column[selector] for column in self))

    def both_ways(self) -> Links:
        return Links.joined([self, self._replace(node=self.other, other=self.node)])

    def nearest(self, limit: int) -> Links:
        """Return each node's ``limit`` shortest distinct links, sorted. Deduplication prefers the non-fresh copy."""
        order = self._by_node(stable_argsort(2 * self.other + self.fresh))
        distinct = self.at(
            order.take(find_runs(self.node.take(order), self.other.take(order))[0])
        )
        order = distinct._by_node(stable_argsort(distinct.distance.view(np.int32)))
        starts, lengths = find_runs(distinct.node.take(order))
        return distinct.at(
            order.take(concat_ranges(starts, np.minimum(lengths, limit)))
        )

    def as_lists(self) -> pa.Table:
        """Convert to adjacency lists, one row per node. Expects links sorted as by ``nearest``."""
        starts, lengths = find_runs(self.node)
        neighbours, distances, fresh = (
            list_column(column, lengths) for column in self[1:]
        )
        return pa.table(
            {
                "node": self.node.take(starts),
                "others": neighbours,
                "distances": distances,
                "fresh": fresh,
            }
        )

    def _by_node(self, order: np.ndarray) -> np.ndarray:
        return order.take(stable_argsort(self.node.take(order)))


def number_block(rows: pa.Table) -> pa.Table:
    """Assign node IDs to a block's distinct vectors, independently of input order.

    Also adds a quantized ``code`` for graph construction: the vector's maximum absolute value, followed by its
    components as 16-bit fractions of that value.
    """
    rows = rows.take(np.lexsort(_to_matrix(rows).T))
    vectors = _to_matrix(rows).astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    codes = np.hstack(
        [
            max_abs.view(np.int16),
            np.rint(vectors / max_abs * _QUANTIZATION_LEVELS).astype(np.int16),
        ]
    )
    code_column = binary_column(
        codes.ravel(), np.arange(len(rows) + 1) * codes.shape[1]
    )
    first_id = rows["block"][0].as_py() << POSITION_BITS
    return pa.table(
        {
            "node": first_id + np.arange(len(rows)),
            "vector": rows["vector"],
            "code": code_column,
        }
    )


def random_links(nodes: pa.Table, links_per_node: int, seed: int) -> Links:
    """Link each node to ``links_per_node`` random nodes from the same table, dropping self-loops."""
    nodes = nodes.sort_by("node")
    node_ids = nodes["node"].to_numpy()
    vectors = _to_matrix(nodes).astype(np.float64)
    rng = np.random.default_rng([seed, node_ids[0]])
    permutations = (rng.permutation(len(nodes)) for _ in range(links_per_node))
    links = Links.joined(
        Links.new(node_ids, node_ids[perm], _squared_norms(vectors[perm] - vectors))
        for perm in permutations
    )
    return links.at(links.node != links.other)


def local_join(circles: pa.Table, members: pa.Table) -> Links:
    """Generate candidate links between each node's neighbours, skipping pairs already present in the last iteration.

    ``members`` holds each neighbour's ``code`` and ``radius``, the exclusive upper bound on a candidate's distance.
    """
    if not len(members):
        return Links()
    members = members.sort_by("node")
    node_ids = members["node"].to_numpy()
    sq_radii = np.square(members["radius"].to_numpy().astype(np.float64))
    vectors, sq_scale = _dequantize(members["code"])

    lengths = list_lengths(circles["others"])
    is_valid = np.arange(lengths.max()) < lengths[:, None]
    member_idx = np.zeros(is_valid.shape, np.int64)
    is_old = np.ones(is_valid.shape, bool)
    member_idx[is_valid], is_old[is_valid] = np.searchsorted(
        node_ids, flatten_values(circles["others"])
    ), ~flatten_values(circles["fresh"])
    candidates = []
    for start in range(0, len(member_idx), _NEIGHBOURHOOD_BATCH_SIZE):
        batch = slice(start, start + _NEIGHBOURHOOD_BATCH_SIZE)
        sq_distances = _pairwise_squared_distances(
            vectors[member_idx[batch]], is_valid[batch], is_old[batch]
        )
        for _ in range(CANDIDATES_PER_NEIGHBOURHOOD):
            nearest_idx = sq_distances.argmin(axis=2, keepdims=True)
            with np.errstate(over="ignore", invalid="ignore"):
                min_sq_distances = (
                    np.take_along_axis(sq_distances, nearest_idx, 2)[..., 0] * sq_scale
                )
            np.put_along_axis(sq_distances, nearest_idx, np.inf, 2)
            in_radius = min_sq_distances < sq_radii[member_idx[batch]]
            candidate_idx = np.take_along_axis(
                member_idx[batch], nearest_idx[..., 0], 1
            )
            candidates.append(
                Links.new(
                    node_ids[member_idx[batch][in_radius]],
                    node_ids[candidate_idx[in_radius]],
                    min_sq_distances[in_radius],
                )
            )
    return Links.joined(candidates)


def next_visits(circles: pa.Table, frontier: pa.Table) -> pa.Table:
    """Expand this block's frontier nodes (``other``) to their neighbours, grouped by query ``node`` and block."""
    circles = circles.sort_by("node")
    in_block = np.isin(frontier["other"].to_numpy(), circles["node"].to_numpy())
    adjacency = circles["others"].take(
        np.searchsorted(
            circles["node"].to_numpy(), frontier["other"].to_numpy()[in_block]
        )
    )
    query_nodes = np.repeat(
        frontier["node"].to_numpy()[in_block], list_lengths(adjacency)
    )
    neighbours = flatten_values(adjacency)
    order = stable_argsort(neighbours)
    order = order.take(stable_argsort(query_nodes.take(order)))
    order = order.take(find_runs(query_nodes.take(order), neighbours.take(order))[0])
    query_nodes = query_nodes.take(order)
    neighbours = neighbours.take(order)
    starts, lengths = find_runs(query_nodes, neighbours >> POSITION_BITS)
    blocks = neighbours.take(starts) >> POSITION_BITS
    return pa.table(
        {
            "block": blocks,
            "node": query_nodes.take(starts),
            "others": list_column(neighbours, lengths),
        }
    )


def compute_visit_distances(block: pa.Table, visits: pa.Table) -> Links:
    """Return links from each query ``node`` to its candidates (``others``) in this block and within its ``radius``."""
    if not len(block) or not len(visits):
        return Links()
    vectors = _to_matrix(block.sort_by("node")).astype(np.float64)
    queries = _to_matrix(visits)
    candidates = flatten_values(visits["others"])
    offsets = lengths_to_offsets(list_lengths(visits["others"]))
    query_nodes = visits["node"].to_numpy()
    radii = visits["radius"].to_numpy()
    batch_size = max(1, (1 << 16) // vectors.shape[1])
    results = []
    for start in range(0, len(candidates), batch_size):
        valid_idx = start + np.flatnonzero(
            candidates[start : start + batch_size] & _POSITION_MASK < len(block)
        )
        visit_idx = np.searchsorted(offsets, valid_idx, "right") - 1
        candidate_ids = candidates.take(valid_idx)
        diffs = vectors.take(candidate_ids & _POSITION_MASK, axis=0)
        diffs -= queries.take(visit_idx, axis=0)
        links = Links.new(
            query_nodes.take(visit_idx), candidate_ids, _squared_norms(diffs)
        )
        results.append(links.at(links.distance <= radii.take(visit_idx)))
    return Links.joined(results)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return flatten_values(rows["vector"]).reshape(len(rows), -1)


def _dequantize(column: pa.ChunkedArray) -> tuple[np.ndarray, float]:
    """Return the decoded vectors, rescaled so that their products fit in float32, and the squared scale factor."""
    codes = get_binary_buffers(column)[0].view(np.int16).reshape(len(column), -1)
    max_abs = codes[:, :4].copy().view(np.float64)
    with np.errstate(over="ignore"):
        scale = np.median(max_abs)
        return codes[:, 4:] * (
            (max_abs / scale).clip(max=1e15) / _QUANTIZATION_LEVELS
        ).astype(np.float32), np.square(scale)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _pairwise_squared_distances(
    circles: np.ndarray, is_valid: np.ndarray, is_old: np.ndarray
) -> np.ndarray:
    """Compute squared distances within each neighbourhood; padding, self-pairs and old-old pairs get infinity."""
    # Centre each neighbourhood on its first member so that small distances in tight clusters keep their precision.
    circles -= circles[:, :1].copy()
    sq_norms = np.where(is_valid, _squared_norms(circles), np.float32(np.inf))
    sq_distances = (-2 * circles) @ circles.transpose(0, 2, 1)
    sq_distances += sq_norms[:, :, None]
    sq_distances += sq_norms[:, None, :]
    np.putmask(
        sq_distances,
        is_old[:, :, None] & is_old[:, None, :] | np.eye(circles.shape[1], dtype=bool),
        np.inf,
    )
    return sq_distances
