"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm").

Suffixes are bucketed by their first two bytes. Multikey quicksort sorts each bucket to a shallow depth, which is
enough for typical text. Groups that are still tied share long prefixes and are sorted with blind tries, in which
a node stores only the next position at which its suffixes differ.

Both phases are vectorized across all groups and read eight bytes at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kithgraph.llm.arrays import (
    LOW_BYTE_MASKS,
    WORD_BYTES,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
    sliding_uint64_words,
)

BUCKET_DEPTH = 2
SHALLOW_DEPTH = BUCKET_DEPTH + 2 * WORD_BYTES


class _SuffixGroups(NamedTuple):
    """Ranges of the suffix array whose suffixes share a common prefix of ``depths`` bytes."""

    starts: np.ndarray
    sizes: np.ndarray
    depths: np.ndarray

    def where(self, mask: np.ndarray) -> _SuffixGroups:
        indices = np.flatnonzero(mask)
        return _SuffixGroups(*(column.take(indices) for column in self))

    @staticmethod
    def joined(parts: list[_SuffixGroups]) -> _SuffixGroups:
        return _SuffixGroups(*map(np.concatenate, zip(*parts)))


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes. Each suffix must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        if depth < BUCKET_DEPTH:
            raise ValueError(f"the depth must be at least {BUCKET_DEPTH}")
        self._words = sliding_uint64_words(data)
        self._depth = depth
        self._random = np.random.default_rng(0)

    def sort(
        self, positions: np.ndarray, partition_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the suffixes at ``positions``, and the start of each run of equal suffixes.

        ``partition_ids`` are small integers that pre-partition the suffixes; each partition is sorted independently.
        """
        prefixes = self._words[positions].astype(np.uint16).byteswap()
        buckets = partition_ids.astype(np.int64) << 16 | prefixes
        order = stable_argsort(buckets)
        starts, sizes = find_runs(buckets.take(order))
        is_group_start = np.zeros(len(order), bool)
        is_group_start[starts] = True
        groups = _SuffixGroups(starts, sizes, np.full(len(starts), BUCKET_DEPTH)).where(
            sizes > 1
        )
        deep_groups = self._multikey_quicksort(positions, order, is_group_start, groups)
        self._blind_tries(positions, order, is_group_start, deep_groups)
        return order, np.flatnonzero(is_group_start)

    def _multikey_quicksort(
        self,
        positions: np.ndarray,
        order: np.ndarray,
        is_group_start: np.ndarray,
        groups: _SuffixGroups,
    ) -> _SuffixGroups:
        """Sort groups to the shallow depth limit, and return those that are still tied.

        Each pass does a three-way partition around a pivot word and advances the equal partition by one word.
        """
        deep_groups = []
        while True:
            is_deep = groups.depths >= min(SHALLOW_DEPTH, self._depth)
            deep_groups.append(groups.where(is_deep))
            groups = groups.where(~is_deep)
            if not len(groups.starts):
                return _SuffixGroups.joined(deep_groups)
            words, offsets = self._next_words(positions, order, groups)
            pivots = words[
                offsets
                + (self._random.random(len(offsets)) * groups.sizes).astype(np.int64)
            ]
            words = words.byteswap()
            pivots = np.repeat(pivots.byteswap(), groups.sizes)
            labels = (words >= pivots).view(np.uint8) + (words > pivots)
            needs_split = np.logical_or.reduceat(labels != 1, offsets)
            subgroups, subgroup_labels = _partition_by_label(
                order,
                is_group_start,
                groups.where(needs_split),
                labels[np.repeat(needs_split, groups.sizes)],
            )
            unsplit = groups.where(~needs_split)
            subgroups = subgroups._replace(
                depths=subgroups.depths + WORD_BYTES * (subgroup_labels == 1)
            ).where(subgroups.sizes > 1)
            groups = _SuffixGroups.joined(
                [unsplit._replace(depths=unsplit.depths + WORD_BYTES), subgroups]
            )

    def _blind_tries(
        self,
        positions: np.ndarray,
        order: np.ndarray,
        is_group_start: np.ndarray,
        nodes: _SuffixGroups,
    ) -> None:
        """Build each group's trie top-down: skip the common prefix, then branch on the first differing byte."""
        while len(
            (
                nodes := nodes.where((nodes.depths < self._depth) & (nodes.sizes > 1))
            ).starts
        ):
            words, offsets = self._next_words(positions, order, nodes)
            diff_bits = np.bitwise_or.reduceat(
                words ^ np.repeat(words[offsets], nodes.sizes), offsets
            )
            is_branching = diff_bits != 0
            diff_bits = diff_bits[is_branching]
            branching = nodes.where(is_branching)
            non_branching = nodes.where(~is_branching)
            prefix_lengths = (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            branch_bytes = words[np.repeat(is_branching, nodes.sizes)] >> np.repeat(
                8 * prefix_lengths, branching.sizes
            )
            branching = branching._replace(depths=branching.depths + prefix_lengths + 1)
            children, _ = _partition_by_label(
                order, is_group_start, branching, branch_bytes.astype(np.uint8)
            )
            nodes = _SuffixGroups.joined(
                [
                    non_branching._replace(depths=non_branching.depths + WORD_BYTES),
                    children,
                ]
            )

    def _next_words(
        self, positions: np.ndarray, order: np.ndarray, groups: _SuffixGroups
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's word at its group's depth, truncated to the sort depth, and each group's offset."""
        suffix_indices = order.take(concat_ranges(groups.starts, groups.sizes))
        words = self._words[
            positions.take(suffix_indices) + np.repeat(groups.depths, groups.sizes)
        ]
        if groups.depths.max() + WORD_BYTES > self._depth:
            words &= np.repeat(
                LOW_BYTE_MASKS[np.minimum(self._depth - groups.depths, WORD_BYTES)],
                groups.sizes,
            )
        return words, lengths_to_offsets(groups.sizes)[:-1]


def _partition_by_label(
    order: np.ndarray,
    is_group_start: np.ndarray,
    groups: _SuffixGroups,
    labels: np.ndarray,
) -> tuple[_SuffixGroups, np.ndarray]:
    """Partition each group in place by its suffixes' one-byte ``labels``; return the subgroups and their labels."""
    indices = concat_ranges(groups.starts, groups.sizes)
    keys = np.repeat(np.arange(len(groups.starts)) << 8, groups.sizes) | labels
    permutation = stable_argsort(keys)
    order[indices] = order[indices[permutation]]
    keys = keys[permutation]
    run_starts, sizes = find_runs(keys)
    is_group_start[indices[run_starts]] = True
    return (
        _SuffixGroups(indices[run_starts], sizes, groups.depths[keys[run_starts] >> 8]),
        keys[run_starts] & 0xFF,
    )
