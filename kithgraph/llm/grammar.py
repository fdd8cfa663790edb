"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression").

Frequent symbol pairs are repeatedly replaced with new symbols. Instead of replacing one pair per step, each round
replaces every occurrence of a pair that is more frequent than the two pairs overlapping it. These are the
occurrences that the sequential algorithm would replace first.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from kithgraph.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
)

# Storing a rule costs three symbols (left, right and length), so it only saves space with four or more uses.
MIN_PAIR_COUNT = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed token sequence and the rules needed to expand it.

    Symbol ``s`` is the token id ``alphabet[s]`` if ``s < len(alphabet)``, otherwise rule ``s - len(alphabet)``.
    Rule ``r`` produces ``left[r]`` followed by ``right[r]``, and expands to ``rule_lengths[r]`` ids.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        lengths = np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths.astype(np.int64)]
        )
        offsets = lengths_to_offsets(lengths.take(self.sequence))
        stop = offsets[-1] if stop is None else stop
        first = np.searchsorted(offsets, start, "right") - 1
        symbols = self.sequence[first : np.searchsorted(offsets, stop)].astype(np.int64)
        needed_lengths = np.where(
            np.bincount(symbols, minlength=len(lengths)) > 0, lengths, 0
        )
        expansions = self._expand_each(np.flatnonzero(needed_lengths), lengths)
        ids = expansions.take(
            concat_ranges(
                lengths_to_offsets(needed_lengths).take(symbols), lengths.take(symbols)
            )
        )
        return ids[start - offsets[first] : stop - offsets[first]]

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field as a one-byte integer width followed by its little-endian values."""
        return {
            field.name: _pack_uints(getattr(self, field.name)) for field in fields(self)
        }

    @classmethod
    def from_bytes(cls, serialized: dict[str, bytes]) -> Grammar:
        """Deserialize the output of ``to_bytes``, ignoring extra keys."""
        buffers = (serialized[field.name] for field in fields(cls))
        return cls(*(np.frombuffer(buffer[1:], f"<u{buffer[0]}") for buffer in buffers))

    def _expand_each(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(lengths[symbols])
        ids = np.empty(offsets[-1], "<u4")
        positions = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            ids[positions[is_terminal]] = self.alphabet[symbols[is_terminal]]
            rules = symbols[~is_terminal] - len(self.alphabet)
            positions = positions[~is_terminal]
            symbols = np.concatenate([self.left[rules], self.right[rules]]).astype(
                np.int64
            )
            positions = np.concatenate(
                [positions, positions + lengths[self.left[rules]]]
            )
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar that expands to exactly ``ids``, iterating until no new rule would save space."""
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    sequence = (np.cumsum(is_used, dtype=np.int32) - 1).take(ids)
    lengths = np.ones(len(alphabet), np.int64)
    left = right = np.empty(0, np.int32)
    # An infrequent pair never becomes frequent, so only recount frequent pairs and those adjacent to a new symbol.
    may_be_frequent = np.ones(len(sequence), bool)
    while len(sequence) >= 2 * MIN_PAIR_COUNT:
        positions, counts = _find_frequent_pairs(
            sequence, np.flatnonzero(may_be_frequent[:-1]), len(lengths)
        )
        replaced, use_counts = _select_replacements(positions, counts, len(sequence))
        if not len(replaced):
            break
        first_positions = replaced[lengths_to_offsets(use_counts)[:-1]]
        new_left = sequence[first_positions]
        new_right = sequence[first_positions + 1]
        sequence[replaced] = np.repeat(
            np.arange(len(lengths), len(lengths) + len(use_counts), dtype=np.int32),
            use_counts,
        )
        left = np.concatenate([left, new_left])
        right = np.concatenate([right, new_right])
        lengths = np.concatenate([lengths, lengths[new_left] + lengths[new_right]])

        may_be_frequent = np.zeros(len(sequence), bool)
        keep_mask = np.ones(len(sequence), bool)
        may_be_frequent[positions] = may_be_frequent[replaced - 1] = True
        keep_mask[1:][replaced] = False
        keep_indices = np.flatnonzero(keep_mask)
        sequence = sequence.take(keep_indices)
        may_be_frequent = may_be_frequent.take(keep_indices)
    return Grammar(alphabet, left, right, lengths[len(alphabet) :], sequence)


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, symbol_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``positions`` where a frequent pair starts, ascending within each pair, and each pair's count."""
    pairs = sequence.take(positions) * np.int64(symbol_count) + sequence[1:].take(
        positions
    )
    order = stable_argsort(pairs)
    starts, counts = find_runs(pairs.take(order))
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    return (
        positions.take(order.take(concat_ranges(starts[frequent], counts[frequent]))),
        counts[frequent],
    )


def _select_replacements(
    positions: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-overlapping occurrences to replace, and their count for each pair that becomes a rule."""
    # Break ties randomly: if ranks increased along a repeated passage, only one of its pairs would be selected.
    shuffled = np.random.default_rng(0).permutation(len(counts))
    pair_ranks = np.empty(len(counts), np.int32)
    pair_ranks[shuffled[stable_argsort(counts[shuffled])]] = np.arange(
        1, len(counts) + 1
    )
    padded = np.zeros(size + 2, np.int32)
    prev_rank = padded[:-2]
    rank = padded[1:-1]
    next_rank = padded[2:]
    rank[positions] = np.repeat(pair_ranks, counts)
    is_local_max = (rank >= prev_rank) & (rank >= next_rank)

    # In a run of identical symbols a pair overlaps itself, so skip every second occurrence.
    overlapping = np.flatnonzero((rank == prev_rank) & (rank > 0))
    _, run_lengths = find_runs(overlapping - np.arange(len(overlapping)))
    is_local_max[
        overlapping[concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0]
    ] = False

    is_selected = is_local_max.take(positions)
    use_counts = np.add.reduceat(
        is_selected, lengths_to_offsets(counts)[:-1], dtype=np.int64
    )
    saves_space = use_counts >= MIN_PAIR_COUNT
    return (
        positions.compress(is_selected & np.repeat(saves_space, counts)),
        use_counts[saves_space],
    )


def _pack_uints(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()
