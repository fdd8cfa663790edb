"""NumPy and Arrow helpers for the work inside a task. Lists of lists are flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BYTES = 8
# Masks that keep the first 0 to 8 bytes of a little-endian word.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(WORD_BYTES + 1)], np.uint64
)
# The odd number nearest to 2**64 divided by the golden ratio, the usual factor of multiplicative hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several lists starts when they are laid end to end, and last where they all end."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every run of rows that are equal in all columns."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    edges = np.flatnonzero(changes)
    return edges[:-1], np.diff(edges)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every maximal run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit`` each; an item that weighs more is a slice of its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of non-negative integers, through the much faster value sort where the bits allow it."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit word that starts at each byte; zeros follow the data's end."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def get_binary_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column, with nulls as empty values."""
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows are the raw bytes of slices of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column that divides ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def flatten_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of a list column, end to end."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list, 0 for a null."""
    return pc.fill_null(pc.list_value_length(column), 0).to_numpy()
