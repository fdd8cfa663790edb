"""Word shingling for batches of texts, producing sorted sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from kithgraph.llm.arrays import (
    HASH_MULTIPLIER,
    WORD_BYTES,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sliding_uint64_words,
)

_BATCH_BYTES = 1 << 18
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts and their offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each set contains every n-gram of ``width`` words.
    A shorter text yields a single shingle of all its words, and a text with no words yields an empty set.
    """
    results = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for batch in bounded_slices(np.diff(offsets), _BATCH_BYTES):
        bounds = offsets[batch.start : batch.stop + 1]
        results.append(
            _build_shingle_sets(
                *_hash_words(
                    data[bounds[0] : bounds[-1]].tobytes().lower(), bounds - bounds[0]
                ),
                width,
            )
        )
    shingles, sizes = map(np.concatenate, zip(*results))
    return shingles, lengths_to_offsets(sizes)


def _hash_words(text: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an array of word hashes and each text's offset into that array."""
    is_word = np.frombuffer(text.translate(_IS_WORD_BYTE), bool)
    continues_word = np.zeros(len(text) + 1, bool)
    continues_word[1:-1] = is_word[:-1] & is_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word & ~continues_word[1:]) + 1 - starts

    chunk_counts = (lengths + WORD_BYTES - 1) // WORD_BYTES
    chunk_offsets = WORD_BYTES * concat_ranges(np.zeros_like(starts), chunk_counts)
    bytes_left = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(np.uint64)
    chunks = sliding_uint64_words(np.frombuffer(text, np.uint8))[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ]
    chunks <<= 8 * (WORD_BYTES - np.minimum(bytes_left, WORD_BYTES))
    hashes = np.add.reduceat(
        splitmix64(chunks + bytes_left * HASH_MULTIPLIER),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return hashes, np.searchsorted(starts, offsets)


def _build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sorted shingle sets and their sizes. Short texts are zero-padded to a full shingle."""
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = splitmix64(word_hashes)
    hashes = padded
    for i in range(1, width):
        hashes = hashes[:-1] * HASH_MULTIPLIER + padded[i:]
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = splitmix64(hashes.take(concat_ranges(padded_offsets[:-1], counts)))
    bounds = lengths_to_offsets(counts)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds] = True
    return shingles[is_first_occurrence[:-1]], np.diff(
        lengths_to_offsets(is_first_occurrence)[bounds]
    )
