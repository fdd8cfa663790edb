"""Text tokenization with a ``tokenizers`` file, caching the token ids of frequent words.

A BPE tokenizer never merges across the word boundaries that its pre-tokenizer finds. Each text is therefore split
into fragments at guaranteed boundaries, the library encodes only the fragments missing from the worker's cache,
and the token ids are concatenated. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from kithgraph.llm.arrays import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    WORD_BYTES,
    binary_column,
    bounded_slices,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sliding_uint64_words,
)
from kithgraph.llm.tasks import get_or_build_cached

TOKEN_ID_DTYPE = np.dtype("<u4")
# Intermediate arrays use about 30 times as much memory as the input text.
TEXT_BATCH_BYTES = 1 << 18
# Each worker's fragment cache has 2**SLOT_BITS slots, of 32 bytes each for 16-bit token ids.
SLOT_BITS = 21
CACHE_SLOT_TEXT_BYTES = 15
CACHE_SLOT_IDS = 7
_FRAGMENT_BYTES_PER_CALL = 8192

# The split pattern of word-end BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_BYTES = b'\n!"#$%&()*,-./:;?@'
# UTF-8 leading bytes of characters that cannot be whitespace; C2 and E1 to E3 start the Unicode spaces.
_VISIBLE_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
# A single word of Latin-1 letters, which no pre-tokenizer splits and no Unicode normalization form changes.
_PLAIN_WORD_RE = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level BPE maps these bytes to code points starting at U+0100, and every other byte to itself.
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_SYMBOLS = "".join(chr(_BYTE_TO_CODEPOINT.get(byte, byte)) for byte in range(256))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path in ``directory`` (default ``TOKENIZER_DIR``). It must also exist on executors."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize documents in chunks, yielding the ``doc_id`` values, flattened token ids and per-document counts.

    Every document ends with ``end_id``; null text is treated as empty.
    """
    encoder = get_or_build_cached(
        tokenizer_path, lambda: FragmentEncoder(Tokenizer.from_file(tokenizer_path))
    )
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for chunk in bounded_slices(sizes, TEXT_BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][chunk])
            yield batch["doc_id"][chunk], np.insert(
                token_ids, offsets[1:], end_id
            ), np.diff(offsets) + 1


class FragmentEncoder:
    """Encodes texts by fragment, or whole if the tokenizer is not known to split on word boundaries.

    Short fragments are stored in a direct-mapped cache, where a hash collision evicts the previous entry. Each slot
    holds the fragment's bytes and byte length, followed by its token ids and token count.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._normalise_words = _get_word_normaliser(tokenizer)
        self._id_type = (
            np.dtype("<u2") if tokenizer.get_vocab_size() <= 1 << 16 else TOKEN_ID_DTYPE
        )
        self._slots = np.zeros((1 << SLOT_BITS, 2 + self._id_type.itemsize), np.uint64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, text_offsets = get_binary_buffers(texts)
        is_boundary = (
            _word_boundaries(data.tobytes())
            if self._normalise_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        key_heads, key_tails = _fragment_keys(data, boundaries)
        slots = (
            splitmix64(key_heads + key_tails * HASH_MULTIPLIER) >> (64 - SLOT_BITS)
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != key_heads) | (entries[:, 1] != key_tails)
        )

        entry_values = entries.view(self._id_type)
        lengths = entry_values[:, -1].astype(np.int64)
        starts = (
            np.arange(1, len(entry_values) + 1) * entry_values.shape[1]
            - CACHE_SLOT_IDS
            - 1
        )
        fragments = binary_column(data, boundaries).take(misses).dictionary_encode()
        new_ids, new_starts, new_lengths = self._encode_fragments(fragments.dictionary)
        dict_indices = fragments.indices.to_numpy()
        starts[misses], lengths[misses] = (
            entry_values.size + new_starts[dict_indices],
            new_lengths[dict_indices],
        )
        id_buffer = np.concatenate([entry_values.ravel(), new_ids])

        cacheable = misses[
            (lengths[misses] <= CACHE_SLOT_IDS)
            & (boundaries[misses + 1] - boundaries[misses] <= CACHE_SLOT_TEXT_BYTES)
        ]
        new_values = id_buffer.take(
            starts[cacheable, None] + np.arange(CACHE_SLOT_IDS + 1), mode="clip"
        )
        new_values[:, -1] = lengths[cacheable]
        self._slots[slots[cacheable]] = np.column_stack(
            [key_heads[cacheable], key_tails[cacheable], new_values.view(np.uint64)]
        )
        token_ids = id_buffer.take(concat_ranges(starts, lengths)).astype(
            TOKEN_ID_DTYPE
        )
        return (
            token_ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_fragments(
        self, distinct_fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids in arbitrary fragment order, with each fragment's start offset and token count."""
        fragments = distinct_fragments.cast(pa.string()).to_numpy(zero_copy_only=False)
        sizes = pc.binary_length(distinct_fragments).to_numpy()
        is_plain = np.fromiter(
            map(bool, map(_PLAIN_WORD_RE.fullmatch, fragments)), bool
        ) & bool(self._normalise_words)
        token_ids: list[int] = []
        starts, lengths = np.empty((2, len(fragments)), np.int64)
        for mask, encode in (
            (is_plain, self._encode_words),
            (~is_plain, self._encode_any),
        ):
            indices = np.flatnonzero(mask)
            for chunk in bounded_slices(sizes[indices], _FRAGMENT_BYTES_PER_CALL):
                chunk_token_ids, counts = encode(fragments[indices[chunk]].tolist())
                starts[indices[chunk]], lengths[indices[chunk]] = (
                    len(token_ids) + lengths_to_offsets(counts)[:-1],
                    counts,
                )
                token_ids += chunk_token_ids
        return np.array(token_ids, self._id_type), starts, lengths

    def _encode_words(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode plain words directly with the BPE model, at a quarter of the cost of the full tokenizer pipeline."""
        symbols = (
            self._normalise_words("|".join(words))
            .encode()
            .decode("latin-1")
            .translate(_BYTE_SYMBOLS)
        )
        tokens = list(map(self._tokenizer.model.tokenize, symbols.split("|")))
        return [token.id for word in tokens for token in word], np.fromiter(
            map(len, tokens), np.int64
        )

    def _encode_any(self, fragments: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(fragments)
        )


def _fragment_keys(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each fragment's first 15 bytes and its length into a cache key of two uint64 values.

    Longer fragments are never cached. Their length is capped at 16, so their keys match no entry.
    """
    words = sliding_uint64_words(data)
    sizes = np.minimum(np.diff(boundaries), CACHE_SLOT_TEXT_BYTES + 1)
    key_heads = words[boundaries[:-1]] & LOW_BYTE_MASKS.take(sizes, mode="clip")
    key_tails = sizes.view(np.uint64) << 56
    long_indices = np.flatnonzero(sizes > WORD_BYTES)
    tail_bytes = np.minimum(sizes[long_indices], CACHE_SLOT_TEXT_BYTES) - WORD_BYTES
    key_tails[long_indices] |= (
        words[boundaries[long_indices] + WORD_BYTES] & LOW_BYTE_MASKS[tail_bytes]
    )
    return key_heads, key_tails


def _word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask that is True before a word's leading space, and between a letter and trailing punctuation."""

    def match_bytes(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = match_bytes(b" ")[:-1] & match_bytes(_VISIBLE_BYTES)[1:]
    is_boundary[1:-1] |= (
        match_bytes(string.ascii_letters.encode())[:-1]
        & match_bytes(_WORD_END_BYTES)[1:]
    )
    return is_boundary


def _get_word_normaliser(tokenizer: Tokenizer) -> Callable[[str], str] | None:
    """Return the plain-word normalizer for a byte-level or word-end BPE tokenizer, or None if unsupported."""
    normalizers = _get_pipeline_steps(tokenizer.normalizer, "normalizers")
    pre_tokenizers = _get_pipeline_steps(tokenizer.pre_tokenizer, "pretokenizers")
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(map(_depends_on_context, added_tokens)) or any(
        step.get("add_prefix_space") for step in pre_tokenizers
    ):
        return None
    step_types = [step["type"] for step in normalizers], [
        step["type"] for step in pre_tokenizers
    ]
    if step_types == ([], ["ByteLevel"]) and pre_tokenizers[0]["use_regex"]:
        return lambda words: words
    if step_types == (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]):
        replace, split = normalizers[1], pre_tokenizers[0]
        collapses_whitespace = (
            replace["pattern"] == {"Regex": r"\s+"} and replace["content"] == " "
        )
        uses_word_pattern = (
            split["pattern"] == {"Regex": _WORD_PATTERN}
            and split["behavior"] == "Removed"
        )
        if collapses_whitespace and uses_word_pattern and split["invert"]:
            return lambda words: words.replace(" ", "").lower()
    return None


def _depends_on_context(token: AddedToken) -> bool:
    """Return whether splitting a text, or bypassing the pipeline for plain words, could miss this added token."""
    has_context_flags = token.lstrip or token.rstrip or token.single_word
    return bool(
        has_context_flags
        or _PLAIN_WORD_RE.fullmatch(token.content)
        or _word_boundaries(token.content.encode()).any()
    )


def _get_pipeline_steps(stage: object | None, sequence_field: str) -> list[dict]:
    config = (
        json.loads(stage.__getstate__()) if stage is not None else {sequence_field: []}
    )
    return config.get(sequence_field, [config])
