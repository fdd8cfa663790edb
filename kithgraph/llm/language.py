"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams of length up to ``MAX_NGRAM_SIZE`` that two texts share, normalised to 1 for
identical texts (the blended-spectrum presence kernel). The Nystroem approximation restricts the regression to a few
landmark texts, so fitting only needs the kernel between the training examples and the landmarks. A one-vs-rest
regression is fitted for each language.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, when, xxhash64

from kithgraph.llm.tasks import free_worker_memory, prepare_workers
from kithgraph.operators.tables import top_per_key
from kithgraph.scratch import materialize_lookup, materialize_measured

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
# N-grams are hashed to this many bits; a page of text has a few thousand distinct n-grams.
NGRAM_HASH_BITS = 16
TEXT_BATCH_SIZE = 32
FIT_PARTITIONS = 8
# Minimum fraction of a text's letters needed to detect a script; anything less is likely a quoted name or a formula.
MIN_SCRIPT_SHARE = 0.1
# A passage of this many characters is classified confidently if the top score exceeds the runner-up by this ratio.
PASSAGE_CHARS = 100
MIN_CONFIDENCE_RATIO = 2
_STRATUM_SIZE = 8
_CHARS_AT_ONCE = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``landmarks`` holds one row of packed n-gram presence bits per landmark text, and ``coefficients`` holds each
    landmark's weight for each language. ``scripts`` lists the writing systems found in the training examples.
    """

    languages: tuple[str, ...]
    landmarks: np.ndarray
    coefficients: np.ndarray
    scripts: frozenset[str] = frozenset()

    def gram_weights(self) -> np.ndarray:
        """Return the n-gram weight matrix, which maps a text's presence vector to weighted sums of kernel values."""
        return _normalize_rows(
            np.unpackbits(self.landmarks, axis=1)
        ).T @ self.coefficients.astype(np.float32)


def fit_language_model(
    examples: DataFrame,
    per_language: int = 1000,
    landmark_count: int = 256,
    ridge: float = 1e-3,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of a seeded sample of at most ``per_language`` rows per language.

    The ``landmark_count`` landmarks are split evenly across languages, with at least one each; a few dozen per
    language is recommended. Rows with a null language or no letters in their text are ignored. If no examples remain,
    the model labels every text as undetermined.
    """
    prepare_workers(examples.sparkSession)
    valid = examples.where(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    sample, metrics = materialize_measured(
        _stratified_sample(valid, per_language, seed), languages="collect_set(lang)"
    )
    languages = tuple(sorted(metrics["languages"]))
    if not languages:
        return LanguageModel(
            (), np.zeros((0, 1 << (NGRAM_HASH_BITS - 3)), np.uint8), np.zeros((0, 0))
        )

    landmarks = _select_landmarks(sample, max(landmark_count, len(languages)))
    sums, scripts = _compute_training_statistics(sample, landmarks, languages)
    gram_matrix = sums[:, : len(landmarks)]
    moments = sums[:, len(landmarks) :]
    basis = _normalize_rows(np.unpackbits(landmarks, axis=1))
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * (basis @ basis.T), moments, rcond=1e-12
    )[0]
    return LanguageModel(languages, landmarks, coefficients, scripts)


def identify_language(
    docs: DataFrame, model: LanguageModel, known_only: bool = False
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its regression output, clipped to [0, 1], as ``score``.

    Predictions use the full ``text`` and no other column. Scores are low for languages the model was not trained on,
    but also drop for very short and very long texts. Texts that are null or have no letters get ``und`` with score 0.
    With ``known_only``, so do texts that use none of the model's scripts or fail ``is_known_language``. Ties go to the
    first language in code-point order. All rows are kept, existing columns with these names are overwritten, and
    empty input gives empty output.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    prepare_workers(docs.sparkSession)
    weights = model.gram_weights()
    languages = model.languages
    scripts = model.scripts

    def is_known(text: str, scores: np.ndarray) -> bool:
        return not scripts.isdisjoint(detect_scripts(text)) and is_known_language(
            text, scores, weights
        )

    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(languages)))
        for start, vectors in _vector_batches(texts):
            scores[start : start + len(vectors)] = vectors @ weights
        is_unknown = texts.is_null().to_numpy(zero_copy_only=False)
        if known_only:
            is_unknown = np.array(
                [
                    not is_known(text.as_py() or "", row)
                    for text, row in zip(texts, scores)
                ],
                bool,
            )
            scores[is_unknown] = 0
        top_indices = pa.array(scores.argmax(axis=1), mask=is_unknown)
        fields = [
            pa.array(languages).take(top_indices),
            pa.array(scores.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    @arrow_udf("lang string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        free_worker_memory()
        yield from map(predict_batch, _rebatch_texts(batches))

    prediction = predict_udf(when(col("text").rlike(_LETTER_PATTERN), col("text")))
    return docs.withColumns(
        {
            "lang_pred": coalesce(prediction.lang, lit(UNDETERMINED)),
            "score": prediction.score,
        }
    )


def is_known_language(text: str, scores: np.ndarray, weights: np.ndarray) -> bool:
    """Return whether the prediction is confident for the whole text, or else for at least half of its passages.

    A very long or multilingual text has n-grams from several languages, but each passage is still in one language.
    Texts shorter than a passage are too short to distinguish from an unknown language and are always accepted.
    """
    if len(text) < PASSAGE_CHARS or _is_confident(scores[None])[0]:
        return True
    passages = pa.array(
        text[start : start + PASSAGE_CHARS]
        for start in range(0, len(text), PASSAGE_CHARS)
    )
    confident_mask = np.concatenate(
        [_is_confident(vectors @ weights) for _, vectors in _vector_batches(passages)]
    )
    return confident_mask[: len(text) // PASSAGE_CHARS].mean() >= 0.5


def _is_confident(scores: np.ndarray) -> np.ndarray:
    sorted_scores = np.sort(np.pad(scores, [(0, 0), (1, 0)]), axis=1)
    return sorted_scores[:, -1] > MIN_CONFIDENCE_RATIO * sorted_scores[:, -2]


def ngram_presence_matrix(texts: Sequence[str | None]) -> np.ndarray:
    """Return a binary matrix with one row per text and a 1 at the hash of each of its lowercased n-grams."""
    presence = np.zeros((len(texts), 1 << NGRAM_HASH_BITS), np.uint8)
    for row, text in zip(presence, texts):
        padded = f" {text.lower()} " if text else ""
        for start in range(0, len(padded), _CHARS_AT_ONCE):
            chars = np.frombuffer(
                padded[start : start + _CHARS_AT_ONCE + MAX_NGRAM_SIZE].encode(
                    "utf-32-le"
                ),
                np.uint32,
            )
            hashes = np.ones(len(chars) + 1, np.uint32)
            for offset in range(MAX_NGRAM_SIZE):
                hashes = (hashes[:-1] + chars[offset:]) * _HASH_MULTIPLIER
                row[hashes >> (32 - NGRAM_HASH_BITS)] = 1
    return presence


def detect_scripts(text: str) -> set[str]:
    """Return the scripts, such as ``LATIN``, that each make up at least ``MIN_SCRIPT_SHARE`` of a text's letters."""
    letter_counts: Counter[str] = Counter()
    for start in range(0, len(text), _CHARS_AT_ONCE):
        counts = np.bincount(
            np.frombuffer(
                text[start : start + _CHARS_AT_ONCE].encode("utf-32-le"), np.uint32
            )
        )
        code_points = np.flatnonzero(counts)
        for code, count in zip(code_points.tolist(), counts[code_points].tolist()):
            if script := _get_script(code):
                letter_counts[script] += count
    return {
        script
        for script, count in letter_counts.items()
        if count / letter_counts.total() >= MIN_SCRIPT_SHARE
    }


@cache
def _get_script(code: int) -> str | None:
    """Return the first word of a letter's Unicode name after NFKC normalisation, or ``None`` for non-letters."""
    char = chr(code)
    return (
        unicodedata.name(unicodedata.normalize("NFKC", char)[0], "UNNAMED").split()[0]
        if char.isalpha()
        else None
    )


def _stratified_sample(examples: DataFrame, per_language: int, seed: int) -> DataFrame:
    """Sample the rows with the lowest hashes per language and stratum. Strata avoid skew from common languages.

    Hashes are ranked without their texts so that no task sorts the corpus. Each language's ``rank`` is consecutive
    from 1, even if some strata are empty, so taking the lowest ranks samples all languages evenly.
    """
    n_strata = math.ceil(per_language / _STRATUM_SIZE)
    hashed = examples.select("lang", "text", xxhash64(lit(seed), "text").alias("draw"))
    sample_keys = hashed.select(
        "lang", "draw", pmod("draw", lit(n_strata)).alias("stratum")
    ).distinct()
    lowest_hashes = top_per_key(
        sample_keys, ["lang", "stratum"], ["draw"], per_language // n_strata
    )
    ranked = top_per_key(
        lowest_hashes, ["lang"], ["rank", "stratum"], per_language
    ).drop("stratum")
    return (
        hashed.join(materialize_lookup(ranked), ["lang", "draw"])
        .dropDuplicates(["lang", "rank"])
        .drop("draw")
    )


def _select_landmarks(sample: DataFrame, count: int) -> np.ndarray:
    @arrow_udf("binary")
    def pack_presence_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(ngram_presence_matrix([text.as_py()])).tobytes()
                for text in texts
            ],
            pa.binary(),
        )

    selected = sample.join(
        sample.select("rank", "lang").orderBy("rank", "lang").limit(count),
        ["rank", "lang"],
    )
    bitmaps = sorted(
        bytes(row[0]) for row in selected.select(pack_presence_bits("text")).collect()
    )
    return np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1)


def _compute_training_statistics(
    sample: DataFrame, landmarks: np.ndarray, languages: tuple[str, ...]
) -> tuple[np.ndarray, frozenset[str]]:
    """Return ``K'[K Y]`` and the sample's scripts, for the example-landmark kernel ``K`` and one-hot labels ``Y``."""

    def compute_partial_sums(examples: pa.Table) -> pa.Table:
        free_worker_memory()
        examples = examples.sort_by([("rank", "ascending"), ("lang", "ascending")])
        basis = _normalize_rows(np.unpackbits(landmarks, axis=1))
        kernel = np.vstack(
            [vectors @ basis.T for _, vectors in _vector_batches(examples["text"])]
        ).astype(np.float64)
        one_hot = examples["lang"].to_numpy()[:, None] == np.array(languages, object)
        scripts = {
            script
            for text in examples["text"]
            for script in detect_scripts(text.as_py())
        }
        return pa.table(
            {
                "sums": [(kernel.T @ np.hstack([kernel, one_hot])).tobytes()],
                "scripts": [" ".join(scripts)],
            }
        )

    partitioned = sample.withColumn("share", col("rank") % FIT_PARTITIONS).repartition(
        4 * FIT_PARTITIONS, "share"
    )
    partials = (
        partitioned.groupBy("share")
        .applyInArrow(compute_partial_sums, "sums binary, scripts string")
        .collect()
    )
    total = sum(
        np.frombuffer(sums).reshape(len(landmarks), -1)
        for sums in sorted(row.sums for row in partials)
    )
    return total, frozenset(
        script for row in partials for script in row.scripts.split()
    )


def _rebatch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Rebatch texts into multiples of ``TEXT_BATCH_SIZE``, so that only the final batch can be partial.

    Batch sizes matter because floating-point rounding in a matrix product depends on its shape.
    """
    remainder: list[pa.Array] = []
    for batch in batches:
        texts = pa.concat_arrays([*remainder, batch])
        if aligned_length := len(texts) - len(texts) % TEXT_BATCH_SIZE:
            yield texts[:aligned_length]
        remainder = [texts[aligned_length:]]
    yield from filter(len, remainder)


def _vector_batches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(texts), TEXT_BATCH_SIZE):
        yield start, _normalize_rows(
            ngram_presence_matrix(texts[start : start + TEXT_BATCH_SIZE].to_pylist())
        )


def _normalize_rows(bits: np.ndarray) -> np.ndarray:
    counts = np.array([max(1, np.count_nonzero(row)) for row in bits], np.float32)
    return bits * (counts**-0.5)[:, None]
