"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a unit vector passes it if their inner product is at least the cap height. Filters far
outnumber vectors, so unrelated vectors rarely collide. The filters are never materialized: each code splits the space
into a few blocks, and a direction is any combination of one random codeword per block. List decoding then finds every
filter that a vector passes using only its inner products with the codewords.

Real embeddings share a common direction, which would overload the filters near it. They are therefore partially
centered to spread them more evenly over the sphere. Centering also widens the angle between similar vectors, which is
offset by using more codes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
from numpy.typing import ArrayLike

from kithgraph.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

# Expected number of filters that a vector passes per code. Filters within a code overlap, so many small codes reach
# the same recall with fewer filters than a few large ones.
FILTERS_PER_CODE = 0.5
# Expected number of unrelated vectors that a vector collides with per filter.
FALSE_POSITIVES_PER_FILTER = 0.02
MAX_CODEWORDS_PER_BLOCK = 1024
# Lower-dimensional vectors are projected up to this size, where a small cap is still wide enough for a similar pair.
MIN_PROJECTION_DIM = 64
# Centering stops when the median pairwise cosine reaches TYPICAL_COSINE, or before the adjusted threshold would fall
# below LOWEST_THRESHOLD.
TYPICAL_COSINE, LOWEST_THRESHOLD = 0.15, 0.7
MIN_SAMPLE_SIZE = 100
_TRIAL_PAIRS, _TRIAL_CODES = 2000, 8


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes for vectors of a given ``dimension``, generated deterministically from ``seed``."""

    dimension: int
    blocks: int
    words_per_block: int
    height: float
    codes: int
    seed: int
    centre: tuple[float, ...] = ()

    @classmethod
    def design(
        cls,
        dimension: int,
        vector_count: int,
        threshold: float,
        recall: float,
        seed: int,
        sample: ArrayLike = (),
    ) -> CapFilters:
        """Build filters in which a pair with cosine similarity ``threshold`` collides with probability ``recall``.

        The codes are randomly rotated, so the collision probability depends only on the angle, not on the data. It is
        estimated per code on random pairs and determines the number of codes. An optional ``sample`` of the vectors is
        used to fit the center; recall may then be somewhat lower for the 1% of vectors closest to it.
        """
        center, threshold = _fit_centering(np.asarray(sample), threshold)
        target_filters = max(
            MAX_CODEWORDS_PER_BLOCK,
            FILTERS_PER_CODE * vector_count / FALSE_POSITIVES_PER_FILTER,
        )
        num_blocks = max(
            2, math.ceil(math.log(target_filters, MAX_CODEWORDS_PER_BLOCK))
        )
        num_codewords = math.ceil(target_filters ** (1 / num_blocks))
        projection_dim = _projection_dim(dimension, num_blocks)
        trial = cls(
            projection_dim,
            num_blocks,
            num_codewords,
            _cap_height(projection_dim, FILTERS_PER_CODE / num_codewords**num_blocks),
            _TRIAL_CODES,
            seed,
        )
        collision_prob = trial._chance_per_code(threshold)
        if not collision_prob:
            raise ValueError(
                f"a cosine of {threshold} is too low to be found with filters"
            )
        return replace(
            trial,
            dimension=dimension,
            codes=math.ceil(math.log(1 - recall, 1 - collision_prob)),
            centre=center,
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit filter id for every filter that each unit vector passes, sorted by row."""
        rows, filter_ids = [], []
        for code_index, scores in enumerate(self.block_scores(vectors)):
            passed_rows, directions = _list_decode(scores, self.height)
            salt = splitmix64(np.array([self.dimension << 32 | code_index], np.uint64))
            rows.append(passed_rows)
            filter_ids.append(
                splitmix64(directions.view(np.uint64) ^ salt).view(np.int64)
            )
        order = np.argsort(np.concatenate(rows), kind="stable")
        return np.concatenate(rows)[order], np.concatenate(filter_ids)[order]

    def block_scores(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each code's partial inner products as an array of shape (blocks, vectors, codewords)."""
        isometry, codes = _generate_product_codes(self)
        vectors = normalize_rows(vectors - self.centre) if self.centre else vectors
        rotated = vectors.astype(np.float32) @ isometry
        for coordinates, codewords in codes:
            yield np.ascontiguousarray(
                rotated[:, coordinates].transpose(1, 0, 2)
            ) @ codewords

    def _chance_per_code(self, cosine: float) -> float:
        anchors, noise = np.random.default_rng([self.seed, 1]).standard_normal(
            (2, _TRIAL_PAIRS, self.dimension)
        )
        anchors = normalize_rows(anchors)
        orthogonal = normalize_rows(
            noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
        )
        collisions = 0
        for pair_scores in zip(
            self.block_scores(anchors),
            self.block_scores(cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal),
        ):
            left_hits, right_hits = (
                set(zip(*_list_decode(scores, self.height))) for scores in pair_scores
            )
            collisions += len({pair for pair, _ in left_hits & right_hits})
        return collisions / (_TRIAL_PAIRS * self.codes + 1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, rescaling first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=-1, keepdims=True))


def _fit_centering(
    sample: np.ndarray, threshold: float
) -> tuple[tuple[float, ...], float]:
    """Return the center to subtract (empty if none) and the cosine threshold adjusted for that centering."""
    best_fit = (), threshold
    if len(sample) < MIN_SAMPLE_SIZE:
        return best_fit
    # Use medians so that one large cluster of near-duplicates isn't mistaken for a common direction.
    centered = unit_vectors = normalize_rows(sample)
    median = np.median(unit_vectors, axis=0)
    for fraction in np.arange(1, 10) / 10:
        if np.median(centered @ centered.T) <= TYPICAL_COSINE:
            break
        center = fraction * median / max(1, np.linalg.norm(median))
        adjusted_threshold = 1 - (1 - threshold) / np.quantile(
            np.square(unit_vectors - center).sum(axis=1), 0.01
        )
        if adjusted_threshold < LOWEST_THRESHOLD:
            break
        centered = normalize_rows(unit_vectors - center)
        best_fit = (tuple(center.tolist()), min(threshold, float(adjusted_threshold)))
    return best_fit


def _list_decode(scores: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate codeword combinations block by block, pruning those whose best possible score is below ``height``."""
    _, vector_count, codeword_count = scores.shape
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=0) - np.float32(height)
    rows = np.flatnonzero(slack >= 0)
    directions, deficit = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.float32)
    for block_scores, block_max in zip(scores, max_scores):
        candidate_rows, codewords = np.divmod(
            np.flatnonzero(block_scores >= (block_max - slack)[:, None]), codeword_count
        )
        counts = np.bincount(candidate_rows, minlength=vector_count)
        candidates = codewords[
            concat_ranges(lengths_to_offsets(counts)[rows], counts[rows])
        ]
        rows, directions, deficit = (
            np.repeat(values, counts[rows]) for values in (rows, directions, deficit)
        )
        deficit = deficit + block_max[rows] - block_scores[rows, candidates]
        feasible = deficit <= slack[rows]
        rows, directions, deficit = (
            rows[feasible],
            (directions * codeword_count + candidates)[feasible],
            deficit[feasible],
        )
    return rows, directions


@lru_cache(maxsize=4)
def _generate_product_codes(
    filters: CapFilters,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Generate a random isometry into the projection space, plus each code's block coordinates and codewords."""
    rng = np.random.default_rng(filters.seed)
    projection_dim = _projection_dim(filters.dimension, filters.blocks)
    isometry = np.linalg.qr(rng.standard_normal((projection_dim, filters.dimension)))[
        0
    ].T.astype(np.float32)
    codes = []
    for _ in range(filters.codes):
        codewords = normalize_rows(
            rng.standard_normal(
                (
                    filters.blocks,
                    filters.words_per_block,
                    projection_dim // filters.blocks,
                )
            )
        )
        codewords = (
            (codewords / math.sqrt(filters.blocks))
            .transpose(0, 2, 1)
            .astype(np.float32, order="C")
        )
        codes.append(
            (rng.permutation(projection_dim).reshape(filters.blocks, -1), codewords)
        )
    return isometry, codes


def _projection_dim(dimension: int, num_blocks: int) -> int:
    return math.ceil(max(dimension, MIN_PROJECTION_DIM) / num_blocks) * num_blocks


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the height at which a spherical cap covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    area_above = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(area_above, area_fraction * area_above[-1])])
