"""Ordered rules of threshold conditions, learned by sequential covering with reduced-error pruning (Cohen's IREP*).

Each rule is grown on two thirds of the examples not covered by an earlier rule, by repeatedly adding the condition
with the highest FOIL gain. It is then pruned to the prefix that performs best on the remaining third. Learning stops
when pruning leaves an empty rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# Minimum precision and number of true positives that a rule must reach on the held-out pruning set.
MIN_PRECISION = 0.7
MIN_SUPPORT = 2

Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A condition on one feature: ``feature > value`` if ``above`` is true, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is flagged by the first rule whose conditions all hold, and unflagged if none matches."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression over the feature columns that returns the matching rule as text, or null."""
        matched = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            matched = matched.when(
                reduce(and_, (cond.holds(col(cond.feature)) for cond in rule)),
                _format_rule(rule),
            )
        return matched

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))


def learn_decision_list(
    features: Examples, labels: np.ndarray, seed: int = 0
) -> DecisionList:
    """Learn rules that cover the examples with true ``labels``. Ties between conditions go to the earliest feature."""
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    prune_mask = np.random.default_rng(seed).permutation(len(labels)) % 3 == 0
    while True:
        rule = _prune_rule(
            _grow_rule(features, labels, uncovered & ~prune_mask),
            features,
            labels,
            uncovered & prune_mask,
        )
        if not rule:
            return DecisionList(tuple(rules))
        rules.append(rule)
        uncovered &= ~_prefix_coverage(rule, features, uncovered)[-1]


def _grow_rule(features: Examples, labels: np.ndarray, covered: np.ndarray) -> Rule:
    rule: Rule = ()
    while labels[covered].any() and not labels[covered].all():
        candidates = [
            _find_best_split(name, values[covered], labels[covered])
            for name, values in features.items()
        ]
        gain, cond = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule += (cond,)
        covered = covered & cond.holds(features[cond.feature])
    return rule


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Threshold | None]:
    """Return the highest FOIL gain and its threshold, trying the midpoints between adjacent distinct values."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, None
    pos_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    total_below = np.cumsum(np.bincount(inverse))[:-1]
    positives = np.stack([pos_below, labels.sum() - pos_below])
    totals = np.stack([total_below, len(values) - total_below])
    gains = positives * np.log2(np.maximum(positives, 1) / totals / labels.mean())
    side, split = np.unravel_index(gains.argmax(), gains.shape)
    return float(gains[side, split]), Threshold(
        feature, bool(side), float(uniques[split : split + 2].mean())
    )


def _prune_rule(
    rule: Rule, features: Examples, labels: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the prefix of ``rule`` that maximizes true positives minus false positives, the shortest on ties.

    The result is empty if no prefix meets ``MIN_SUPPORT`` and ``MIN_PRECISION``.
    """
    best_rule, best_score = (), 0
    for length, covered in enumerate(_prefix_coverage(rule, features, mask), start=1):
        positives = labels[covered].sum()
        total = covered.sum()
        if (
            positives >= max(MIN_SUPPORT, MIN_PRECISION * total)
            and 2 * positives - total > best_score
        ):
            best_rule = rule[:length]
            best_score = 2 * positives - total
    return best_rule


def _prefix_coverage(
    rule: Rule, features: Examples, mask: np.ndarray
) -> Sequence[np.ndarray]:
    """Return, for each prefix of ``rule``, a boolean array of the examples in ``mask`` that it covers."""
    return list(
        accumulate(
            (cond.holds(features[cond.feature]) for cond in rule), and_, initial=mask
        )
    )[1:]


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))
