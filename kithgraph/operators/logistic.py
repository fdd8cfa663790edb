"""Logistic regression for small feature sets. Models are stored as small tables and applied as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, inline, lit, struct

INTERCEPT = "intercept"
MAX_PASSES = 100
# Newton's method converges quadratically, so a step this small leaves an error near 1e-12.
CONVERGENCE_TOLERANCE = 1e-6
SCORE_BINS = 10_000


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with a weight for the intercept and for each feature column."""

    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        return 1 / (
            1
            + exp(
                -sum(
                    weight * _get_feature_column(name)
                    for name, weight in self.weights.items()
                )
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with ``term`` and ``weight`` columns."""
        terms = [
            struct(lit(name), lit(weight)) for name, weight in self.weights.items()
        ]
        return (
            spark.range(1, numPartitions=1)
            .select(inline(array(*terms)))
            .toDF("term", "weight")
        )

    @classmethod
    def from_table(cls, terms: DataFrame) -> LogisticModel:
        return cls(dict(sorted((row.term, row.weight) for row in terms.collect())))


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0
) -> LogisticModel:
    """Minimise the summed log loss of a boolean ``label`` plus ``penalty / 2`` times the squared weights.

    The L2 penalty includes the intercept, so the optimum is unique even with no examples or a single class. Each
    Newton step is one aggregation that collects only the loss, gradient and Hessian to the driver. ``examples`` is
    read once per step, so it should be materialized.
    """
    terms = [INTERCEPT, *features]
    feature_columns = [
        _get_feature_column(name).cast("double").alias(f"x{i}")
        for i, name in enumerate(terms)
    ]
    examples = examples.select(col(label).cast("double").alias("y"), *feature_columns)

    weights = step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            examples, weights - step, penalty
        )
        if loss > best_loss * (1 + 1e-9):
            step = step / 2
            continue
        weights = weights - step
        best_loss = loss
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            # Round for reproducibility: the last digits depend on the order in which tasks finish.
            return LogisticModel(
                dict(zip(terms, np.round(weights - step, 11).tolist()))
            )
    raise ArithmeticError(
        f"the fit did not settle in {MAX_PASSES} passes; are all features finite?"
    )


def evaluate_predictions(
    df: DataFrame, scores: Mapping[str, Column], label: str
) -> DataFrame:
    """Compute the ROC ``auc`` and ``mean_score`` of each named score in [0, 1], over rows with a non-null ``label``.

    Scores are first aggregated into ``SCORE_BINS`` bins to avoid sorting the individual rows.
    """
    score_columns = [score.alias(name) for name, score in scores.items()]
    bins = (
        df.dropna(subset=[label])
        .select(label, *score_columns)
        .unpivot(label, list(scores), "scorer", "score")
        .groupBy("scorer", expr(f"floor(score * {SCORE_BINS}) AS bin"))
        .agg(
            expr(f"count_if({label}) AS yes"),
            expr(f"count_if(NOT {label}) AS no"),
            expr("sum(score) AS score"),
        )
    )
    negatives_below = (
        F.sum("no").over(Window.partitionBy("scorer").orderBy("bin")) - col("no") / 2
    )
    return (
        bins.withColumn("outranked", negatives_below)
        .groupBy("scorer")
        .agg(
            expr("sum(yes + no) AS examples"),
            expr("try_divide(sum(yes * outranked), sum(double(yes)) * sum(no)) AS auc"),
            expr("sum(score) / sum(yes + no) AS mean_score"),
            expr("sum(yes) / sum(yes + no) AS observed_rate"),
        )
    )


def _get_feature_column(name: str) -> Column:
    return lit(1.0) if name == INTERCEPT else col(name)


def _compute_loss_and_derivatives(
    examples: DataFrame, weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    term_count = len(weights)
    upper_indices = np.triu_indices(term_count)
    margin = " + ".join(
        f"({weight!r}d) * x{i}" for i, weight in enumerate(weights.tolist())
    )
    sums = (
        examples.selectExpr("*", f"{margin} AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
        .selectExpr(
            "sum(greatest(z, 0) + log1p(exp(-abs(z))) - y * z)",
            *(f"sum((p - y) * x{i})" for i in range(term_count)),
            *(f"sum(p * (1 - p) * x{i} * x{j})" for i, j in zip(*upper_indices)),
        )
        .first()
    )
    loss, *derivatives = (value or 0.0 for value in sums)
    hessian = np.zeros((term_count, term_count))
    hessian[upper_indices] = hessian.T[upper_indices] = derivatives[term_count:]
    return (
        loss + penalty / 2 * weights @ weights,
        derivatives[:term_count] + penalty * weights,
        hessian + penalty * np.eye(term_count),
    )
