"""Learn tie strengths from the outcomes of attempted introductions.

An introduction proceeds along its path until someone refuses. Each answered step is a labelled example, with
point-in-time features built from the pair's history *before* the request. Requests on or after the cutoff date
are held out and used only for evaluation.
"""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, product

from kithgraph.functions.weights import WEAKEST_STRENGTH, strength_from_probability
from kithgraph.operators.frontier import MAX_HOPS
from kithgraph.operators.logistic import (
    LogisticModel,
    fit_logistic,
    evaluate_predictions,
)
from kithgraph.operators.tables import aggregate_prior_events, union_all
from kithgraph.plans.activity import extract_contacts
from kithgraph.plans.network import SNAPSHOT_DATE, read_ties, find_warmest_chains
from kithgraph.scratch import materialize, materialize_and_count, create_output_folder
from kithgraph.session import run_concurrently
from kithgraph.sources.inputs import read_table
from kithgraph.sources.published import PublishedTable, publish

CUTOFF_DATE = datetime.date(2025, 7, 1)
DEFAULT_RECENCY_DAYS = 730
PAIR_KEYS = ["src", "dst"]

CONTACT_AGGREGATES = {"contacts": "sum", "last_contact": "max", "minutes": "sum"}
HISTORY_AGGREGATES = {**CONTACT_AGGREGATES, "agreements": "sum", "refusals": "sum"}

CONTACT_FEATURES = {
    "frequency": "log1p(coalesce(contacts, 0))",
    "recency": f"log1p(coalesce(datediff(date(at), last_contact), {DEFAULT_RECENCY_DAYS}))",
    "duration": "log1p(coalesce(minutes, 0))",
}
STEP_FEATURES = {
    **CONTACT_FEATURES,
    "never_in_contact": "double(contacts IS NULL)",
    "is_tied": "double(strength IS NOT NULL)",
    "recorded_strength": f"double(coalesce(strength, {WEAKEST_STRENGTH}))",
    # Log odds of agreement in the pair's earlier responses, with Laplace (add-one) smoothing.
    "track_record": "log1p(coalesce(agreements, 0)) - log1p(coalesce(refusals, 0))",
}


def explode_chain_steps(requests: DataFrame) -> DataFrame:
    """Explode distinct attempted paths into steps: ``request_id``, ``at``, ``hops``, ``src``, ``dst`` and outcomes.

    ``agreed`` is null for unanswered steps, and ``succeeded`` is null for paths without a valid outcome.
    ``src`` and ``dst`` are null unless the step connects two different ids.
    """
    attempts = (
        requests.where("size(tried_chain) >= 2")
        .selectExpr(
            "request_id",
            "requested_at AS at",
            "tried_chain",
            "size(tried_chain) - 1 AS hops",
            "steps_agreed",
        )
        .distinct()
        .withColumn(
            "outcome", expr("IF(steps_agreed BETWEEN 0 AND hops, steps_agreed, NULL)")
        )
    )
    steps = attempts.selectExpr(
        "*", "posexplode(slice(tried_chain, 2, hops)) AS (step, asked)"
    )
    return steps.selectExpr("*", "tried_chain[step] AS asking").selectExpr(
        "request_id",
        "at",
        "hops",
        "IF(asking <> asked, least(asking, asked), NULL) AS src",
        "IF(asking <> asked, greatest(asking, asked), NULL) AS dst",
        "IF(step <= outcome, step < outcome, NULL) AS agreed",
        "outcome = hops AS succeeded",
    )


class OutcomeDataset:
    """Ties, attempted steps and history from an input folder. Features exclude responses on or after the cutoff."""

    def __init__(
        self, spark: SparkSession, data_dir: str, cutoff: datetime.date
    ) -> None:
        self._cutoff = lit(cutoff).cast("timestamp_ntz")
        self.is_held_out = col("at") >= self._cutoff
        graph = read_ties(spark, data_dir)
        edges, self.tried, contact_history = run_concurrently(
            spark,
            lambda: materialize(graph.edges),
            lambda: materialize(
                explode_chain_steps(read_table(spark, data_dir, "intro_requests"))
            ),
            lambda: _build_contact_history(
                read_table(spark, data_dir, "interactions"), stored=True
            ),
        )
        self.graph = graph.with_edges(edges)
        responses = self.tried.where(~self.is_held_out).dropna(subset=["src", "agreed"])
        responses = responses.selectExpr(
            *PAIR_KEYS, "at", "int(agreed) AS agreements", "int(NOT agreed) AS refusals"
        )
        self._history = union_all([contact_history, responses])

    @cached_property
    def steps(self) -> DataFrame:
        """All attempted steps, with features as of the request time."""
        aggregated = aggregate_prior_events(
            self.tried, self._history, PAIR_KEYS, "at", HISTORY_AGGREGATES
        )
        return materialize(
            _with_features(
                aggregated.join(self.graph.edges, PAIR_KEYS, "left"), STEP_FEATURES
            )
        )

    @property
    def ties(self) -> DataFrame:
        """All ties, with features as of the cutoff."""
        agg_exprs = [
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in HISTORY_AGGREGATES.items()
        ]
        aggregated = (
            self._history.where(~self.is_held_out).groupBy(PAIR_KEYS).agg(*agg_exprs)
        )
        return _with_features(
            self.graph.edges.join(aggregated, PAIR_KEYS, "left").withColumn(
                "at", self._cutoff
            ),
            STEP_FEATURES,
        )

    def train(self) -> LogisticModel:
        """Fit a logistic regression predicting agreement, using the answered steps from before the cutoff."""
        examples = self.steps.where(~self.is_held_out).dropna(subset=["agreed"])
        return fit_logistic(examples, list(STEP_FEATURES), "agreed")


def score_ties(ties: DataFrame, model: LogisticModel) -> DataFrame:
    """Predict the agreement probability for each row of ``OutcomeDataset.ties`` and convert it to a strength."""
    scored = ties.select(*PAIR_KEYS, "strength", model.probability().alias("p_agree"))
    return scored.withColumn(
        "learned_strength", strength_from_probability(col("p_agree"))
    )


def score_attempts(steps: DataFrame, model: LogisticModel) -> DataFrame:
    """Compute ``p_success``, the probability of agreement at every step, for each path in ``OutcomeDataset.steps``."""
    return steps.groupBy("request_id", "hops", "succeeded").agg(
        product(model.probability()).alias("p_success")
    )


def learned_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how contact frequency, recency and meeting duration affect the odds of agreeing to an introduction."""
    steps = materialize(
        explode_chain_steps(read_table(spark, data_dir, "intro_requests")).dropna(
            subset=["agreed"]
        )
    )
    history = _build_contact_history(read_table(spark, data_dir, "interactions"))
    aggregated = aggregate_prior_events(
        steps, history, PAIR_KEYS, "at", CONTACT_AGGREGATES
    )
    examples, example_count = materialize_and_count(
        _with_features(aggregated, CONTACT_FEATURES)
    )
    terms = fit_logistic(examples, list(CONTACT_FEATURES), "agreed").to_table(spark)
    return terms.selectExpr(
        "term", "exp(weight) AS odds_ratio", f"{example_count}L AS example_count"
    )


def learned_tie_strengths(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.date = CUTOFF_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish ``scored_ties`` with the predicted agreement probability for each tie.

    Also writes ``step_model`` and its ``quality`` metrics on the held-out steps, with recorded strength as a baseline.
    Set ``model_dir`` to an earlier run's output folder to reuse its model instead of training one.
    """
    out_dir = out_dir or create_output_folder(spark)
    dataset = OutcomeDataset(spark, data_dir, cutoff)
    model = _get_saved_model(dataset, out_dir, model_dir)
    scored = publish(score_ties(dataset.ties, model), f"{out_dir}/scored_ties")
    held_out = (
        dataset.tried.where(dataset.is_held_out)
        .select(*PAIR_KEYS, "agreed")
        .join(scored, PAIR_KEYS)
    )
    scores = {"model": col("p_agree"), "recorded_strength": 1 / col("strength")}
    publish(evaluate_predictions(held_out, scores, "agreed"), f"{out_dir}/quality")
    return scored


def intro_success_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.date = CUTOFF_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the end-to-end success probability of each introduction attempted on or after the cutoff.

    Writes ``step_model`` and its ``quality`` metrics on those attempts, with inverse hop count as a baseline.
    Set ``model_dir`` to an earlier run's output folder to reuse its model instead of training one.
    """
    out_dir = out_dir or create_output_folder(spark)
    dataset = OutcomeDataset(spark, data_dir, cutoff)
    attempts = score_attempts(
        dataset.steps.where(dataset.is_held_out),
        _get_saved_model(dataset, out_dir, model_dir),
    )
    scores = {"model": col("p_success"), "fewest_hops": 1 / col("hops")}
    publish(evaluate_predictions(attempts, scores, "succeeded"), f"{out_dir}/quality")
    return attempts.drop("succeeded")


def learned_warmest_paths(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = SNAPSHOT_DATE,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Find the path most likely to succeed for each staff/key customer pair, training on outcomes before ``as_of``.

    Success requires agreement at every step, so this is the lowest-cost path with edge weights ``-log(p_agree)``.
    """
    dataset = OutcomeDataset(spark, data_dir, cutoff=as_of)
    scored = score_ties(dataset.ties, dataset.train())
    graph = dataset.graph.with_edges(
        scored.selectExpr(*PAIR_KEYS, "-log(p_agree) AS doubt")
    ).undirected()
    paths = find_warmest_chains(graph, "doubt", max_hops)
    return paths.selectExpr(
        "staff_id", "customer_id", "exp(-total) AS p_success", "hops", "path"
    )


def _build_contact_history(interactions: DataFrame, stored: bool = False) -> DataFrame:
    return extract_contacts(interactions, stored=stored).selectExpr(
        *PAIR_KEYS,
        "started_at AS at",
        "1 AS contacts",
        "date(started_at) AS last_contact",
        "meeting_minutes AS minutes",
    )


def _with_features(df: DataFrame, features: dict[str, str]) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in features.items()})


def _get_saved_model(
    dataset: OutcomeDataset, out_dir: str, model_dir: str | None
) -> LogisticModel:
    spark = dataset.tried.sparkSession
    if model_dir is not None:
        return LogisticModel.from_table(
            PublishedTable(spark, f"{model_dir}/step_model").read()
        )
    model = dataset.train()
    publish(model.to_table(spark), f"{out_dir}/step_model")
    return model
