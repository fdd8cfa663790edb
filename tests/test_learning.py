"""Tests for model convergence, held-out performance and data leakage from after the training cutoff."""

import datetime
import math
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from kithgraph import PublishedTable
from kithgraph.operators.logistic import fit_logistic, evaluate_predictions
from kithgraph.plans import learning
from tests import brute_force
from tests.made_up import generate_edge_case_tables
from tests.support import assert_same_rows, create_df, read_rows, rows_of, write_tables

CUTOFF = datetime.datetime(2025, 7, 1)


def load_attempts(data_dir):
    """Return (timestamp, chain, agreed step count) by request ID for requests with a valid outcome."""
    return {
        request_id: (requested_at, chain, steps_agreed)
        for request_id, requested_at, *_, chain, steps_agreed in read_rows(
            data_dir, "intro_requests"
        )
        if chain and steps_agreed is not None and 0 <= steps_agreed < len(chain)
    }


def iter_step_outcomes(data_dir):
    for requested_at, chain, steps_agreed in load_attempts(data_dir).values():
        for step, pair in enumerate(list(pairwise(chain))[: steps_agreed + 1]):
            yield requested_at, pair, step < steps_agreed


def compute_auc(predictions):
    pos, neg = (
        np.array([score for score, label in predictions if label == target])
        for target in (True, False)
    )
    return np.mean((pos[:, None] > neg) + (pos[:, None] == neg) / 2)


def test_feature_weights_converge_to_optimum(spark, odd_dir):
    interactions = {
        row[0]: row[1:6] for row in read_rows(odd_dir, "interactions")
    }.values()
    features, labels = [], []
    for requested_at, (src, dst), agreed in iter_step_outcomes(odd_dir):
        history = [
            (started_at, max(minutes or 0, 0) if channel == "MEETING" else 0)
            for started_at, channel, organizer, attendees, minutes in interactions
            if started_at < requested_at and None not in (src, dst) and src != dst
            if any({organizer, attendee} == {src, dst} for attendee in attendees or [])
        ]
        recency_days = (
            (requested_at.date() - max(history)[0].date()).days if history else 730
        )
        features.append(
            [
                1,
                *np.log1p(
                    [len(history), recency_days, sum(minutes for _, minutes in history)]
                ),
            ]
        )
        labels.append(agreed)

    rows_by_term = {
        row.term: row
        for row in learning.learned_feature_weights(spark, odd_dir).collect()
    }
    weights = np.log(
        [
            rows_by_term[term].odds_ratio
            for term in ("intercept", "frequency", "recency", "duration")
        ]
    )
    features = np.array(features)
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) + weights
    assert np.abs(gradient).max() < 1e-6
    assert {row.example_count for row in rows_by_term.values()} == {len(labels)}


def test_fit_logistic_handles_separable_and_empty_data(spark):
    train_df = create_df(
        spark, [(-300.0, False), (200.0, True), (900.0, True)], "x double, y boolean"
    )
    model = fit_logistic(train_df, ["x"], "y")
    assert [round(p) for (p,) in rows_of(train_df.select(model.probability()))] == [
        0,
        1,
        1,
    ]
    assert fit_logistic(train_df.limit(0), ["x"], "y").weights == {
        "intercept": 0,
        "x": 0,
    }


def test_auc_gives_half_credit_for_tied_scores(spark):
    rows = [(0.1, False), (0.5, False), (0.5, True), (0.9, True), (0.3, None)]
    metrics_df = evaluate_predictions(
        create_df(spark, rows, "p double, y boolean"), {"model": col("p")}, "y"
    )
    assert_same_rows(rows_of(metrics_df), [("model", 4, 0.875, 0.5, 0.5)])


def test_learned_ties_outperform_recorded_strength_on_held_out_steps(
    spark, medium_dir, tmp_path
):
    scored_df = learning.learned_tie_strengths(spark, medium_dir, str(tmp_path))
    ties = {(row.src, row.dst): row for row in scored_df.collect()}
    held_out = [
        (ties[min(pair), max(pair)], agreed)
        for requested_at, pair, agreed in iter_step_outcomes(medium_dir)
        if requested_at >= CUTOFF
        and None not in pair
        and (min(pair), max(pair)) in ties
    ]
    model_auc = compute_auc([(tie.p_agree, agreed) for tie, agreed in held_out])
    baseline_auc = compute_auc([(-tie.strength, agreed) for tie, agreed in held_out])
    assert model_auc > baseline_auc + 0.05
    assert np.mean([tie.p_agree - agreed for tie, agreed in held_out]) == pytest.approx(
        0, abs=0.05
    )
    assert all(
        tie.learned_strength == max(1, 5 - math.floor(5 * tie.p_agree))
        for tie in ties.values()
    )
    reported_auc = dict(
        rows_of(PublishedTable(spark, f"{tmp_path}/quality").read(), "scorer", "auc")
    )
    assert reported_auc == pytest.approx(
        {"model": model_auc, "recorded_strength": baseline_auc}, abs=1e-3
    )


def test_full_feature_set_has_best_auc_on_pre_cutoff_validation_split(
    spark, medium_dir
):
    outcomes = learning.OutcomeDataset(
        spark, medium_dir, cutoff=datetime.date(2025, 1, 1)
    )
    steps_df = outcomes.steps.where(col("at") < learning.CUTOFF_DATE).dropna(
        subset=["agreed"]
    )
    feature_sets = {
        "contact": list(learning.CONTACT_FEATURES),
        "all": list(learning.STEP_FEATURES),
    }
    feature_sets["no_track_record"] = [
        name for name in learning.STEP_FEATURES if name != "track_record"
    ]
    train_df = steps_df.where(~outcomes.is_held_out)
    validation_df = steps_df.where(outcomes.is_held_out)
    scores = {
        name: fit_logistic(train_df, features, "agreed").probability()
        for name, features in feature_sets.items()
    }
    auc_by_scorer = dict(
        rows_of(evaluate_predictions(validation_df, scores, "agreed"), "scorer", "auc")
    )
    assert max(auc_by_scorer, key=auc_by_scorer.get) == "all"


def test_success_scores_outperform_hop_count_and_match_saved_model(
    spark, medium_dir, tmp_path, monkeypatch
):
    rows = rows_of(learning.intro_success_scores(spark, medium_dir, str(tmp_path)))
    outcomes = {
        key: agreed == len(chain) - 1
        for key, (_, chain, agreed) in load_attempts(medium_dir).items()
    }
    labelled = [(hops, p, outcomes[key]) for key, hops, p in rows if key in outcomes]
    assert (
        compute_auc([(p, y) for _, p, y in labelled])
        > compute_auc([(-hops, y) for hops, _, y in labelled]) + 0.05
    )
    assert np.mean([p - y for _, p, y in labelled]) == pytest.approx(0, abs=0.1)

    monkeypatch.delattr(learning, "fit_logistic")
    assert_same_rows(
        rows_of(
            learning.intro_success_scores(spark, medium_dir, model_dir=str(tmp_path))
        ),
        rows,
    )


def test_post_cutoff_rows_do_not_leak_into_learned_ties(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    for name in ("interactions", "intro_requests"):
        tables[name] = [row for row in tables[name] if row[1] < CUTOFF]
    pre_cutoff_ties_df = learning.learned_tie_strengths(
        spark, write_tables(tmp_path, **tables)
    )
    assert_same_rows(
        rows_of(pre_cutoff_ties_df),
        rows_of(learning.learned_tie_strengths(spark, odd_dir)),
    )


def test_post_cutoff_outcomes_do_not_leak_into_success_scores(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["intro_requests"] = [
        row if row[1] < CUTOFF else (*row[:-1], 0) for row in tables["intro_requests"]
    ]
    rows = rows_of(learning.intro_success_scores(spark, odd_dir))
    assert_same_rows(
        rows_of(learning.intro_success_scores(spark, write_tables(tmp_path, **tables))),
        rows,
    )
    held_out = {
        (row[0], len(row[6]) - 1)
        for row in tables["intro_requests"]
        if row[1] >= CUTOFF and row[6]
    }
    assert sorted(row[:2] for row in rows) == sorted(
        attempt for attempt in held_out if attempt[1]
    )
    assert all(0 < p < 1 for *_, p in rows)


def test_learned_paths_have_highest_success_probability(spark, odd_dir):
    ties = learning.learned_tie_strengths(
        spark, odd_dir, cutoff=datetime.date(2026, 1, 1)
    ).collect()
    adjacency = brute_force.build_adjacency(
        (tie.src, tie.dst, -math.log(tie.p_agree)) for tie in ties
    )
    rows = learning.learned_warmest_paths(spark, odd_dir).collect()
    path_costs = {
        (row.staff_id, row.customer_id): sum(
            adjacency[a][b] for a, b in pairwise(row.path)
        )
        for row in rows
    }
    assert path_costs == pytest.approx(
        brute_force.ReferenceNetwork(odd_dir).warmest_totals(adjacency)
    )
    assert [row.p_success for row in rows] == pytest.approx(
        [math.exp(-cost) for cost in path_costs.values()]
    )
