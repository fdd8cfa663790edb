"""Tests for language identification using a set-based reference kernel, a closed-form fit and held-out accuracy."""

import math
import zlib

import numpy as np
import pytest

from kithgraph.llm import language, reports
from kithgraph.llm.language import (
    fit_language_model,
    identify_language,
    ngram_presence_matrix,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, read_rows, rows_of

EXAMPLES_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(n, 5 + n, lang), lang) for lang in SYLLABLES for n in range(15)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid = [(None, "zz"), ("123", "zz"), ("no language", None)]
    return fit_language_model(
        with_conflicting_columns(
            create_df(spark, EXAMPLES * 2 + invalid, EXAMPLES_SCHEMA)
        )
    )


def cosine_kernel(left, right):
    left_ngrams, right_ngrams = (
        {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }
        for padded in (f" {left.lower()} ", f" {right.lower()} ")
    )
    return len(left_ngrams & right_ngrams) / math.sqrt(
        len(left_ngrams) * len(right_ngrams)
    )


def test_presence_matrix_is_independent_of_chunk_size(monkeypatch):
    texts = [generate_text(0, 300, "yb"), "a"]
    unchunked = ngram_presence_matrix(texts)
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 7)
    assert (
        np.array_equal(ngram_presence_matrix(texts), unchunked)
        and unchunked[1].sum() == 5
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, model
):
    texts = [
        generate_text(99, 3, "xa"),
        generate_text(99, 40, "yb").upper(),
        generate_text(98, 9, "xa") + " " + generate_text(98, 3, "yb"),
    ]
    gram = np.array(
        [[cosine_kernel(left, right) for right, _ in EXAMPLES] for left, _ in EXAMPLES]
    )
    targets = np.array([[lang == label for label in SYLLABLES] for _, lang in EXAMPLES])
    dual_coefs = np.linalg.solve(gram + 1e-3 * np.eye(len(gram)), targets)
    scores = (
        np.array(
            [
                [cosine_kernel(text, example) for example, _ in EXAMPLES]
                for text in texts
            ]
        )
        @ dual_coefs
    )
    result_df = identify_language(
        documents(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    assert rows_of(result_df, "lang_pred", "score") == [
        (list(SYLLABLES)[row.argmax()], pytest.approx(min(row.max(), 1), abs=0.02))
        for row in scores
    ]


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    texts = [
        None,
        "",
        " 12 !? ",
        "漢字だけの文",
        "1 " * 300_000 + generate_text(1, 80, "yb"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, None), (None, None)])
    )
    result_df = identify_language(docs, model).orderBy("doc_id")
    *undetermined, unknown_script_pred, long_text_pred = rows_of(
        result_df, "lang_pred", "score"
    )
    assert model.languages == tuple(SYLLABLES) and result_df.columns == [
        *docs.columns,
        "lang_pred",
    ]
    assert (
        undetermined == [("und", 0.0)] * 5
        and unknown_script_pred[1] < 0.1
        and long_text_pred[0] == "yb"
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(create_df(spark, [], EXAMPLES_SCHEMA))
    assert rows_of(identify_language(documents(spark, [(1, "text")]), empty_model)) == [
        (1, "text", "und", 0.0)
    ]
    assert identify_language(documents(spark, []), model).isEmpty()


def test_sample_size_and_landmark_count_are_bounded(spark):
    examples = create_df(spark, EXAMPLES, EXAMPLES_SCHEMA)
    assert len(fit_language_model(examples, per_language=4).landmarks) == 8
    assert len(fit_language_model(examples, landmark_count=6).landmarks) == 6


def test_rare_language_is_represented_in_landmarks(spark):
    common = [
        (generate_text(f"{lang}{n}", 12), lang) for lang in "abcd" for n in range(500)
    ]
    # Both texts hash to late strata of the sample.
    rare = [generate_text(n, 30, "yb") for n in (6, 7)]
    model = fit_language_model(
        create_df(spark, common + [(text, "yb") for text in rare], EXAMPLES_SCHEMA)
    )
    assert len(model.landmarks) == 256
    assert set(map(bytes, np.packbits(ngram_presence_matrix(rare), axis=1))) <= set(
        map(bytes, model.landmarks)
    )
    unseen_df = documents(
        spark, [(n, generate_text(100 + n, 30, "yb")) for n in range(20)]
    )
    assert set(rows_of(identify_language(unseen_df, model), "lang_pred")) == {("yb",)}


def test_every_language_has_at_least_one_landmark(spark):
    assert (
        len(
            fit_language_model(
                create_df(spark, EXAMPLES, EXAMPLES_SCHEMA), landmark_count=1
            ).landmarks
        )
        == 2
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = {row[0]: row[2] for row in read_rows(medium_dir, "documents")}
    predictions = reports.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )


def test_ties_resolve_to_first_language(spark):
    landmarks = np.packbits(ngram_presence_matrix(["same"]), axis=1)
    model = language.LanguageModel(("Z", "a"), landmarks, np.array([[0.5, 0.5]]))
    assert rows_of(
        identify_language(documents(spark, [(1, "same")]), model), "lang_pred"
    ) == [("Z",)]
