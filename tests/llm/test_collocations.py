"""Tests for phrase collocations against a plain Python reference that counts every n-gram."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm import reports, reports_sql, windows
from kithgraph.llm.collocations import phrase_counts, score_phrases, top_collocations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    read_rows,
    rows_of,
)

SCHEMA = "doc_id bigint, text string, lang string"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def count_ngrams(rows, max_words=4):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER_CASE)
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            spans = (
                (start, start + size)
                for start in range(len(words))
                for size in range(max_words + 1)
            )
            counts["und" if lang is None else lang].update(
                words[start:end] for start, end in spans if end <= len(words)
            )
    return counts


def compute_expected_ranking(rows, per_language=2000, min_count=30):
    ranking = []
    for lang, counts in count_ngrams(rows).items():
        candidates = {
            words: count
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        nested = {
            subphrase
            for words, count in candidates.items()
            for start in range(len(words))
            for subphrase in (words[start : start + 2], words[start : start + 3])
            if subphrase != words and 100 * count >= 80 * counts[subphrase]
        }
        scored = []
        for words in candidates.keys() - nested:
            split_counts = [
                (counts[words[:split]], counts[words[split:]])
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * counts[words] // sum(pair)
            )
            scored.append(
                (
                    " ".join(words),
                    counts[words],
                    left,
                    right,
                    2_000_000 * counts[words] // (left + right),
                )
            )
        scored.sort(key=lambda row: (-row[4], -row[1], row[0].encode()))
        ranking += [
            (lang, rank, *row[:4], counts[()], row[4])
            for rank, row in enumerate(scored[:per_language], 1)
        ]
    return ranking


def generate_rows():
    """Generate documents of random words and fixed phrases, plus edge-case texts and duplicate rows."""
    rng = random.Random(5)
    terms = [
        *(f"w{n}" for n in range(40)),
        "New York",
        "new york CITY",
        "É é",
        "～ 🦊",
        "🦊 ～",
        "a b c d e",
        "x\xa0y z",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "?!", "\r\n"]
    texts = [
        "".join(
            rng.choice(terms) + rng.choice(separators)
            for _ in range(rng.randint(1, 90))
        )
        for _ in range(150)
    ]
    rows = [
        (n, text, rng.choice(["xa", "xa", "und", None, ""]))
        for n, text in enumerate(texts + EDGE_CASE_TEXTS * 3)
    ]
    return [*rows, *rows[:9], (None, "no id " * 9, "yb"), (7, None, "only nulls")]


@pytest.mark.parametrize(
    "max_words, min_count, size, fan_out",
    [(4, 5, 600, 256), (4, 5, 600, 5), (2, 1, 1 << 20, 256), (6, 3, 20_000, 3)],
)
def test_counts_are_exact_across_bucket_sizes_and_fan_outs(
    spark, monkeypatch, max_words, min_count, size, fan_out
):
    monkeypatch.setattr(windows, "TEXTS_PER_SAMPLE", 2)
    monkeypatch.setattr(windows, "MAX_FAN_OUT", fan_out)
    rows = generate_rows()
    result_df = phrase_counts(
        create_df(spark, rows, SCHEMA), max_words, min_count, size
    )
    lang_counts = count_ngrams(rows, max_words).items()
    expected = [
        (lang, " ".join(words), n)
        for lang, counts in lang_counts
        for words, n in counts.items()
        if n >= min_count
    ]
    assert get_executed_plan(result_df).count(
        "Expand"
    ) == 1 and "Generate" not in get_executed_plan(result_df)
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize(
    "wanted, legs", [(1, 2), (256, 2), (257, 2), (10_000, 2), (33_000_000, 4)]
)
def test_task_fan_out_stays_bounded_as_corpus_grows(monkeypatch, wanted, legs):
    monkeypatch.setattr(
        windows.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 12_345)
    )
    texts = pa.record_batch(
        {"lang": ["xa"], "text": [" ".join(f"w{n}" for n in range(50_000))]}
    )
    num_buckets, *spans = windows._plan_shuffle_spans(wanted)
    assert len(spans) == legs and wanted <= num_buckets < 1.2 * wanted
    batches = list(
        windows._partition_windows(
            4, 1 << 20, np.empty(0, np.int64), num_buckets, spans[0], [texts]
        )
    )
    for span, next_span in pairwise(spans):
        batches.append(
            windows._make_repartitioner(4, span, next_span)(pa.table(batches[-1][:1]))
        )
    assert all(0 < len(batch) <= windows.MAX_FAN_OUT for batch in batches)


@pytest.mark.parametrize("per_language", [7, 2000])
def test_ranking_handles_ties_nested_phrases_and_conflicting_columns(
    spark, per_language
):
    rows = generate_rows()
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA)).selectExpr(
        "*", "1 AS phrase", "2 AS run", "3 AS words"
    )
    expected = compute_expected_ranking(rows, per_language, min_count=4)
    assert_same_rows(
        rows_of(top_collocations(docs, per_language, min_count=4)), expected
    )
    assert {"a b c d"} == {row[2] for row in expected} & {"a b c d", "b c", "a b c"}


def test_scoring_avoids_64_bit_overflow(spark):
    counts = {
        "": 2**63 - 1,
        "a": 2**62 + 3,
        "b": 2**62 + 9,
        "c": 2**62,
        "a b": 2**61,
        "b c": 5 * 2**58,
        "a b c": 2**60,
    }
    counts_df = create_df(
        spark,
        [("xa", *entry) for entry in counts.items()],
        "lang string, phrase string, occurrences bigint",
    )
    assert dict(rows_of(score_phrases(counts_df), "phrase", "score")) == {
        "a b": 499_999,
        "a b c": 333_333,
    }


def test_report_matches_references_on_medium_dataset(spark, medium_dir):
    expected = compute_expected_ranking(read_rows(medium_dir, "documents"))
    assert len(expected) > 100
    result_df = reports.phrase_collocations(spark, medium_dir)
    assert_same_rows(rows_of(result_df), expected)
    assert_matches_corpus_sql(result_df, medium_dir, reports_sql.PHRASE_COLLOCATIONS)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "...", "xa")]])
def test_input_without_words_returns_empty_result(spark, rows):
    assert top_collocations(create_df(spark, rows, SCHEMA)).isEmpty()
