"""Tests for source mixing against sequential Sainte-Lague apportionment."""

import re
from collections import Counter

import pytest

from kithgraph.llm import reports
from kithgraph.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    read_rows,
    rows_of,
    settings,
)

SCHEMA = "doc_id bigint, source string, text string"


def count_words(text):
    return len((text or "").encode().split())


def compute_redistributed_targets(sizes, weights):
    targets, uncapped = {}, set(sizes)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets, uncapped = targets | capped, uncapped - set(capped)


@pytest.mark.parametrize("data", ["odd_corpus_dir", "medium_dir"])
def test_every_source_meets_target_word_count(request, spark, data):
    data_dir = request.getfixturevalue(data)
    docs = {
        row[0]: (row[3], count_words(row[1]))
        for row in read_rows(data_dir, "documents")
    }
    sizes, sampled_words = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    )

    usage = reports.source_mix(spark, data_dir)
    rows = usage.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * size
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.51)
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(usage))


def test_quotas_and_shard_contents_match_sainte_lague(spark):
    weights = {"a": 53, "b": 24, "c": 24, None: 9}
    rows = [
        (n, source, generate_text(n, 50))
        for n, source in enumerate([*weights, "unweighted"] * 6)
    ]
    mix = plan_mix(
        create_df(spark, rows, SCHEMA), weights, block_words=20, blocks_per_shard=7
    )
    remaining = {
        source: round(30 * 50 * weight / sum(weights.values()))
        for source, weight in weights.items()
    }
    allocated = Counter()
    expected_quotas = Counter()
    expected_words = Counter()
    while candidates := [source for source in weights if remaining[source] > 0]:
        shard = allocated.total() // 7
        selected = max(
            candidates, key=lambda source: weights[source] / (2 * allocated[source] + 1)
        )
        allocated[selected] += 1
        expected_quotas[shard, selected] += 1
        expected_words[shard, selected] += min(20, remaining[selected])
        remaining[selected] -= 20
    assert {row[:2]: row[2] for row in rows_of(mix.quotas)} == expected_quotas

    word_counts = Counter()
    for shard, doc_id, _, first_word, length in rows_of(mix.excerpts):
        assert 0 <= first_word < first_word + length <= 50
        word_counts[shard, rows[doc_id][1]] += length
    assert word_counts == expected_words


@pytest.mark.parametrize("documents", [10, 5_000])
def test_source_much_smaller_than_a_block_meets_target(spark, documents):
    large_df = spark.range(documents).selectExpr(
        "id AS doc_id", "'large' AS source", "repeat('word ', 1000) AS text"
    )
    usage = plan_mix(
        large_df.union(create_df(spark, [(-1, "tiny", generate_text(1, 20))], SCHEMA)),
        [1],
    ).usage
    assert rows_of(usage.where("doc_id = -1"), "target", "taken") == [(60.0, 60)]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = create_df(
        spark, [(n, f"s{n % 3}", generate_text(n, 9)) for n in range(90)], SCHEMA
    )
    baseline = rows_of(plan_mix(docs, [5, 2, 1]).usage)
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_same_rows(
            rows_of(plan_mix(docs.repartition(5), [5, 2, 1]).usage), baseline
        )
    assert sorted(rows_of(plan_mix(docs, [5, 2, 1], seed=1).usage)) != sorted(baseline)


def test_mixed_documents_match_planned_word_counts(spark):
    docs = with_conflicting_columns(
        create_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA)
    )
    mix = plan_mix(docs, [5, 2, 1])
    texts = {row[0]: row[1] for row in make_edge_case_documents()}
    word_counts = Counter()
    mixed_df = apply_mix(docs, mix)
    for doc_id, text in rows_of(mixed_df, "doc_id", "text"):
        assert texts[doc_id].startswith(text)
        word_counts[doc_id] += count_words(text)
    assert mixed_df.columns == docs.columns and word_counts == +Counter(
        dict(rows_of(mix.usage, "doc_id", "taken"))
    )


def test_null_and_duplicate_ids_count_as_separate_rows(spark):
    rows = [
        (None, "a", "x y"),
        (None, "a", "x y"),
        (1, "a", "z"),
        (1, "a", "z"),
        (2, "b", None),
    ]
    docs = create_df(spark, rows, SCHEMA)
    mix = plan_mix(docs, [1])
    assert_same_rows(
        rows_of(mix.usage),
        [(None, 2, 6, 6.0, 2), (1, 1, 6, 6.0, 1)] * 2 + [(2, 0, 0, 0.0, 0)],
    )
    assert_same_rows(rows_of(apply_mix(docs, mix)), rows[:4])


@pytest.mark.parametrize("rows", [[], [(1, "a", " ")]])
def test_input_without_words_produces_no_quotas(spark, rows):
    mix = plan_mix(create_df(spark, rows, SCHEMA), [5, 2, 1])
    assert (
        rows_of(mix.usage) == [(1, 0, 0, 0.0, 0)] * len(rows) and mix.quotas.isEmpty()
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(create_df(spark, [], SCHEMA), {"a": -1})
