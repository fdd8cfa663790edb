"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
import string
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kithgraph.llm.reports import PACKING_TOKENIZER
from kithgraph.llm.tokenizing import get_tokenizer_path
from kithgraph.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, create_df

ROWS = make_edge_case_documents()
ROWS += [ROWS[40], (None, generate_text("no id", 50), "xa", None, None)]


@pytest.fixture(scope="module")
def after(spark, odd_corpus_dir):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    input_df = docs = with_conflicting_columns(create_df(spark, ROWS, DOCUMENTS_SCHEMA))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, odd_corpus_dir))
        results[name] = docs.collect()
    return results


def test_language_filter_drops_undetermined_texts_and_keeps_clean_texts(after):
    texts = {row.text for row in after["language_id"]}
    assert texts >= {row[1] for row in ROWS if row[2]} and not texts & {
        None,
        "",
        "12345 !!! ... 67",
    }


def test_language_filter_keeps_only_known_languages_regardless_of_length(
    spark, odd_corpus_dir
):
    # Synthetic test data: four languages of random syllables, and words of random Cyrillic or Latin letters.
    rng = random.Random(0)
    syllables = {
        lang: ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(60)]
        for lang in "abcd"
    }

    def make_text(parts, num_words):
        return " ".join(
            "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
        )

    known = [
        (make_text(parts, 60), lang)
        for lang, parts in syllables.items()
        for _ in range(20)
    ]
    known += [
        (make_text(parts, 1), None) for parts in syllables.values() for _ in range(5)
    ]
    known += [
        (make_text(syllables["a"], 500_000), None),
        (make_text(syllables["b"], 40) + " где", "b"),
    ]
    unknown = [(make_text("абвгдежзик", num_words), None) for num_words in (1, 100)] + [
        (make_text("абвгд", 500_000) + " ok", None)
    ]
    unknown += [
        (make_text(string.ascii_lowercase, num_words), None)
        for num_words in (300, 20_000)
    ]
    known += [
        (f"{make_text(syllables['c'], 200)} {make_text(syllables['d'], 200)}", None)
    ]
    rows = [(n, *row) for n, row in enumerate(known + unknown)]
    docs = create_df(spark, rows, "doc_id bigint, text string, lang string")
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs, odd_corpus_dir
    ).select("doc_id")
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(known))
    )


def test_unlabelled_corpus_keeps_texts_with_letters_and_logs_warning(
    spark, odd_corpus_dir, caplog
):
    docs = create_df(
        spark,
        [(1, "a", None), (2, "12", None), (3, None, None)],
        "doc_id bigint, text string, lang string",
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, docs, odd_corpus_dir
        ).collect()
    ] == [1]
    assert "no document has a language" in caplog.text


@pytest.mark.parametrize(
    "stage, left",
    [
        ("near_duplicates", 5),
        ("repeated_passages", 1),
        ("source_mixing", 1),
        ("packing", 5),
    ],
)
def test_downstream_stage_handles_null_and_empty_texts_in_isolation(
    spark, odd_corpus_dir, stage, left
):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate(["a word", None, None, "", ""])
    ]
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, create_df(spark, rows, DOCUMENTS_SCHEMA), odd_corpus_dir
    )
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(left))


def test_keeps_one_document_per_near_duplicate_group(after):
    duplicate_ids = [
        row[0]
        for row in ROWS
        if row[1] and (row[1] == generate_text("original", 200) or "new" in row[1])
    ]
    assert len(duplicate_ids) == 12
    assert [
        row.doc_id for row in after["near_duplicates"] if row.doc_id in duplicate_ids
    ] == duplicate_ids[:1]


def test_repeated_passage_is_kept_only_in_first_document(after):
    def get_passage_doc_ids(stage):
        return sorted(
            row.doc_id
            for row in after[stage]
            if generate_text("passage", 60) in row.text
        )

    assert (
        len(get_passage_doc_ids("near_duplicates")) == 8
        and get_passage_doc_ids("repeated_passages")
        == get_passage_doc_ids("near_duplicates")[:1]
    )
    assert all(
        row.n_chars == len(row.text) and row.kept == "clash"
        for row in after["repeated_passages"]
    )


def test_mixing_upsamples_documents_and_every_copy_is_packed(after):
    copy_counts = Counter(row.doc_id for row in after["source_mixing"])
    assert 3 in copy_counts.values()
    assert (
        Counter(row.doc_id for row in after["packing"] if row.piece == 0) == copy_counts
    )


def test_packed_sequences_preserve_all_mixed_tokens_in_order(after):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected = Counter()
    for doc in after["source_mixing"]:
        token_ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(token_ids), 0, -2048)[::-1]
        expected.update(
            (doc.doc_id, n, token_ids[max(0, end - 2048) : end].tobytes())
            for n, end in enumerate(ends)
        )
    assert (
        Counter((row.doc_id, row.piece, bytes(row.ids)) for row in after["packing"])
        == expected
    )

    sequences = [
        list(rows) for _, rows in groupby(after["packing"], lambda row: row.sequence_id)
    ]
    assert len(sequences) == len({row.sequence_id for row in after["packing"]})
    for rows in sequences:
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= 2048


def test_empty_input_returns_empty_result(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
