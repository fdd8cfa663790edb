"""Test tokenization against the ``tokenizers`` library, and lossless round trips through grammars and token stores."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from kithgraph.llm import reports, tokenizing
from kithgraph.llm.grammar import Grammar, compress
from kithgraph.llm.token_store import read_documents, read_range, write_token_store
from kithgraph.llm.tokenizing import FragmentEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, rows_of

TOKENIZERS = [reports.STORE_TOKENIZER, reports.PACKING_TOKENIZER]
EDGE_CASE_FRAGMENTS = [
    *"aAsÉßÿ×İΣ1 ' \n\t.,|<́  　\x85\x1c🦊",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
]
deterministic_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", params=TOKENIZERS)
def encoder_and_tokenizer(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return FragmentEncoder(tokenizer), tokenizer


def assert_encodes_like(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


def build_expected_stream(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(reports.STORE_TOKENIZER))
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(tokens), tokens.tobytes())
        for row, offset, tokens in zip(rows, offsets, ids)
    ]


@deterministic_settings
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | strategies.text()
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder_and_tokenizer, texts):
    assert_encodes_like(*encoder_and_tokenizer, texts)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_slot_collisions_do_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = FragmentEncoder(tokenizer)
    for _ in range(2):
        assert_encodes_like(encoder, tokenizer, EDGE_CASE_TEXTS)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(reports.PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_encodes_like(FragmentEncoder(tokenizer), tokenizer, EDGE_CASE_TEXTS)


@deterministic_settings
@given(
    strategies.integers(0, 2**32),
    strategies.integers(0, 3_000),
    strategies.sampled_from([1, 2, 5, 70_000]),
)
def test_grammar_round_trips_any_token_range(seed, length, vocab_size):
    rng = np.random.default_rng(seed)
    ids = np.tile(
        np.repeat(rng.integers(0, vocab_size, length), rng.integers(1, 4, length)),
        seed % 6 + 1,
    )
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    start, stop = sorted(rng.integers(0, len(ids) + 2, 2))
    assert np.array_equal(grammar.expand(), ids) and np.array_equal(
        grammar.expand(start, stop), ids[start:stop]
    )


def test_compress_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = compress(np.array([7, 8, 9] * 4 + [8, 9, 1, 8, 9, 2]))
    assert grammar.alphabet[[grammar.left[0], grammar.right[0]]].tolist() == [8, 9]
    assert grammar.rule_lengths.tolist() == [2, 3] and len(grammar.sequence) == 8
    assert len(compress(np.tile(np.arange(1_000), 64)).sequence) < 16


def test_grammar_size_is_close_to_sequential_pair_replacement():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 60, rng.integers(1, 7)) for _ in range(150)]
    ids = np.concatenate([phrases[rank % 150] for rank in rng.zipf(1.3, 3_000)])
    text, rule_count = "".join(map(chr, ids)), 0
    while (top_pair := Counter(map("".join, pairwise(text))).most_common(1)[0])[1] >= 4:
        text = text.replace(top_pair[0], chr(100 + rule_count))
        rule_count = rule_count + 1
    grammar = compress(ids)
    assert len(grammar.sequence) + 3 * len(grammar.left) < 1.06 * (
        len(text) + 3 * rule_count
    )
    assert (
        max(
            count
            for (left, right), count in Counter(pairwise(grammar.sequence)).items()
            if left != right
        )
        < 4
    )


def test_shard_is_filled_from_multi_megabyte_input(spark, tmp_path):
    docs = spark.range(300, numPartitions=1).selectExpr(
        "7L AS doc_id", "repeat('the cat ', 1250) AS text"
    )
    write_token_store(
        docs,
        str(tmp_path),
        get_tokenizer_path(reports.STORE_TOKENIZER),
        end_id=2,
        shard_tokens=501_000,
    )
    assert sorted(rows_of(spark.read.parquet(f"{tmp_path}/index"), "n_tokens")) == [
        (250_100,),
        (500_200,),
    ]


def test_store_of_edge_case_documents_supports_full_and_range_reads(spark, tmp_path):
    rows = [
        (None, "no id"),
        *(row[:2] for row in make_edge_case_documents()),
        (2**62, "a"),
        (2**62, "a"),
        (2**62, "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_store(
        docs,
        str(tmp_path),
        get_tokenizer_path(reports.STORE_TOKENIZER),
        end_id=2,
        shard_tokens=900,
    )
    expected = build_expected_stream(rows)
    assert (
        sorted(rows_of(read_documents(spark, str(tmp_path))), key=lambda row: row[1])
        == expected
    )

    stream = b"".join(row[3] for row in expected)
    for start, stop in [(0, 1), (850, 9_000), (40, 40), (len(stream) // 4 - 3, 10**12)]:
        chunks = sorted(rows_of(read_range(spark, str(tmp_path), start, stop)))
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            docs, str(tmp_path), get_tokenizer_path(reports.STORE_TOKENIZER), end_id=2
        )


def test_empty_store_returns_no_documents(spark, tmp_path):
    write_token_store(
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(reports.STORE_TOKENIZER),
        end_id=2,
    )
    assert read_documents(spark, str(tmp_path)).isEmpty()


def test_store_is_lossless_and_smaller_than_uncompressed_token_ids(
    spark, medium_dir, tmp_path
):
    expected = build_expected_stream(
        sorted(row[:2] for row in read_rows(medium_dir, "documents"))
    )
    actual = rows_of(reports.stored_token_digests(spark, medium_dir, str(tmp_path)))
    assert_same_rows(actual, [(*row[:3], zlib.crc32(row[3])) for row in expected])
    assert sum(
        file.stat().st_size for file in tmp_path.rglob("*.parquet")
    ) < 0.8 * 2 * sum(row[2] for row in expected)
