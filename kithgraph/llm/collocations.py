"""Extract collocations, such as names and idioms, for each language.

Only maximum-length n-gram windows are counted: one per word, padded with nulls at the end of a clause. A shorter
phrase's count is the total of the windows it is a prefix of, so one ``ROLLUP`` gives the counts for all lengths.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    grouping_id,
    lit,
    pmod,
    xxhash64,
)

from kithgraph.joins import hot_key_join
from kithgraph.llm.language import UNDETERMINED
from kithgraph.llm.windows import BUCKET_BYTES, word_column_names, window_counts
from kithgraph.operators.tables import top_per_key
from kithgraph.scratch import materialize_and_count

# Multiply counts as decimals to avoid 64-bit overflow.
_DECIMAL_CAST_SQL = "CAST({} AS decimal(20))"


def top_collocations(
    docs: DataFrame,
    per_language: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
) -> DataFrame:
    """Return the top ``score_phrases`` rows per ``lang``, with a 1-based ``rank`` and the language's word count ``n``.

    Ties are broken by higher frequency, then by UTF-8 byte order. Edge cases are handled as in ``phrase_counts``,
    and languages with no frequent phrase are omitted.
    """
    counts, phrase_count = materialize_and_count(
        phrase_counts(docs, max_words, min_count)
    )
    order = [desc("score"), desc("a"), "phrase"]
    # Rank within salted buckets first, so that no single task sorts all of a language's phrases.
    salt = pmod(xxhash64("phrase"), lit(math.isqrt(phrase_count // per_language) + 1))
    salted = score_phrases(counts, nested_percent).withColumn("share", salt)
    ranked = top_per_key(
        top_per_key(salted, ["lang", "share"], order, per_language),
        ["lang"],
        order,
        per_language,
    )
    ranked = hot_key_join(
        ranked,
        counts.where("phrase = ''").selectExpr("lang", "occurrences AS n"),
        "lang",
    )
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def phrase_counts(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Count exact ``occurrences`` per ``lang`` of each ``phrase`` up to ``max_words`` long seen ``min_count``+ times.

    The empty phrase holds the total word count. Words are split on spaces, tabs and ``windows.CLAUSE_DELIMITERS``,
    ASCII letters are lowercased, and phrases may overlap. A null ``text`` is treated as empty and a null ``lang`` as
    ``und``. Every row is counted, even with a null or duplicate ``doc_id``; other columns are ignored, and empty input
    returns no rows. Texts are never truncated, and each needs about 40 times its size in a single task's memory.
    """
    texts = docs.select(coalesce("lang", lit(UNDETERMINED)).alias("lang"), "text")
    word_cols = word_column_names(max_words)
    windows = window_counts(texts, max_words, min_count, bucket_bytes)
    keys = ["lang", *word_cols]
    sums = windows.rollup(keys).agg(
        F.sum("copies").alias("occurrences"), grouping_id().alias("summed_over")
    )
    # A prefix that ends in padding is not a phrase. Spark pushes this filter below the aggregation.
    unpadded = (
        f"summed_over = {2**level - 1} AND {key} IS NOT NULL"
        for level, key in enumerate(reversed(keys))
    )
    frequent = sums.where(" OR ".join(unpadded)).where(col("occurrences") >= min_count)
    return frequent.select(
        "lang", concat_ws(" ", *word_cols).alias("phrase"), "occurrences"
    )


def score_phrases(counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score each multi-word phrase from ``phrase_counts`` by its minimum Dice coefficient over all split points.

    ``a`` is the phrase count, and ``l`` and ``r`` are the counts of its left and right parts. The ``score`` is
    ``2a / (l + r)`` in millionths, rounded down. The lowest-scoring split is used, with ties going to the first. A
    phrase is dropped if a longer phrase containing it accounts for at least ``nested_percent`` of its occurrences.
    """
    phrases = counts.selectExpr(
        "lang", "phrase", "occurrences AS a", "split(phrase, ' ') AS words"
    )
    phrases = phrases.where("size(words) > 1")
    splits = phrases.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
    splits = splits.selectExpr(
        "lang", "phrase", "a", "cut", "cut - size(words) AS cut_from_end"
    )
    for count_col, index_col in (("l", "cut"), ("r", "cut_from_end")):
        parts = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {index_col})")
        )
        splits = hot_key_join(
            parts, counts.toDF("lang", "part", count_col), ["lang", "part"]
        ).drop("part")
    score = f"2000000 * {_DECIMAL_CAST_SQL.format('a')} DIV ({_DECIMAL_CAST_SQL.format('l')} + r) AS score"
    min_scores = splits.groupBy("lang", "phrase", "a").agg(
        expr(f"min(struct({score}, cut, l, r)) AS weakest")
    )

    scored = min_scores.join(
        _max_superphrase_counts(phrases), ["lang", "phrase"], "left"
    )
    is_nested = f"100 * {_DECIMAL_CAST_SQL.format('around')} >= {nested_percent} * {_DECIMAL_CAST_SQL.format('a')}"
    non_nested = scored.where(f"({is_nested}) IS NOT TRUE")
    return non_nested.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _max_superphrase_counts(phrases: DataFrame) -> DataFrame:
    """For each ``phrase`` contained in longer phrases, return the highest count among them as ``around``."""
    starts = phrases.selectExpr(
        "lang", "a", "words", "explode(sequence(1, size(words) - 1)) AS first"
    )
    spans = starts.selectExpr(
        "*", "explode(sequence(2, size(words) - first + 1)) AS span"
    ).where("span < size(words)")
    subphrase = expr("array_join(slice(words, first, span), ' ') AS phrase")
    return spans.groupBy("lang", subphrase).agg(F.max("a").alias("around"))
