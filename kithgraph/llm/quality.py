"""Quality filtering by readable rules over text statistics, learned from labelled documents.

Statistics and rules are plain column expressions, so judging a corpus is one scan with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kithgraph.llm.decision_list import DecisionList, learn_decision_list
from kithgraph.llm.words import NON_WHITESPACE_PATTERN, evaluate_once, split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# What rules may test. Each is a count per something; it is 0 where there is nothing to count in.
FEATURE_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``FEATURES`` of the whole ``text``, ``base_failed``, and these counts.

    - ``n_words``, and the code points in them as ``word_chars``
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` (A to Z) and ``n_non_letters`` (ASCII digits and punctuation)
    - ``n_lines`` that have a word, and how many of them equal an earlier one as ``n_dup_lines``
    - ``n_repeat_words``: the words inside five-word windows that the text has more than once

    A text fails the base check if it has under 10 words or over 20% of them are repeats. A null text is empty.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))
    counts = evaluate_once(
        split_words(text),
        lambda words: evaluate_once(lines, lambda own: _text_counts(text, words, own)),
    )
    # As a generator the counts are computed once for each row, whatever filters and projections follow.
    expanded = inline(array(counts))
    names = {name.lower() for name in docs.select(expanded).columns}
    counted = docs.select(
        *(docs[i] for i, name in enumerate(docs.columns) if name.lower() not in names),
        expanded,
    )
    features = {
        name: col(count) / greatest(whole, lit(1))
        for name, (count, whole) in FEATURE_RATIOS.items()
    }
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return counted.withColumns({**features, "base_failed": base_failed})


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, seed: int = 0
) -> DecisionList:
    """Rules that reject what ``labels`` gives a ``quality`` of 0, among the documents that pass the base check.

    They are fitted on the features of a seeded sample of at most ``max_examples`` labelled documents. Labels that
    are null or name no document are ignored, and of several for one ``doc_id`` the lowest counts. Without bad
    examples there are no rules.
    """
    verdicts = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    verdicts = verdicts.agg((F.min("quality") == 0).alias("is_bad"))
    verdicts = verdicts.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    chosen = verdicts.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    examples = with_statistics(
        docs.select("doc_id", "text").join(broadcast(chosen), "doc_id")
    )
    examples = examples.where("NOT base_failed").select(
        "doc_id", "is_bad", *FEATURE_RATIOS
    )
    rows = examples.orderBy(examples.columns).limit(max_examples).collect()
    features = {
        name: np.array([row[name] for row in rows], float) for name in FEATURE_RATIOS
    }
    return learn_decision_list(
        features, np.array([row.is_bad for row in rows], bool), seed
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``docs`` with their statistics, the first rule that objects as ``rejected_by``, and ``kept``.

    A document is kept unless the base check or a rule fails it, so null and empty texts are not. Every row is
    judged on its own and returned; columns that have the name of a new one are replaced, and no rows give no rows.
    """
    judged = with_statistics(docs).withColumn("rejected_by", rules.first_match())
    return judged.withColumn("kept", expr("NOT base_failed AND rejected_by IS NULL"))


def _text_counts(text: Column, words: Column, lines: Column) -> Column:
    def characters(members: str) -> Column:
        return length(regexp_replace(text, f"[^{members}]+", ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": characters("#*$%&|<>"),
        "n_capitals": characters("A-Z"),
        "n_non_letters": characters(r"\p{Punct}0-9"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Windows are first sorted as numbers, a hash above the position; only those with equal hashes meet as text."""
    position_mask = (1 << 32) - 1

    def hashed(position: Column) -> Column:
        window_hash = F.hash(
            *(get(words, position + step) for step in range(WINDOW_WORDS))
        )
        return shiftleft(window_hash.cast("long"), 32).bitwiseOR(position)

    def spelt(number: Column) -> Column:
        position = number.bitwiseAND(position_mask).cast("int")
        window = concat_ws(" ", F.slice(words, position + 1, WINDOW_WORDS))
        return struct(window.alias("window"), position.alias("position"))

    numbers = transform(sequence(lit(0), size(words) - WINDOW_WORDS), hashed)
    suspects = _filter_duplicate_keys(numbers, lambda number: shiftright(number, 32))
    repeats = _filter_duplicate_keys(
        transform(suspects, spelt), lambda entry: entry["window"]
    )
    covered = transform(
        repeats,
        lambda entry: sequence(entry["position"], entry["position"] + WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too. Items must sort by their key first."""

    def beside_an_equal(ordered: Column) -> Column:
        def key_at(index: Column) -> Column:
            return key(get(ordered, index))

        return F.filter(
            ordered,
            lambda item, i: (key(item) == key_at(i - 1)) | (key(item) == key_at(i + 1)),
        )

    return evaluate_once(sort_array(items), beside_an_equal)
