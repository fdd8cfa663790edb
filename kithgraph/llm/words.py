"""Column expressions for words, defined as tokens delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    split,
    transform,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def split_words(text: Column) -> Column:
    """Split text into words. Null text gives an empty array."""
    return regexp_extract_all(
        coalesce(text, lit("")), lit(f"{NON_WHITESPACE_PATTERN}+"), 0
    )


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate text after ``max_words`` words, preserving the original whitespace."""
    return array_join(
        F.slice(
            split(text, f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"),
            1,
            max_words.cast("int"),
        ),
        "",
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing Spark from re-evaluating ``value`` for every element in an array function."""
    return transform(array(value), lambda x: func(x))[0]
