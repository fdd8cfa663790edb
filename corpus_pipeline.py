"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. Every stage except the
last preserves its input columns, whatever their names, and empty input produces empty output. Texts are never
truncated. Rows with a null or non-unique id are still valid documents, and sharing an id does not make rows
duplicates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from kithgraph.llm.jaccard import drop_near_duplicates
from kithgraph.llm.language import UNDETERMINED, fit_language_model, identify_language
from kithgraph.llm.mixing import apply_mix, plan_mix
from kithgraph.llm.reports import (
    SOURCE_WEIGHTS,
    is_held_out,
    read_corpus_table,
    training_sequences,
)
from kithgraph.llm.substrings import remove_repeated_passages
from kithgraph.llm.words import NON_WHITESPACE_PATTERN
from kithgraph.scratch import create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or is not in a language found in ``lang``.

    The model is trained on the input documents. Documents with a null ``lang`` are classified like any other. If
    there are no ``lang`` labels to train on, log a warning and keep every document that contains a letter.
    """
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        log.warning(
            "no document has a language to learn from, so none is dropped for its language"
        )
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select("text", struct("*").alias("doc")), model, known_only=True
    )
    return predictions.where(col("lang_pred") != UNDETERMINED).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group. Null and empty texts are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, then drop documents with null or blank text.

    ``n_chars`` is recomputed if present.
    """
    rows = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("doc")
    )
    deduped = remove_repeated_passages(rows).where(
        col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    return _refresh_n_chars(
        deduped.select(col("doc").withField("text", col("text")).alias("doc")).select(
            "doc.*"
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source's share of the word count matches its weight.

    A null source counts as its own source, and copies keep their ``doc_id``. Null and empty texts are dropped.
    ``n_chars`` is recomputed if present.
    """
    return _refresh_n_chars(apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ``ids`` of every document copy into training sequences.

    Returns one row per document chunk, with each sequence's rows contiguous and in order. A null or empty text
    becomes a single end token.
    """
    return training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch directory for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
