"""Verifiable reports that run each corpus operator on a full input table with the default settings.

Like the graph reports, these take a SparkSession and the directory containing ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from kithgraph.llm.collocations import top_collocations
from kithgraph.llm.embeddings import find_embedding_duplicates
from kithgraph.llm.jaccard import jaccard_join
from kithgraph.llm.language import fit_language_model, identify_language
from kithgraph.llm.mixing import plan_mix
from kithgraph.llm.neighbours import build_neighbour_graph, nearest_neighbours
from kithgraph.llm.packing import pack, pack_pieces, split_into_pieces
from kithgraph.llm.quality import apply_quality_rules, learn_quality_rules
from kithgraph.llm.site_templates import extract_main_text
from kithgraph.llm.substrings import remove_repeated_passages
from kithgraph.llm.token_store import read_documents, write_token_store
from kithgraph.llm.tokenizing import get_tokenizer_path
from kithgraph.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<table_name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its site's template."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents")).documents


def stored_token_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to the token store ``tokens``, then read back each document's position and checksum."""
    store_path = f"{output_dir or create_scratch_folder(spark)}/tokens"
    tokenizer_path = get_tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        store_path,
        tokenizer_path,
        STORE_END_ID,
    )
    return read_documents(spark, store_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix whose source weights cycle through 5, 2 and 1."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the 25% excluded from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base check and the rules learned from ``labels``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 50 bytes or more, and report each document's removal counts and output checksum."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report each piece's sequence and offset."""
    return packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's links at cosine similarity >= 0.95, its duplicate group, and whether it is retained."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100.

    Searches a neighbour graph built over all embeddings and excludes self-matches.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_neighbour_graph(vectors), vectors.where("vec_id % 100 = 0")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words, among those occurring at least 30 times."""
    return top_collocations(read_corpus_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece with a checksum instead of its token ids."""
    pieces = split_into_pieces(
        docs,
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
        SEQUENCE_TOKENS,
    )
    return pack(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        ),
        SEQUENCE_TOKENS,
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, returning pieces with their token ``ids`` and checksum, clustered by sequence."""
    pieces = split_into_pieces(
        docs,
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split. Documents with a null id are never held out."""
    return expr("crc32(binary(string(doc_id))) % 4 <=> 2")
