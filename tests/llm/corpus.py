"""Synthetic test documents and helpers for loading them into Spark and DuckDB."""

import random

import duckdb
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_df, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "xa": "ka lo mi nu re ta vi so".split(),
    "yb": "dré füg zub éch bök wöz gym pfe".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "one two three four",
    "one  two\tthree\nfour ",
    "one two three four five",
    "É é İ ß ΣΑΣ é 🦊🦊 漢字  no break space　 \x85 \x1c",
    "nul\x00inside and nul\x00 again",
    "12345 !!! ... 67",
    "it's  they'll   've.'s <|endoftext|> a<|endoftext|>.b <|ENDOFTEXT|>\n\n  x \n y\n",
    "a" * 5_000,
    "ab " * 3_000,
    "same line\nsame line\n\n\nsame line \n# * $ % & | < >\r\nsame line\r",
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "id block bucket rest item doc page host size start tile party count rank draw stretch taken fill bin node "
    "n_words kept score spans digest component_id fingerprint log offset weight"
).split()


def generate_text(seed, num_words, language="xa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(text, seed, num_changes):
    """Return a near-duplicate of ``text`` with ``num_changes`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents():
    """Build document rows with edge-case texts, a very long text, exact and near duplicates, and a shared passage."""
    passage = generate_text("passage", 60)
    original = generate_text("original", 200)
    texts = [(text, None) for text in EDGE_CASE_TEXTS * 2]
    texts += [
        (generate_text(n, 20 + 7 * n, language), language)
        for n in range(20)
        for language in SYLLABLES
    ]
    texts += [
        (f"{generate_text(-n, 90)}\n{passage}\n{generate_text(n + 50, 5)}", "xa")
        for n in range(1, 9)
    ]
    texts += [(make_near_duplicate(original, n, n % 4), "xa") for n in range(12)] + [
        (generate_text("long", 40_000), "xa")
    ]
    sources = ["web", "web", "books", "Zines", "é", None]
    return [
        (3 * n - 9, text, lang, sources[n % 6], len(text or ""))
        for n, (text, lang) in enumerate(texts)
    ]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def assert_matches_corpus_sql(df, data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert_same_rows(rows_of(df, *expected.columns), expected.fetchall())
