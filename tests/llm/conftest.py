"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_documents
from tests.support import create_arrow_table


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Return a directory with all edge-case ``documents`` and ``labels`` for a few of them."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        create_arrow_table(make_edge_case_documents(), DOCUMENTS_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    labels = [(1, 0), (2, None), (30, 1), (10**9, 0)]
    pq.write_table(
        create_arrow_table(labels, "doc_id bigint, quality int"),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)
