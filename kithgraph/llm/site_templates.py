"""Main-text extraction that learns each site's template from the site's own pages.

Every DOM subtree of every page is hashed, and Spark counts the pages containing each hash per host.
Subtrees that recur on many pages are treated as template boilerplate and removed. Page-specific content outside the
article, such as reader comments, is detected from its markup.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from kithgraph.joins import hot_key_join
from kithgraph.llm.html_tree import Page, hash_text
from kithgraph.llm.tasks import prepare_workers
from kithgraph.scratch import materialize, materialize_measured

# Templates up to this size are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20
# Templates with more subtrees than this are joined on subtree hash instead of being attached to every page of the host.
MAX_LISTED_SUBTREES = 2048
# Sentinel hash emitted for every page. It never matches a real subtree, so its count is the host's page count.
_ANY_PAGE = -1
_TEMPLATE_KINDS = ("fixed", "rotating", "rare")


def find_templates(
    pages: DataFrame,
    min_pages: int = 4,
    rotating_share: float = 0.02,
    fixed_share: float = 0.8,
    rotating_page_count: int = 100,
) -> DataFrame:
    """Return ``host``, ``subtree`` and ``kind`` for each subtree found on at least ``min_pages`` of a host's pages.

    ``fixed`` subtrees, such as footers, appear on at least ``fixed_share`` of the host's pages. ``rotating`` subtrees,
    such as adverts or section banners, reach either ``rotating_share`` or ``rotating_page_count``. The rest are ``rare``.
    Pages are deduplicated by article, so an article served under many URLs isn't misclassified as template.
    """
    prepare_workers(pages.sparkSession)
    valid_pages = pages.select(extract_host(col("url")).alias("host"), "html").where(
        "host <> '' AND html IS NOT NULL"
    )
    page_digests = valid_pages.mapInArrow(
        _extract_page_digests, "host string, article long, subtrees array<long>"
    )
    occurrences = page_digests.select(
        "host", "article", explode("subtrees").alias("subtree")
    )
    counts = occurrences.groupBy("host", "subtree").agg(
        count_distinct("article").alias("pages")
    )
    recurring = materialize(counts.where(col("pages") >= min_pages))

    host_totals = recurring.where(col("subtree") == _ANY_PAGE).selectExpr(
        "host", "pages AS host_pages"
    )
    subtree_stats = hot_key_join(
        recurring.where(col("subtree") != _ANY_PAGE), host_totals, "host"
    )
    page_share = expr("pages / host_pages")
    is_rotating = (page_share >= rotating_share) | (col("pages") >= rotating_page_count)
    kind = (
        when(page_share >= fixed_share, "fixed")
        .when(is_rotating, "rotating")
        .otherwise("rare")
    )
    return subtree_stats.select("host", "subtree", kind.alias("kind"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``, one block per line, with whitespace collapsed.

    ``templates`` defaults to ``find_templates(pages)``. Null or empty HTML yields an empty string. If ``url`` is null
    or has no host, extraction relies on the page's markup alone. All rows are preserved, including duplicates, and
    an existing ``text`` column is overwritten. Empty input returns an empty DataFrame. Pages are never truncated,
    so parsing time and memory scale linearly with page size.
    """
    prepare_workers(pages.sparkSession)
    templates = materialize(find_templates(pages) if templates is None else templates)
    oversized_hosts = (
        templates.groupBy("host")
        .agg((count("*") > MAX_LISTED_SUBTREES).alias("is_long"))
        .where("is_long")
    )
    small_templates = _collect_subtree_lists(
        hot_key_join(templates, oversized_hosts, "host", "left_anti"), "host"
    )
    host_templates, metrics = materialize_measured(
        small_templates.unionByName(oversized_hosts, allowMissingColumns=True),
        size="coalesce(sum(160 + octet_length(host) + 8 * coalesce(array_size(concat(fixed, rotating, rare)), 0)), 0)",
        long_hosts="count(is_long)",
    )
    if metrics["size"] <= MAX_BROADCAST_BYTES:
        host_templates = broadcast(host_templates)

    @arrow_udf("string")
    def extract_text_udf(
        html: pa.Array, fixed: pa.Array, rotating: pa.Array, rare: pa.Array
    ) -> pa.Array:
        rows = zip(html, fixed, rotating, rare)
        return pa.array(
            (
                Page(page.as_py()).main_text(*map(_to_digest_set, digests))
                for page, *digests in rows
            ),
            pa.string(),
        )

    pages_with_host = pages.drop("text").select(
        struct("*").alias("page"), extract_host(col("url")).alias("host")
    )
    joined = hot_key_join(pages_with_host, host_templates, "host", "left")
    if metrics["long_hosts"]:
        matched = _join_page_templates(
            joined.where("is_long").drop(*_TEMPLATE_KINDS), templates
        )
        joined = joined.where("is_long IS NULL").unionByName(matched)
    return joined.select(
        "page.*", extract_text_udf("page.html", *_TEMPLATE_KINDS).alias("text")
    )


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, without user info or port, or an empty string if it has no host."""
    return lower(
        regexp_extract(
            coalesce(url, lit("")), r"^[^/?#]*//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
        )
    )


def _collect_subtree_lists(templates: DataFrame, *group_keys: str) -> DataFrame:
    aggs = (
        collect_set(when(col("kind") == kind, col("subtree"))).alias(kind)
        for kind in _TEMPLATE_KINDS
    )
    return templates.groupBy(*group_keys).agg(*aggs)


def _join_page_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each ``page`` to its host's template, listing only the subtrees that occur in that page."""

    @arrow_udf("array<long>")
    def hash_subtrees_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [list(Page(page.as_py()).subtree_digests()) for page in html],
            pa.list_(pa.int64()),
        )

    keyed = pages.withColumn("markup", xxhash64("page.html"))
    occurrences = keyed.select(
        "host", "markup", explode_outer(hash_subtrees_udf("page.html")).alias("subtree")
    )
    subtree_lists = _collect_subtree_lists(
        hot_key_join(occurrences, templates, ["host", "subtree"]), "host", "markup"
    )
    return hot_key_join(keyed, subtree_lists, ["host", "markup"], "left").drop("markup")


def _extract_page_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        article_digests, subtree_digests = [], []
        for html in batch["html"]:
            page = Page(html.as_py())
            article_digests.append(hash_text(page.main_text()))
            subtree_digests.append([_ANY_PAGE, *page.subtree_digests()])
        columns = [
            batch["host"],
            pa.array(article_digests, pa.int64()),
            pa.array(subtree_digests, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["host", "article", "subtrees"])


def _to_digest_set(digests: pa.ListScalar) -> set[int]:
    return set(digests.values.to_numpy().tolist()) if digests.is_valid else set()
