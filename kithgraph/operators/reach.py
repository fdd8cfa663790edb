"""Exact reachability counts without enumerating source-target pairs.

Sources are numbered, and each vertex stores the sources that reach it as a bitset of 64-bit words (Then et al.,
"The More the Merrier: Efficient Multi-Source Graph Traversal", VLDB 2015). Only non-zero words are stored, so
sparse graphs need at most one row per pair, and downstream of a hub one row represents up to 64 pairs.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from kithgraph.graph import PropertyGraph
from kithgraph.joins import hot_key_join
from kithgraph.operators.frontier import (
    MAX_HOPS,
    NO_LIMIT,
    build_merge,
    get_search_columns,
    propagate,
    previous_value_expr,
)
from kithgraph.scratch import materialize

_LOWEST_SET_BIT_EXPR = (
    "IF(members = shiftleft(1L, 63), 63, bit_count(~members & (members - 1)))"
)


def assign_source_numbers(sources: DataFrame, *order_by: str) -> DataFrame:
    """Add a ``number`` that increases in ``order_by`` order, in long consecutive runs that fill whole bitset words."""
    return materialize(
        sources.orderBy(*order_by).withColumn("number", monotonically_increasing_id())
    )


def count_sources_by_distance(
    graph: PropertyGraph,
    sources: DataFrame,
    targets: DataFrame | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return the ``source_count`` and ``least_number`` of the sources whose shortest path to target ``id`` has
    ``hops`` edges.

    ``sources`` has ``id``, a unique ``number`` (see ``assign_source_numbers``), and any grouping columns.
    A target can have several rows per distance, for disjoint sets of sources; aggregate them with sum or min.
    """
    group_columns = get_search_columns(sources.drop("number"))
    # ago_n is the bitset of sources that first reached the vertex n hops ago.
    age_columns = [f"ago_{age}" for age in range(max_hops + 1)]
    seeds = sources.selectExpr(
        "id",
        *group_columns,
        "shiftright(bigint(number), 6) AS word",
        "shiftleft(1L, int(number & 63)) AS ago_0",
        *(f"0L AS {column}" for column in age_columns[1:]),
    )
    new_sources_expr = (
        f"bit_or(ago_0) & ~bit_or(IF(stay, {' | '.join(age_columns)}, 0L))"
    )
    age_shift_exprs = {
        older: f"bit_or(IF(stay, {newer}, 0L))"
        for newer, older in pairwise(age_columns)
    }
    search_columns = [*group_columns, "word"]
    merge = build_merge(
        search_columns,
        ago_0=new_sources_expr,
        fresh=f"({new_sources_expr}) <> 0",
        hops="max(hops) + 1",
        **age_shift_exprs,
    )
    return (
        propagate(graph.select_edges(), seeds, merge, targets, max_hops, search_columns)
        .selectExpr(
            "id",
            *search_columns,
            "hops",
            f"posexplode(array({', '.join(age_columns)})) AS (age, members)",
        )
        .withColumn("hops", col("hops") - col("age"))
        .where("members <> 0")
        .selectExpr(
            "id",
            *group_columns,
            "hops",
            "bit_count(members) AS source_count",
            f"word * 64 + {_LOWEST_SET_BIT_EXPR} AS least_number",
        )
    )


def gathered_sets(graph: PropertyGraph, holdings: DataFrame) -> DataFrame:
    """Return the items held by each vertex ``id`` or any vertex that reaches it, as a ``members`` bitset per ``word``.

    ``holdings`` has a vertex ``id``, an ``item`` and any grouping columns. An item may belong to several vertices
    and propagate along several paths; the sum of a vertex's ``bit_count(members)`` counts it once.
    """
    group_columns = get_search_columns(holdings.drop("item"))
    # Number items by their starting vertex so that items that propagate together share bitset words.
    items = assign_source_numbers(
        holdings.groupBy(*group_columns, "item").agg(F.min("id").alias("first")),
        *group_columns,
        "first",
        "item",
    )
    holdings_by_word = hot_key_join(holdings, items, [*group_columns, "item"]).groupBy(
        "id", *group_columns, expr("number DIV 64 AS word")
    )
    seeds = materialize(
        holdings_by_word.agg(expr("bit_or(shiftleft(1L, int(number & 63))) AS members"))
    )
    search_columns = [*group_columns, "word"]
    merge = build_merge(
        search_columns,
        members="bit_or(members)",
        fresh=f"NOT bit_or(members) <=> {previous_value_expr('members')}",
    )
    return propagate(graph.select_edges(), seeds, merge, None, NO_LIMIT, search_columns)
