"""Graph patterns that identify introduction opportunities (openings) between staff and customers with no direct tie."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithgraph.graph import PropertyGraph
from kithgraph.operators.patterns import PatternEdge, Pattern, match_patterns
from kithgraph.operators.tables import union_all
from kithgraph.plans.network import (
    IS_CONTEXT,
    IS_CUSTOMER,
    IS_STAFF,
    read_network,
    filter_valid_ties,
)
from kithgraph.scratch import materialize

_undirected_edge = partial(PatternEdge, directed=False)
_IS_EXTERNAL_PERSON = "type = 'PERSON'"
_PARTY_CONDITIONS = {
    "staff_id": IS_STAFF,
    "customer_id": IS_CUSTOMER,
    "contact_id": _IS_EXTERNAL_PERSON,
}
_NO_DIRECT_TIE = _undirected_edge("staff_id", "customer_id", absent=True)
_TWO_COMMON_NEIGHBOURS = [
    _undirected_edge(endpoint, neighbour)
    for endpoint in ("staff_id", "customer_id")
    for neighbour in ("contact_id", "other_id")
]

OPENING_PATTERNS = {
    # A mutual contact, and a company, event or school that both belong to.
    "shared_context": Pattern(
        {**_PARTY_CONDITIONS, "other_id": IS_CONTEXT},
        [*_TWO_COMMON_NEIGHBOURS, _NO_DIRECT_TIE],
    ),
    # Two mutual contacts who know each other.
    "close_circle": Pattern(
        {**_PARTY_CONDITIONS, "other_id": _IS_EXTERNAL_PERSON},
        [
            *_TWO_COMMON_NEIGHBOURS,
            _undirected_edge("contact_id", "other_id"),
            _NO_DIRECT_TIE,
        ],
        ascending=[("contact_id", "other_id")],
    ),
    # A path of up to three COLLEAGUE edges to someone who shares a board with the customer.
    "board_route": Pattern(
        _PARTY_CONDITIONS,
        [
            _undirected_edge(
                "staff_id",
                "contact_id",
                "rel = 'COLLEAGUE'",
                max_hops=3,
                through=_IS_EXTERNAL_PERSON,
            ),
            _undirected_edge("contact_id", "customer_id", "rel = 'BOARD'"),
            _NO_DIRECT_TIE,
        ],
    ),
}


def find_pattern_matches(
    graph: PropertyGraph, patterns: Mapping[str, Pattern]
) -> DataFrame:
    """Union the matches of all patterns, labelled by ``pattern``. Vertex columns a pattern doesn't use are null."""
    matches = match_patterns(graph, list(patterns.values()))
    return union_all(
        df.select(lit(name).alias("pattern"), "*")
        for name, df in zip(patterns, matches)
    )


def graph_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all matches of ``OPENING_PATTERNS`` between staff members and customers with no direct tie."""
    graph = filter_valid_ties(read_network(spark, data_dir))
    return find_pattern_matches(
        graph.with_edges(materialize(graph.edges.select("src", "dst", "rel"))),
        OPENING_PATTERNS,
    )
