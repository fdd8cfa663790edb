"""Subgraph matching for small patterns of vertices and edges.

Joining a pattern's edges in a fixed order enumerates every wedge at a hub before the edge that closes a cycle can
filter it out. Instead, each partial match is extended one vertex at a time, along the edge with the fewest candidates
for that match; the other edges to the new vertex act as filters. A hub's neighbours are therefore expanded only when
there is no cheaper option (Ammar et al., "Distributed Evaluation of Subgraph Queries Using Worst-case Optimal
Low-Memory Dataflows", VLDB 2018). Extensions are computed once for matches that share the same anchor vertices.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, count, expr

from kithgraph.graph import PropertyGraph, both_ways
from kithgraph.joins import hot_key_join
from kithgraph.operators.adjacency import Adjacency
from kithgraph.operators.frontier import build_per_id_searches
from kithgraph.operators.tables import union_all
from kithgraph.scratch import materialize, materialize_and_count, materialize_measured
from kithgraph.session import run_concurrently


@dataclass(frozen=True)
class PatternEdge:
    """An edge between two named vertices of a pattern.

    Matches a walk of ``min_hops`` to ``max_hops`` edges that each satisfy the SQL predicate ``where``, whose
    intermediate vertices satisfy ``through``. Setting ``absent`` negates it: no such walk may exist.
    """

    src: str
    dst: str
    where: str = "true"
    directed: bool = True
    min_hops: int = 1
    max_hops: int = 1
    through: str = "true"
    absent: bool = False

    def __post_init__(self) -> None:
        if self.src == self.dst or not 1 <= self.min_hops <= self.max_hops:
            raise ValueError(
                "a link needs two different ends, and a range of one hop or more"
            )

    @property
    def ends(self) -> frozenset[str]:
        return frozenset((self.src, self.dst))


@dataclass(frozen=True)
class Pattern:
    """A subgraph pattern of named ``vertices``, each with a SQL predicate on its attributes, connected by ``links``.

    In each pair of ``ascending`` the first id must be the smaller, which deduplicates symmetric matches.
    """

    vertices: Mapping[str, str]
    links: Sequence[PatternEdge]
    ascending: Sequence[tuple[str, str]] = ()

    def __post_init__(self) -> None:
        if unknown := set().union(
            *(link.ends for link in self.links), *self.ascending
        ) - set(self.vertices):
            raise ValueError(f"the pattern has no vertex named {sorted(unknown)}")
        required_edges = [link.ends for link in self.links if not link.absent]
        connected = set(*required_edges[:1])
        for _ in required_edges:
            connected.update(
                *(endpoints for endpoints in required_edges if endpoints & connected)
            )
        if not required_edges or connected != set(self.vertices):
            raise ValueError(
                "the links that must be present have to connect all vertices of the pattern"
            )


def match_pattern(graph: PropertyGraph, pattern: Pattern) -> DataFrame:
    """Return one row per match, with an id column per pattern vertex. The vertices within a match are distinct.

    Edges outside the pattern, duplicate edges and alternative walks don't affect the result.
    """
    return match_patterns(graph, [pattern])[0]


def match_patterns(
    graph: PropertyGraph, patterns: Sequence[Pattern]
) -> list[DataFrame]:
    """Return the ``match_pattern`` result for each pattern, sharing one join of edges to vertices across all links."""
    edges = _FlaggedEdges(graph, patterns)
    return run_concurrently(
        graph.edges.sparkSession,
        *(partial(_match_pattern, graph, edges, pattern) for pattern in patterns),
    )


class _FlaggedEdges:
    """Graph edges flagged with the pattern predicates that each edge and its endpoints satisfy."""

    def __init__(self, graph: PropertyGraph, patterns: Sequence[Pattern]) -> None:
        self._edge_tests = sorted(
            {link.where for pattern in patterns for link in pattern.links}
        )
        self._vertex_tests = sorted(
            {
                predicate
                for pattern in patterns
                for predicate in pattern.vertices.values()
            }
        )
        edges = self._meeting_any(graph.edges, ["src", "dst"], self._edge_tests)
        vertices = self._meeting_any(graph.vertices, ["id"], self._vertex_tests)
        for endpoint in ("src", "dst"):
            edges = hot_key_join(
                edges,
                vertices.withColumnRenamed("meets", f"{endpoint}_meets"),
                {endpoint: "id"},
            )
        self._edges = materialize(edges)

    def arcs(self, link: PatternEdge, predicates: Mapping[str, str]) -> DataFrame:
        """Return the vertex pairs matching a single-hop link and its endpoints' ``predicates``, including duplicates."""
        edges = self._edges.where(f"meets[{self._edge_tests.index(link.where)}]")
        src_index, dst_index = (
            self._vertex_tests.index(predicates[endpoint])
            for endpoint in (link.src, link.dst)
        )

        def select_pairs(src_column: str, dst_column: str) -> DataFrame:
            matching_edges = edges.where(
                f"{src_column}_meets[{src_index}] AND {dst_column}_meets[{dst_index}]"
            )
            return matching_edges.select(src_column, dst_column).toDF(
                link.src, link.dst
            )

        return (
            select_pairs("src", "dst")
            if link.directed
            else select_pairs("src", "dst").union(select_pairs("dst", "src"))
        )

    @staticmethod
    def _meeting_any(
        df: DataFrame, keys: list[str], predicates: list[str]
    ) -> DataFrame:
        flags = array(*(expr(predicate).eqNullSafe(True) for predicate in predicates))
        return df.select(*keys, flags.alias("meets")).where(
            "array_contains(meets, true)"
        )


def _match_pattern(
    graph: PropertyGraph, edges: _FlaggedEdges, pattern: Pattern
) -> DataFrame:
    columns = {name: f"vertex_{index}" for index, name in enumerate(pattern.vertices)}
    links = dict.fromkeys(
        replace(link, src=columns[link.src], dst=columns[link.dst])
        for link in pattern.links
    )
    pairs_with_counts = _find_candidate_pairs(
        graph,
        edges,
        list(links),
        {columns[name]: predicate for name, predicate in pattern.vertices.items()},
    )
    pairs = {link: df for link, (df, _) in pairs_with_counts.items()}
    required_pairs = {link: df for link, df in pairs.items() if not link.absent}
    ascending = [
        (columns[lower], columns[higher]) for lower, higher in pattern.ascending
    ]

    def apply_constraints(matches: DataFrame, new_vertex: str) -> DataFrame:
        """Apply the constraints that can be evaluated once ``new_vertex`` is bound."""
        bound = set(matches.columns)
        predicates = [
            f"{new_vertex} <> {other}"
            for other in matches.columns
            if other != new_vertex
        ]
        predicates += [
            f"{lower} < {higher}"
            for lower, higher in ascending
            if {lower, higher} <= bound
        ]
        matches = matches.where(" AND ".join(predicates))
        for link in (
            link
            for link in links
            if link.absent and new_vertex in link.ends and link.ends <= bound
        ):
            matches = hot_key_join(
                matches, pairs[link], [link.src, link.dst], "left_anti"
            )
        return matches

    seed_link = min(required_pairs, key=lambda link: pairs_with_counts[link][1])
    seeds = pairs[seed_link]
    for link in (
        link
        for link in required_pairs
        if link != seed_link and link.ends == seed_link.ends
    ):
        seeds = hot_key_join(seeds, pairs[link], [link.src, link.dst], "left_semi")
    partial_matches = [apply_constraints(seeds, seed_link.dst)]
    for _ in range(len(columns) - 2):
        matches_by_columns = defaultdict(list)
        for matches in partial_matches:
            for new_vertex, extended in _extend_partial_matches(
                matches, required_pairs
            ):
                matches_by_columns[frozenset(extended.columns)].append(
                    apply_constraints(extended, new_vertex)
                )
        partial_matches = [union_all(parts) for parts in matches_by_columns.values()]
    empty_df = graph.vertices.limit(0).selectExpr(
        *(f"id AS {column}" for column in columns.values())
    )
    return union_all([empty_df, *partial_matches]).toDF(*columns)


def _extend_partial_matches(
    matches: DataFrame, pairs: Mapping[PatternEdge, DataFrame]
) -> Iterator[tuple[str, DataFrame]]:
    """Extend each partial match along its lowest fan-out link, yielding each new vertex name and its extended matches."""
    bound = matches.columns
    extensions = [
        (anchor, new_vertex, pairs_df)
        for link, pairs_df in pairs.items()
        for anchor, new_vertex in ((link.src, link.dst), (link.dst, link.src))
        if anchor in bound and new_vertex not in bound
    ]
    for index, (anchor, _, pairs_df) in enumerate(extensions):
        matches = hot_key_join(
            matches,
            pairs_df.groupBy(anchor).agg(count("*").alias(f"count_{index}")),
            anchor,
        )
    min_fanout = array_min(
        array(
            *(
                expr(f"struct(count_{index} AS count, {index} AS way)")
                for index in range(len(extensions))
            )
        )
    )
    matches, metrics = materialize_measured(
        matches.select(*bound, min_fanout["way"].alias("way")), taken="collect_set(way)"
    )

    for name in sorted({extensions[index][1] for index in metrics["taken"]}):
        vertex_extensions = {
            index: (anchor, pairs_df)
            for index, (anchor, new_vertex, pairs_df) in enumerate(extensions)
            if new_vertex == name
        }
        anchors = sorted({anchor for anchor, _ in vertex_extensions.values()})
        matches_to_extend = matches.where(col("way").isin(*vertex_extensions))
        candidate_dfs = []
        for index in vertex_extensions.keys() & set(metrics["taken"]):
            anchor, pairs_df = vertex_extensions[index]
            candidates = hot_key_join(
                pairs_df,
                matches_to_extend.where(col("way") == index).select(anchors).distinct(),
                anchor,
            )
            for anchor, pairs_df in (
                vertex_extensions[other]
                for other in vertex_extensions
                if other != index
            ):
                candidates = hot_key_join(
                    candidates, pairs_df, [anchor, name], "left_semi"
                )
            candidate_dfs.append(candidates)
        yield name, hot_key_join(
            matches_to_extend.drop("way"), union_all(candidate_dfs), anchors
        )


def _find_candidate_pairs(
    graph: PropertyGraph,
    edges: _FlaggedEdges,
    links: list[PatternEdge],
    predicates: Mapping[str, str],
) -> dict[PatternEdge, tuple[DataFrame, int]]:
    """Return each link's distinct vertex pairs whose endpoints satisfy ``predicates``, along with the pair count."""
    candidates = {name: graph.ids(predicate) for name, predicate in predicates.items()}

    def materialize_pairs(link: PatternEdge) -> tuple[DataFrame, int]:
        return materialize_and_count(edges.arcs(link, predicates).distinct())

    single_hop_links = [link for link in links if link.max_hops == 1]
    pairs = {}
    if single_hop_links:
        pairs = dict(
            zip(
                single_hop_links,
                run_concurrently(
                    graph.edges.sparkSession,
                    *(
                        partial(materialize_pairs, single_hop_link)
                        for single_hop_link in single_hop_links
                    ),
                ),
            )
        )
    # Multi-hop walks are more expensive, so search only between the candidates that earlier links haven't pruned.
    for link in sorted(links, key=lambda link: (link.max_hops > 1, link.absent)):
        if link not in pairs:
            pairs[link] = materialize_and_count(
                _walks(graph, link, candidates[link.src], candidates[link.dst])
            )
        for endpoint in () if link.absent else link.ends:
            matched_ids = pairs[link][0].selectExpr(f"{endpoint} AS id").distinct()
            candidates[endpoint] = candidates[endpoint].join(
                matched_ids, "id", "left_semi"
            )
    return pairs


def _get_directed_edges(graph: PropertyGraph, link: PatternEdge) -> DataFrame:
    edges = graph.edges.where(link.where).select("src", "dst")
    return edges if link.directed else both_ways(edges)


def _walks(
    graph: PropertyGraph, link: PatternEdge, starts: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the vertex pairs connected by a variable-length link, searching from the side with fewer candidates."""
    (starts, start_count), (targets, target_count) = materialize_and_count(
        starts
    ), materialize_and_count(targets)
    directed_edges = _get_directed_edges(graph, link)
    names = [link.src, link.dst]
    intermediate_ids = graph.ids(link.through)
    if target_count < start_count:
        starts, targets, directed_edges, names = (
            targets,
            starts,
            directed_edges.toDF("dst", "src"),
            names[::-1],
        )
    directed_edges = hot_key_join(
        directed_edges,
        intermediate_ids.union(starts).distinct(),
        {"src": "id"},
        "left_semi",
    )
    directed_edges = hot_key_join(
        directed_edges,
        intermediate_ids.union(targets).distinct(),
        {"dst": "id"},
        "left_semi",
    )
    frontier = build_per_id_searches(starts)
    layers = []
    with Adjacency(
        directed_edges.distinct(), targets, lambda: min(start_count, target_count)
    ) as adjacency:
        for hops_left in reversed(range(link.max_hops)):
            layers.append(
                materialize(
                    adjacency.expand(frontier, hops_left)
                    .select("origin", "id")
                    .distinct()
                )
            )
            frontier = hot_key_join(layers[-1], intermediate_ids, "id", "left_semi")
    return (
        hot_key_join(union_all(layers[link.min_hops - 1 :]), targets, "id", "left_semi")
        .distinct()
        .toDF(*names)
    )
