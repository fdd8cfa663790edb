"""Property graph backed by vertex and edge DataFrames, with lazy transformations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from kithgraph.functions.ids import ordered_pair
from kithgraph.joins import hot_key_join


def both_ways(edges: DataFrame) -> DataFrame:
    """Emit every edge in both directions, in a single pass with no shuffle. Duplicates are kept."""
    attributes = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(expr("stack(2, src, dst, dst, src) AS (src, dst)"), *attributes)


@dataclass(frozen=True)
class PropertyGraph:
    """A graph of vertices with a unique ``id`` and directed ``src`` to ``dst`` edges; other columns are attributes.

    Operators assume every edge endpoint exists in the vertex table; use ``closed`` to enforce this. An undirected
    graph stores each edge in both directions; see ``undirected``.
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        if "id" not in self.vertices.columns:
            raise ValueError("the vertex table needs an 'id' column")
        if not {"src", "dst"} <= set(self.edges.columns):
            raise ValueError("the edge table needs 'src' and 'dst' columns")

    def with_edges(self, edges: DataFrame) -> PropertyGraph:
        """Return a graph with the same vertices and the given edges."""
        return PropertyGraph(self.vertices, edges)

    def select_edges(self, *attributes: Column | str) -> PropertyGraph:
        """Project the edges to ``src``, ``dst`` and the given attributes."""
        return self.with_edges(self.edges.select("src", "dst", *attributes))

    def ids(self, condition: Column | str) -> DataFrame:
        """Return the ids of vertices matching ``condition``, for use as search sources or targets."""
        return self.vertices.where(condition).select("id")

    def closed(self) -> PropertyGraph:
        """Drop dangling edges, whose ``src`` or ``dst`` is null or missing from the vertex table."""
        return self.with_edges(self._match_ends(self.vertices, "left_semi"))

    def filter_vertices(self, condition: Column | str) -> PropertyGraph:
        """Return the subgraph induced by the vertices matching ``condition``."""
        return PropertyGraph(self.vertices.where(condition), self.edges).closed()

    def filter_edges(self, condition: Column | str) -> PropertyGraph:
        """Filter the edges by ``condition``, keeping all vertices."""
        return self.with_edges(self.edges.where(condition))

    def without(self, ids: DataFrame) -> PropertyGraph:
        """Remove the given vertex ids and their incident edges."""
        return PropertyGraph(
            self.vertices.join(ids, "id", "left_anti"),
            self._match_ends(ids, "left_anti"),
        )

    def reversed(self) -> PropertyGraph:
        """Reverse the direction of every edge."""
        return self.with_edges(
            self.edges.withColumns({"src": col("dst"), "dst": col("src")})
        )

    def undirected(self) -> PropertyGraph:
        """Return a graph with every edge in both directions."""
        return self.with_edges(both_ways(self.edges))

    def simple(self, *aggregations: Column) -> PropertyGraph:
        """Drop self-loops and merge each vertex pair's edges into one with ``src < dst``, applying ``aggregations``."""
        non_loop_edges = self.edges.where("src <> dst")
        if aggregations:
            return self.with_edges(
                non_loop_edges.groupBy(*ordered_pair("src", "dst")).agg(*aggregations)
            )
        return self.with_edges(
            non_loop_edges.select(*ordered_pair("src", "dst")).distinct()
        )

    def triplets(self) -> DataFrame:
        """Return one row of ``src``, ``edge`` and ``dst`` structs for each edge whose endpoints both exist."""
        df = self.edges.selectExpr(
            "src AS src_id", "dst AS dst_id", "struct(*) AS edge"
        )
        for endpoint in ("src", "dst"):
            df = hot_key_join(
                df,
                self.vertices.selectExpr("id", f"struct(*) AS {endpoint}"),
                {f"{endpoint}_id": "id"},
            )
        return df.selectExpr("src", "edge", "dst")

    def counts(self) -> DataFrame:
        """Return a single row with ``vertex_count`` and ``edge_count``."""
        elements = self.vertices.selectExpr("true AS is_vertex").union(
            self.edges.selectExpr("false")
        )
        return elements.selectExpr(
            "count_if(is_vertex) AS vertex_count",
            "count_if(NOT is_vertex) AS edge_count",
        )

    def _match_ends(self, ids: DataFrame, how: str) -> DataFrame:
        ids = ids.select("id")
        return hot_key_join(
            hot_key_join(self.edges, ids, {"src": "id"}, how), ids, {"dst": "id"}, how
        )
