"""An edge table partitioned and sorted for repeated joins."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, isnull, lit

from kithgraph.joins import broadcast_if_small, hot_key_join
from kithgraph.scratch import ScratchTable, materialize_and_count

EDGES_PER_PARTITION = 500_000
SHARDS_PER_PARTITION = 8
# Minimum edges per shard to justify replicating a state row to every shard of its vertex.
MIN_SHARD_EDGES = 32
# Number of final hops to prune. In a small-world graph, nearly every vertex is within this distance of a target.
NARROWED_HOPS = 2

Step = Callable[[DataFrame], DataFrame]
"""A row-wise transform that filters and projects a hop's output to what the merge needs.

For large graphs, it is applied only to rows that traverse an edge, before they are materialized. It must therefore
preserve the values of rows marked ``stay`` and the data types of the state columns.
"""


def unchanged(arrivals: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity step)."""
    return arrivals


class Adjacency:
    """Edges partitioned and sorted by source once, so that each iteration shuffles only its state.

    *Skew handling.* The cost of a vertex is its state row count times its out-degree. A hub vertex, whose cost could
    exceed a fraction of one partition's edge count, is sharded across tasks, and its state rows are replicated to
    each shard. ``rows_per_vertex`` returns the maximum state rows per vertex, such as the number of searches.

    *Target pruning.* If ``targets`` is given, the final hops, which have the largest frontiers, skip edges that
    cannot reach a target within the remaining hops.

    *Small graphs.* Edges that fit in one partition are broadcast instead of repartitioned.

    Use as a context manager, and materialize any results needed after the ``with`` block exits.
    """

    def __init__(
        self,
        edges: DataFrame,
        targets: DataFrame | None = None,
        rows_per_vertex: Callable[[], float] = lambda: 1,
    ) -> None:
        self._given = ScratchTable(edges.sparkSession, compression="zstd")
        edges, metrics = self._given.add(
            edges.withColumnRenamed("dst", "id"), edge_count="count(*)"
        )
        self.edge_count = metrics["edge_count"]
        # Filter nulls explicitly: Spark would infer this for only some hops, preventing scan reuse across all hops.
        self.edges = edges.where("src IS NOT NULL AND id IS NOT NULL")
        self.is_laid_out = self.edge_count > EDGES_PER_PARTITION
        self._states = ScratchTable(edges.sparkSession)
        self._targets = targets
        self._keys = ["src"]
        self._hubs = None
        if self.is_laid_out:
            self._lay_out(max(1, rows_per_vertex()))

    def __enter__(self) -> Adjacency:
        if self.is_laid_out:
            # Populate the cache eagerly: the planner only uses a cached table's partitioning once it is materialized.
            self.edges.persist().write.format("noop").mode("append").save()
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self.is_laid_out:
            self.edges.unpersist()

    def expand(self, state: DataFrame, hops_left: int = NARROWED_HOPS) -> DataFrame:
        """Join each state row to the outgoing edges of its vertex ``id``.

        The result has the source vertex in ``src``, the destination vertex in ``id``, and the edge attributes.
        ``hops_left`` is the number of remaining hops; at zero, only rows that reach a target are returned.
        """
        state = state.withColumnRenamed("id", "src")
        if not self.is_laid_out:
            return state.join(
                broadcast(self.near_targets(self.edges, hops_left)), "src"
            )
        return self._along_edges(state, hops_left)

    def hop(self, state: DataFrame, hops_left: int = NARROWED_HOPS) -> DataFrame:
        """Expand the ``fresh`` rows and also retain every row at its current vertex.

        Retained rows are marked ``stay`` and have null edge attributes. Rows that are not ``fresh`` never match an
        edge. If the edges are pre-partitioned, ``state`` is scanned twice.
        """
        if self.is_laid_out:
            expanded = self.expand(state.where("fresh"), hops_left).withColumn(
                "stay", lit(False)
            )
            retained = self.near_targets(state, hops_left).selectExpr(
                "*", "id AS src", "true AS stay"
            )
            return expanded.unionByName(retained, allowMissingColumns=True)
        exploded = state.selectExpr(
            "*", "explode(IF(fresh, array(NULL, id), array(NULL))) AS leaving"
        )
        edges = broadcast(self.edges.withColumnRenamed("src", "leaving"))
        joined = exploded.withColumnRenamed("id", "src").join(edges, "leaving", "left")
        flagged = joined.withColumns(
            {"stay": isnull("leaving"), "id": expr("IF(leaving IS NULL, src, id)")}
        )
        return self.near_targets(
            flagged.drop("leaving").where("id IS NOT NULL"), hops_left
        )

    def merged_hop(
        self,
        state: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        hops_left: int,
        step: Step = unchanged,
    ) -> DataFrame:
        """Compute the next state by running ``hop``, applying ``step`` and aggregating per vertex with ``merge``.

        For large graphs, call ``keep`` on the result next.
        """
        return merge(step(self.hop(state, hops_left)))

    def keep(
        self, state: DataFrame, with_earlier: bool = False
    ) -> tuple[DataFrame, int]:
        """Materialize ``state`` and count its ``fresh`` rows, replacing earlier states by default."""
        state, metrics = (self._states.add if with_earlier else self._states.renew)(
            state, fresh="count_if(fresh)"
        )
        return state, metrics["fresh"]

    def forget_states(self) -> None:
        """Delete the states materialized by ``keep``."""
        self._states.clear()

    def table(self, *keys: str) -> ScratchTable:
        """Create a scratch table for rows that will be joined or grouped by ``keys``."""
        return ScratchTable(self.edges.sparkSession)

    def near_targets(self, df: DataFrame, hops_left: int) -> DataFrame:
        """Filter out rows whose vertex ``id`` is known to be more than ``hops_left`` hops from every target."""
        if self._targets is None or hops_left >= NARROWED_HOPS:
            return df
        candidate_ids = self._targets.select("id")
        if hops_left:
            candidate_ids = candidate_ids.union(
                self.near_targets(self.edges, hops_left - 1).select("src")
            ).distinct()
        return hot_key_join(df, candidate_ids, "id", "left_semi")

    def _lay_out(self, rows_per_vertex: float) -> None:
        self._partitions = _partition_count(self.edges.sparkSession, self.edge_count)
        self._hubs = self._find_hubs(self.edges, rows_per_vertex)
        if self._hubs is not None:
            self._keys.append("shard")
            self.edges = self._with_shard(self.edges, "int(pmod(xxhash64(id), shards))")
        self.edges = self.edges.repartition(
            self._partitions, *self._keys
        ).sortWithinPartitions(*self._keys)

    def _along_edges(self, state: DataFrame, hops_left: int) -> DataFrame:
        edges = self.near_targets(self.edges, hops_left)
        if self._hubs is not None:
            state = self._with_shard(state, "explode(sequence(0, shards - 1))")
        return (
            state.repartition(self._partitions, *self._keys)
            .join(edges.hint("merge"), self._keys)
            .drop("shard")
        )

    def _find_hubs(self, edges: DataFrame, rows_per_vertex: float) -> DataFrame | None:
        max_shards = SHARDS_PER_PARTITION * self._partitions
        work_per_shard = self.edge_count / max_shards
        edges_per_shard = math.ceil(
            max(work_per_shard / rows_per_vertex, min(work_per_shard, MIN_SHARD_EDGES))
        )
        shard_count = expr(
            f"int(least(ceil(count(*) / {edges_per_shard}), {max_shards})) AS shards"
        )
        hubs, hub_count = materialize_and_count(
            edges.groupBy("src").agg(shard_count).where("shards > 1")
        )
        return broadcast_if_small(hubs, hub_count) if hub_count else None

    def _with_shard(self, df: DataFrame, shard_sql: str) -> DataFrame:
        with_shard_counts = hot_key_join(df, self._hubs, "src", "left").fillna(
            1, ["shards"]
        )
        return with_shard_counts.withColumn("shard", expr(shard_sql)).drop("shards")


def _partition_count(spark: SparkSession, edge_count: int) -> int:
    desired_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(edge_count / EDGES_PER_PARTITION),
    )
    return min(desired_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
