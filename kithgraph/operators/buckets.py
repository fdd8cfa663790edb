"""Traverse large graphs using tables bucketed by vertex.

A shuffle serializes data row by row, and an unbucketed hop shuffles its state twice in addition to the messages. When
edges, state and messages share the same bucketing, the join and the merge need no shuffle. Only rows that traverse an
edge change bucket, and they are written in a compressed columnar format at a fraction of the size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, isnull, lit

from kithgraph.joins import hot_key_join
from kithgraph.operators.adjacency import NARROWED_HOPS, Adjacency, Step, unchanged
from kithgraph.scratch import BucketedScratchTable, ScratchTable
from kithgraph.session import run_concurrently

EDGES_PER_BUCKET = 350_000
# Every task writes one file per bucket, so cap the bucket count and let buckets grow larger instead.
MAX_BUCKETS = 120
# Shuffle the frontier before writing if it would otherwise produce fewer rows per file than this.
MIN_ROWS_PER_FILE = 300


def choose_bucket_count(spark: SparkSession, edge_count: int) -> int:
    """Return a graph's bucket count, rounded up to a multiple of the parallelism and capped at ``MAX_BUCKETS``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return min(
        MAX_BUCKETS,
        parallelism * max(1, math.ceil(edge_count / EDGES_PER_BUCKET / parallelism)),
    )


class BucketedAdjacency(Adjacency):
    """An ``Adjacency`` for traversals that materialize their state with ``keep`` after every hop.

    To avoid skewed buckets, a hub's edges are sharded, and its incoming messages are partially aggregated across
    tasks and then shuffled. Small graphs use broadcast edges and unbucketed tables.
    """

    def __enter__(self) -> BucketedAdjacency:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in self._own_tables if self.is_laid_out else ():
            table.clear()

    def table(self, *keys: str) -> ScratchTable:
        """Create a scratch table with the same bucket count as the edges. It outlives the ``with`` block."""
        spark = self.edges.sparkSession
        return (
            BucketedScratchTable(spark, keys, self._partitions)
            if self.is_laid_out
            else ScratchTable(spark)
        )

    def merged_hop(
        self,
        state: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        hops_left: int,
        step: Step = unchanged,
    ) -> DataFrame:
        if not self.is_laid_out:
            return super().merged_hop(state, merge, hops_left, step)
        if state is not self._kept:
            self.keep(self._states.dealt(state), with_earlier=True)
        messages = step(
            self.expand(self._kept.where("fresh"), hops_left).withColumn(
                "stay", lit(False)
            )
        ).drop("stay")
        is_final_hop_to_targets = self._targets is not None and not hops_left
        if is_final_hop_to_targets or not self._fills_files(self._fresh_count):
            messages = self._states.dealt(messages)
        # Append the messages to the state. Existing state rows are identified by a null ``crowded`` column.
        state_and_messages, _ = self._states.extend(self._with_crowded(messages))

        def merge_subset(df: DataFrame, crowded: bool) -> DataFrame:
            df = df.withColumn("stay", isnull("crowded"))
            df = self._with_crowded(df.where(f"stay OR crowded = {crowded}"))
            df = self.near_targets(
                df.where(f"crowded = {crowded}"),
                NARROWED_HOPS if crowded else hops_left,
            )
            if "src" in df.columns:
                df = df.withColumn("src", coalesce("src", "id"))
            return merge(df.drop("crowded"))

        non_hub_state = merge_subset(state_and_messages, crowded=False)
        if self._crowded is None:
            return non_hub_state
        return non_hub_state.unionByName(
            self.near_targets(
                merge_subset(self._states.read_last(), crowded=True), hops_left
            )
        )

    def keep(
        self, state: DataFrame, with_earlier: bool = False
    ) -> tuple[DataFrame, int]:
        self._kept, self._fresh_count = super().keep(state, with_earlier)
        return self._kept, self._fresh_count

    def near_targets(self, df: DataFrame, hops_left: int) -> DataFrame:
        if not self.is_laid_out or self._targets is None or hops_left >= NARROWED_HOPS:
            return super().near_targets(df, hops_left)
        if hops_left not in self._goals:
            nearby_ids = self._targets.select("id")
            if hops_left:
                nearby_ids = nearby_ids.union(
                    self.near_targets(self._by_end, hops_left - 1).select("src")
                )
            self._goals[hops_left] = self._stored(nearby_ids.distinct(), "id")
        return df.join(
            self._goals[hops_left].hint("shuffle_hash"), "id", "left_semi"
        ).select(df.columns)

    def _lay_out(self, rows_per_vertex: float) -> None:
        edges, spark = self.edges, self.edges.sparkSession
        self._rows_per_vertex = rows_per_vertex
        self._partitions = choose_bucket_count(spark, self.edge_count)
        self._states = BucketedScratchTable(spark, ["id"], self._partitions)
        self._kept, self._fresh_count = None, 0
        by_src = self.table("src")
        by_dst = self.table("id")
        self._own_tables = [self._given, by_src, by_dst]
        self._goals: dict[int, DataFrame] = {}
        self._usable: dict[int, tuple[DataFrame, DataFrame | None]] = {}
        self.edges, self._by_end = run_concurrently(
            spark, lambda: by_src.add(edges)[0], lambda: by_dst.add(edges)[0]
        )
        self._hubs = self._find_hubs(self.edges, rows_per_vertex)

    def _along_edges(self, state: DataFrame, hops_left: int) -> DataFrame:
        non_hub_edges, hub_edges = self._usable_edges(
            NARROWED_HOPS if self._targets is None else min(hops_left, NARROWED_HOPS)
        )
        messages = state.join(non_hub_edges.hint("merge"), "src")
        if hub_edges is None:
            return messages
        replicated_state = self._at_hubs(state, "explode(sequence(0, shards - 1))")
        hub_messages = replicated_state.join(
            hub_edges.hint("merge"), ["src", "shard"]
        ).drop("shard")
        return messages.unionByName(
            hub_messages.coalesce(state.sparkSession.sparkContext.defaultParallelism)
        )

    def _usable_edges(self, hops_left: int) -> tuple[DataFrame, DataFrame | None]:
        """Return the non-hub edges and sharded hub edges (if any) that may reach a target in the remaining hops."""
        if hops_left not in self._usable:
            edges, hub_edges = self.edges, None
            if hops_left < NARROWED_HOPS:
                edges = self.near_targets(self._by_end, hops_left)
                edges = self._stored(
                    edges, "src", shuffle=not self._fills_files(edges.count())
                )
            if self._hubs is not None:
                hub_edges = self._stored(
                    self._at_hubs(edges, "int(pmod(xxhash64(id), shards))"),
                    "src",
                    "shard",
                )
                edges = hot_key_join(edges, self._hubs, "src", "left_anti")
            self._usable[hops_left] = edges, hub_edges
        return self._usable[hops_left]

    def _at_hubs(self, df: DataFrame, shard_sql: str) -> DataFrame:
        return (
            hot_key_join(df, self._hubs, "src")
            .withColumn("shard", expr(shard_sql))
            .drop("shards")
        )

    @cached_property
    def _crowded(self) -> DataFrame | None:
        """Vertices with high in-degree, i.e. the hubs of the reversed graph."""
        return self._find_hubs(
            self._by_end.selectExpr("id AS src"), self._rows_per_vertex
        )

    def _with_crowded(self, df: DataFrame) -> DataFrame:
        if self._crowded is None:
            return df.withColumn("crowded", lit(False))
        with_shard_counts = hot_key_join(df, self._crowded, {"id": "src"}, "left")
        return with_shard_counts.withColumn("crowded", isnotnull("shards")).drop(
            "shards"
        )

    def _fills_files(self, row_count: int) -> bool:
        return row_count >= MIN_ROWS_PER_FILE * self._partitions**2

    def _stored(self, df: DataFrame, *keys: str, shuffle: bool = True) -> DataFrame:
        table = self.table(*keys)
        self._own_tables.append(table)
        return table.add(table.dealt(df) if shuffle else df)[0]
