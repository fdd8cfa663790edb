"""Erase people from the stored network as their opt-out and leaver notices arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kithgraph.functions.ids import explode_endpoints
from kithgraph.graph import PropertyGraph
from kithgraph.joins import hot_key_join
from kithgraph.operators.tables import union_all
from kithgraph.plans.network import read_network
from kithgraph.plans.privacy import (
    IS_ERASURE_NOTICE,
    get_erased_ids,
    find_rows_with_ids,
    warn_of_superseded_copies,
    drop_rows_with_ids,
)
from kithgraph.session import run_concurrently
from kithgraph.sources.keyed import BucketedTable
from kithgraph.sources.published import PublishedTable
from kithgraph.streaming.feeds import Feed

REGISTER_SCHEMA = (
    "vertex_id string, noticed_at timestamp_ntz, reason string, notice_count bigint, "
    "was_known boolean, edge_rows bigint"
)


class NetworkErasureStore:
    """Manages the ``net_vertices`` and ``net_edges`` tables and the ``erasure_register`` of IDs deleted from them.

    The register is derived from the ``notices`` log and the ``footprints`` table, which records whether each erased
    ID was a vertex in the snapshot and how many edge rows referenced it.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, snapshot: PropertyGraph
    ) -> None:
        self._spark = spark
        self._snapshot = snapshot
        self.vertices = BucketedTable(spark, f"{out_dir}/net_vertices", ["id"])
        self.edges = BucketedTable(spark, f"{out_dir}/net_edges", ["src", "dst"])
        self._notices = PublishedTable(spark, f"{out_dir}/notices")
        self._footprints = PublishedTable(spark, f"{out_dir}/footprints")
        self.register = PublishedTable(
            spark, f"{out_dir}/erasure_register", REGISTER_SCHEMA
        )
        if not (self.vertices.exists() and self.edges.exists()):
            run_concurrently(
                spark,
                lambda: self.vertices.replace(snapshot.vertices),
                lambda: self.edges.replace(snapshot.edges),
            )

    def enforce(self, vertex_events: DataFrame) -> None:
        """Delete all IDs with an erasure notice from the buckets that reference them, and update the register."""
        erased_ids = get_erased_ids(vertex_events)
        if not erased_ids.isEmpty():
            run_concurrently(
                self._spark,
                lambda: _erase(self.vertices, ["id"], erased_ids),
                lambda: _erase(self.edges, ["src", "dst"], erased_ids),
                lambda: self._record(
                    vertex_events.where(IS_ERASURE_NOTICE), erased_ids
                ),
            )
            warn_of_superseded_copies(self.vertices.table, self.edges.table)

    def _record(self, notices: DataFrame, erased_ids: DataFrame) -> None:
        self._footprints.append_new(_footprints(self._snapshot, erased_ids), "id")
        self._notices.append_new(
            notices.select("event_id", "event_time", "vertex_id", "kind").distinct(),
            "event_id",
        )
        entries = (
            self._notices.read()
            .groupBy(col("vertex_id").alias("id"))
            .agg(
                expr("min(struct(event_time, event_id, kind)) AS earliest"),
                expr("count(*) AS notice_count"),
            )
            .join(self._footprints.read(), "id", "left")
        )
        self.register.replace(
            entries.selectExpr(
                "id AS vertex_id",
                "earliest.event_time AS noticed_at",
                "earliest.kind AS reason",
                "notice_count",
                "coalesce(was_known, false) AS was_known",
                "coalesce(edge_rows, 0) AS edge_rows",
            )
        )


def stream_opt_out_enforcement(
    spark: SparkSession, data_dir: str, feed: Feed, out_dir: str
) -> DataFrame:
    """Apply erasure notices from a feed of vertex events to the stored network and return the erasure register."""
    store = NetworkErasureStore(spark, out_dir, read_network(spark, data_dir))
    feed.apply(
        spark,
        "vertex_events",
        f"{out_dir}/_progress/opt_out_enforcement",
        store.enforce,
    )
    return store.register.read()


def _erase(table: BucketedTable, id_columns: list[str], erased_ids: DataFrame) -> None:
    table.prune(
        find_rows_with_ids(table.read(), id_columns, erased_ids),
        lambda df: drop_rows_with_ids(df, id_columns, erased_ids),
    )


def _footprints(network: PropertyGraph, ids: DataFrame) -> DataFrame:
    references = [
        network.vertices.selectExpr("id", "true AS is_vertex"),
        network.edges.select(explode_endpoints()),
    ]
    return (
        hot_key_join(union_all(references), ids, "id", "left_semi")
        .groupBy("id")
        .agg(
            expr("count(is_vertex) > 0 AS was_known"),
            expr("count_if(is_vertex IS NULL) AS edge_rows"),
        )
    )
