"""Edge history stored as validity periods (SCD Type 2) for point-in-time queries of the network."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct

from kithgraph.graph import PropertyGraph
from kithgraph.operators.tables import with_lag
from kithgraph.plans.network import read_network
from kithgraph.plans.upkeep import (
    EDGE_KEY,
    checked_events,
    event_versions,
    snapshot_versions,
)
from kithgraph.scratch import materialize, create_output_folder, scratch_scope
from kithgraph.sources.inputs import read_table
from kithgraph.sources.keyed import BucketedTable

_EPOCH_HOUR_EXPR = "bigint(unix_date(date(event_time))) * 24 + hour(event_time)"


class EdgeHistory:
    """Maintains the ``edge_history`` table and the ``edge_moments`` table it is derived from.

    Validity periods omit events that leave the strength unchanged, but a late-arriving earlier event can turn such
    a no-op into a change. ``edge_moments`` therefore keeps the event with the highest id per edge and timestamp.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._moments = BucketedTable(spark, f"{out_dir}/edge_moments", EDGE_KEY)
        self.periods = BucketedTable(spark, f"{out_dir}/edge_history", EDGE_KEY)

    def load(self, snapshot: PropertyGraph, events: DataFrame) -> None:
        """Merge events, including late and duplicate ones, into the history. The snapshot seeds the initial load.

        Only edges referenced by the events are recomputed. Rerun an interrupted load to complete it.
        """
        with scratch_scope():
            versions = materialize(
                event_versions(checked_events(events, snapshot.vertices)).drop(
                    "received_at"
                )
            )
            is_initial = not self.periods.exists()
            existing = (
                snapshot_versions(snapshot)
                if is_initial
                else self._moments.rows_of(versions.select(EDGE_KEY))
            )
            grouped = existing.unionByName(versions).groupBy(*EDGE_KEY, "event_time")
            latest_events = grouped.agg(expr("max(struct(event_id, strength)) AS last"))
            merged_versions = materialize(
                latest_events.select(*EDGE_KEY, "event_time", "last.*")
            )
            self._moments.upsert(merged_versions, EDGE_KEY)
            self.periods.upsert(
                build_validity_periods(merged_versions),
                EDGE_KEY,
                unless="strength IS NULL",
            )

    def as_of(self, timestamp: datetime.datetime) -> DataFrame:
        """Return the edges valid at a UTC ``timestamp``, with their ``strength``."""
        as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
        not_expired = isnull("valid_to") | (col("valid_to") > as_of_ts)
        return (
            self.periods.read()
            .where(has_started & not_expired)
            .select(*EDGE_KEY, "strength")
        )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Collapse edge versions into validity periods of constant ``strength``; null strength means the edge is absent."""
    hour = expr(_EPOCH_HOUR_EXPR)
    lagged = with_lag(
        versions, "before", struct("strength"), EDGE_KEY, hour, "event_time"
    )
    changes = materialize(
        lagged.where("NOT before <=> struct(strength)").drop("before")
    )
    periods = with_lag(
        changes,
        "valid_to",
        col("event_time"),
        EDGE_KEY,
        hour,
        "event_time",
        descending=True,
    )
    return periods.selectExpr(
        *EDGE_KEY, "event_time AS valid_from", "valid_to", "strength"
    )


def edge_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the ``edge_history`` table from the edge events and return each edge's periods of constant strength.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means the period is unbounded on that side.
    """
    history = EdgeHistory(spark, out_dir or create_output_folder(spark))
    history.load(
        read_network(spark, data_dir), read_table(spark, data_dir, "edge_events")
    )
    return history.periods.read()
