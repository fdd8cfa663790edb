"""Incrementally aggregate monthly activity per contact pair from a stream of interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.plans.activity import aggregate_contacts, extract_contacts_without_dedup
from kithgraph.sources.published import PublishedTable
from kithgraph.streaming.feeds import Feed, each_batch
from kithgraph.streaming.logs import MonthlyLog, get_distinct_months, with_month

ACTIVITY_SCHEMA = "src string, dst string, month_start date, frequency bigint, last_at timestamp_ntz, meeting_minutes bigint"


def stream_tie_activity(spark: SparkSession, feed: Feed, out_dir: str) -> DataFrame:
    """Maintain ``tie_activity`` from a feed of interactions: frequency, recency and meeting time per pair and month.

    Processed interactions are logged next to the checkpoint, so executors keep no state between micro-batches. The log
    and the table are partitioned by month. Each batch reads and recomputes only the partitions it affects, so retries
    are idempotent. Late-arriving rows count towards their event month, with no lateness limit.
    """
    activity_table = PublishedTable(spark, f"{out_dir}/tie_activity", ACTIVITY_SCHEMA)
    interaction_log = MonthlyLog(
        spark, f"{out_dir}/_progress/seen_interactions", "interaction_id"
    )
    interactions = with_month(
        feed.rows(spark, "interactions").drop("subject"), "started_at"
    )

    def process_batch(batch: DataFrame) -> None:
        months = get_distinct_months(batch)
        interaction_log.enter(batch.dropDuplicates(["interaction_id"]), months)
        totals = aggregate_contacts(
            with_month(
                extract_contacts_without_dedup(interaction_log.read(months)),
                "started_at",
            ),
            "month_start",
        )
        activity_table.replace_partitions(
            totals.drop("meeting_count"), "month_start", months
        )

    feed.run(
        {f"{out_dir}/_progress/tie_activity": each_batch(interactions, process_batch)}
    )
    return activity_table.read()
