"""Tie-strength features and reports based on the frequency, recency and duration of emails, calls and meetings."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    col,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    isnull,
    lit,
    percentile_approx,
    size,
    xxhash64,
)

from kithgraph.functions.ids import ordered_pair
from kithgraph.functions.sketches import repeatable_estimate
from kithgraph.functions.weights import STRONGEST_STRENGTH, WEAKEST_STRENGTH
from kithgraph.operators.buckets import choose_bucket_count
from kithgraph.plans.network import IS_PERSON, SNAPSHOT_DATE, read_network, ties
from kithgraph.scratch import BucketedScratchTable, materialize, create_output_folder
from kithgraph.sources.inputs import read_table
from kithgraph.sources.published import publish

FEATURES = ("frequency", "recency_days", "meeting_minutes")
BAND_PERCENTILES = (20, 40, 60, 80)
# 2 ** 14 HyperLogLog registers give the distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def extract_contacts(
    interactions: DataFrame, before: datetime.date | None = None, stored: bool = False
) -> DataFrame:
    """Return one row per interaction and organizer-attendee pair.

    Columns are ``interaction_id``, ``src`` and ``dst`` (with ``src < dst``), ``started_at`` and ``meeting_minutes``
    (null except for meetings). Redelivered interactions and repeated attendees are deduplicated. Attendees aren't
    paired with each other.

    Set ``stored`` if the result will be read more than once. The rows are then written to a table bucketed by
    ``interaction_id``, so deduplication needs no shuffle.
    """
    if before is not None:
        interactions = interactions.where(
            col("started_at") < lit(before).cast("timestamp_ntz")
        )
    df = extract_contacts_without_dedup(interactions)
    spark = interactions.sparkSession
    if stored:
        df, _ = BucketedScratchTable(
            spark, ["interaction_id"], choose_bucket_count(spark, interactions.count())
        ).add(df)
    return df.distinct()


def extract_contacts_without_dedup(interactions: DataFrame) -> DataFrame:
    """Extract contacts like ``extract_contacts``, but without a shuffle, for already deduplicated interactions."""
    minutes = expr(
        "IF(channel = 'MEETING', greatest(duration_min, 0), NULL) AS meeting_minutes"
    )
    attendees = _explode_attendees(
        interactions.withColumn("attendees", array_distinct("attendees"))
    )
    return attendees.select(
        "interaction_id", *ordered_pair("organizer", "attendee"), "started_at", minutes
    )


def aggregate_contacts(contacts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``frequency``, ``last_at``, ``meeting_count`` and ``meeting_minutes`` by pair and ``group_cols``."""
    return contacts.groupBy("src", "dst", *group_cols).agg(
        expr("count(*) AS frequency"),
        expr("max(started_at) AS last_at"),
        expr("count(meeting_minutes) AS meeting_count"),
        expr("coalesce(sum(meeting_minutes), 0) AS meeting_minutes"),
    )


def interaction_features(
    spark: SparkSession, data_dir: str, as_of: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute tie-strength features for each contact pair: frequency, recency and meeting time."""
    totals = aggregate_contacts(
        extract_contacts(read_table(spark, data_dir, "interactions"), before=as_of)
    )
    recency = datediff(lit(as_of), col("last_at").cast("date")).alias("recency_days")
    return totals.select(
        "src",
        "dst",
        "frequency",
        "last_at",
        recency,
        "meeting_count",
        "meeting_minutes",
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute approximate quintile cut points for each feature, giving one band per strength level."""
    probabilities = [percentile / 100 for percentile in BAND_PERCENTILES]
    summary = interaction_features(spark, data_dir, as_of).agg(
        count("*").alias("pair_count"),
        *(
            percentile_approx(col(name).cast("bigint"), probabilities).alias(name)
            for name in FEATURES
        ),
    )
    return (
        summary.unpivot("pair_count", list(FEATURES), "feature", "cut_points")
        .selectExpr(
            "feature", "pair_count", "posexplode(cut_points) AS (band, cut_point)"
        )
        .select(
            "feature",
            lit(list(BAND_PERCENTILES))[col("band")].alias("pct"),
            "pair_count",
            "cut_point",
        )
    )


def approx_distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contacts per organizer and quarter, so that mass mailers' ties can be down-weighted.

    Only one small HyperLogLog sketch per organizer, quarter and task is shuffled.
    """
    return (
        _explode_attendees(read_table(spark, data_dir, "interactions"))
        .groupBy(
            "organizer", expr("trunc(date(started_at), 'quarter') AS quarter_start")
        )
        .agg(hll_sketch_agg(xxhash64("attendee"), SKETCH_PRECISION).alias("sketch"))
        .select(
            "organizer",
            "quarter_start",
            repeatable_estimate("sketch").alias("contacts"),
        )
    )


def stale_strong_ties(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = SNAPSHOT_DATE,
    quiet_months: int = 12,
    strong: int = 2,
) -> DataFrame:
    """Find strong ties between people with no recent contact. These make paths look stronger than they are."""
    person_graph = (
        read_network(spark, data_dir)
        .filter_edges(col("strength") <= strong)
        .filter_vertices(IS_PERSON)
    )
    history = aggregate_contacts(
        extract_contacts(read_table(spark, data_dir, "interactions"), before=as_of)
    )
    return (
        ties(person_graph)
        .edges.join(history, ["src", "dst"], "left")
        .selectExpr(
            "src",
            "dst",
            "strength",
            "date(last_at) AS last_contact",
            "frequency AS past_contacts",
        )
        .fillna(0, ["past_contacts"])
        .where(
            isnull("last_contact")
            | (col("last_contact") < add_months(lit(as_of), -quiet_months))
        )
    )


def calendar_ties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_participants: int = 20,
) -> DataFrame:
    """Derive and publish ``calendar_edges`` and ``calendar_events`` from meeting co-attendance.

    A meeting with up to ``max_participants`` known participants produces an edge for every pair. A larger one
    becomes an event vertex linked to each participant, so edges grow linearly with attendance, not quadratically.
    The more meetings a pair shares, the stronger its tie. Returns the edges read back from the published table.
    """
    out_dir = out_dir or create_output_folder(spark)
    vertex_ids = read_table(spark, data_dir, "net_vertices").select("id")
    # Duplicate interactions are identical, so each collected set is bounded by the participants of one input row.
    meetings = materialize(
        read_table(spark, data_dir, "interactions")
        .where("channel = 'MEETING'")
        .selectExpr(
            "interaction_id",
            "date(started_at) AS day",
            "explode(array_append(coalesce(attendees, array()), organizer)) AS id",
        )
        .join(vertex_ids, "id", "left_semi")
        .groupBy("interaction_id", "day")
        .agg(expr("sort_array(collect_set(id)) AS people"))
        .withColumn("event", expr("concat('meeting:', interaction_id)"))
    )
    is_large = size("people") > max_participants
    pairwise_edges = (
        meetings.where(~is_large)
        .selectExpr("day", "people", "posexplode(people) AS (place, dst)")
        .selectExpr("explode(slice(people, 1, place)) AS src", "dst", "day")
    )
    event_edges = meetings.where(is_large).selectExpr(
        "explode(people) AS src", "event AS dst", "day"
    )
    edges = (
        pairwise_edges.union(event_edges)
        .groupBy("src", "dst")
        .agg(
            expr("'MET_AT' AS rel"),
            expr(
                f"int(greatest({WEAKEST_STRENGTH + 1} - count(*), {STRONGEST_STRENGTH})) AS strength"
            ),
            expr("count(*) AS meetings"),
            expr("max(day) AS last_met"),
        )
    )
    events = meetings.where(is_large).selectExpr(
        "event AS id",
        "concat('Meeting on ', day) AS name",
        "'EVENT' AS type",
        "string(NULL) AS priority",
        "string(NULL) AS organisation",
    )
    publish(events, f"{out_dir}/calendar_events")
    return publish(edges, f"{out_dir}/calendar_edges")


def _explode_attendees(interactions: DataFrame) -> DataFrame:
    return interactions.withColumn("attendee", explode("attendees")).where(
        "attendee <> organizer"
    )
