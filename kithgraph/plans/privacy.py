"""Privacy jobs for the network: consent filtering, erasure requests and data retention."""

from __future__ import annotations

import datetime
import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
)

from kithgraph.functions.ids import explode_endpoints
from kithgraph.graph import PropertyGraph
from kithgraph.joins import hot_key_join
from kithgraph.operators.frontier import MAX_HOPS
from kithgraph.operators.quality import with_known_ends
from kithgraph.operators.tables import first_per_key, aggregate_prior_events, union_all
from kithgraph.operators.vectors import distances
from kithgraph.plans.network import (
    IS_CUSTOMER,
    IS_KEY_CUSTOMER,
    IS_STAFF,
    SNAPSHOT_DATE,
    to_staff_paths,
    read_network,
    read_ties,
    ties,
    find_warmest_chains,
)
from kithgraph.scratch import materialize, create_output_folder
from kithgraph.session import run_concurrently
from kithgraph.sources.inputs import read_table
from kithgraph.sources.published import PublishedTable, ReadBackError, publish

log = logging.getLogger(__name__)

IS_ERASURE_NOTICE = "kind IN ('OPT_OUT', 'LEFT')"
RETENTION_YEARS = 5


def get_erased_ids(vertex_events: DataFrame) -> DataFrame:
    """Return the ``id`` of everyone who ever opted out or left. Later consent does not restore erased data."""
    return materialize(
        vertex_events.where(IS_ERASURE_NOTICE).selectExpr("vertex_id AS id").distinct()
    )


def filter_consenting_vertices(
    vertices: DataFrame, vertex_events: DataFrame
) -> DataFrame:
    """Return vertices whose latest privacy notice is a consent, plus non-staff vertices with no notice."""
    notices = vertex_events.where(f"kind = 'CONSENT' OR {IS_ERASURE_NOTICE}")
    latest_notices = first_per_key(
        notices, ["vertex_id"], [desc("event_time"), desc("event_id")]
    )
    return (
        vertices.join(
            latest_notices.selectExpr("vertex_id AS id", "kind AS state"), "id", "left"
        )
        .where(f"state = 'CONSENT' OR (state IS NULL AND NOT {IS_STAFF})")
        .drop("state")
    )


def filter_usable_vertices(vertices: DataFrame, vertex_events: DataFrame) -> DataFrame:
    """Return vertices that never opted out or left, excluding staff who never consented."""
    privacy_flags = vertex_events.groupBy(col("vertex_id").alias("id")).agg(
        expr(f"any({IS_ERASURE_NOTICE}) AS is_erased"),
        expr("any(kind = 'CONSENT') AS has_consented"),
    )
    is_usable = f"is_erased IS NOT TRUE AND (has_consented OR NOT {IS_STAFF})"
    return (
        vertices.join(privacy_flags, "id", "left")
        .where(is_usable)
        .select(vertices.columns)
    )


def find_rows_with_ids(
    df: DataFrame, id_columns: list[str], ids: DataFrame
) -> DataFrame:
    """Return rows where any of ``id_columns`` matches an ``id`` in ``ids``, once per matching column."""
    exploded = df.withColumn("mention", explode(array(*id_columns)))
    return hot_key_join(exploded, ids, {"mention": "id"}, "left_semi").drop("mention")


def drop_rows_with_ids(
    df: DataFrame, id_columns: list[str], ids: DataFrame
) -> DataFrame:
    """Drop rows where any of ``id_columns`` matches an ``id`` in ``ids``."""
    for column in id_columns:
        df = hot_key_join(df, ids, {column: "id"}, "left_anti")
    return df


def warn_of_superseded_copies(*tables: PublishedTable) -> None:
    """Log a warning listing folders from earlier runs that may still contain erased ids."""
    if folders := [folder for table in tables for folder in table.superseded_folders()]:
        log.warning(
            "the erasure is complete only once these folders are deleted: %s",
            ", ".join(folders),
        )


def is_retained(as_of: datetime.date, years: int) -> Column:
    """Return a predicate for edge rows confirmed within the retention period."""
    return col("confirmed_on") >= add_months(lit(as_of), -12 * years)


def erase_from_interactions(
    interactions: DataFrame, erased_ids: DataFrame
) -> DataFrame:
    """Drop interactions organised by an erased id and remove erased ids from the remaining attendee lists.

    Adds an ``edited`` column that flags rows with an attendee removed. Each row is joined only to the erased
    ids in its own attendee list, so the full set of erased ids can be arbitrarily large.
    """
    erased_attendees = (
        interactions.selectExpr("interaction_id", "explode(attendees) AS id")
        .join(erased_ids, "id", "left_semi")
        .groupBy("interaction_id")
        .agg(collect_set("id").alias("leavers"))
    )
    return (
        hot_key_join(interactions, erased_ids, {"organizer": "id"}, "left_anti")
        .join(materialize(erased_attendees), "interaction_id", "left")
        .withColumn(
            "attendees",
            expr("filter(attendees, id -> array_contains(leavers, id) IS NOT TRUE)"),
        )
        .selectExpr(*interactions.columns, "leavers IS NOT NULL AS edited")
    )


def consented_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the network, excluding staff without explicit consent and anyone who has opted out or left.

    Each vertex's latest privacy notice determines its consent status. Writes ``consented_vertices`` and
    ``consented_ties``, and returns the ties read back from storage.
    """
    out_dir = out_dir or create_output_folder(spark)
    network = read_network(spark, data_dir)
    consenting_vertices = filter_consenting_vertices(
        network.vertices, read_table(spark, data_dir, "vertex_events")
    )
    vertices = publish(consenting_vertices, f"{out_dir}/consented_vertices")
    return publish(
        ties(PropertyGraph(vertices, network.edges)).edges, f"{out_dir}/consented_ties"
    )


def consent_breach_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people referenced by a request after they opted out or left or, for staff, before they consented.

    Each request is checked against the latest notice as of the request time. Later notices do not affect the result.
    """
    columns = [
        "request_id",
        "requester_id",
        "requested_at",
        "staff_id",
        "customer_id",
        "tried_chain",
    ]
    requests = read_table(spark, data_dir, "intro_requests").select(columns).distinct()
    ids_expr = (
        "array_union(array(staff_id, customer_id), coalesce(tried_chain, array()))"
    )
    participants = materialize(
        requests.selectExpr(*columns[:-1], f"explode({ids_expr}) AS id").where(
            "id IS NOT NULL"
        )
    )
    # Notices take effect immediately, so shift them back 1 microsecond to precede requests with the same timestamp.
    notices = (
        read_table(spark, data_dir, "vertex_events")
        .where(f"kind = 'CONSENT' OR {IS_ERASURE_NOTICE}")
        .selectExpr(
            "vertex_id AS id",
            "event_time - INTERVAL 1 MICROSECOND AS requested_at",
            "struct(event_time, event_id, kind) AS notice",
        )
    )
    staff = (
        read_table(spark, data_dir, "net_vertices")
        .where(IS_STAFF)
        .selectExpr("id", "true AS is_staff")
    )
    consent_status = hot_key_join(
        aggregate_prior_events(
            participants, notices, ["id"], "requested_at", {"notice": "max"}
        ),
        staff,
        "id",
        "left",
    )
    reason_expr = """CASE
        WHEN notice.kind = 'OPT_OUT' THEN 'opted_out'
        WHEN notice.kind = 'LEFT' THEN 'left'
        WHEN notice IS NULL AND is_staff THEN 'no_consent' END AS reason"""
    role_expr = "CASE id WHEN staff_id THEN 'staff' WHEN customer_id THEN 'customer' ELSE 'chain' END AS named_as"
    output_columns = [
        "request_id",
        "id",
        "requester_id",
        "requested_at",
        role_expr,
        reason_expr,
        "notice.event_time AS notice_at",
    ]
    return consent_status.selectExpr(*output_columns).where("reason IS NOT NULL")


def opt_out_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the network and interaction log without the people who opted out or left.

    Verifies that the published tables contain no erased ids, then returns row counts per table for auditing.
    """
    out_dir = out_dir or create_output_folder(spark)
    erased_ids = get_erased_ids(read_table(spark, data_dir, "vertex_events"))
    remaining_graph = read_network(spark, data_dir).without(erased_ids)
    interactions = erase_from_interactions(
        read_table(spark, data_dir, "interactions"), erased_ids
    )
    cleaned_tables = {
        "net_vertices": remaining_graph.vertices,
        "net_edges": remaining_graph.edges,
        "interactions": interactions.drop("edited"),
    }
    write_tasks = [
        partial(publish, df, f"{out_dir}/{name}") for name, df in cleaned_tables.items()
    ]
    published_tables = dict(zip(cleaned_tables, run_concurrently(spark, *write_tasks)))
    _verify_erasure(erased_ids, **published_tables)
    warn_of_superseded_copies(
        *(PublishedTable(spark, f"{out_dir}/{name}") for name in published_tables)
    )

    def count_rows(name: str, df: DataFrame, metric: str) -> DataFrame:
        return df.selectExpr(f"'{name}' AS table_name", f"count(*) AS {metric}")

    counts = [
        *(
            count_rows(name, read_table(spark, data_dir, name), "before")
            for name in published_tables
        ),
        *(count_rows(name, df, "after") for name, df in published_tables.items()),
        count_rows("interactions", interactions.where("edited"), "edited"),
    ]
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(
            expr("sum(before) AS rows_before"),
            expr("sum(before) - sum(after) AS rows_deleted"),
            expr("coalesce(sum(edited), 0) AS rows_edited"),
            expr("sum(after) AS rows_after"),
        )
    )


def opt_out_path_impact(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Find introduction paths that are weakened or lost when the people who opted out or left are removed."""
    erased_ids = get_erased_ids(read_table(spark, data_dir, "vertex_events"))
    tie_graph = read_ties(spark, data_dir)
    graph = tie_graph.with_edges(
        with_known_ends(tie_graph.edges, erased_ids).selectExpr(
            "src", "dst", "strength", "src_known OR dst_known AS erased"
        )
    ).undirected()
    remaining_graph = tie_graph.without(erased_ids)
    costs = {"before": "strength", "after": "IF(erased, NULL, strength)"}
    path_costs = distances(
        graph,
        remaining_graph.ids(IS_KEY_CUSTOMER),
        costs,
        remaining_graph.ids(IS_STAFF),
        max_hops,
    )
    return to_staff_paths(path_costs.where("after IS DISTINCT FROM before")).selectExpr(
        "staff_id",
        "customer_id",
        "double(before) AS strength_before",
        "double(after) AS strength_after",
        "IF(after IS NULL, 'lost', 'colder') AS impact",
    )


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime.date = SNAPSHOT_DATE,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Publish the network, dropping edges not confirmed within the retention period and isolated external contacts.

    Staff and customers are always retained. Writes ``retained_vertices`` and ``retained_edges``, and returns the
    vertices that lose an edge row or are dropped.
    """
    out_dir = out_dir or create_output_folder(spark)
    network = read_network(spark, data_dir)
    recent_graph = network.filter_edges(is_retained(as_of, years))
    retained_edges = publish(recent_graph.closed().edges, f"{out_dir}/retained_edges")
    endpoints = [
        network.edges.select(explode_endpoints()),
        retained_edges.select(explode_endpoints(), lit(True).alias("kept")),
    ]
    edge_counts = (
        union_all(endpoints)
        .groupBy("id")
        .agg(
            expr("count_if(kept IS NULL) AS rows_before"),
            expr("count(kept) AS rows_kept"),
        )
    )
    flagged_vertices = materialize(
        network.vertices.join(edge_counts, "id", "left")
        .fillna(0, ["rows_before", "rows_kept"])
        .withColumn("retained", expr(f"{IS_STAFF} OR {IS_CUSTOMER} OR rows_kept > 0"))
    )
    publish(
        flagged_vertices.where("retained").select(network.vertices.columns),
        f"{out_dir}/retained_vertices",
    )
    return flagged_vertices.where("NOT retained OR rows_kept < rows_before").select(
        "id", "rows_before", "rows_kept", "retained"
    )


def permitted_introductions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = SNAPSHOT_DATE,
    years: int = RETENTION_YEARS,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return the warmest introduction chains after applying the consent, erasure and retention rules."""
    network = read_network(spark, data_dir)
    events = read_table(spark, data_dir, "vertex_events")
    vertices = filter_consenting_vertices(network.vertices, events).join(
        get_erased_ids(events), "id", "left_anti"
    )
    permitted_graph = PropertyGraph(
        materialize(vertices), network.edges.where(is_retained(as_of, years))
    )
    chains = find_warmest_chains(
        ties(permitted_graph).undirected(), "strength", max_hops
    )
    return chains.selectExpr(
        "staff_id", "customer_id", "total AS total_strength", "hops", "path"
    )


def _verify_erasure(
    erased_ids: DataFrame,
    net_vertices: DataFrame,
    net_edges: DataFrame,
    interactions: DataFrame,
) -> None:
    referenced_ids = [
        net_vertices.select("id"),
        net_edges.select(explode_endpoints()),
        interactions.selectExpr(
            "explode(array_append(coalesce(attendees, array()), organizer)) AS id"
        ),
    ]
    violation_count = (
        union_all(referenced_ids).join(erased_ids, "id", "left_semi").count()
    )
    if violation_count:
        raise ReadBackError(f"erased ids are still named {violation_count} times")
