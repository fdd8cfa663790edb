"""Scheduled job that refreshes the sales warm-path table from the source feeds and exports changes for the CRM."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from kithgraph.graph import PropertyGraph
from kithgraph.operators.frontier import MAX_HOPS
from kithgraph.plans.introductions import PAIR_KEYS
from kithgraph.plans.network import (
    SNAPSHOT_DATE,
    read_network,
    ties,
    find_warmest_chains,
)
from kithgraph.plans.privacy import filter_usable_vertices
from kithgraph.plans.upkeep import edges_as_of, newest_records
from kithgraph.scratch import create_output_folder, scratch_scope
from kithgraph.sources.inputs import read_table
from kithgraph.sources.published import PublishedTable, publish

NEXT_RUN_DATE = datetime.date(2026, 4, 1)
COMPARISON_SCHEMA = (
    "staff_id string, customer_id string, run_date date, "
    "old_strength double, old_path array<string>, new_strength double, new_path array<string>"
)

_PATH_COLUMNS = [
    *PAIR_KEYS,
    "new_strength AS total_strength",
    "array_size(new_path) - 1 AS hops",
    "new_path AS path",
]


def scheduled_warm_path_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = NEXT_RUN_DATE,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Refresh the network as of ``run_date``, publish ``sales_paths``, and write that date's changes to ``crm_export``.

    Uses only events before ``run_date`` and people who pass the privacy filter. In a new output folder, the
    snapshot date is published first as a baseline. Returns each pair with its current and previous strength.
    """
    out_dir = out_dir or create_output_folder(spark)
    comparison = PublishedTable(spark, f"{out_dir}/path_comparison", COMPARISON_SCHEMA)
    sales_paths = PublishedTable(spark, f"{out_dir}/sales_paths")
    crm_export = PublishedTable(spark, f"{out_dir}/crm_export")
    last_run = comparison.read().select("run_date").first()
    if last_run and run_date < last_run.run_date:
        raise ValueError(f"{out_dir} has been brought beyond {run_date} already")
    if (
        last_run
        and not crm_export.folder.child(f"run_date={last_run.run_date}").exists()
    ):
        _export_changes(comparison.read(), last_run.run_date, crm_export)
    for as_of in sorted(
        {run_date if sales_paths.exists() else min(SNAPSHOT_DATE, run_date), run_date}
    ):
        with scratch_scope():
            graph = ties(_refresh_network(spark, data_dir, out_dir, as_of)).undirected()
            chains = find_warmest_chains(graph, "strength", max_hops)
            _publish_run(chains, as_of, comparison, crm_export, sales_paths)
    change_expr = """CASE
        WHEN old_strength IS NULL THEN 'added'
        WHEN new_strength IS NULL THEN 'removed'
        WHEN new_strength < old_strength THEN 'warmer'
        WHEN new_strength > old_strength THEN 'colder'
        ELSE 'same' END AS change"""
    return comparison.read().selectExpr(
        *PAIR_KEYS, "old_strength", "new_strength", change_expr, "new_path AS path"
    )


def _refresh_network(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: datetime.date
) -> PropertyGraph:
    snapshot = read_network(spark, data_dir)
    vertex_events = read_table(spark, data_dir, "vertex_events").where(
        col("event_time") < as_of
    )
    vertices = filter_usable_vertices(
        newest_records(snapshot.vertices, vertex_events), vertex_events
    ).select(snapshot.vertices.columns)
    vertices = publish(vertices, f"{out_dir}/mapped_vertices")
    edges = edges_as_of(
        PropertyGraph(vertices, snapshot.edges),
        read_table(spark, data_dir, "edge_events"),
        as_of,
    )
    return PropertyGraph(vertices, publish(edges, f"{out_dir}/mapped_edges"))


def _publish_run(
    chains: DataFrame,
    run_date: datetime.date,
    comparison: PublishedTable,
    crm_export: PublishedTable,
    sales_paths: PublishedTable,
) -> None:
    """Publish one run, writing the comparison of old and new paths first so that a restart uses the same baseline."""
    is_rerun = col("run_date") == run_date
    baseline_columns = [
        when(is_rerun, col(f"old_{name}"))
        .otherwise(col(f"new_{name}"))
        .alias(f"old_{name}")
        for name in ("strength", "path")
    ]
    previous_paths = (
        comparison.read()
        .select(*PAIR_KEYS, *baseline_columns)
        .where("old_strength IS NOT NULL")
    )
    current_paths = chains.selectExpr(
        *PAIR_KEYS, "total AS new_strength", "path AS new_path"
    )
    comparison.replace(
        previous_paths.join(current_paths, PAIR_KEYS, "full").withColumn(
            "run_date", lit(run_date)
        )
    )
    _export_changes(comparison.read(), run_date, crm_export)
    sales_paths.replace(
        comparison.read().where("new_path IS NOT NULL").selectExpr(*_PATH_COLUMNS),
        verify=True,
    )


def _export_changes(
    comparison_df: DataFrame, run_date: datetime.date, crm_export: PublishedTable
) -> None:
    action_expr = "CASE WHEN old_path IS NULL THEN 'add' WHEN new_path IS NULL THEN 'remove' ELSE 'replace' END AS action"
    changed_paths = comparison_df.where(
        "NOT (old_strength <=> new_strength AND old_path <=> new_path)"
    )
    crm_export.replace_partitions(
        changed_paths.selectExpr(action_expr, *_PATH_COLUMNS, "run_date"),
        "run_date",
        [run_date],
        verify=True,
    )
