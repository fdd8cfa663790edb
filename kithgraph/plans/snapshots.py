"""A store of dated network snapshots, and the workflow that applies retention and erasure to it.

The store contains the ``vertices`` and ``edges`` tables, partitioned by ``snapshot_date``, and a ``catalogue`` of
each snapshot's row counts at write time.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from kithgraph.operators.tables import union_all
from kithgraph.plans.network import SNAPSHOT_DATE, read_network
from kithgraph.plans.privacy import (
    get_erased_ids,
    find_rows_with_ids,
    drop_rows_with_ids,
)
from kithgraph.plans.upkeep import edges_as_of
from kithgraph.scratch import create_output_folder
from kithgraph.session import run_concurrently
from kithgraph.sources.inputs import read_table
from kithgraph.sources.published import PublishedTable, ReadBackError, publish
from kithgraph.sources.schemas import SCHEMAS

# The columns that hold person ids in each snapshot table.
ID_COLUMNS = {"vertices": ["id"], "edges": ["src", "dst"]}
STORE_SCHEMAS = {
    "vertices": f"{SCHEMAS['net_vertices']}, snapshot_date date",
    "edges": "src string, dst string, rel string, strength int, updated_at timestamp_ntz, snapshot_date date",
    "catalogue": "snapshot_date date, table_name string, rows_before bigint",
}


class DeletionPendingError(RuntimeError):
    """Raised when the tables have been purged but ``folders`` still hold superseded copies from earlier runs."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            "delete these superseded folders and run the workflow again:\n"
            + "\n".join(folders)
        )
        self.folders = folders


def store_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_date: datetime.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the network as of the start of ``snapshot_date`` to the snapshot store, and return the catalogue."""
    out_dir = out_dir or create_output_folder(spark)
    network = read_network(spark, data_dir)
    edges = edges_as_of(
        network, read_table(spark, data_dir, "edge_events"), snapshot_date
    )

    def write_partition(name: str, df: DataFrame) -> tuple[datetime.date, str, int]:
        partition_df = df.withColumn("snapshot_date", lit(snapshot_date))
        row_count = _table(spark, out_dir, name).replace_partitions(
            partition_df, "snapshot_date", [snapshot_date]
        )
        return snapshot_date, name, row_count

    entries = run_concurrently(
        spark,
        partial(write_partition, "vertices", network.vertices),
        partial(write_partition, "edges", edges),
    )
    catalogue = _table(spark, out_dir, "catalogue")
    entries_df = spark.createDataFrame(entries, STORE_SCHEMAS["catalogue"])
    catalogue.replace_partitions(entries_df, "snapshot_date", [snapshot_date])
    return catalogue.read()


def snapshot_deletion_workflow(
    spark: SparkSession, data_dir: str, out_dir: str, keep: int = 2
) -> DataFrame:
    """Retain only the latest ``keep`` snapshots, remove people who opted out or left, and verify the erasure.

    Returns the ``deletion_record``, which holds only counts and is written once no file contains a deleted row.
    The library only deletes files written by the current run. Files from earlier runs are detached from the tables
    and listed in a ``DeletionPendingError`` for the storage administrator. The workflow is safe to rerun at any point.
    """
    if keep < 0:
        raise ValueError("keep must not be negative")
    if not _table(spark, out_dir, "catalogue").exists():
        raise FileNotFoundError(f"{out_dir} holds no store of snapshots")
    catalogue = _table(spark, out_dir, "catalogue").read()
    dates = sorted(
        (row[0] for row in catalogue.select("snapshot_date").distinct().collect()),
        reverse=True,
    )
    erased_ids = get_erased_ids(read_table(spark, data_dir, "vertex_events"))
    tables = {name: _table(spark, out_dir, name) for name in ID_COLUMNS}
    run_concurrently(
        spark,
        *(
            partial(_purge, tables[name], ID_COLUMNS[name], dates[:keep], erased_ids)
            for name in tables
        ),
    )
    if pending_folders := [
        folder for table in tables.values() for folder in table.superseded_folders()
    ]:
        raise DeletionPendingError(pending_folders)

    remaining_rows = union_all(
        table.read().withColumn("table_name", lit(name))
        for name, table in tables.items()
    )
    join_keys = ["snapshot_date", "table_name"]
    row_counts = catalogue.join(
        remaining_rows.groupBy(join_keys).agg(count("*").alias("rows_on_disk")),
        join_keys,
        "left",
    ).fillna(0)
    deleted_count = expr("rows_before - rows_on_disk")
    is_retained = col("snapshot_date").isin(dates[:keep])
    deletion_record = row_counts.select(
        *join_keys,
        "rows_before",
        when(is_retained, 0).otherwise(deleted_count).alias("rows_expired"),
        when(is_retained, deleted_count).otherwise(0).alias("rows_erased"),
        "rows_on_disk",
    )
    return publish(deletion_record, f"{out_dir}/snapshots/deletion_record")


def _purge(
    table: PublishedTable,
    id_columns: list[str],
    kept: list[datetime.date],
    erased: DataFrame,
) -> None:
    # Read the dates from the table rather than the catalogue so that partially written snapshots also expire.
    expired_dates = [
        row[0]
        for row in table.read().select("snapshot_date").distinct().collect()
        if row[0] not in kept
    ]
    retained_rows = table.read().where(col("snapshot_date").isin(kept))
    affected_dates = [
        row[0]
        for row in find_rows_with_ids(retained_rows, id_columns, erased)
        .select("snapshot_date")
        .distinct()
        .collect()
    ]
    cleaned_rows = drop_rows_with_ids(
        retained_rows.where(col("snapshot_date").isin(affected_dates)),
        id_columns,
        erased,
    )
    table.replace_partitions(
        cleaned_rows, "snapshot_date", expired_dates + affected_dates
    )
    if violation_count := find_rows_with_ids(table.read(), id_columns, erased).count():
        raise ReadBackError(
            f"{table.path} still names erased ids {violation_count} times"
        )


def _table(spark: SparkSession, out_dir: str, name: str) -> PublishedTable:
    return PublishedTable(spark, f"{out_dir}/snapshots/{name}", STORE_SCHEMAS[name])
