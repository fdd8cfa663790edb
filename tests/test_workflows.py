"""Tests for the on-disk outputs of the scheduled warm-path job and the deletion workflow, including interrupted runs."""

import datetime

import pyarrow.parquet as pq
import pytest

from kithgraph.plans import scheduled, snapshots
from tests.support import (
    simulate_new_run,
    assert_same_rows,
    rows_of,
    stop_before_commit,
    read_parquet_strings,
    write_tables,
)

FEBRUARY = datetime.date(2026, 2, 1)
MARCH = datetime.date(2026, 3, 1)


def at(month, day):
    return datetime.datetime(2026, month, day)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write input tables in which three staff members are connected to a key customer.

    In January, one connection gets warmer, one staff member leaves, and a fourth connects to the customer.
    """
    staff = ["ann", "bo", "cy", "di"]
    consents = [
        (n, datetime.datetime(2025, 1, 1), name, "CONSENT", *[None] * 4)
        for n, name in enumerate(staff)
    ]
    return write_tables(
        tmp_path_factory.mktemp("workflows"),
        net_vertices=[(name, "", "STAFF", None, None) for name in staff]
        + [("key", "", "CUSTOMER", "KEY", None)],
        net_edges=[(name, "key", "BOARD", 3, None, None) for name in staff[:3]],
        vertex_events=[*consents, (9, at(1, 20), "bo", "LEFT", *[None] * 4)],
        edge_events=[
            (1, at(1, 10), at(1, 10), "CRM", "UPSERT", "key", "ann", "BOARD", 1),
            (2, at(1, 11), at(1, 11), "CRM", "UPSERT", "di", "key", "FRIEND", 5),
            (3, at(2, 1), at(2, 1), "CRM", "DELETE", "cy", "key", "BOARD", None),
        ],
    )


def read_sorted_rows(path, *columns):
    return sorted(
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns)).to_pylist()
    )


def test_warm_path_job_is_idempotent_after_interruption(spark, data_dir, tmp_path):
    def run_job(run_date):
        return scheduled.scheduled_warm_path_job(
            spark, data_dir, str(tmp_path), run_date, max_hops=2
        )

    run_job(scheduled.SNAPSHOT_DATE)
    with stop_before_commit("sales_paths"):
        run_job(FEBRUARY)
    assert read_sorted_rows(tmp_path / "sales_paths", "staff_id") == [
        ("ann",),
        ("bo",),
        ("cy",),
    ]
    for _ in range(2):
        changes = dict(rows_of(run_job(FEBRUARY), "staff_id", "change"))
        assert changes == {
            "ann": "warmer",
            "bo": "removed",
            "cy": "same",
            "di": "added",
        }
        assert read_sorted_rows(
            tmp_path / "sales_paths", "staff_id", "total_strength"
        ) == [("ann", 1), ("cy", 3), ("di", 5)]
        export_rows = read_sorted_rows(
            tmp_path / f"crm_export/run_date={FEBRUARY}", "staff_id", "action"
        )
        assert export_rows == [("ann", "replace"), ("bo", "remove"), ("di", "add")]
    with pytest.raises(ValueError, match="beyond"):
        run_job(scheduled.SNAPSHOT_DATE)


def test_deletion_completes_after_interruption_and_preserves_unmanaged_files(
    spark, data_dir, tmp_path
):
    for snapshot_date in (snapshots.SNAPSHOT_DATE, FEBRUARY, MARCH):
        snapshots.store_snapshot(spark, data_dir, str(tmp_path), snapshot_date)
    (tmp_path / "snapshots/notes.txt").write_text("not the store's")
    with stop_before_commit("edges"):
        snapshots.snapshot_deletion_workflow(spark, data_dir, str(tmp_path))
    expected = [
        (snapshots.SNAPSHOT_DATE, "vertices", 5, 5, 0, 0),
        (snapshots.SNAPSHOT_DATE, "edges", 3, 3, 0, 0),
    ]
    expected += [(FEBRUARY, "vertices", 5, 0, 1, 4), (FEBRUARY, "edges", 4, 0, 1, 3)]
    expected += [(MARCH, "vertices", 5, 0, 1, 4), (MARCH, "edges", 3, 0, 1, 2)]
    for _ in range(2):
        assert_same_rows(
            rows_of(
                snapshots.snapshot_deletion_workflow(spark, data_dir, str(tmp_path))
            ),
            expected,
        )
    assert "ann" in read_parquet_strings(tmp_path) and "bo" not in read_parquet_strings(
        tmp_path
    )
    parquet_files = [
        file
        for name in snapshots.ID_COLUMNS
        for file in tmp_path.glob(f"snapshots/*{name}*/**/*.parquet")
    ]
    assert sum(pq.read_metadata(file).num_rows for file in parquet_files) == sum(
        row[-1] for row in expected
    )
    assert (tmp_path / "snapshots/notes.txt").exists()


def test_copies_from_previous_run_are_reported_and_deletion_is_not_recorded(
    spark, data_dir, tmp_path
):
    snapshots.store_snapshot(spark, data_dir, str(tmp_path))
    with simulate_new_run(), pytest.raises(snapshots.DeletionPendingError) as exc_info:
        snapshots.snapshot_deletion_workflow(spark, data_dir, str(tmp_path))
    assert all(
        "bo" not in read_parquet_strings(tmp_path / "snapshots" / name)
        for name in snapshots.ID_COLUMNS
    )
    assert len(exc_info.value.folders) == 2 and all(
        "bo" in read_parquet_strings(folder) for folder in exc_info.value.folders
    )
    assert not (tmp_path / "snapshots/deletion_record").exists()
