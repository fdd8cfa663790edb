"""Tests for read consistency and file cleanup in published and scratch tables."""

import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from kithgraph import PublishedTable, scratch
from kithgraph.session import run_concurrently
from kithgraph.sources.published import ReadBackError
from tests.support import simulate_new_run, create_df, rows_of, stop_after_renames


@pytest.fixture
def table(spark, tmp_path):
    return PublishedTable(spark, str(tmp_path / "table"))


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def read_with_external_readers(table):
    pyarrow_ids = sorted(pq.read_table(table.path)["id"].to_pylist())
    assert pyarrow_ids == collect_sorted_ids(table.spark.read.parquet(table.path))
    return pyarrow_ids


def list_parquet_files(table):
    return {file for file in Path(table.path).parent.rglob("*.parquet")}


def get_input_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_reading_unpublished_table_requires_schema(spark, table):
    with pytest.raises(FileNotFoundError, match="nothing is published"):
        table.read()
    empty_df = PublishedTable(spark, table.path, "id bigint").read()
    assert empty_df.dtypes == [("id", "bigint")] and empty_df.isEmpty()


def test_overwriting_table_from_itself_leaves_no_stale_files(spark, table):
    table.replace(spark.range(3))
    assert table.replace(table.read().selectExpr("id + 10 AS id"), verify=True) == 3
    assert (
        collect_sorted_ids(table.read())
        == read_with_external_readers(table)
        == [10, 11, 12]
    )
    assert {file.parent for file in list_parquet_files(table)} == {
        Path(table.path)
    } and not table.superseded_folders()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(0, 9, 1, 3).selectExpr(
                "IF(id = 8, raise_error('stopped'), id) AS id"
            )
        )
    assert collect_sorted_ids(table.read()) == [0, 1]


def test_failed_read_back_verification_prevents_publish(spark, table, monkeypatch):
    original_write = PublishedTable._write

    def write_and_delete_one_file(self, rows, folder, partition_by):
        original_write(self, rows, folder, partition_by)
        max(Path(folder).glob("*.parquet")).unlink()

    monkeypatch.setattr(PublishedTable, "_write", write_and_delete_one_file)
    with pytest.raises(ReadBackError):
        table.replace(spark.range(0, 5, 1, 2), verify=True)
    assert not table.exists()


def test_append_skips_existing_keys_and_preserves_existing_files(spark, table):
    table.append_new(spark.range(3), "id")
    initial_files = list_parquet_files(table)
    assert [table.append_new(spark.range(2, 5), "id") for _ in range(2)] == [2, 0]
    assert read_with_external_readers(table) == [
        0,
        1,
        2,
        3,
        4,
    ] and initial_files < list_parquet_files(table)


@pytest.mark.parametrize(
    "whole, renames",
    [(True, 0), (True, 1), *((False, renames) for renames in range(4))],
)
def test_interrupted_replace_is_atomic_per_directory(spark, table, renames, whole):
    df = spark.range(4).selectExpr("id", "id % 2 AS part")
    table.replace(df, ["part"])
    with stop_after_renames(renames):
        updated_df = df.selectExpr("id + 10 AS id", "part")
        (
            table.replace(updated_df, ["part"])
            if whole
            else table.replace_partitions(updated_df, "part", [0, 1])
        )
    # Each directory's commit point is the rename that moves its old version aside.
    expected = sorted(
        row_id + 10 * (renames > (0 if whole else 2 * (row_id % 2)))
        for row_id in range(4)
    )
    assert (
        collect_sorted_ids(table.read())
        == read_with_external_readers(table)
        == expected
    )


def test_replace_does_not_delete_unmanaged_files(spark, table):
    table.replace(spark.range(1))
    Path(table.path, "_notes.txt").write_text("not the table's")
    table.replace(spark.range(2))
    assert Path(*table.superseded_folders(), "old/_notes.txt").exists()


def test_replace_partitions_overwrites_only_listed_partitions(spark, table):
    days = [datetime.date(2026, 1, day) for day in (1, 2, 3)]
    table.replace_partitions(
        create_df(spark, list(zip(days, (1, 2, 3))), "day date, id int"), "day", days
    )
    table.replace_partitions(
        create_df(spark, [(days[1], 20)], "day date, id int"), "day", days[1:]
    )
    assert sorted(rows_of(table.read())) == [(days[0], 1), (days[1], 20)]
    assert read_with_external_readers(table) == [1, 20]


def test_files_from_previous_run_are_superseded_but_not_deleted(spark, table):
    table.replace(spark.range(1))
    with simulate_new_run():
        table.replace(spark.range(2))
        table.replace(spark.range(3))
    (superseded,) = table.superseded_folders()
    assert read_with_external_readers(table) == [0, 1, 2] and collect_sorted_ids(
        spark.read.parquet(f"{superseded}/old")
    ) == [0]


def test_replace_does_not_delete_preexisting_empty_directory(spark, table):
    Path(table.path).mkdir()
    table.replace(spark.range(2))
    (superseded,) = table.superseded_folders()
    assert (
        read_with_external_readers(table) == [0, 1] and Path(superseded, "old").is_dir()
    )


def test_replace_rejects_nonempty_unmanaged_directory(spark, table):
    spark.range(2).write.parquet(table.path)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(5))
    assert read_with_external_readers(table) == [0, 1]


def test_scratch_table_renew_keeps_only_latest_data(spark):
    scratch_table = scratch.ScratchTable(spark)
    initial_df, _ = scratch_table.renew(spark.range(2))
    initial_dir = get_input_dir(initial_df)
    scratch_table.renew(initial_df.selectExpr("id + 1 AS id"))
    assert (
        collect_sorted_ids(scratch_table.read()) == [1, 2] and not initial_dir.exists()
    )


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope():
        scoped_dfs = run_concurrently(
            spark,
            lambda: scratch.materialize(spark.range(2)),
            lambda: scratch.materialize(outer_df),
        )
        scoped_dirs = [get_input_dir(df) for df in scoped_dfs]
        assert all(
            path.exists() and scratch.shared_folder(spark).endswith(str(path.parent))
            for path in scoped_dirs
        )
    assert not any(path.exists() for path in scoped_dirs) and collect_sorted_ids(
        outer_df
    ) == [0]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
