"""Helpers for writing test inputs, simulating failures and comparing results."""

import csv
import math
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kithgraph import PropertyGraph, PublishedTable
from kithgraph.sources import drafts
from kithgraph.sources.schemas import SCHEMAS
from kithgraph.sources.storage import StoragePath

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(rows, schema):
    fields = [
        (name, ARROW_TYPES[dtype])
        for name, dtype in (column.split() for column in schema.split(", "))
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_id_df(spark, ids):
    return create_df(spark, [(vertex,) for vertex in ids], "id string")


def create_graph(spark, edges, lone=()):
    """Build a graph from ``(src, dst, cost)`` edges and any additional vertex IDs in ``lone``."""
    ids = sorted({endpoint for edge in edges for endpoint in edge[:2]} | set(lone))
    return PropertyGraph(
        create_id_df(spark, ids),
        create_df(spark, edges, "src string, dst string, cost int"),
    )


def write_tables(data_dir, **tables):
    """Write every input table as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def write_csv_tables(data_dir, line_terminator="\r\n", **tables):
    """Write the given tables as CSV using the standard library writer."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        with open(f"{data_dir}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=line_terminator)
            writer.writerow(column.split()[0] for column in SCHEMAS[name].split(", "))
            writer.writerows(rows)
    return str(data_dir)


def deliver(feed_dir, table_name, rows):
    """Add a Parquet file to a feed directory, with a later modification time than all previous files."""
    Path(feed_dir).mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(feed_dir))
    path = f"{feed_dir}/{file_index:04d}.parquet"
    pq.write_table(create_arrow_table(rows, SCHEMAS[table_name]), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def read_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query over an input directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def rows_of(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a relative tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(rows_of(df), expected)


def run_checks_in_background(request, fixture_name, check):
    """Submit ``check`` to a thread pool with the parameters of every selected test that uses ``fixture_name``.

    Yield a function that waits for the result of one test case. On tables this small, job planning dominates
    query time, so running several queries concurrently is much faster.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if fixture_name in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=8)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def stop_before_commit(*tables):
    """Inject and expect a failure just before committing a table whose path ends with one of ``tables``."""

    def inject_failure(write_method):
        def wrapper(table, *args, **kwargs):
            if table.path.endswith(tables):
                raise RuntimeError("stopped by the test")
            return write_method(table, *args, **kwargs)

        return wrapper

    patches = {
        name: inject_failure(getattr(PublishedTable, name))
        for name in ("_replace", "append_new")
    }
    with mock.patch.multiple(PublishedTable, **patches), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def stop_after_renames(count):
    """Allow ``count`` file or directory renames, then inject and expect a failure on the next one."""
    original_rename = StoragePath.rename_to
    allowed_renames = iter(range(count))

    def fake_rename(*paths):
        if next(allowed_renames, None) is None:
            raise RuntimeError("stopped by the test")
        original_rename(*paths)

    with mock.patch.object(StoragePath, "rename_to", fake_rename), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def simulate_new_run():
    """Return a context manager that treats everything written so far as the output of a previous run."""
    return mock.patch.object(drafts, "_made_by_this_run", {})


def read_parquet_strings(directory, pattern="**/*.parquet"):
    """Return the distinct strings in the Parquet files under a directory, including hidden and superseded files."""
    tables = [pq.ParquetFile(file).read() for file in Path(directory).glob(pattern)]
    return {
        value
        for table in tables
        for row in table.to_pylist()
        for value in row.values()
        if isinstance(value, str)
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changed):
    """Temporarily override the Spark session configuration with the values in ``changed``."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _row_sort_key(row):
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other
