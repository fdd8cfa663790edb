"""Tests for edge history with late-arriving events and repeated loads."""

import datetime

from pyspark.sql.functions import col, expr

from kithgraph.operators.tables import with_lag
from kithgraph.plans import history_sql
from kithgraph.plans.history import EdgeHistory
from kithgraph.plans.network import read_network
from kithgraph.sources.schemas import SCHEMAS
from tests.made_up import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    rows_of,
    stop_before_commit,
    write_tables,
)


def january_timestamp(day):
    return datetime.datetime(2026, 1, day)


def test_out_of_order_and_interrupted_loads_produce_same_history(
    spark, odd_dir, tmp_path
):
    history = EdgeHistory(spark, str(tmp_path))
    events = generate_edge_case_tables()["edge_events"]

    def load_events(rows):
        history.load(
            read_network(spark, odd_dir), create_df(spark, rows, SCHEMAS["edge_events"])
        )

    load_events(events[60:])
    with stop_before_commit("edge_history"):
        load_events(events[:70])
    load_events(events[:70])
    assert_matches_sql(history.periods.read(), odd_dir, history_sql.EDGE_HISTORY)


def test_noop_upsert_reopens_edge_after_late_arriving_delete(spark, tmp_path):
    vertices = [(name, "", "PERSON", None, None) for name in "ab"]
    data_dir = write_tables(
        tmp_path / "in",
        net_vertices=vertices,
        net_edges=[("b", "a", "BOARD", 2, None, None)],
    )
    history = EdgeHistory(spark, str(tmp_path))

    def load_and_get_periods(day, op):
        event = (
            day,
            january_timestamp(day),
            january_timestamp(30),
            "HR",
            op,
            "a",
            "b",
            "BOARD",
            2,
        )
        history.load(
            read_network(spark, data_dir),
            create_df(spark, [event], SCHEMAS["edge_events"]),
        )
        return rows_of(history.periods.read(), "valid_from", "valid_to")

    assert load_and_get_periods(9, "UPSERT") == [(None, None)]
    assert_same_rows(
        load_and_get_periods(5, "DELETE"),
        [(None, january_timestamp(5)), (january_timestamp(9), None)],
    )
    assert [history.as_of(january_timestamp(day)).count() for day in (4, 5, 8, 9)] == [
        1,
        0,
        0,
        1,
    ]


def test_lag_carries_across_bucket_boundaries(spark):
    df = spark.range(60).where("id % 7 < 3").selectExpr("id % 2 AS key", "id")
    result_df = with_lag(
        df, "before", col("id"), ["key"], expr("id DIV 9"), "id", descending=True
    )
    assert_same_rows(
        rows_of(result_df),
        rows_of(df.selectExpr("*", "lead(id) OVER (PARTITION BY key ORDER BY id)")),
    )
