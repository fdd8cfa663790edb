"""Tests for the persisted outputs and idempotency of the maintenance, privacy and audit jobs."""

import datetime

import pytest

from kithgraph import PublishedTable
from kithgraph.plans import activity, privacy
from kithgraph.sources.inputs import read_table
from kithgraph.sources.published import ReadBackError
from tests.made_up import generate_edge_case_tables
from tests.support import assert_same_rows, rows_of, write_tables

INPUT_TABLES = generate_edge_case_tables()


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def stored(spark, out_dir):
    return lambda name: rows_of(PublishedTable(spark, f"{out_dir}/{name}").read())


def test_large_meeting_becomes_event_vertex(spark, tmp_path, out_dir, stored):
    people = [f"p{number:02d}" for number in range(21)]
    start_time = datetime.datetime(2025, 3, 4, 9)
    meetings = [
        (
            size,
            start_time,
            "MEETING",
            people[0],
            [*people[:size], None, "ghost"],
            30,
            None,
        )
        for size in (20, 21)
    ]
    vertices = [(person, "", "PERSON", None, None) for person in people]
    edges = activity.calendar_ties(
        spark,
        write_tables(tmp_path, net_vertices=vertices, interactions=meetings),
        out_dir,
    )
    assert (
        edges.where("dst LIKE 'p%'").count(),
        edges.where("dst = 'meeting:21'").count(),
    ) == (190, 21)
    assert stored("calendar_events") == [
        ("meeting:21", "Meeting on 2025-03-04", "EVENT", None, None)
    ]


def test_consented_edges_reference_only_consented_vertices(
    spark, odd_dir, out_dir, stored
):
    edges = rows_of(privacy.consented_network(spark, odd_dir, out_dir))
    assert {endpoint for edge in edges for endpoint in edge[:2]} <= {
        row[0] for row in stored("consented_vertices")
    }
    assert set(stored("consented_vertices")) < set(INPUT_TABLES["net_vertices"])


def test_erasure_preserves_attendee_order_and_is_idempotent(
    spark, odd_dir, tmp_path, out_dir, stored
):
    privacy.opt_out_erasure(spark, odd_dir, out_dir)
    erased_ids = {
        row[2] for row in INPUT_TABLES["vertex_events"] if row[3] in ("OPT_OUT", "LEFT")
    }
    expected = [
        (
            *row[:4],
            row[4] and [attendee for attendee in row[4] if attendee not in erased_ids],
            *row[5:],
        )
        for row in INPUT_TABLES["interactions"]
        if row[3] not in erased_ids
    ]
    assert_same_rows(stored("interactions"), expected)

    cleaned_tables = {
        name: stored(name) for name in ("net_vertices", "net_edges", "interactions")
    }
    rerun_report = privacy.opt_out_erasure(
        spark, write_tables(tmp_path / "cleaned", **(INPUT_TABLES | cleaned_tables))
    )
    assert rows_of(rerun_report, "rows_deleted", "rows_edited") == [(0, 0)] * 3


def test_incomplete_erasure_raises_read_back_error(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(privacy, "erase_from_interactions", lambda df, erased_ids: df)
    with pytest.raises(ReadBackError, match="still named"):
        privacy.opt_out_erasure(spark, odd_dir)


def test_retention_purge_is_idempotent(spark, odd_dir, tmp_path, out_dir, stored):
    assert not privacy.retention_purge(spark, odd_dir, out_dir).isEmpty()
    purged_dir = write_tables(
        tmp_path,
        net_vertices=stored("retained_vertices"),
        net_edges=stored("retained_edges"),
    )
    assert privacy.retention_purge(spark, purged_dir).isEmpty()
