"""End-to-end tests on a 17-vertex network with known, unique optimal paths."""

import datetime
import math

import pytest

from kithgraph import PublishedTable
from kithgraph.plans import introductions, structure
from tests.support import rows_of, write_tables

# The 24 undirected edges: endpoints, relationship type and strength.
EDGE_SPEC = """
s1 p1 COLLEAGUE 1, s1 p2 ALUMNI 2, s1 o1 ALUMNI 2, s2 p3 FRIEND 1, s2 p4 EX_COLLEAGUE 2, s2 o2 EX_COLLEAGUE 2,
s3 p5 MET_AT 3, s3 o3 MET_AT 3, p1 p6 COLLEAGUE 1, p2 o1 ALUMNI 2, p2 p7 FRIEND 2, p3 o2 EX_COLLEAGUE 2,
p4 c2 COLLEAGUE 1, p5 o3 MET_AT 3, p6 c1 BOARD 1, p7 c3 COLLEAGUE 2, o1 c1 ALUMNI 2, o3 c3 MET_AT 3,
o4 c1 BOARD 1, p6 o4 BOARD 1, p4 p6 EX_COLLEAGUE 2, p3 o3 MET_AT 3, p5 p7 FRIEND 2, p5 p4 EX_COLLEAGUE 3
"""
# (staff member, key customer) -> (shortest path, warmest path, its total strength, number of simple paths).
EXPECTED_PATHS = {
    ("s1", "c1"): ("s1 o1 c1", "s1 p1 p6 c1", 3, 5),
    ("s1", "c2"): ("s1 p1 p6 p4 c2", "s1 p1 p6 p4 c2", 5, 6),
    ("s1", "c3"): ("s1 p2 p7 c3", "s1 p2 p7 c3", 6, 7),
    ("s2", "c1"): ("s2 p4 p6 c1", "s2 p4 p6 c1", 5, 5),
    ("s2", "c2"): ("s2 p4 c2", "s2 p4 c2", 3, 4),
    ("s2", "c3"): ("s2 p3 o3 c3", "s2 p3 o3 c3", 7, 8),
    ("s3", "c1"): ("s3 p5 p4 p6 c1", "s3 p5 p4 p6 c1", 9, 9),
    ("s3", "c2"): ("s3 p5 p4 c2", "s3 p5 p4 c2", 7, 6),
    ("s3", "c3"): ("s3 o3 c3", "s3 o3 c3", 6, 5),
}
VERTEX_TYPES_BY_PREFIX = {
    "s": ("STAFF", None),
    "c": ("CUSTOMER", "KEY"),
    "p": ("PERSON", None),
    "o": ("COMPANY", None),
}


@pytest.fixture(scope="module")
def sample_dir(tmp_path_factory):
    edges = [
        (src, dst, rel, int(strength), None, None)
        for src, dst, rel, strength in map(str.split, EDGE_SPEC.split(","))
    ]
    vertex_ids = sorted({endpoint for edge in edges for endpoint in edge[:2]})
    vertices = [
        (vertex, vertex.upper(), *VERTEX_TYPES_BY_PREFIX[vertex[0]], None)
        for vertex in vertex_ids
    ]
    return write_tables(
        tmp_path_factory.mktemp("sample"), net_vertices=vertices, net_edges=edges
    )


def collect_by_pair(df):
    return {(row.staff_id, row.customer_id): row for row in df.collect()}


def test_shortest_paths(spark, sample_dir):
    report = collect_by_pair(introductions.introduction_report(spark, sample_dir))
    assert {
        pair: (" ".join(row.path), row.total_strength) for pair, row in report.items()
    } == {
        pair: (shortest, total)
        for pair, (shortest, _, total, _) in EXPECTED_PATHS.items()
    }
    assert (report["s1", "c1"].tag, report["s1", "c1"].chain) == (
        "2 hops",
        "s1 (S1)  →  o1 (O1)  →  c1 (C1)",
    )


def test_report_includes_pairs_beyond_hop_limit(spark, sample_dir):
    report = collect_by_pair(
        introductions.introduction_report(spark, sample_dir, max_hops=2)
    )
    assert tuple(report["s1", "c2"])[4:] == (None, "NO PATH", None, "—", math.inf)
    assert report["s1", "c1"].total_strength == 4


def test_warmest_paths(spark, sample_dir):
    report = collect_by_pair(introductions.warm_introductions(spark, sample_dir))
    assert {
        pair: (" ".join(row.path), row.total_strength) for pair, row in report.items()
    } == {
        pair: (warmest, total)
        for pair, (_, warmest, total, _) in EXPECTED_PATHS.items()
    }
    assert [report["s2", customer].warmth_rank for customer in ("c1", "c2", "c3")] == [
        2,
        1,
        3,
    ]


def test_warmest_path_steps(spark, sample_dir):
    steps_df = introductions.warm_chain_steps(spark, sample_dir).where(
        "staff_id = 's2' AND customer_id = 'c1'"
    )
    assert [row[2:] for row in sorted(rows_of(steps_df))] == [
        (1, "s2", "S2", "p4", "P4", "EX_COLLEAGUE", 2, 3, 5.0),
        (2, "p4", "P4", "p6", "P6", "EX_COLLEAGUE", 2, 3, 5.0),
        (3, "p6", "P6", "c1", "C1", "BOARD", 1, 3, 5.0),
    ]


def test_shortest_and_warmest_paths_differ_for_only_one_pair(spark, sample_dir):
    comparison_df = structure.shortest_versus_warmest(spark, sample_dir)
    assert rows_of(comparison_df.where("differs")) == [
        ("s1", "c1", 2, 4.0, 3, 3.0, True)
    ]


def test_single_source_distances(spark, sample_dir):
    distances = dict(
        rows_of(
            introductions.single_source_distances(spark, sample_dir, "s3", max_hops=2),
            "id",
            "dist",
        )
    )
    assert len(distances) == 17
    reachable = {vertex: dist for vertex, dist in distances.items() if dist < math.inf}
    assert reachable == {"s3": 0, "p5": 3, "o3": 3, "p7": 5, "p4": 6, "p3": 6, "c3": 6}


def test_distance_vector_lookup_by_customer(spark, sample_dir, tmp_path):
    introductions.key_customer_distance_vectors(spark, sample_dir, str(tmp_path))
    vector_df = introductions.get_distance_vector_table(spark, str(tmp_path)).lookup(
        "c2"
    )
    assert sorted(rows_of(vector_df.where("id LIKE 's%'"), "id", "dist")) == [
        ("s1", 5),
        ("s2", 3),
        ("s3", 7),
    ]
    assert len(list(tmp_path.glob("distance_vectors/bucket_of_*"))) == 3


def test_nightly_snapshot_overwrites_only_its_date_partition(
    spark, sample_dir, tmp_path
):
    monday = datetime.date(2026, 1, 5)
    tuesday = datetime.date(2026, 1, 6)
    all_paths_df = introductions.nightly_top_paths(
        spark, sample_dir, str(tmp_path), monday, chains=20
    )
    counts = collect_by_pair(all_paths_df.groupBy("staff_id", "customer_id").count())
    assert {pair: row["count"] for pair, row in counts.items()} == {
        pair: expected[3] for pair, expected in EXPECTED_PATHS.items()
    }

    introductions.nightly_top_paths(
        spark, sample_dir, str(tmp_path), tuesday, chains=1, max_hops=2
    )
    introductions.nightly_top_paths(
        spark, sample_dir, str(tmp_path), monday, max_hops=1
    )
    snapshots_df = PublishedTable(spark, f"{tmp_path}/top_paths").read()
    assert rows_of(snapshots_df.groupBy("snapshot_date").count()) == [(tuesday, 3)]
