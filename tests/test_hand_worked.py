"""Report tests on small inputs with hand-computed expected results. All people and names are fictional."""

import datetime

import pytest

from kithgraph import PropertyGraph
from kithgraph.operators.paths import all_shortest_paths, explode_path_steps
from kithgraph.plans import accounts, social, structure, validation, weighting
from tests.support import (
    assert_same_rows,
    run_checks_in_background,
    rows_of,
    write_tables,
)

RECENT = datetime.date(2025, 6, 1)
OLD = datetime.date(2020, 12, 31)


def at(month, day):
    return datetime.datetime(2025, month, day, 12)


#        1 NORTH      1 NORTH
#    s ---------- a ---------- k          s, t and u are staff, k is the key customer, e is an event.
#    | \   2 SOUTH     2 SOUTH / |        a has opted out, and only s has consented.
#    |  `------- b -----------'  |
#    | 3 SOUTH          3 SOUTH  |        Not shown: edges t-a (1 NORTH) and u-t (2 NORTH).
#    `---------- e --------------'        Edge b-k was last confirmed in 2020.
NETWORK_TABLES = {
    "net_vertices": [
        *((vertex, vertex.upper(), "STAFF", None, None) for vertex in "stu"),
        *((vertex, vertex.upper(), "PERSON", None, None) for vertex in "ab"),
        ("e", "E", "EVENT", None, None),
        ("k", "K", "CUSTOMER", "KEY", None),
    ],
    "net_edges": [
        ("s", "a", "FRIEND", 1, RECENT, "NORTH"),
        ("k", "a", "BOARD", 1, RECENT, "NORTH"),
        ("a", "k", "ALUMNI", 4, RECENT, None),
        ("s", "b", "COLLEAGUE", 2, RECENT, "SOUTH"),
        ("b", "k", "FRIEND", 2, OLD, "SOUTH"),
        ("s", "e", "MET_AT", 3, RECENT, "SOUTH"),
        ("e", "k", "MET_AT", 3, RECENT, "SOUTH"),
        ("t", "a", "FRIEND", 1, RECENT, "NORTH"),
        ("u", "t", "COLLEAGUE", 2, RECENT, "NORTH"),
        ("s", "k", "FRIEND", 0, RECENT, "SOUTH"),
    ],
    "vertex_events": [
        (1, at(1, 1), "a", "OPT_OUT", *[None] * 4),
        (2, at(1, 1), "s", "CONSENT", *[None] * 4),
    ],
    "entitlements": [
        ("s", "INTRODUCTION", "SOUTH", datetime.date(2025, 1, 1), None),
        (
            "s",
            "INTRODUCTION",
            "NORTH",
            datetime.date(2025, 2, 1),
            datetime.date(2025, 2, 10),
        ),
        (
            "t",
            "COMPLIANCE",
            "NORTH",
            datetime.date(2025, 1, 1),
            datetime.date(2025, 12, 31),
        ),
    ],
    "intro_requests": [
        (1, at(1, 5), "s", "INTRODUCTION", "s", "k", ["s", "b", "k"], 2),
        *[(2, at(2, 10), "s", "INTRODUCTION", "s", "k", ["s", "a", "k"], 2)] * 2,
        (3, at(2, 11), "s", "INTRODUCTION", "t", "k", ["t", "k"], 0),
        (4, at(2, 11), "s", "COMPLIANCE", "s", "k", ["s", "b", "s"], 0),
        (5, at(2, 12), "s", "INTRODUCTION", "s", "b", ["s", None], None),
    ],
    "interactions": [
        (1, at(1, 1), "CALL", "a", ["s", "k"], 5, None),
        (2, datetime.datetime(2024, 3, 1), "CALL", "u", ["t"], 5, None),
    ],
}

# S1 - C1 - C2 - C4 and C1 - C3 - C4, with C5 isolated. S2 reports to S1, and S3 and S4 report to each other.
ACCOUNT_TABLES = {
    "staff": [
        (n, None if n == 4 else f"S{n}", None, "Brand" if n < 3 else None, None)
        for n in (1, 2, 3, 4)
    ],
    "customers": [
        (n, f"C{n}", "Major" if n < 3 else "Small", "Oil", None)
        for n in (1, 2, 3, 4, 5, 5)
    ],
    "connections": [
        (1, "Customer", 1, "Staff", "MET", 0.5),
        *(
            (src, "Customer", dst, "Customer", "REFERRED", 0.5)
            for src, dst in [(1, 2), (1, 3), (2, 4), (3, 4)]
        ),
        *(
            (src, "Staff", dst, "Staff", "REPORTS_TO", 0.5)
            for src, dst in [(2, 1), (2, 1), (3, 4), (4, 3), (1, 9)]
        ),
        (1, "staff", 5, "Customer", "MET", 0.5),
    ],
}

# RECENT is 214 days ago and OLD is 1,827. Strength decays toward the weakest value (5) with a 730-day half-life.
DECAYED_STRENGTHS = {
    strength: 5 - (5 - strength) * 0.5 ** (214 / 730) for strength in (1, 2, 3)
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"), **NETWORK_TABLES, **ACCOUNT_TABLES
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from run_checks_in_background(
        request, "results", lambda report: rows_of(report(spark, data_dir))
    )


def test_organisation_paths_and_indispensable_contacts_in_diamond_graph(
    spark, tmp_path
):
    """t knows s, who reaches k through p or q, and k knows c. Only t and c belong to organisation Y."""
    vertex_types = {
        "t": "STAFF",
        "s": "STAFF",
        "p": "PERSON",
        "q": "PERSON",
        "k": "CUSTOMER",
        "c": "CUSTOMER",
    }
    edge_strengths = {"ts": 1, "sp": 1, "pk": 3, "sq": 2, "qk": 1, "kc": 1}
    data_dir = write_tables(
        tmp_path,
        net_vertices=[
            (name, "", kind, None, "Y" if name in "tc" else "X")
            for name, kind in vertex_types.items()
        ],
        net_edges=[
            (*endpoints, "FRIEND", strength, None, None)
            for endpoints, strength in edge_strengths.items()
        ],
    )
    assert rows_of(structure.paths_within_organisation(spark, data_dir)) == [
        ("X", "s", "k", 3.0, 2, ["s", "q", "k"])
    ]
    expected_contacts = [
        ("k", "s", "STAFF", 2),
        ("c", "s", "STAFF", 2),
        ("c", "k", "CUSTOMER", 1),
    ]
    assert_same_rows(
        rows_of(structure.indispensable_contacts(spark, data_dir)), expected_contacts
    )


def test_shortest_paths_avoid_edges_excluded_by_predicate(spark, tmp_path):
    edges = [
        (1, "Staff", 2, "Customer", "EMAILED"),
        (1, "Staff", 2, "Staff", None),
        (2, "Staff", 2, "Customer", "MET"),
    ]
    edges += [
        (1, "Staff", 1, "Customer", "MET"),
        (2, "Customer", 1, "Customer", "REFERRED"),
    ]
    data_dir = write_tables(
        tmp_path,
        staff=[(1, "", "", "Product", ""), (2, "", "", "Brand", "")],
        customers=[(1, "", "Small", "", ""), (2, "", "Major", "", "")],
        connections=[(*edge, 0.5) for edge in edges],
    )
    expected = [(1, 2, 2, "S:1,C:1,C:2"), (1, 2, 2, "S:1,S:2,C:2")]
    assert_same_rows(
        rows_of(accounts.predicate_shortest_paths(spark, data_dir)), expected
    )


def test_self_loop_sends_two_messages_and_null_age_has_no_weight(spark, tmp_path):
    users = [(user_id, "", age, "") for user_id, age in enumerate([20, 40, None, 9])]
    friendships = [
        (0, dst, None, weight)
        for dst, weight in [(0, 0.25), (1, 0.5), (2, 1.0), (99, 1.0)]
    ]
    result_df = social.neighbour_messages(
        spark, write_tables(tmp_path, users=users, friendships=friendships)
    )
    assert_same_rows(
        rows_of(result_df),
        [(0, 4, 20, 40, 30.0), (1, 1, 20, 20, 20.0), (2, 1, 20, 20, 20.0)],
    )


def test_exploded_path_steps_include_edge_attributes(spark, data_dir):
    graph = PropertyGraph(
        accounts.unify_vertices(spark, data_dir),
        accounts.mirror_connections(spark, data_dir),
    )
    paths_df = all_shortest_paths(
        graph, graph.ids("id = 'S:2'"), graph.ids("id = 'C:1'")
    )
    steps = rows_of(
        explode_path_steps(paths_df, graph.edges), "step", "dst", "rel_type", "strength"
    )
    assert sorted(steps) == [(1, "S:1", "REPORTS_TO", 0.5), (2, "C:1", "MET", 0.5)]


def test_input_validation_report_counts_violations(spark, data_dir):
    checks = rows_of(validation.input_validation_report(spark, data_dir))
    assert len(checks) == 17 and {row for row in checks if row[2]} == {
        ("staff", "missing_name", 1),
        ("customers", "repeated_key", 1),
        ("connections", "dangling_end", 1),
        ("connections", "repeated_row", 1),
        ("connections", "unknown_type", 1),
    }


def test_hub_cap_uses_smallest_id_as_tiebreaker_and_exempts_people(spark, data_dir):
    ties = rows_of(weighting.hub_capped_ties(spark, data_dir, max_neighbours=1))
    assert [tie for tie in ties if "e" in tie] == [("e", "k", 3, True)]
    assert sorted(src + dst for src, dst, _, at_hub in ties if not at_hub) == [
        "ak",
        "as",
        "at",
        "bk",
        "bs",
        "tu",
    ]
