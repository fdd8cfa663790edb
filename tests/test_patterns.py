"""Tests that compare pattern matching with a brute-force search over all vertex assignments."""

import random
from itertools import permutations

import pytest

from kithgraph import PropertyGraph
from kithgraph.operators import patterns
from kithgraph.operators.patterns import PatternEdge, Pattern, match_pattern
from kithgraph.plans.openings import OPENING_PATTERNS
from tests.support import assert_same_rows, create_df, run_checks_in_background, rows_of

RNG = random.Random(4)
VERTEX_COLOURS = {f"v{i}": RNG.choice(["red", "red", "blue", None]) for i in range(11)}
EDGES = [
    (
        *RNG.choices(list(VERTEX_COLOURS), k=2),
        RNG.choice(["thick", "thin", "thin", None]),
    )
    for _ in range(48)
]
ANY = "true"
RED = "colour = 'red'"
BLUE = "colour = 'blue'"
THICK = "width = 'thick'"

PATTERNS = {
    "one way only": Pattern(
        {"id": RED, "way": ANY},
        [PatternEdge("id", "way"), PatternEdge("way", "id", absent=True)],
    ),
    "both ways": Pattern(
        {"src": ANY, "dst": ANY},
        [PatternEdge("src", "dst", THICK), PatternEdge("dst", "src")],
    ),
    "directed triangle": Pattern(
        dict.fromkeys("abc", ANY),
        [PatternEdge(*pair) for pair in ("ab", "bc", "ca")],
        ascending=[("a", "b"), ("a", "c")],
    ),
    "square without a diagonal": Pattern(
        {"a": RED, **dict.fromkeys("bcd", ANY)},
        [
            *(PatternEdge(*pair, ANY, False) for pair in ("ab", "bc", "cd", "da")),
            PatternEdge("a", "c", THICK, False, absent=True),
        ],
    ),
    "house": Pattern(
        dict.fromkeys("abcde", ANY),
        [PatternEdge(*pair) for pair in ("ab", "bc", "dc", "ad", "ae", "eb")],
    ),
    "walk": Pattern(
        {"a": ANY, "b": BLUE, "c": ANY},
        [
            PatternEdge("a", "b", min_hops=2, max_hops=3, through=RED),
            PatternEdge("c", "b", THICK),
        ],
    ),
    "no way back": Pattern(
        {"a": RED, "b": ANY},
        [
            PatternEdge("a", "b", max_hops=2),
            PatternEdge("b", "a", THICK, False, max_hops=2, absent=True),
        ],
    ),
}


def matches_condition(condition, value):
    return condition == ANY or condition.endswith(f"'{value}'")


def has_matching_connection(pattern_edge, source, target):
    edges = {
        (src, dst)
        for src, dst, width in EDGES
        if matches_condition(pattern_edge.where, width)
    }
    edges |= set() if pattern_edge.directed else {(dst, src) for src, dst in edges}
    frontier = {source}
    for hops in range(1, pattern_edge.max_hops + 1):
        reached = {dst for src, dst in edges if src in frontier}
        if target in reached and hops >= pattern_edge.min_hops:
            return True
        frontier = {
            vertex
            for vertex in reached
            if matches_condition(pattern_edge.through, VERTEX_COLOURS[vertex])
        }
    return False


def holds(pattern, bindings):
    return (
        all(
            matches_condition(condition, VERTEX_COLOURS[bindings[name]])
            for name, condition in pattern.vertices.items()
        )
        and all(
            bindings[lower] < bindings[higher] for lower, higher in pattern.ascending
        )
        and all(
            has_matching_connection(edge, bindings[edge.src], bindings[edge.dst])
            != edge.absent
            for edge in pattern.links
        )
    )


@pytest.fixture(scope="module")
def matches(request, spark):
    vertices_df = create_df(
        spark, list(VERTEX_COLOURS.items()), "id string, colour string"
    )
    graph = PropertyGraph(
        vertices_df, create_df(spark, EDGES, "src string, dst string, width string")
    )
    yield from run_checks_in_background(
        request, "matches", lambda name: match_pattern(graph, PATTERNS[name]).collect()
    )


@pytest.mark.parametrize("name", PATTERNS)
def test_returns_each_match_exactly_once(matches, name):
    pattern = PATTERNS[name]
    actual = matches(name=name)
    candidates = permutations(VERTEX_COLOURS, len(pattern.vertices))
    assert_same_rows(
        map(tuple, actual),
        [ids for ids in candidates if holds(pattern, dict(zip(pattern.vertices, ids)))],
    )
    assert list(actual[0].asDict()) == list(pattern.vertices)


def test_hub_vertices_do_not_cause_join_explosion(spark, monkeypatch):
    """An event and a person each connect to 2,000 staff and 2,000 customers, sharing all staff but only one customer."""
    staff = [f"s{n}" for n in range(2_000)]
    customers = [f"c{n}" for n in range(3_999)]
    types = (
        {"event": "EVENT", "star": "PERSON"}
        | dict.fromkeys(staff, "STAFF")
        | dict.fromkeys(customers, "CUSTOMER")
    )
    edges = [("event", neighbour) for neighbour in staff + customers[:2_000]]
    edges += [(neighbour, "star") for neighbour in staff + customers[1_999:]]
    vertices_df = create_df(spark, list(types.items()), "id string, type string")
    graph = PropertyGraph(
        vertices_df, create_df(spark, edges, "src string, dst string")
    )
    original_join = patterns.hot_key_join
    joined_dfs = []
    monkeypatch.setattr(
        patterns,
        "hot_key_join",
        lambda *args: joined_dfs.append(df := original_join(*args)) or df,
    )
    result_df = match_pattern(graph, OPENING_PATTERNS["shared_context"])
    assert_same_rows(
        rows_of(result_df), [(staff_id, "c1999", "star", "event") for staff_id in staff]
    )
    assert max(df.count() for df in joined_dfs) <= len(edges)


@pytest.mark.parametrize(
    "links",
    [
        [],
        [PatternEdge(*"ab")],
        [PatternEdge(*"ab"), PatternEdge(*"bc", absent=True)],
        [PatternEdge(*"ax")],
    ],
)
def test_pattern_rejects_disconnected_or_undeclared_vertices(links):
    with pytest.raises(ValueError):
        Pattern(dict.fromkeys("abc", ANY), links)
