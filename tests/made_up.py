"""Small test tables covering every known data quality issue in the feeds. All names and texts are synthetic."""

import datetime
import math
import random

NAMES = [
    "Ada Lind",
    "Ada Lind",
    "",
    "  padded ",
    'Bo "B" Vik',
    "a,b",
    "two\nlines",
    "slash \\",
    "Zoé",
    "🦊 Fox",
]
CITIES = [
    "Ash",
    "Ash",
    "Ash",
    "ash",
    " Ash",
    "Birk",
    "Birk",
    "Céd",
    "Céd",
    "Dunn",
    "",
    None,
]
AGES = [None, -1, 30, 41, 999]
SEGMENTS = ["Major", "Small", "major", None]
DURATIONS = [None, -5, 0, 30, 2**31 - 1]
STEPS_AGREED = [None, -1, 0, 1, 1, 2, 4, 9]
REGIONS = ["NORTH", "NORTH", "SOUTH", "SOUTH", "EAST"]
RELS = [
    "COLLEAGUE",
    "EX_COLLEAGUE",
    "ALUMNI",
    "MET_AT",
    "BOARD",
    "FRIEND",
    "FRIEND",
    "friend",
]
PURPOSES = ["INTRODUCTION", "INTRODUCTION", "COMPLIANCE"]
ORGANISATIONS = ["Unit/1", "Unit/1", "Unit/1", "50%: b", "50%: b", "", None]
STRENGTHS = [1, 2, 3, 4, 5] * 5 + [-1, 0, 99]


def generate_edge_case_tables(seed=7):
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)
    network = _generate_network_tables(rng)
    return {
        **_generate_social_tables(rng),
        **_generate_account_tables(rng),
        **network,
        **_generate_event_tables(rng, **network),
    }


def random_edges(seed, vertices, pairs, costs=(1, 2, 3, 4, 5)):
    """Generate distinct undirected ``(src, dst, cost)`` edges, about a third of them incident to the hub ``v00``."""
    rng = random.Random(seed)
    ids = [f"v{i:02d}" for i in range(vertices)]
    unique_pairs = set()
    while len(unique_pairs) < pairs:
        src = ids[0] if rng.random() < 1 / 3 else rng.choice(ids)
        dst = rng.choice(ids)
        if src != dst:
            unique_pairs.add((min(src, dst), max(src, dst)))
    return [(*pair, rng.choice(costs)) for pair in sorted(unique_pairs)]


def _with_duplicates(rng, rows):
    all_rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(all_rows)
    return all_rows


def _random_timestamp(rng, start_date, days):
    """Return a random timestamp, coarse-grained so that ties occur."""
    return datetime.datetime.fromisoformat(start_date) + datetime.timedelta(
        days=rng.randrange(0, days, max(1, days // 40)),
        minutes=rng.choice([0, 0, 20, 1439]),
    )


def _random_date(rng):
    dates = [
        "1970-01-01",
        "2018-03-04",
        "2020-12-31",
        "2021-01-01",
        "2024-01-02",
        "2025-12-31",
        "2099-12-31",
    ]
    return rng.choice([None, *map(datetime.date.fromisoformat, dates)])


def _generate_social_tables(rng):
    ids = [-3, *range(1, 130, 2), 2**40, 2**62]
    rng.shuffle(ids)
    core, chain = ids[:35], ids[35:63]
    weights = [0.1, 0.25, 0.5, 1.0] * 4 + [None, 0.0, -1.0, 7.5, math.nan, math.inf]
    endpoints = [*core, None, 999_998]
    pairs = [
        (rng.choice(endpoints), rng.choice([core[0], *rng.sample(endpoints, 2)]))
        for _ in range(160)
    ]
    pairs += [
        *zip(chain, chain[1:]),
        (chain[0], 999_998),
        (ids[-1], ids[-1]),
        (None, None),
    ]
    return {
        "users": [
            (n, rng.choice([*NAMES, None]), rng.choice(AGES), rng.choice(CITIES))
            for n in ids
        ],
        "friendships": _with_duplicates(
            rng, [(*pair, _random_date(rng), rng.choice(weights)) for pair in pairs]
        ),
    }


def _generate_account_tables(rng):
    staff_ids = [-1, 2, 9, 10, 63, 64, 100, 127, 128, 2**35]
    customer_ids = [*range(1, 30), 100, 2**35]
    departments = ["Product", "Product", "Brand", "product", "", None]
    endpoints = [(n, "Staff") for n in staff_ids] + [
        (n, "Customer") for n in customer_ids
    ]
    endpoints += [
        (None, "Staff"),
        (2, None),
        (2, "staff"),
        (3, "Vendor"),
        (555, "Customer"),
        (3, "Staff"),
    ]
    edge_types = ["REFERRED", "REFERRED", "REFERRED", "MET", "EMAILED", None]
    pairs = [(*rng.choice(endpoints), *rng.choice(endpoints)) for _ in range(62)] + [
        (2, "Staff", 2, "Staff")
    ]
    pairs += rng.sample(pairs, 15)
    connections = [
        (
            *pair,
            rng.choice(edge_types),
            rng.choice([0.2, 0.2, 1.0, 40.0, None, math.nan]),
        )
        for pair in pairs
    ]
    connections += [
        (n, "Customer", n % 3 + 1, "Customer", "REFERRED", 0.5) for n in (1, 2, 3)
    ]
    customers = [
        (
            n,
            rng.choice([*NAMES, None]),
            rng.choice(SEGMENTS),
            rng.choice(["Oil", None]),
            "Ash",
        )
        for n in customer_ids
    ]
    return {
        "staff": [
            (n, rng.choice([*NAMES, None]), "Buyer", rng.choice(departments), None)
            for n in staff_ids
        ],
        "customers": _with_duplicates(rng, customers),
        "connections": _with_duplicates(rng, connections),
    }


def _generate_network_tables(rng):
    types = (
        [("STAFF", None)] * 9
        + [("CUSTOMER", "KEY")] * 4
        + [("CUSTOMER", "STANDARD")] * 4
        + [("PERSON", None)] * 30
    )
    types += [
        ("CUSTOMER", "key"),
        ("CUSTOMER", None),
        ("PERSON", "KEY"),
        ("staff", None),
        ("COMPANY", None),
    ]
    rng.shuffle(types)
    types = [
        ("EVENT", None),
        ("SCHOOL", None),
        *types,
        ("STAFF", None),
        ("CUSTOMER", "KEY"),
    ]
    # The last two prefixes sort in opposite orders by code point and by UTF-16 code unit.
    ids = [f"{rng.choice(['v', 'V', 'é', '～', '🦊'])}{i}" for i in range(len(types))]
    core, tail = ids[:42], ids[41:54]
    pairs = [(rng.choice(core), rng.choice([*core, "ghost"])) for _ in range(70)]
    pairs += [(hub, dst) for hub in ids[:2] for dst in rng.sample(core, 28)] + [
        (ids[0], ids[1]),
        (ids[5], ids[5]),
    ]
    pairs += [pair[::-1] for pair in rng.sample(pairs, 25)]
    edges = [
        (
            *pair,
            rng.choice(RELS),
            rng.choice(STRENGTHS),
            _random_date(rng),
            rng.choice([*REGIONS, None]),
        )
        for pair in pairs
    ]
    edges += [
        (*pair, "FRIEND", 1, _random_date(rng), "NORTH") for pair in zip(tail, tail[1:])
    ]
    edges += [(tail[0], tail[4], "BOARD", 5, None, "SOUTH")]
    return {
        "net_vertices": [
            (id_, rng.choice(NAMES), *type_, rng.choice(ORGANISATIONS))
            for id_, type_ in zip(ids, types)
        ],
        "net_edges": _with_duplicates(rng, edges),
    }


def _generate_event_tables(rng, net_vertices, net_edges):
    ids = [row[0] for row in net_vertices]
    staff_ids = [row[0] for row in net_vertices if row[2] == "STAFF"]
    customer_ids = [row[0] for row in net_vertices if row[2] == "CUSTOMER"]
    participant_ids = [*ids[2:14], "ghost", None]

    def make_edge_event(event_id):
        src, dst, rel = rng.choice(
            [*net_edges[:25], (ids[3], None, "BOARD"), (ids[3], ids[-1], None)]
        )[:3]
        if rng.random() < 0.2:
            src, dst = rng.sample(ids, 2)
        event_time = _random_timestamp(rng, "2026-01-01", 5)
        arrival_time = event_time + datetime.timedelta(days=rng.choice([0, 0, 1, 9]))
        op = rng.choice(["UPSERT"] * 5 + ["DELETE"] * 4 + ["upsert", None])
        endpoints = rng.choice([(src, dst), (dst, src)])
        return (
            event_id,
            event_time,
            arrival_time,
            "CRM",
            op,
            *endpoints,
            rel,
            rng.choice([*STRENGTHS, None]),
        )

    def make_vertex_event(event_id):
        event_type = rng.choice(
            ["UPDATE"] * 6 + ["CONSENT"] * 6 + ["OPT_OUT", "LEFT", "left", None]
        )
        vertex = rng.choice(
            [*net_vertices[2:], ("newcomer", "New", "PERSON", None, None)]
        )
        new_attrs = (
            rng.choice([*NAMES, None]),
            rng.choice(["STAFF", "PERSON", None]),
            None,
            "Unit/1",
        )
        return (
            event_id,
            _random_timestamp(rng, "2025-01-01", 3),
            vertex[0],
            event_type,
            *rng.choice([vertex[1:], new_attrs]),
        )

    def make_interaction(interaction_id):
        large_group = rng.choices(ids, k=27)
        attendees = rng.choice(
            [
                None,
                [],
                large_group,
                *(rng.choices(participant_ids, k=k) for k in (1, 1, 2, 4)),
            ]
        )
        channel = rng.choice(["MEETING", "MEETING", "EMAIL", "meeting", None])
        start_time = _random_timestamp(rng, "2024-01-01", 800)
        return (
            interaction_id,
            start_time,
            channel,
            rng.choice(participant_ids),
            attendees,
            rng.choice(DURATIONS),
            "Hi",
        )

    def make_intro_request(request_id):
        chain = rng.choice(
            [
                None,
                [],
                [ids[2]],
                *(rng.choices(participant_ids, k=k) for k in (2, 2, 3, 3, 5)),
            ]
        )
        endpoints = rng.choice([*staff_ids, ids[0], None]), rng.choice(
            [*customer_ids, "ghost", None]
        )
        entitlement_key = rng.choice([*staff_ids[:3], None]), rng.choice(
            [*PURPOSES, None]
        )
        return (
            request_id,
            _random_timestamp(rng, "2024-01-01", 800),
            *entitlement_key,
            *endpoints,
            chain,
            rng.choice(STEPS_AGREED),
        )

    def make_entitlement():
        entitlement_key = rng.choice([*staff_ids[:3], "ghost"]), rng.choice(PURPOSES)
        valid_from, valid_to = (
            _random_timestamp(rng, "2024-01-01", 800).date() for _ in range(2)
        )
        return (
            *entitlement_key,
            rng.choice([*REGIONS, "north"]),
            valid_from,
            rng.choice([None, valid_to]),
        )

    departure_event = (
        999,
        datetime.datetime(2025, 1, 1),
        "ghost",
        "LEFT",
        None,
        None,
        None,
        None,
    )
    return {
        "edge_events": _with_duplicates(
            rng, [make_edge_event(2**33 + i) for i in range(120)]
        ),
        "vertex_events": _with_duplicates(
            rng, [departure_event, *(make_vertex_event(i) for i in range(110))]
        ),
        "interactions": _with_duplicates(
            rng, [make_interaction(i) for i in range(150)]
        ),
        "intro_requests": _with_duplicates(
            rng, [make_intro_request(i) for i in range(300)]
        ),
        "entitlements": _with_duplicates(rng, [make_entitlement() for _ in range(36)]),
    }
