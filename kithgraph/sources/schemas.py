"""Explicit schemas for all input tables. Schemas are never inferred from the files."""

SOCIAL_TABLES = ("users", "friendships")
ACCOUNT_TABLES = ("staff", "customers", "connections")

SCHEMAS = {
    # Social graph: directed friendships between users.
    "users": "id bigint, name string, age int, city string",
    "friendships": "src_id bigint, dst_id bigint, since date, weight double",
    # Account graph: staff and customer IDs overlap, so each connection endpoint includes its type.
    "staff": "staff_id bigint, name string, role string, department string, city string",
    "customers": "customer_id bigint, name string, segment string, industry string, city string",
    "connections": "src_id bigint, src_type string, dst_id bigint, dst_type string, rel_type string, strength double",
    # Introduction network: people and shared contexts, connected by undirected edges.
    "net_vertices": "id string, name string, type string, priority string, organisation string",
    "net_edges": "src string, dst string, rel string, strength int, confirmed_on date, region string",
    # Network event feeds. Delivery is at-least-once and out of order; rows with the same ID are exact duplicates.
    "edge_events": (
        "event_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, feed string, op string, "
        "src string, dst string, rel string, strength int"
    ),
    "vertex_events": (
        "event_id bigint, event_time timestamp_ntz, vertex_id string, kind string, "
        "name string, type string, priority string, organisation string"
    ),
    "interactions": (
        "interaction_id bigint, started_at timestamp_ntz, channel string, organizer string, "
        "attendees array<string>, duration_min int, subject string"
    ),
    "intro_requests": (
        "request_id bigint, requested_at timestamp_ntz, requester_id string, purpose string, "
        "staff_id string, customer_id string, tried_chain array<string>, steps_agreed int"
    ),
    # Access grants to each region's edges, by requester, purpose and validity period.
    "entitlements": "requester_id string, purpose string, region string, valid_from date, valid_to date",
}
