"""DuckDB reference queries for the interaction reports."""

from kithgraph.plans.network_sql import TIES_CTE

CONTACTS_CTE = """contacts AS (
    SELECT least(organizer, attendee) AS src, greatest(organizer, attendee) AS dst, *
    FROM (
        SELECT DISTINCT interaction_id, started_at, channel, duration_min, organizer, unnest(attendees) AS attendee
        FROM interactions)
    WHERE attendee <> organizer)"""

MEETING_MINUTES_EXPR = "coalesce(sum(duration_min) FILTER (channel = 'MEETING' AND duration_min > 0), 0)::BIGINT"

INTERACTION_FEATURES = f"""WITH {CONTACTS_CTE}
SELECT src, dst, count(*) AS frequency, max(started_at) AS last_at,
    (DATE '2026-01-01' - max(started_at)::DATE)::INT AS recency_days,
    count(*) FILTER (channel = 'MEETING') AS meeting_count, {MEETING_MINUTES_EXPR} AS meeting_minutes
FROM contacts WHERE started_at < TIMESTAMP '2026-01-01' GROUP BY src, dst"""

EXACT_DISTINCT_CONTACTS = f"""WITH {CONTACTS_CTE}
SELECT organizer, date_trunc('quarter', started_at)::DATE AS quarter_start, count(DISTINCT attendee) AS contacts
FROM contacts GROUP BY ALL"""

STALE_STRONG_TIES = f"""WITH {TIES_CTE},
people AS (SELECT id FROM net_vertices WHERE type IN ('STAFF', 'CUSTOMER', 'PERSON'))
SELECT src, dst, strength, last_at::DATE AS last_contact, coalesce(frequency, 0) AS past_contacts
FROM ties LEFT JOIN ({INTERACTION_FEATURES}) USING (src, dst)
WHERE strength <= 2 AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
    AND (last_at IS NULL OR last_at < TIMESTAMP '2025-01-01')"""

CALENDAR_TIES = """WITH named AS (
    SELECT interaction_id, started_at, organizer AS id FROM interactions WHERE channel = 'MEETING'
    UNION SELECT interaction_id, started_at, unnest(attendees) FROM interactions WHERE channel = 'MEETING'),
participants AS (
    SELECT *, count(*) OVER (PARTITION BY interaction_id) AS size FROM named WHERE id IN (SELECT id FROM net_vertices)),
joined AS (
    SELECT one.id AS src, other.id AS dst, one.started_at
    FROM participants one JOIN participants other USING (interaction_id) WHERE one.size <= 20 AND one.id < other.id
    UNION ALL SELECT id, 'meeting:' || interaction_id, started_at FROM participants WHERE size > 20)
SELECT src, dst, 'MET_AT' AS rel, greatest(6 - count(*), 1)::INT AS strength, count(*) AS meetings,
    max(started_at)::DATE AS last_met
FROM joined GROUP BY src, dst"""
