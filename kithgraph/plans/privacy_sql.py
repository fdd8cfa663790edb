"""DuckDB SQL equivalents of the privacy jobs."""

from kithgraph.plans.network_sql import TIES_CTE, both_ways, warmest

_ERASED_CTE = """erased AS MATERIALIZED (
    SELECT DISTINCT vertex_id AS id FROM vertex_events WHERE kind IN ('OPT_OUT', 'LEFT'))"""

_MAPPABLE_CTE = """states AS (
    SELECT vertex_id AS id, arg_max(kind, (event_time, event_id)) AS state FROM vertex_events
    WHERE kind IN ('CONSENT', 'OPT_OUT', 'LEFT') GROUP BY vertex_id),
mappable AS (
    SELECT id FROM net_vertices LEFT JOIN states USING (id) WHERE coalesce(state = 'CONSENT', type <> 'STAFF'))"""

CONSENTED_NETWORK = f"""WITH {TIES_CTE}, {_MAPPABLE_CTE}
SELECT * FROM ties WHERE src IN (SELECT id FROM mappable) AND dst IN (SELECT id FROM mappable)"""

PERMITTED_INTRODUCTIONS = f"""WITH RECURSIVE {TIES_CTE}, {_MAPPABLE_CTE}, {_ERASED_CTE},
people AS (SELECT id FROM mappable EXCEPT SELECT id FROM erased),
permitted AS MATERIALIZED (
    SELECT * FROM tie_rows
    WHERE confirmed_on >= DATE '2021-01-01' AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)),
{warmest(arcs=both_ways("permitted"))}
SELECT id AS staff_id, origin AS customer_id, total AS total_strength, hops, list_reverse(path) AS path
FROM warmest JOIN staff_ids USING (id)"""

OPT_OUT_ERASURE = f"""WITH {_ERASED_CTE},
attended AS (SELECT interaction_id, unnest(attendees) AS id FROM interactions),
fates AS (
    SELECT 'net_vertices' AS table_name, id IN (SELECT id FROM erased) AS deleted, false AS edited FROM net_vertices
    UNION ALL
    SELECT 'net_edges', src IN (SELECT id FROM erased) OR dst IN (SELECT id FROM erased), false FROM net_edges
    UNION ALL
    SELECT 'interactions', coalesce(organizer IN (SELECT id FROM erased), false),
        interaction_id IN (SELECT interaction_id FROM attended JOIN erased USING (id))
    FROM interactions)
SELECT table_name, count(deleted) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
    count(*) FILTER (edited AND NOT deleted) AS rows_edited, count(*) FILTER (NOT deleted) AS rows_after
FROM (SELECT unnest(['net_vertices', 'net_edges', 'interactions']) AS table_name)
LEFT JOIN fates USING (table_name) GROUP BY table_name"""

OPT_OUT_PATH_IMPACT = f"""WITH RECURSIVE {TIES_CTE}, {_ERASED_CTE},
remaining AS MATERIALIZED (
    SELECT * FROM arcs WHERE src NOT IN (SELECT id FROM erased) AND dst NOT IN (SELECT id FROM erased)),
{warmest(name="earlier")}, {warmest(arcs="remaining", name="later")}
SELECT id AS staff_id, origin AS customer_id, earlier.total AS strength_before, later.total AS strength_after,
    CASE WHEN later.total IS NULL THEN 'lost' ELSE 'colder' END AS impact
FROM earlier JOIN staff_ids USING (id) LEFT JOIN later USING (origin, id)
WHERE id NOT IN (SELECT id FROM erased) AND origin NOT IN (SELECT id FROM erased)
    AND (later.total IS NULL OR later.total > earlier.total)"""

RETENTION_PURGE = """WITH judged AS (
    SELECT src, dst, coalesce(confirmed_on >= DATE '2021-01-01', false)
        AND src IN (SELECT id FROM net_vertices) AND dst IN (SELECT id FROM net_vertices) AS kept
    FROM net_edges),
mentions AS (SELECT src AS id, kept FROM judged UNION ALL SELECT dst, kept FROM judged WHERE dst <> src)
SELECT id, count(kept) AS rows_before, count(*) FILTER (kept) AS rows_kept,
    type IN ('STAFF', 'CUSTOMER') OR rows_kept > 0 AS retained
FROM net_vertices LEFT JOIN mentions USING (id) GROUP BY id, type HAVING NOT retained OR rows_kept < rows_before"""

CONSENT_BREACH_REVIEW = """WITH named AS (
    SELECT DISTINCT request_id, id, requester_id, requested_at,
        CASE id WHEN staff_id THEN 'staff' WHEN customer_id THEN 'customer' ELSE 'chain' END AS named_as
    FROM (SELECT *, unnest(list_concat([staff_id, customer_id], tried_chain)) AS id FROM intro_requests)),
judged AS (
    SELECT named.*, CASE
        WHEN kind = 'OPT_OUT' THEN 'opted_out' WHEN kind = 'LEFT' THEN 'left'
        WHEN kind IS NULL AND id IN (SELECT id FROM net_vertices WHERE type = 'STAFF') THEN 'no_consent' END AS reason,
        event_time AS notice_at
    FROM named LEFT JOIN (SELECT * FROM vertex_events WHERE kind IN ('CONSENT', 'OPT_OUT', 'LEFT'))
        ON vertex_id = id AND event_time <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id, id ORDER BY event_time DESC, event_id DESC) = 1)
SELECT * FROM judged WHERE reason IS NOT NULL"""
