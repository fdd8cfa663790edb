"""DuckDB SQL equivalent of the scheduled warm-path job."""

from kithgraph.plans.network_sql import both_ways, warmest


def _build_published_paths_query(as_of: str) -> str:
    return f"""WITH RECURSIVE notices AS (SELECT * FROM vertex_events WHERE event_time < DATE '{as_of}'),
records AS (
    SELECT vertex_id AS id, type, priority, event_time, event_id FROM notices
    WHERE kind = 'UPDATE' AND name IS NOT NULL AND type IS NOT NULL
    UNION ALL SELECT id, type, priority, NULL, NULL FROM net_vertices),
people AS MATERIALIZED (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1
        AND id NOT IN (SELECT vertex_id FROM notices WHERE kind IN ('OPT_OUT', 'LEFT'))
        AND (type <> 'STAFF' OR id IN (SELECT vertex_id FROM notices WHERE kind = 'CONSENT'))),
versions AS (
    SELECT src, dst, rel, event_time, event_id, CASE WHEN op = 'UPSERT' THEN strength END AS strength FROM edge_events
    WHERE event_time < DATE '{as_of}' AND (op = 'DELETE' OR (op = 'UPSERT' AND strength BETWEEN 1 AND 5))
    UNION ALL SELECT src, dst, rel, NULL, NULL, strength FROM net_edges WHERE strength BETWEEN 1 AND 5),
present AS MATERIALIZED (
    SELECT * FROM versions
    WHERE src <> dst AND rel IS NOT NULL AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)
    QUALIFY strength IS NOT NULL AND row_number() OVER (
        PARTITION BY least(src, dst), greatest(src, dst), rel
        ORDER BY event_time DESC NULLS LAST, event_id DESC, strength) = 1),
{warmest("(SELECT id FROM people WHERE type = 'CUSTOMER' AND priority = 'KEY')", both_ways("present"))}
SELECT id AS staff_id, origin AS customer_id, total, list_reverse(path) AS path
FROM warmest JOIN people USING (id) WHERE type = 'STAFF'"""


WARM_PATH_CHANGES = f"""
SELECT staff_id, customer_id, earlier.total AS old_strength, later.total AS new_strength,
    CASE WHEN old_strength IS NULL THEN 'added' WHEN new_strength IS NULL THEN 'removed'
        WHEN new_strength < old_strength THEN 'warmer' WHEN new_strength > old_strength THEN 'colder'
        ELSE 'same' END AS change,
    later.path
FROM ({_build_published_paths_query("2026-01-01")}) earlier
FULL JOIN ({_build_published_paths_query("2026-04-01")}) later USING (staff_id, customer_id)"""
