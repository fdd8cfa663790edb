"""DuckDB SQL for the results of the network maintenance jobs."""

from kithgraph.plans.network_sql import TIES_CTE

NETWORK_EDGE_QUARANTINE = """
SELECT src, dst, rel, strength, reason, count(*) AS row_count
FROM (
    SELECT *, CASE
        WHEN src NOT IN (SELECT id FROM net_vertices) OR dst NOT IN (SELECT id FROM net_vertices) THEN 'unknown_vertex'
        WHEN src = dst THEN 'self_loop'
        WHEN strength NOT BETWEEN 1 AND 5 THEN 'bad_strength'
        WHEN rel NOT IN ('COLLEAGUE', 'EX_COLLEAGUE', 'ALUMNI', 'MET_AT', 'BOARD', 'FRIEND') THEN 'unknown_rel'
        END AS reason
    FROM net_edges)
WHERE reason IS NOT NULL GROUP BY ALL"""

VERTEX_UPSERT = """WITH updates AS (
    SELECT vertex_id AS id, name, type, priority, organisation FROM vertex_events
    WHERE kind = 'UPDATE' AND name IS NOT NULL AND type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY event_time DESC, event_id DESC) = 1),
changes AS (SELECT * FROM updates EXCEPT SELECT * FROM net_vertices)
SELECT *, CASE WHEN id IN (SELECT id FROM net_vertices) THEN 'updated' ELSE 'inserted' END AS merge_result FROM changes
UNION ALL SELECT *, 'unchanged' FROM net_vertices WHERE id NOT IN (SELECT id FROM changes)"""

EDGE_VERSIONS_CTE = f"""{TIES_CTE},
versions AS MATERIALIZED (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, rel, event_time, event_id,
        CASE WHEN op = 'UPSERT' THEN strength END AS strength, received_at::DATE AS received_on
    FROM edge_events
    WHERE src <> dst AND src IN (SELECT id FROM net_vertices) AND dst IN (SELECT id FROM net_vertices)
        AND rel IS NOT NULL AND (op = 'DELETE' OR (op = 'UPSERT' AND strength BETWEEN 1 AND 5))
    UNION ALL SELECT src, dst, rel, NULL, NULL, min(strength), NULL FROM tie_rows GROUP BY src, dst, rel)"""

EDGES_AFTER_ALL_EVENTS = f"""WITH {EDGE_VERSIONS_CTE}
SELECT src, dst, rel, strength, event_time AS updated_at FROM versions
QUALIFY row_number() OVER (PARTITION BY src, dst, rel ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1
    AND strength IS NOT NULL"""

# Compute full snapshots of the table before and after each day's load, then compare them.
DAILY_EDGE_REFRESH = f"""WITH {EDGE_VERSIONS_CTE},
loads AS (SELECT DISTINCT received_on AS load_date FROM versions WHERE received_on IS NOT NULL),
states AS (
    SELECT load_date,
        first(strength ORDER BY event_time DESC NULLS LAST, event_id DESC) AS new_strength,
        first(strength ORDER BY event_time DESC NULLS LAST, event_id DESC)
            FILTER (received_on IS DISTINCT FROM load_date) AS old_strength
    FROM loads JOIN versions ON coalesce(received_on, '-infinity'::DATE) <= load_date GROUP BY load_date, src, dst, rel)
SELECT load_date, count(new_strength) FILTER (old_strength IS NULL) AS added,
    count(old_strength) FILTER (new_strength IS NULL) AS removed,
    count(*) FILTER (old_strength <> new_strength) AS changed, count(new_strength) AS edge_count
FROM states GROUP BY load_date"""
