"""DuckDB SQL for the edge history, as SCD Type 2 validity intervals."""

from kithgraph.plans.upkeep_sql import EDGE_VERSIONS_CTE

EDGE_HISTORY = f"""WITH {EDGE_VERSIONS_CTE},
moments AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY src, dst, rel, event_time ORDER BY event_id DESC) = 1),
changes AS (
    SELECT * FROM moments
    QUALIFY strength IS DISTINCT FROM lag(strength) OVER (PARTITION BY src, dst, rel ORDER BY event_time NULLS FIRST)),
periods AS (
    SELECT src, dst, rel, event_time AS valid_from,
        lead(event_time) OVER (PARTITION BY src, dst, rel ORDER BY event_time NULLS FIRST) AS valid_to, strength
    FROM changes)
SELECT * FROM periods WHERE strength IS NOT NULL"""
