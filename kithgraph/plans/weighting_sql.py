"""DuckDB SQL for time-decayed and hub-capped ties."""

from kithgraph.plans.network_sql import TIES_CTE

DECAYED_STRENGTHS = f"""WITH {TIES_CTE}
SELECT src, dst, min(strength) AS strength,
    min(CASE WHEN confirmed_on IS NULL THEN 5
        ELSE 5 - (5 - strength) * pow(0.5, greatest(DATE '2026-01-01' - confirmed_on, 0) / 730) END) AS decayed_strength
FROM tie_rows GROUP BY src, dst"""

HUB_CAPPED_TIES = f"""WITH {TIES_CTE},
choices AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst,
        row_number() OVER (PARTITION BY id ORDER BY strength, arcs.dst) AS choice
    FROM arcs JOIN net_vertices ON id = arcs.src WHERE type IN ('COMPANY', 'EVENT', 'SCHOOL')
    QUALIFY count(*) OVER (PARTITION BY id) > 20)
SELECT src, dst, strength, count(choice) > 0 AS at_hub
FROM ties LEFT JOIN choices USING (src, dst) GROUP BY src, dst, strength HAVING coalesce(max(choice), 0) <= 20"""
