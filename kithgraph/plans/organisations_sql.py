"""DuckDB SQL for cross-organisation routing. Routes are computed by searching the full graph."""

from kithgraph.plans.network_sql import TIES_CTE, warmest

CROSS_ORGANISATION_ROUTING = f"""WITH RECURSIVE {TIES_CTE}, {warmest()},
placed AS MATERIALIZED (
    SELECT arcs.*, a.organisation IS DISTINCT FROM b.organisation AS crosses
    FROM arcs JOIN net_vertices a ON a.id = src JOIN net_vertices b ON b.id = dst),
boundary AS MATERIALIZED (SELECT DISTINCT src AS id FROM placed WHERE crosses),
inner_walks (origin, id, hops, total) AS (
    SELECT id, id, 0, 0::DOUBLE FROM boundary
    UNION ALL
    SELECT origin, dst, hops + 1, min(total + strength) FROM inner_walks JOIN placed ON src = id
    WHERE NOT crosses AND hops < 6 AND (hops = 0 OR id NOT IN (SELECT id FROM boundary)) GROUP BY origin, dst, hops)
SELECT 'crossing' AS kind, src, dst, 1 AS hops, strength::DOUBLE AS total_strength
FROM placed WHERE crosses AND src < dst
UNION ALL
SELECT 'route', id, origin, hops, total FROM warmest JOIN staff_ids USING (id)
UNION ALL
SELECT 'shortcut', origin, id, hops, total FROM inner_walks JOIN boundary USING (id) WHERE origin < id
QUALIFY (min(total) OVER (
    PARTITION BY origin, id ORDER BY hops ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= total) IS NOT TRUE"""
