"""DuckDB SQL for matching the introduction opportunity patterns."""

from kithgraph.plans.network_sql import TIES_CTE

GRAPH_PATTERN_MATCHES = f"""WITH RECURSIVE {TIES_CTE},
typed AS MATERIALIZED (
    SELECT DISTINCT src, dst, rel, type AS dst_type
    FROM (SELECT src, dst, rel FROM tie_rows UNION SELECT dst, src, rel FROM tie_rows) JOIN net_vertices ON id = dst),
shared AS MATERIALIZED (
    SELECT DISTINCT a.src AS staff_id, b.dst AS customer_id, a.dst AS id, a.dst_type AS type
    FROM typed a JOIN typed b ON a.dst = b.src WHERE a.src IN (SELECT id FROM staff_ids) AND b.dst_type = 'CUSTOMER'),
colleagues (staff_id, id, hops) AS (
    SELECT id, id, 0 FROM staff_ids
    UNION
    SELECT staff_id, dst, hops + 1 FROM colleagues JOIN typed ON src = id
    WHERE rel = 'COLLEAGUE' AND dst_type = 'PERSON' AND hops < 3),
found AS (
    SELECT if(b.type = 'PERSON', 'close_circle', 'shared_context') AS pattern, staff_id, customer_id,
        a.id AS contact_id, b.id AS other_id
    FROM shared a JOIN shared b USING (staff_id, customer_id) LEFT JOIN ties ON src = a.id AND dst = b.id
    WHERE a.type = 'PERSON' AND (b.type IN ('COMPANY', 'EVENT', 'SCHOOL') OR b.type = 'PERSON' AND src IS NOT NULL)
    UNION
    SELECT 'board_route', staff_id, dst, id, NULL FROM colleagues JOIN typed ON src = id
    WHERE hops > 0 AND rel = 'BOARD' AND dst_type = 'CUSTOMER')
SELECT * FROM found ANTI JOIN arcs ON src = staff_id AND dst = customer_id"""
