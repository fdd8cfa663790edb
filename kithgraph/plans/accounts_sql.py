"""DuckDB reference queries for the account graph reports."""

UNIFY_VERTICES = """
SELECT 'S:' || staff_id AS id, name, 'Staff' AS node_type, department AS node_group FROM staff
UNION SELECT 'C:' || customer_id, name, 'Customer', segment FROM customers"""

MIRROR_CONNECTIONS = """
WITH typed AS (
    SELECT src_type[1] || ':' || src_id AS src, dst_type[1] || ':' || dst_id AS dst, rel_type, strength
    FROM connections
    WHERE src_type IN ('Staff', 'Customer') AND dst_type IN ('Staff', 'Customer')
        AND src_id IS NOT NULL AND dst_id IS NOT NULL)
SELECT * FROM typed UNION SELECT dst, src, rel_type, strength FROM typed"""

CONNECTION_TYPE_COUNTS = """
SELECT src_type, dst_type, rel_type, count(*) AS connection_count FROM connections GROUP BY ALL"""


def _build_links_cte(condition: str = "true") -> str:
    return f"""vertices AS MATERIALIZED ({UNIFY_VERTICES}),
links AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM ({MIRROR_CONNECTIONS})
    WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices) AND {condition})"""


_DISTANCES_CTE = """walks (staff_id, id, hops) AS (
    SELECT staff_id, 'S:' || staff_id, 0 FROM staff
    UNION SELECT staff_id, dst, hops + 1 FROM walks JOIN links ON src = id WHERE hops < 6),
nearest AS MATERIALIZED (SELECT staff_id, id, min(hops) AS hops FROM walks GROUP BY ALL),
distances AS MATERIALIZED (
    SELECT staff_id, department, customer_id, segment, hops
    FROM nearest JOIN staff USING (staff_id) JOIN (SELECT DISTINCT * FROM customers) ON id = 'C:' || customer_id)"""

_SELECTED_PAIR_PATHS_CTE = """tails (staff_id, customer_id, hops, id, hops_left, path) AS (
    SELECT staff_id, customer_id, hops, 'C:' || customer_id, hops, 'C:' || customer_id FROM chosen
    UNION ALL
    SELECT tails.staff_id, customer_id, tails.hops, src, hops_left - 1, src || ',' || path
    FROM tails JOIN links ON dst = tails.id
    JOIN nearest ON nearest.staff_id = tails.staff_id AND nearest.id = src AND nearest.hops = hops_left - 1)
SELECT staff_id, customer_id, hops, path FROM tails WHERE hops_left = 0"""

TOUCHPOINT_COVERAGE = f"""WITH {_build_links_cte()},
covered AS (SELECT dst AS id FROM links WHERE src LIKE 'S:%' AND dst LIKE 'C:%'),
flagged AS (
    SELECT DISTINCT customer_id, segment, industry, 'C:' || customer_id IN (SELECT id FROM covered) AS is_covered,
        'C:' || customer_id IN (SELECT dst FROM links WHERE src IN (SELECT id FROM covered)) AS knows_covered
    FROM customers)
SELECT segment, industry, count(*) AS customer_count, count(*) FILTER (is_covered) AS covered_count,
    count(*) FILTER (NOT is_covered) AS uncovered_count,
    count(*) FILTER (NOT is_covered AND knows_covered) AS via_customer_count,
    count(*) FILTER (is_covered) / count(*) AS covered_share
FROM flagged GROUP BY segment, industry"""

INDIRECT_PATHS = f"""WITH RECURSIVE {_build_links_cte()},
labelled AS (SELECT id, node_type || ':' || coalesce(name, '?') AS label FROM vertices),
walks (staff_id, id, hops, path, path_nodes) AS (
    SELECT staff_id, id, 0, [id], [label] FROM staff JOIN labelled ON id = 'S:' || staff_id
    UNION ALL
    SELECT staff_id, dst, hops + 1, list_append(min(path), dst), list_append(arg_min(path_nodes, path), label)
    FROM walks JOIN links ON src = walks.id JOIN labelled ON labelled.id = dst
    WHERE hops < 6 GROUP BY staff_id, dst, hops, label),
shortest AS (SELECT * FROM walks QUALIFY hops = min(hops) OVER (PARTITION BY staff_id, id))
SELECT staff_id, staff.name AS staff_name, department, customer_id, c.name AS customer_name, segment, hops, path_nodes
FROM shortest JOIN staff USING (staff_id) JOIN (SELECT DISTINCT * FROM customers) c ON id = 'C:' || customer_id
WHERE hops >= 2"""

HOP_HISTOGRAM = f"""WITH RECURSIVE {_build_links_cte()}, {_DISTANCES_CTE}
SELECT hops, count(*) AS pair_count FROM distances WHERE hops >= 2 GROUP BY hops"""

PREDICATE_SHORTEST_PATHS = f"""WITH RECURSIVE {_build_links_cte("rel_type IS DISTINCT FROM 'EMAILED'")}, {_DISTANCES_CTE},
chosen AS (SELECT * FROM distances WHERE department = 'Product' AND segment = 'Major' QUALIFY hops = min(hops) OVER ()),
{_SELECTED_PAIR_PATHS_CTE}"""

FARTHEST_PAIR_PATHS = f"""WITH RECURSIVE {_build_links_cte()}, {_DISTANCES_CTE},
chosen AS (SELECT * FROM distances WHERE hops >= 2 ORDER BY hops DESC, staff_id, customer_id LIMIT 1),
{_SELECTED_PAIR_PATHS_CTE}"""

NEAREST_STAFF_BY_DEPARTMENT = f"""WITH RECURSIVE {_build_links_cte()}, {_DISTANCES_CTE}
SELECT customer_id, department, hops, staff_id FROM distances
QUALIFY row_number() OVER (PARTITION BY customer_id, department ORDER BY hops, staff_id) = 1"""

DEPARTMENT_SEGMENT_REACH = f"""WITH RECURSIVE {_build_links_cte()}, {_DISTANCES_CTE},
departments AS (SELECT department, count(*) AS size FROM staff GROUP BY ALL),
segments AS (SELECT segment, count(DISTINCT customer_id) AS size FROM customers GROUP BY ALL)
SELECT d.department, s.segment, d.size * s.size AS pair_count, count(*) FILTER (hops = 1) AS direct_pairs,
    count(*) FILTER (hops > 1) AS indirect_pairs, d.size * s.size - count(hops) AS unreached_pairs,
    avg(hops) FILTER (hops > 1) AS avg_hops
FROM departments d JOIN segments s ON true
LEFT JOIN distances x ON x.department IS NOT DISTINCT FROM d.department AND x.segment IS NOT DISTINCT FROM s.segment
GROUP BY d.department, s.segment, d.size, s.size"""

REFERRAL_REACH = """WITH RECURSIVE referrals AS (
    SELECT DISTINCT src_id, dst_id FROM connections
    WHERE rel_type = 'REFERRED' AND src_type = 'Customer' AND dst_type = 'Customer'
        AND src_id IN (SELECT customer_id FROM customers) AND dst_id IN (SELECT customer_id FROM customers)),
walks (customer_id, id, hops) AS (
    SELECT src_id, dst_id, 1 FROM referrals
    UNION SELECT customer_id, dst_id, hops + 1 FROM walks JOIN referrals ON src_id = id WHERE hops < 6)
SELECT customer_id, count(*) FILTER (hops = 1) AS direct_referrals, count(*) AS reach, max(hops) AS depth
FROM (SELECT customer_id, id, min(hops) AS hops FROM walks WHERE id <> customer_id GROUP BY ALL)
GROUP BY customer_id"""

ORG_CHART_ROLLUP = f"""WITH RECURSIVE {_build_links_cte()},
lines AS MATERIALIZED (
    SELECT DISTINCT src_id AS person, dst_id AS boss FROM connections
    WHERE rel_type = 'REPORTS_TO' AND src_type = 'Staff' AND dst_type = 'Staff' AND src_id <> dst_id
        AND src_id IN (SELECT staff_id FROM staff) AND dst_id IN (SELECT staff_id FROM staff)),
teams (head, member) AS (
    SELECT staff_id, staff_id FROM staff UNION SELECT head, person FROM teams JOIN lines ON boss = member),
levels (member, depth) USING KEY (member) AS (
    SELECT staff_id, 0 FROM staff WHERE staff_id NOT IN (SELECT person FROM lines)
    UNION ALL
    SELECT DISTINCT person, depth + 1 FROM levels JOIN lines ON boss = member
    WHERE person NOT IN (SELECT member FROM recurring.levels))
SELECT staff_id, (SELECT count(*) FROM lines WHERE person = staff_id) AS boss_count,
    (SELECT depth FROM levels WHERE member = staff_id) AS level,
    EXISTS (SELECT * FROM lines JOIN teams ON member = boss WHERE person = staff_id AND head = staff_id) AS in_cycle,
    (SELECT count(*) FROM teams WHERE head = staff_id) AS team_size,
    (SELECT count(DISTINCT dst) FROM teams JOIN links ON src = 'S:' || member
        WHERE head = staff_id AND dst LIKE 'C:%') AS team_customers
FROM staff"""
