"""DuckDB SQL for the network structure reports."""

from kithgraph.plans.network_sql import TIES_CTE, both_ways, warmest

NETWORK_ISLANDS = f"""WITH RECURSIVE {TIES_CTE},
reached (root, id) AS (
    SELECT id, id FROM net_vertices WHERE id NOT IN (SELECT dst FROM ties)
    UNION SELECT root, dst FROM reached JOIN arcs ON src = id WHERE dst > root),
members AS (SELECT id, min(root) AS component FROM reached GROUP BY id),
owned AS (SELECT src AS id, count(*) AS own_ties FROM ties GROUP BY src)
SELECT component, count(*) AS vertex_count, coalesce(sum(own_ties), 0)::BIGINT AS tie_count,
    count(*) FILTER (type = 'STAFF') AS staff_count, count(*) FILTER (type = 'CUSTOMER') AS customer_count,
    count(*) FILTER (type = 'CUSTOMER' AND priority = 'KEY') AS key_customer_count
FROM members JOIN net_vertices USING (id) LEFT JOIN owned USING (id) GROUP BY component"""

SHORTEST_VERSUS_WARMEST = f"""WITH RECURSIVE {TIES_CTE}, {warmest()}
SELECT id AS staff_id, origin AS customer_id, min(hops) AS shortest_hops, arg_min(total, hops) AS shortest_strength,
    arg_min(hops, (total, hops)) AS warmest_hops, min(total) AS warmest_strength,
    min(total) < arg_min(total, hops) AS differs
FROM warmest_walks JOIN staff_ids USING (id) GROUP BY id, origin"""

HOP_LIMIT_TRADEOFF = f"""WITH RECURSIVE {TIES_CTE},
steps AS MATERIALIZED (SELECT * FROM arcs UNION ALL SELECT id, id, 0 FROM net_vertices),
limited (origin, id, hop_limit, total, improving) AS (
    SELECT id, id, 0, 0, true FROM key_customers
    UNION ALL
    SELECT origin, dst, hop_limit + 1, min(total + strength),
        bool_or(min(total + strength) IS DISTINCT FROM min(total) FILTER (src = dst)) OVER (PARTITION BY origin)
    FROM limited JOIN steps ON src = id WHERE improving OR hop_limit < 6 GROUP BY origin, dst, hop_limit),
settled AS (SELECT origin, id, min(total) AS best FROM limited JOIN staff_ids USING (id) GROUP BY ALL)
SELECT origin AS customer_id, hop_limit, count(total) AS staff_reached, avg(total) AS avg_strength,
    count(best) AS staff_connected, count(*) FILTER (total = best) AS staff_optimal
FROM (SELECT id AS origin, unnest([1, 2, 3, 4, 5, 6]) AS hop_limit FROM key_customers)
LEFT JOIN settled USING (origin) LEFT JOIN limited USING (origin, id, hop_limit) GROUP BY origin, hop_limit"""

# Path count through a vertex = (paths from the customer to it) * (paths from it to the staff member).
CONNECTING_POINTS = f"""WITH RECURSIVE {TIES_CTE},
walks (origin, id, hops, paths) AS (
    SELECT id, id, 0, 1::DOUBLE FROM (SELECT id FROM key_customers UNION SELECT id FROM staff_ids)
    UNION ALL
    SELECT origin, dst, hops + 1, sum(paths)
    FROM walks JOIN arcs ON src = id WHERE hops < 6 GROUP BY origin, dst, hops),
shortest AS MATERIALIZED (SELECT * FROM walks QUALIFY hops = min(hops) OVER (PARTITION BY origin, id)),
through AS MATERIALIZED (
    SELECT near.origin AS customer_id, far.origin AS staff_id, id, near.hops + far.hops AS hops,
        near.paths * far.paths AS paths
    FROM (SELECT * FROM shortest WHERE hops > 0 AND origin IN (SELECT id FROM key_customers)) near
    JOIN (SELECT * FROM shortest WHERE hops > 0 AND origin IN (SELECT id FROM staff_ids)) far USING (id)
    WHERE near.hops + far.hops <= 6)
SELECT customer_id, through.id, type, sum(through.paths / whole.paths) AS score
FROM through JOIN shortest whole ON whole.origin = customer_id AND whole.id = staff_id AND whole.hops = through.hops
JOIN net_vertices ON net_vertices.id = through.id
GROUP BY customer_id, through.id, type"""

_ORGANISATION_ARCS_CTE = """placed AS MATERIALIZED (
    SELECT arcs.*, a.organisation, a.organisation IS NOT DISTINCT FROM b.organisation AS is_internal
    FROM arcs JOIN net_vertices a ON a.id = src JOIN net_vertices b ON b.id = dst)"""

ORGANISATION_PARTITIONS = f"""WITH {TIES_CTE}, {_ORGANISATION_ARCS_CTE}
SELECT v.organisation, count(DISTINCT id) AS vertex_count, count(*) FILTER (is_internal AND src < dst) AS internal_ties,
    count(*) FILTER (NOT is_internal) AS crossing_ties, count(DISTINCT id) FILTER (NOT is_internal) AS boundary_vertices
FROM net_vertices v LEFT JOIN placed ON src = id GROUP BY v.organisation"""

PATHS_WITHIN_ORGANISATION = f"""WITH RECURSIVE {TIES_CTE}, {_ORGANISATION_ARCS_CTE},
inside AS MATERIALIZED (SELECT * FROM placed WHERE is_internal AND organisation IS NOT NULL AND src < dst),
{warmest("staff_ids", both_ways("inside"))}
SELECT organisation, origin AS staff_id, id AS customer_id, total AS total_strength, hops, path
FROM warmest JOIN net_vertices USING (id) WHERE type = 'CUSTOMER'"""

# Remove each vertex on a shortest path in turn and rerun the search without it.
INDISPENSABLE_CONTACTS = f"""WITH RECURSIVE {TIES_CTE},
walks (id, hops, path) AS (
    SELECT id, 0, [id] FROM staff_ids
    UNION ALL
    SELECT dst, hops + 1, list_append(min(path), dst) FROM walks JOIN arcs ON src = id
    WHERE hops < 6 GROUP BY dst, hops),
suspects AS MATERIALIZED (
    SELECT id AS customer_id, unnest(arg_min(path, hops)) AS gone FROM walks JOIN customer_ids USING (id) GROUP BY id),
detours (gone, id, hops) AS (
    SELECT DISTINCT gone, id, 0 FROM suspects JOIN staff_ids ON id <> gone
    UNION SELECT gone, dst, hops + 1 FROM detours JOIN arcs ON src = id WHERE hops < 6 AND dst <> gone)
SELECT customer_id, id, type, count(*) OVER (PARTITION BY id) AS customers_at_risk
FROM (SELECT * FROM suspects WHERE gone <> customer_id EXCEPT SELECT id, gone FROM detours)
JOIN net_vertices ON id = gone"""
