"""DuckDB SQL for the introduction reports. Among equally good paths, the first in source-first sort order is used."""

from kithgraph.plans.network_sql import TIES_CTE, both_ways, warmest

_CHAINS_CTE = """chains AS (
    SELECT path, string_agg(id || ' (' || name || ')', '  →  ' ORDER BY place DESC) AS chain
    FROM (SELECT path, unnest(path) AS id, generate_subscripts(path, 1) AS place FROM chosen)
    JOIN net_vertices USING (id) GROUP BY path)"""

_BEST_CONNECTED_CTE = """source AS (
    SELECT id FROM staff_ids LEFT JOIN arcs ON src = id GROUP BY id ORDER BY count(dst) DESC, id LIMIT 1)"""

INTRODUCTION_REPORT = f"""WITH RECURSIVE {TIES_CTE}, {warmest()},
{warmest(arcs="(SELECT src, dst, 1 AS strength FROM arcs)", name="shortest")},
chosen AS (
    SELECT origin, id, shortest.hops, shortest.path, warmest.total
    FROM shortest JOIN warmest USING (origin, id) JOIN staff_ids USING (id)),
{_CHAINS_CTE}
SELECT s.id AS staff_id, s.name AS staff_name, c.id AS customer_id, c.name AS customer_name, hops,
    coalesce(hops || ' hops', 'NO PATH') AS tag, list_reverse(path) AS path, coalesce(chain, '—') AS chain,
    coalesce(total, 'infinity'::DOUBLE) AS total_strength
FROM net_vertices s JOIN net_vertices c ON s.type = 'STAFF' AND c.type = 'CUSTOMER' AND c.priority = 'KEY'
LEFT JOIN chosen ON chosen.id = s.id AND origin = c.id LEFT JOIN chains USING (path)"""

WARM_INTRODUCTIONS = f"""WITH RECURSIVE {TIES_CTE}, {warmest()},
chosen AS (SELECT * FROM warmest JOIN staff_ids USING (id)),
{_CHAINS_CTE}
SELECT s.id AS staff_id, s.name AS staff_name, c.id AS customer_id, c.name AS customer_name, total AS total_strength,
    hops, list_reverse(path) AS path, chain,
    (row_number() OVER (PARTITION BY s.id ORDER BY total, c.id))::INT AS warmth_rank
FROM chosen JOIN chains USING (path) JOIN net_vertices s ON s.id = chosen.id JOIN net_vertices c ON c.id = origin"""

KEY_CUSTOMER_DISTANCE_VECTORS = f"""WITH RECURSIVE {TIES_CTE}, {warmest()}
SELECT origin AS customer_id, id, total AS dist, hops FROM warmest"""

SINGLE_SOURCE_DISTANCES = f"""WITH RECURSIVE {TIES_CTE}, {_BEST_CONNECTED_CTE}, {warmest("source")}
SELECT id, name, type, coalesce(total, 'infinity'::DOUBLE) AS dist
FROM net_vertices LEFT JOIN warmest USING (id) WHERE EXISTS (SELECT * FROM source)"""

SINGLE_SOURCE_WARMEST_PATHS = f"""WITH RECURSIVE {TIES_CTE}, {_BEST_CONNECTED_CTE}, {warmest("source")}
SELECT id, name, type, total AS total_strength, hops, path FROM net_vertices JOIN warmest USING (id)"""

BEST_STAFF_PER_CUSTOMER = f"""WITH RECURSIVE {TIES_CTE},
walks (id, hops, total, path) AS (
    SELECT id, 0, 0::DOUBLE, [id] FROM staff_ids
    UNION ALL
    SELECT dst, hops + 1, min(total + strength), list_append(arg_min(path, (total + strength, path)), dst)
    FROM walks JOIN arcs ON src = id WHERE hops < 6 GROUP BY dst, hops),
best AS (SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY id ORDER BY total, hops) = 1)
SELECT id AS customer_id, priority, path[1] AS staff_id, total AS total_strength, hops, path
FROM net_vertices LEFT JOIN best USING (id) WHERE type = 'CUSTOMER'"""

PERSONAL_TIE_PATHS = f"""WITH RECURSIVE {TIES_CTE},
people AS (SELECT id FROM net_vertices WHERE type IN ('STAFF', 'CUSTOMER', 'PERSON')),
personal AS MATERIALIZED (
    SELECT src, dst, min(strength) AS strength FROM tie_rows
    WHERE rel <> 'MET_AT' AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people) GROUP BY ALL),
chains (origin, id, hops, total, path) AS (
    SELECT id, id, 0, 0::DOUBLE, [id] FROM key_customers
    UNION ALL
    SELECT origin, dst, hops + 1, total + strength, list_append(path, dst)
    FROM chains JOIN {both_ways("personal")} ON src = id WHERE hops < 4 AND NOT list_contains(path, dst))
SELECT id AS staff_id, origin AS customer_id, hops, count(*) AS path_count, min(total) AS total_strength,
    list_reverse(arg_min(path, (total, path))) AS path
FROM chains JOIN staff_ids USING (id) GROUP BY id, origin, hops
QUALIFY hops = min(hops) OVER (PARTITION BY id, origin)"""

MUTUAL_CONTACTS = f"""WITH {TIES_CTE}
SELECT one.src AS staff_id, other.dst AS customer_id, count(*) AS mutual_count,
    count(*) FILTER (via.type IN ('COMPANY', 'EVENT', 'SCHOOL')) AS context_count,
    min(one.strength + other.strength)::DOUBLE AS best_strength,
    arg_min(via.id, (one.strength + other.strength, via.id)) AS via_id
FROM arcs one JOIN arcs other ON other.src = one.dst JOIN net_vertices via ON via.id = one.dst
WHERE one.src IN (SELECT id FROM staff_ids) AND other.dst IN (SELECT id FROM key_customers)
    AND NOT EXISTS (SELECT * FROM arcs WHERE arcs.src = one.src AND arcs.dst = other.dst)
GROUP BY one.src, other.dst"""

INTRODUCER_OPTIONS = f"""WITH RECURSIVE {TIES_CTE},
walks (customer_id, introducer_id, id, hops, total) AS (
    SELECT src, dst, dst, 1, strength FROM arcs JOIN key_customers ON id = src
    UNION ALL
    SELECT customer_id, introducer_id, dst, hops + 1, min(total + strength)
    FROM walks JOIN arcs ON src = id WHERE hops < 6 AND dst <> customer_id
    GROUP BY customer_id, introducer_id, dst, hops)
SELECT id AS staff_id, customer_id,
    (row_number() OVER (PARTITION BY id, customer_id ORDER BY min(total), introducer_id))::INT AS option_rank,
    introducer_id, min(total)::DOUBLE AS total_strength
FROM walks JOIN staff_ids USING (id) GROUP BY id, customer_id, introducer_id QUALIFY option_rank <= 3"""

WARM_CHAIN_STEPS = f"""WITH RECURSIVE {TIES_CTE}, {warmest()},
steps AS (
    SELECT id, origin, hops, total, step::INT AS step, path[hops + 2 - step] AS from_id, path[hops + 1 - step] AS to_id
    FROM (SELECT *, unnest(range(1, hops + 1)) AS step FROM warmest JOIN staff_ids USING (id))),
strongest AS (
    SELECT src, dst, strength, min(rel) AS rel FROM tie_rows JOIN ties USING (src, dst, strength) GROUP BY ALL)
SELECT steps.id AS staff_id, origin AS customer_id, step, from_id, one.name AS from_name, to_id, other.name AS to_name,
    rel, strength, hops, total AS total_strength
FROM steps JOIN strongest ON src = least(from_id, to_id) AND dst = greatest(from_id, to_id)
JOIN net_vertices one ON one.id = from_id JOIN net_vertices other ON other.id = to_id"""

# Omits best_path because any of several equally good paths is a valid result.
TRIED_CHAIN_VERDICTS = f"""WITH RECURSIVE {TIES_CTE},
tried AS MATERIALIZED (
    SELECT DISTINCT request_id, tried_chain AS chain FROM intro_requests WHERE len(tried_chain) >= 2),
{warmest("(SELECT DISTINCT chain[1] AS id FROM tried)")},
sums AS (
    SELECT request_id, CASE WHEN count(strength) = count(*) THEN sum(strength)::DOUBLE END AS tried_strength
    FROM (SELECT request_id, unnest(chain[:-2]) AS src, unnest(chain[2:]) AS dst FROM tried)
    LEFT JOIN arcs USING (src, dst) GROUP BY request_id)
SELECT request_id, tried_strength, total AS best_strength, hops AS best_hops,
    CASE WHEN tried_strength IS NULL THEN 'broken' WHEN total < tried_strength THEN 'warmer_exists'
        ELSE 'none_warmer' END AS verdict
FROM tried JOIN sums USING (request_id) LEFT JOIN warmest ON origin = chain[1] AND id = chain[-1] AND hops > 0"""

REQUEST_DISTANCES = f"""WITH RECURSIVE {TIES_CTE},
askers AS (SELECT id FROM net_vertices WHERE id IN (SELECT staff_id FROM intro_requests)), {warmest("askers")}
SELECT DISTINCT request_id, staff_id, customer_id, total AS total_strength, hops
FROM intro_requests LEFT JOIN warmest ON origin = staff_id AND id = customer_id"""
