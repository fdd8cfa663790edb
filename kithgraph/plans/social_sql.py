"""DuckDB SQL equivalents of the social graph reports."""

EDGES_CTE = """edges AS MATERIALIZED (
    SELECT src_id AS src, dst_id AS dst, weight FROM friendships
    WHERE src_id IN (SELECT id FROM users) AND dst_id IN (SELECT id FROM users))"""

NEIGHBOURS_CTE = f"""{EDGES_CTE},
neighbours AS MATERIALIZED (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst)"""

SOCIAL_GRAPH_COUNTS = f"""WITH {EDGES_CTE}
SELECT (SELECT count(*) FROM users) AS user_count, count(*) AS friendship_count
FROM (SELECT DISTINCT src, dst FROM edges)"""

USERS_PER_CITY = "SELECT city, count(*) AS user_count FROM users GROUP BY city"

FRIENDSHIP_WEIGHT_STATS = """
SELECT count(*) AS edge_count, count(w) AS weight_count, min(w) AS min_w, max(w) AS max_w, avg(w) AS avg_w
FROM (SELECT CASE WHEN isfinite(weight) THEN weight END AS w FROM friendships)"""

FRIENDSHIPS_PER_CITY = f"""WITH {EDGES_CTE}
SELECT city, count(*) AS outgoing_friendships
FROM (SELECT DISTINCT src, dst FROM edges) JOIN users ON id = src GROUP BY city"""

TOP_CITIES_BY_FRIENDSHIPS = f"{FRIENDSHIPS_PER_CITY} ORDER BY outgoing_friendships DESC, city NULLS LAST LIMIT 5"

CITY_FRIENDSHIP_FLOWS = f"""WITH {EDGES_CTE},
pairs AS (SELECT DISTINCT src, dst FROM edges)
SELECT a.city AS src_city, b.city AS dst_city, count(*) AS friendship_count,
    count(*) FILTER (back.src <> back.dst) AS mutual_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.city) AS src_share
FROM pairs JOIN users a ON a.id = pairs.src JOIN users b ON b.id = pairs.dst
LEFT JOIN pairs back ON back.src = pairs.dst AND back.dst = pairs.src
GROUP BY a.city, b.city"""

USER_DEGREES = f"""WITH {EDGES_CTE}
SELECT *, in_degree + out_degree AS degree FROM (
    SELECT id, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
        (SELECT count(*) FROM edges WHERE src = id) AS out_degree
    FROM users)"""

DEGREE_DISTRIBUTION = f"""WITH degrees AS ({USER_DEGREES})
SELECT direction, degree, count(*) AS user_count,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM users) AS share_at_least
FROM (SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees)
GROUP BY direction, degree"""

NEIGHBOUR_MESSAGES = f"""WITH {EDGES_CTE},
messages AS (
    SELECT dst AS id, age, weight FROM edges JOIN users ON users.id = src
    UNION ALL SELECT src, age, weight FROM edges JOIN users ON users.id = dst)
SELECT id, count(*) AS message_count, min(age) AS min_age, max(age) AS max_age,
    sum(age * weight) FILTER (usable) / sum(weight) FILTER (usable) AS weighted_age
FROM (SELECT *, age IS NOT NULL AND isfinite(weight) AND weight > 0 AS usable FROM messages) GROUP BY id"""

_RANK_ITERATIONS_CTE = ",\n".join(f"""ranks_{iteration + 1} AS MATERIALIZED (
    SELECT users.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(before.rank / out_degree), 0) AS rank
    FROM users LEFT JOIN shared ON dst = users.id LEFT JOIN ranks_{iteration} before ON before.id = src
    GROUP BY users.id)""" for iteration in range(15))

PAGERANK = f"""WITH {EDGES_CTE},
shared AS MATERIALIZED (SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM edges),
ranks_0 AS (SELECT id, 1::DOUBLE AS rank FROM users),
{_RANK_ITERATIONS_CTE}
SELECT id, name, city, round(rank * count(*) OVER () / sum(rank) OVER (), 5) AS pagerank
FROM ranks_15 JOIN users USING (id)"""

TOP_INFLUENCERS = f"""
SELECT id, name, city, pagerank, in_degree, out_degree FROM ({PAGERANK}) JOIN ({USER_DEGREES}) USING (id)
ORDER BY pagerank DESC, id LIMIT 25"""

# Start from users with no lower-id neighbour, since only they can have the minimum id in a component.
CONNECTED_COMPONENTS = f"""WITH RECURSIVE {NEIGHBOURS_CTE},
reached (root, id) AS (
    SELECT id, id FROM users WHERE id NOT IN (SELECT src FROM neighbours WHERE dst < src)
    UNION SELECT root, dst FROM reached JOIN neighbours ON src = id WHERE dst > root)
SELECT id, min(root) AS component FROM reached GROUP BY id"""

COMPONENT_SIZES = f"SELECT component, count(*) AS size FROM ({CONNECTED_COMPONENTS}) GROUP BY component"

_TRIANGLES_CTE = f"""{NEIGHBOURS_CTE},
closed AS (
    SELECT one.src AS id FROM neighbours one
    JOIN neighbours other ON other.src = one.src AND other.dst > one.dst
    JOIN neighbours closing ON closing.src = one.dst AND closing.dst = other.dst),
corners AS (
    SELECT users.*, (SELECT count(*) FROM closed WHERE closed.id = users.id) AS triangles,
        (SELECT count(*) FROM neighbours WHERE src = users.id) AS d
    FROM users)"""

TRIANGLE_COUNTS = f"WITH {_TRIANGLES_CTE} SELECT id, name, city, triangles FROM corners"

CLUSTERING_BY_CITY = f"""WITH {_TRIANGLES_CTE}
SELECT city, count(*) AS user_count, count(*) FILTER (d >= 2) AS eligible_count,
    sum(triangles)::BIGINT AS triangle_corners,
    avg(CASE WHEN d >= 2 THEN 2 * triangles / (d * (d - 1)) END) AS avg_clustering
FROM corners GROUP BY city"""

STRONGLY_CONNECTED_COMPONENTS = f"""WITH RECURSIVE {EDGES_CTE},
reached (origin, id) AS (SELECT id, id FROM users UNION SELECT origin, dst FROM reached JOIN edges ON src = id),
labels AS MATERIALIZED (
    SELECT id, min(origin) AS component FROM (FROM reached INTERSECT SELECT id, origin FROM reached) GROUP BY id),
links AS MATERIALIZED (
    SELECT DISTINCT a.component AS tail, b.component AS head
    FROM edges JOIN labels a ON a.id = src JOIN labels b ON b.id = dst WHERE tail <> head)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size,
    (SELECT count(*) FROM links WHERE head = component) AS links_in,
    (SELECT count(*) FROM links WHERE tail = component) AS links_out
FROM labels"""
