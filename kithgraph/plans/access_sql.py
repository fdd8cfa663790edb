"""DuckDB reference queries for the access and audit reports."""

from kithgraph.plans.network_sql import TIES_CTE

_GRANTED_CTE = """requests AS MATERIALIZED (SELECT DISTINCT * EXCLUDE (tried_chain, steps_agreed) FROM intro_requests),
granted AS MATERIALIZED (
    SELECT request_id, list_sort(list(DISTINCT region)) AS regions
    FROM requests JOIN entitlements USING (requester_id, purpose)
    WHERE requested_at::DATE >= valid_from AND (valid_to IS NULL OR requested_at::DATE <= valid_to)
    GROUP BY request_id)"""


def _build_regional_walks_cte(edge_table: str) -> str:
    """Build CTEs for the lowest-cost walks from each customer in ``asked``, using only edges in granted regions."""
    return f"""regional AS MATERIALIZED (
    SELECT src, dst, strength, region FROM {edge_table} UNION SELECT dst, src, strength, region FROM {edge_table}),
walks (customer_id, regions, id, hops, total, path) AS (
    SELECT DISTINCT customer_id, regions, customer_id, 0, 0::DOUBLE, [customer_id] FROM asked
    UNION ALL
    SELECT customer_id, regions, dst, hops + 1, min(total + strength),
        list_append(arg_min(path, (total + strength, src)), dst)
    FROM walks JOIN regional ON src = id WHERE hops < 6 AND list_contains(regions, region)
    GROUP BY customer_id, regions, dst, hops)"""


REQUESTER_VISIBILITY = f"""WITH {TIES_CTE},
grants AS (
    SELECT DISTINCT requester_id, purpose,
        CASE WHEN valid_from <= DATE '2026-01-01' AND (valid_to IS NULL OR valid_to >= DATE '2026-01-01')
            THEN region END AS region
    FROM entitlements),
holders AS (
    SELECT requester_id, purpose, count(region) AS region_count, list_sort(list(region)) AS regions
    FROM grants GROUP BY ALL),
visible AS (
    SELECT DISTINCT regions, src, dst
    FROM (SELECT DISTINCT regions, unnest(regions) AS region FROM holders) JOIN tie_rows USING (region)),
counted AS (
    SELECT regions, count(*) // 2 AS pairs, count(DISTINCT id) AS vertices
    FROM (SELECT regions, unnest([src, dst]) AS id FROM visible) GROUP BY regions)
SELECT requester_id, purpose, region_count, coalesce(pairs, 0) AS visible_pairs,
    coalesce(vertices, 0) AS visible_vertices
FROM holders LEFT JOIN counted USING (regions)"""

ENTITLED_REQUEST_PATHS = f"""WITH RECURSIVE {TIES_CTE}, {_GRANTED_CTE},
asked AS MATERIALIZED (
    SELECT * FROM requests LEFT JOIN granted USING (request_id)
    WHERE staff_id IN (SELECT id FROM staff_ids) AND customer_id IN (SELECT id FROM key_customers)),
{_build_regional_walks_cte("tie_rows")}
SELECT request_id, total AS total_strength, hops, list_reverse(path) AS path
FROM asked LEFT JOIN walks ON walks.customer_id = asked.customer_id AND walks.regions = asked.regions AND id = staff_id
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total, hops) = 1"""

REQUEST_AUDIT_LOG = f"""WITH {_GRANTED_CTE}
SELECT *, CASE
    WHEN request_id NOT IN (SELECT request_id FROM granted) THEN 'not_entitled'
    WHEN NOT EXISTS (SELECT * FROM net_vertices WHERE id = staff_id AND type = 'STAFF') THEN 'unknown_staff'
    WHEN NOT EXISTS (SELECT * FROM net_vertices WHERE id = customer_id AND type = 'CUSTOMER') THEN 'unknown_customer'
    ELSE 'allowed' END AS verdict
FROM requests"""

AUDIT_REVIEW = f"""WITH {_GRANTED_CTE},
dated AS (
    SELECT *, date_trunc('month', requested_at)::DATE AS month_start,
        count(*) OVER (PARTITION BY requester_id, requested_at::DATE) AS that_day,
        min(requested_at) OVER (PARTITION BY requester_id, customer_id) AS first_asked
    FROM requests LEFT JOIN granted USING (request_id))
SELECT requester_id, month_start, count(*) AS request_count, count(*) FILTER (regions IS NULL) AS unentitled_count,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT customer_id) FILTER (first_asked >= month_start) AS new_customer_count,
    max(that_day) AS busiest_day_count
FROM dated GROUP BY requester_id, month_start"""

GOVERNED_ANSWERS = f"""WITH RECURSIVE {TIES_CTE}, {_GRANTED_CTE},
erased AS (SELECT vertex_id AS id FROM vertex_events WHERE kind IN ('OPT_OUT', 'LEFT')),
usable AS MATERIALIZED (
    SELECT id FROM net_vertices ANTI JOIN erased USING (id)
    WHERE type <> 'STAFF' OR id IN (SELECT vertex_id FROM vertex_events WHERE kind = 'CONSENT')),
asked AS MATERIALIZED (
    SELECT *, CASE
        WHEN regions IS NULL OR requester_id IN (SELECT id FROM erased) THEN 'not_entitled'
        WHEN NOT EXISTS (SELECT * FROM usable JOIN staff_ids USING (id) WHERE id = staff_id) THEN 'unknown_staff'
        WHEN NOT EXISTS (SELECT * FROM usable JOIN key_customers USING (id) WHERE id = customer_id)
            THEN 'not_key_customer' END AS refusal
    FROM requests LEFT JOIN granted USING (request_id)),
seen AS (SELECT * FROM tie_rows WHERE src IN (SELECT id FROM usable) AND dst IN (SELECT id FROM usable)),
{_build_regional_walks_cte("seen")}
SELECT request_id, coalesce(refusal, if(total IS NULL, 'no_path', 'answered')) AS status, total AS total_strength, hops,
    list_reverse(path) AS path
FROM asked LEFT JOIN walks
    ON refusal IS NULL AND walks.customer_id = asked.customer_id AND walks.regions = asked.regions AND id = staff_id
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total, hops) = 1"""
