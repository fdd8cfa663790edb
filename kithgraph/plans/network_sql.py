"""Shared DuckDB SQL fragments for the introduction network reports."""

ROLES_CTE = """staff_ids AS (SELECT id FROM net_vertices WHERE type = 'STAFF'),
customer_ids AS (SELECT id FROM net_vertices WHERE type = 'CUSTOMER'),
key_customers AS (SELECT id FROM net_vertices WHERE type = 'CUSTOMER' AND priority = 'KEY')"""

TIES_CTE = f"""{ROLES_CTE},
tie_rows AS MATERIALIZED (
    SELECT * REPLACE (least(src, dst) AS src, greatest(src, dst) AS dst) FROM net_edges
    WHERE strength BETWEEN 1 AND 5 AND src <> dst
        AND src IN (SELECT id FROM net_vertices) AND dst IN (SELECT id FROM net_vertices)),
ties AS MATERIALIZED (SELECT src, dst, min(strength) AS strength FROM tie_rows GROUP BY ALL),
arcs AS MATERIALIZED (SELECT * FROM ties UNION ALL SELECT dst, src, strength FROM ties)"""


def both_ways(edge_table: str) -> str:
    """Build a subquery returning each edge's ``src``, ``dst`` and ``strength`` in both directions."""
    return f"(SELECT src, dst, strength FROM {edge_table} UNION ALL SELECT dst, src, strength FROM {edge_table})"


def warmest(
    origins: str = "key_customers", arcs: str = "arcs", name: str = "warmest"
) -> str:
    """Build the CTEs ``<name>_walks`` (lowest-cost walk per hop count, up to six) and ``<name>`` (best per pair)."""
    return f"""{name}_walks (origin, id, hops, total, path) AS (
    SELECT id, id, 0, 0::DOUBLE, [id] FROM {origins}
    UNION ALL
    SELECT origin, dst, hops + 1, min(total + strength), list_append(arg_min(path, (total + strength, path)), dst)
    FROM {name}_walks JOIN {arcs} ON src = id WHERE hops < 6 GROUP BY origin, dst, hops),
{name} AS (SELECT * FROM {name}_walks QUALIFY row_number() OVER (PARTITION BY origin, id ORDER BY total, hops) = 1)"""
