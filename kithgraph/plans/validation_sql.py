"""DuckDB SQL for the input validation report."""


def _build_violation_count_query(table: str, check: str, condition: str) -> str:
    label_columns = f"'{table}' AS table_name, '{check}' AS check_name"
    return (
        f"SELECT {label_columns}, count(*) AS bad_rows FROM {table} WHERE {condition}"
    )


def _build_duplicate_count_query(table: str, check: str, columns: str) -> str:
    distinct_count_sql = (
        f"(SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table}))"
    )
    return f"SELECT '{table}', '{check}', count(*) - {distinct_count_sql} FROM {table}"


def _build_either_endpoint_condition(template: str) -> str:
    return " OR ".join(
        f"({template.format(end=endpoint)})" for endpoint in ("src", "dst")
    )


_DANGLING_CONNECTION = """{end}_id IS NOT NULL AND CASE {end}_type
    WHEN 'Staff' THEN {end}_id NOT IN (SELECT staff_id FROM staff)
    WHEN 'Customer' THEN {end}_id NOT IN (SELECT customer_id FROM customers) END"""
_DANGLING_FRIENDSHIP = "{end}_id IS NOT NULL AND {end}_id NOT IN (SELECT id FROM users)"

INPUT_VALIDATION_REPORT = "\nUNION ALL ".join(
    [
        _build_violation_count_query(
            "users", "missing_name", "coalesce(name, '') = ''"
        ),
        _build_violation_count_query(
            "staff", "missing_name", "coalesce(name, '') = ''"
        ),
        _build_violation_count_query(
            "customers", "missing_name", "coalesce(name, '') = ''"
        ),
        _build_duplicate_count_query("users", "repeated_key", "id"),
        _build_duplicate_count_query("staff", "repeated_key", "staff_id"),
        _build_duplicate_count_query("customers", "repeated_key", "customer_id"),
        _build_violation_count_query(
            "friendships",
            "null_end",
            _build_either_endpoint_condition("{end}_id IS NULL"),
        ),
        _build_violation_count_query(
            "friendships",
            "dangling_end",
            _build_either_endpoint_condition(_DANGLING_FRIENDSHIP),
        ),
        _build_violation_count_query("friendships", "self_loop", "src_id = dst_id"),
        _build_violation_count_query(
            "friendships", "bad_weight", "weight < 0 OR weight > 1 OR isnan(weight)"
        ),
        _build_duplicate_count_query("friendships", "repeated_row", "*"),
        _build_violation_count_query(
            "connections",
            "null_end",
            _build_either_endpoint_condition("{end}_id IS NULL OR {end}_type IS NULL"),
        ),
        _build_violation_count_query(
            "connections",
            "dangling_end",
            _build_either_endpoint_condition(_DANGLING_CONNECTION),
        ),
        _build_violation_count_query(
            "connections", "self_loop", "src_id = dst_id AND src_type = dst_type"
        ),
        _build_violation_count_query(
            "connections",
            "bad_weight",
            "strength < 0 OR strength > 1 OR isnan(strength)",
        ),
        _build_violation_count_query(
            "connections",
            "unknown_type",
            _build_either_endpoint_condition("{end}_type NOT IN ('Staff', 'Customer')"),
        ),
        _build_duplicate_count_query("connections", "repeated_row", "*"),
    ]
)
