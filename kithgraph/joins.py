"""Helpers for skewed joins and broadcast joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is small enough; otherwise the join shuffles. Assumes narrow rows."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def hot_key_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` table with at most a few rows per key.

    ``on`` gives the join keys, or maps key columns of ``rows`` to those of ``lookup``. Null keys never match. The
    result has the columns of ``rows`` followed by the non-key columns of ``lookup``.

    Adaptive query execution (AQE) splits a skewed partition across tasks only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning; an adjacent aggregation silently prevents
    this. Null-safe equality partitions on expressions that no other operator shares, so this join can always be split.
    """
    key_cols = [on] if isinstance(on, str) else on
    join_keys = on if isinstance(on, Mapping) else {name: name for name in key_cols}
    aliases = {name: f"lookup_{name}" for name in join_keys.values()}
    condition = " AND ".join(
        f"{left} <=> {aliases[right]} AND {aliases[right]} IS NOT NULL"
        for left, right in join_keys.items()
    )
    joined = rows.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return (
        joined if how in ("left_semi", "left_anti") else joined.drop(*aliases.values())
    )
