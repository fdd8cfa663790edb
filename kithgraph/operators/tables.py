"""Skew-resistant table operators for data where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    last,
    least,
    lit,
    pmod,
    row_number,
)

from kithgraph.joins import hot_key_join
from kithgraph.scratch import materialize, materialize_and_count


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with a 1-based ``rank`` column.

    Spark applies this limit both before and after the shuffle (for k up to 1,000 by default), so each task
    shuffles at most k rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {k}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1).drop("rank")


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``incoming`` plus the ``existing`` rows with no matching key. Keys must be unique in ``incoming``."""
    return incoming.unionByName(existing.join(incoming, list(keys), "left_anti"))


def build_report_grid(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Cross join ``rows`` and ``columns`` so that a report covers every combination, even those without data.

    The join is split into roughly one block per cluster core: each side is hashed into stripes and replicated once
    per stripe of the other side. Stripe counts are proportional to the input sizes to minimize replication.
    """
    (rows, row_count), (columns, column_count) = materialize_and_count(
        rows
    ), materialize_and_count(columns)
    num_blocks = rows.sparkSession.sparkContext.defaultParallelism
    num_row_stripes = min(
        num_blocks,
        max(1, round(math.sqrt(num_blocks * row_count / max(column_count, 1)))),
    )
    stripe_counts = {
        "row_stripe": num_row_stripes,
        "column_stripe": math.ceil(num_blocks / num_row_stripes),
    }

    def replicate(df: DataFrame, stripe_col: str, other_col: str) -> DataFrame:
        striped = df.withColumn(
            stripe_col, pmod(F.hash(*df.columns), lit(stripe_counts[stripe_col]))
        )
        return striped.withColumn(
            other_col, expr(f"explode(sequence(0, {stripe_counts[other_col] - 1}))")
        )

    right_df = replicate(columns, "column_stripe", "row_stripe").hint("merge")
    return (
        replicate(rows, "row_stripe", "column_stripe")
        .join(right_df, list(stripe_counts))
        .drop(*stripe_counts)
    )


def aggregate_prior_events(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_funcs: Mapping[str, str],
) -> DataFrame:
    """Add point-in-time aggregates to ``df`` over the events with the same key and a strictly earlier ``time_col``.

    ``agg_funcs`` maps event columns to ``"sum"``, ``"min"`` or ``"max"``; the result is null without prior events.
    Joining each row to its history would be quadratic for a hot key, and a single window per key would put that
    key in one task. Running aggregates are therefore computed within each hour of a key, then across its hours.
    """
    time_keys = [*keys, time_col]
    hour_keys = [*keys, "hour"]
    agg_exprs = [expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()]

    def aggregate_preceding(
        source: DataFrame, partition_by: Sequence[str], order_by: str, suffix: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_aggs = [
            expr(f"{func}({name})").over(window).alias(name + suffix)
            for name, func in agg_funcs.items()
        ]
        return source.select(*partition_by, order_by, *running_aggs)

    def merge_partials(name: str, func: str) -> Column:
        a, b = col(f"{name}_near"), col(f"{name}_far")
        return {
            "sum": coalesce(a + b, a, b),
            "min": least(a, b),
            "max": greatest(a, b),
        }[func]

    lookup_keys = df.select(time_keys).dropna()
    matched_events = hot_key_join(
        events, lookup_keys.select(*keys).distinct(), keys, "left_semi"
    )
    timeline = materialize(
        union_all([matched_events, lookup_keys]).groupBy(time_keys).agg(*agg_exprs)
    )
    timeline = timeline.withColumn(
        "hour", expr(f"bigint(unix_date(date({time_col}))) * 24 + hour({time_col})")
    )
    within_hour = aggregate_preceding(timeline, hour_keys, time_col, "_near")
    prior_hours = aggregate_preceding(
        timeline.groupBy(hour_keys).agg(*agg_exprs), keys, "hour", "_far"
    )
    prior_aggs = within_hour.join(prior_hours, hour_keys).select(
        *time_keys,
        *(merge_partials(name, func).alias(name) for name, func in agg_funcs.items()),
    )
    return hot_key_join(df, prior_aggs, time_keys, "left")


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    bucket: Column,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``value`` over rows with the same ``keys``.

    Rows are ordered by ``bucket``, which splits them into ranges small enough for one task, then by ``order_by``.
    Sums are computed within each bucket and across bucket totals. ``df`` is read twice; keys must not be null.
    """
    df = df.withColumn("stretch", bucket)
    bucket_keys = [*keys, "stretch"]
    totals = df.groupBy(bucket_keys).agg(F.sum(value).alias("total"))
    bucket_offset = _exclusive_prefix_sum(
        col("total"), Window.partitionBy(*keys).orderBy("stretch")
    )
    local_sums = df.withColumn(
        name,
        _exclusive_prefix_sum(
            value, Window.partitionBy(bucket_keys).orderBy(*order_by)
        ),
    )
    # The rows are already partitioned for this join. Without the hint, Spark might underestimate and broadcast them.
    offsets = totals.select(
        *bucket_keys, bucket_offset.alias("earlier_stretches")
    ).hint("shuffle_hash")
    joined = local_sums.join(offsets, bucket_keys)
    return joined.withColumn(name, col(name) + col("earlier_stretches")).drop(
        "stretch", "earlier_stretches"
    )


def with_lag(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    bucket: Column,
    order_by: str,
    descending: bool = False,
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value`` per key, without putting a hot key in one task.

    ``bucket`` must be non-decreasing in ``order_by`` and split each key's rows into small ranges. The first row of
    a bucket gets the last value of the previous bucket. ``df`` is read twice.
    """
    direction = desc if descending else asc
    df = df.withColumn("stretch", bucket)
    window = Window.partitionBy(*keys, "stretch").orderBy(direction(order_by))
    last_value = last(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lagged = df.withColumns(
        {
            name: lag(value).over(window),
            "place": row_number().over(window),
            "last": last_value,
        }
    )
    prev_bucket_value = lag("last").over(
        Window.partitionBy(*keys).orderBy(direction("stretch"))
    )
    first_rows = lagged.where("place = 1").withColumn(name, prev_bucket_value)
    return lagged.where("place > 1").union(first_rows).drop("stretch", "place", "last")


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )
