"""The iterative frontier expansion loop shared by the graph searches.

Any number of searches run together in one *state* table, with a row for each search and vertex ``id`` that it has
reached. In each hop, the rows marked ``fresh`` (the frontier) are sent along the edges as messages, which are merged
per vertex into its new row. Its previous row is also included, marked ``stay``, without being joined to any edge.
A hop is therefore one join and one aggregation, and messages to a hub are partially aggregated before the shuffle.
A search ends at its hop limit, or as soon as no row is fresh. For a large graph, only the latest state is kept on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithgraph.graph import PropertyGraph
from kithgraph.operators.adjacency import Adjacency, Step, unchanged
from kithgraph.operators.buckets import BucketedAdjacency
from kithgraph.scratch import materialize, materialize_measured

MAX_HOPS = 6
# On a small graph the cost of starting a Spark job outweighs that of a hop, so hops are batched into one job.
HOPS_PER_JOB = 6
NO_LIMIT = HOPS_PER_JOB * 10**12

MergeFunction = Callable[[DataFrame], DataFrame]
"""A function that aggregates one hop's messages into the next state."""


def get_search_columns(sources: DataFrame) -> list[str]:
    """Return the columns of a source table that identify a search: all except ``id``.

    Rows with the same values in these columns form one multi-source search, which finds the best path from any of them.
    """
    return [name for name in sources.columns if name != "id"]


def build_per_id_searches(ids: DataFrame, name: str = "origin") -> DataFrame:
    """Build a source table with a separate search for each id, keyed by the column ``name``."""
    return ids.selectExpr("id", f"id AS {name}")


def advance(
    adjacency: Adjacency,
    state: DataFrame,
    merge: MergeFunction,
    hops: int,
    stop_early: bool = True,
    step: Step = unchanged,
) -> DataFrame:
    """Run up to ``hops`` hops and return the materialized state, filtered to the targets if ``adjacency`` has any."""
    if hops < 1:
        raise ValueError("a search needs at least one hop")
    for hops_left in reversed(range(hops)):
        state = adjacency.merged_hop(state, merge, hops_left, step)
        if adjacency.is_laid_out and hops_left:
            state, fresh_count = adjacency.keep(state)
        elif hops_left % HOPS_PER_JOB == 0:
            state, metrics = materialize_measured(state, fresh="count_if(fresh)")
            fresh_count = metrics["fresh"]
        else:
            continue
        if stop_early and hops_left and not fresh_count:
            state = materialize(adjacency.near_targets(state, hops_left=0))
            break
    adjacency.forget_states()
    return state


def propagate(
    graph: PropertyGraph,
    seeds: DataFrame,
    merge: MergeFunction,
    targets: DataFrame | None,
    max_hops: int,
    search_columns: Sequence[str] = (),
    adjacency_cls: type[Adjacency] = BucketedAdjacency,
    step: Step = unchanged,
) -> DataFrame:
    """Propagate ``seeds`` for up to ``max_hops`` and return the state at ``targets``, or at all vertices if None.

    ``search_columns`` are the seed columns that identify a search. Incompressible rows, such as sketches, don't
    benefit from bucketing and should use the plain ``Adjacency`` as ``adjacency_cls``.
    """
    state = seeds.selectExpr("*", "0 AS hops", "true AS fresh")
    if conflicting_columns := {*state.columns, "stay"}.intersection(
        graph.edges.columns
    ):
        raise ValueError(
            f"the search needs these names for itself; rename them in the edges: {sorted(conflicting_columns)}"
        )
    with adjacency_cls(
        graph.edges, targets, lambda: seeds.select(*search_columns).distinct().count()
    ) as adjacency:
        return advance(adjacency, state, merge, max_hops, step=step).drop("fresh")


def build_merge(search_columns: Sequence[str], **columns: str) -> MergeFunction:
    """Build a merge function that computes each state column as a SQL aggregate, grouped by vertex and search."""
    aggregates = [expr(f"{sql} AS {name}") for name, sql in columns.items()]
    return lambda messages: messages.groupBy("id", *search_columns).agg(*aggregates)


def previous_value_expr(column: str) -> str:
    """Return the SQL aggregate for a column's value before the hop, which is null for a newly reached vertex."""
    return f"min(IF(stay, {column}, NULL))"


def min_cost_aggregates() -> dict[str, str]:
    """Return aggregates that track the minimum ``total`` edge ``cost``. A row is fresh when its total decreases."""
    total = "min(IF(stay, total, total + cost))"
    return {"total": total, "fresh": f"NOT {total} <=> {previous_value_expr('total')}"}


def bfs_aggregates(**columns: str) -> dict[str, str]:
    """Return breadth-first search aggregates, which set ``hops`` and ``columns`` on the first visit to a vertex."""
    first_visit_exprs = {"hops": "min(hops) + 1", **columns}
    aggregates = {
        name: f"coalesce({previous_value_expr(name)}, {sql})"
        for name, sql in first_visit_exprs.items()
    }
    return {**aggregates, "fresh": "NOT any(stay)"}
