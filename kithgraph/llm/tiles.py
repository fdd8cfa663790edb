"""Pairwise comparison within *tiles* (groups of similarity candidates), without materializing the pairs.

Members already known to be in the same cluster share a ``party`` value and are not compared with each other. Only
a tile's *probes*, normally the members outside its largest cluster, are compared with the rest. This keeps the cost
linear for a large group of near-duplicates. Large tiles are partitioned into *cells* that any task can process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from kithgraph.joins import hot_key_join
from kithgraph.llm.tasks import rebatch_by_key
from kithgraph.scratch import materialize_lookup

CELL_SIDE = 512


def deduplicate_tiles(postings: DataFrame) -> DataFrame:
    """Filter (``tile``, ``id``) rows to distinct tiles with multiple members, adding the count as ``tile_size``.

    Near-duplicates co-occur in many tiles, so tiles are deduplicated by a 96-bit fingerprint of their members.
    """
    # An id that appears twice in a tile cancels out of the XOR, but not out of the sum.
    fingerprints = expr("bit_xor(xxhash64(id)) AS members_xor"), expr(
        "sum(hash(id)) AS members_sum"
    )
    tile_stats = (
        postings.groupBy("tile")
        .agg(F.count("*").alias("tile_size"), *fingerprints)
        .where("tile_size > 1")
    )
    distinct_tiles = tile_stats.groupBy("tile_size", "members_xor", "members_sum").agg(
        F.min("tile").alias("tile")
    )
    return hot_key_join(
        postings, materialize_lookup(distinct_tiles.select("tile", "tile_size")), "tile"
    )


def select_probes(members: DataFrame, pending_condition: str = "true") -> DataFrame:
    """Return the ``members`` of multi-cluster tiles, adding ``is_probe``, ``probe_count`` and ``member_count``.

    If only pairs involving members that match ``pending_condition`` are needed, those members are used as the
    probes in tiles where that results in fewer probes.
    """
    counts = expr("count(*) AS size"), expr(f"count_if({pending_condition}) AS pending")
    cluster_stats = members.groupBy("tile", "party").agg(*counts)
    tile_stats = cluster_stats.groupBy("tile").agg(
        expr(
            "IF(sum(pending) < sum(size) - max(size), NULL, max_by(party, struct(size, party))) AS largest"
        ),
        expr("least(sum(pending), sum(size) - max(size)) AS probe_count"),
        expr("sum(size) AS member_count"),
    )
    candidates = hot_key_join(members, tile_stats.where("probe_count > 0"), "tile")
    return candidates.withColumn(
        "is_probe", expr(f"coalesce(party <> largest, {pending_condition})")
    ).drop("largest")


def select_leaders(members: DataFrame, by: str) -> DataFrame:
    """Like ``select_probes``, but select one probe per tile: the member with the highest value in column ``by``."""
    leader = expr(f"max_by(id, struct({by}, id)) AS leader")
    tile_stats = members.groupBy("tile").agg(leader, F.count("*").alias("member_count"))
    candidates = hot_key_join(members, tile_stats.where("member_count > 1"), "tile")
    return candidates.withColumns(
        {"is_probe": expr("id = leader"), "probe_count": lit(1)}
    ).drop("leader")


def compare_in_cells(
    members: DataFrame,
    compare: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    cell_side: int = CELL_SIDE,
) -> DataFrame:
    """Partition the output of ``select_probes`` into cells, and apply ``compare`` to tables of complete cells.

    Each (probe, member) pair in a tile falls in exactly one cell of about ``cell_side`` probes by ``cell_side``
    members. Rows are sorted by ``cell`` and ``as_probe``; a probe has separate rows for its probe and member roles.
    """
    num_rows = f"ceil(probe_count / {cell_side})"
    num_columns = f"ceil(member_count / {cell_side})"

    def build_cells_expr(
        index_var: str, count: str, row: str, column: str, as_probe: bool
    ) -> str:
        cell_expr = (
            f"struct(xxhash64(tile, {row}, {column}) AS cell, {as_probe} AS as_probe)"
        )
        return f"transform(sequence(0L, {count} - 1), {index_var} -> {cell_expr})"

    member_cells = build_cells_expr(
        "each_row", num_rows, "each_row", f"pmod(xxhash64(id), {num_columns})", False
    )
    probe_cells = build_cells_expr(
        "each_column",
        num_columns,
        f"pmod(xxhash64(id), {num_rows})",
        "each_column",
        True,
    )
    exploded = members.selectExpr(
        "*",
        f"inline(if(is_probe, concat({member_cells}, {probe_cells}), {member_cells}))",
    )
    cells = (
        exploded.drop("probe_count", "member_count")
        .repartition("cell")
        .sortWithinPartitions("cell", "as_probe", "id")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell"):
            yield from compare(table)

    return cells.mapInArrow(compare_partition, schema)
