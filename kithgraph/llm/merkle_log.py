"""Merkle trees stored as logs of their nodes in postorder, the order in which the nodes are computed.

At each level, consecutive pairs of nodes (or a final unpaired node) are hashed into parents until only the root is
left. A node can be computed once its last leaf is known. If ``n`` leaves precede that leaf, they form perfect subtrees
with ``2n - bit_count(n)`` nodes in total, and the node's position is that count plus its level. Tasks can therefore
assign positions without coordination, and proofs can locate siblings without traversing the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from kithgraph.joins import hot_key_join
from kithgraph.llm.tasks import prepare_workers
from kithgraph.scratch import ScratchTable, materialize, materialize_lookup

# Tree levels built per pass. Each aligned chunk of 2 ** BUILDER_LEVELS nodes is hashed into a subtree by one task.
BUILDER_LEVELS = 10

IS_ROOT_SQL = "shiftright(size - 1, level) = 0"
_NODES_SCHEMA = (
    "tree string, size long, level long, index long, position long, digest string"
)
# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_PARTITION_SHIFT = 33


def index_leaves(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each leaf's ``index`` within its ``tree``, sorted by ``order``, and the tree's ``size``.

    All trees share one range-partitioned sort, so a tree that holds most of the leaves does not cause skew.
    """
    ordered = materialize(
        leaves.orderBy("tree", *order).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    ordered = ordered.withColumn("part", shiftright("number", _PARTITION_SHIFT))
    partition_stats = ordered.groupBy("tree", "part").agg(
        F.max("number").alias("last"), F.count("*").alias("leaves")
    )
    offsets = partition_stats.selectExpr(
        "tree",
        "part",
        "sum(leaves) OVER (PARTITION BY tree ORDER BY part) - 1 - last AS shift",
        "sum(leaves) OVER (PARTITION BY tree) AS size",
    )
    with_offsets = hot_key_join(ordered, materialize_lookup(offsets), ["tree", "part"])
    return with_offsets.withColumn("index", expr("number + shift")).drop(
        "number", "part", "shift"
    )


def build_merkle_logs(leaves: DataFrame) -> DataFrame:
    """Compute each node's ``level``, ``position`` and ``digest`` from ``leaf`` digests indexed by ``index_leaves``.

    The subtree roots from each pass are the input to the next, so a trillion leaves take four passes.
    """
    prepare_workers(leaves.sparkSession)
    log = ScratchTable(leaves.sparkSession)
    nodes = leaves.selectExpr("tree", "size", "index", "leaf AS digest")
    for base in count(0, BUILDER_LEVELS):
        top = base + BUILDER_LEVELS
        chunks = nodes.repartition(
            "tree", shiftright("index", BUILDER_LEVELS)
        ).sortWithinPartitions("tree", "index")
        new_nodes = chunks.mapInArrow(
            partial(_build_parent_nodes, base, top), _NODES_SCHEMA
        )
        needs_parent = f"level = {top} AND NOT {IS_ROOT_SQL}"
        written, metrics = log.add(
            new_nodes.withColumn("level", col("level").cast("int")),
            open=f"count_if({needs_parent})",
        )
        if not metrics["open"]:
            return log.read()
        nodes = written.where(needs_parent).select(nodes.columns)


def explode_levels_sql(lowest: int = 0, highest: int = 62) -> str:
    """Return SQL that emits a row for each non-root ``level`` in this inclusive range, given the tree's ``size``."""
    return f"explode(filter(sequence({lowest}, {highest}), level -> NOT {IS_ROOT_SQL})) AS level"


def attach_proof_steps(leaf_levels: DataFrame, log: DataFrame) -> DataFrame:
    """Add the proof ``step`` from the ancestor of leaf ``index`` at ``level`` to that ancestor's parent.

    A step holds the left sibling digest (``before``) and the right one (``after``); at least one is empty.
    """
    first_leaf = "shiftleft(shiftright(index, level) ^ 1, level)"
    last_leaf = f"(least({first_leaf} + shiftleft(1L, level), size) - 1)"
    position = expr(
        f"IF({first_leaf} < size, 2 * {last_leaf} - bit_count({last_leaf}) + level, NULL)"
    )
    digests = log.select("tree", "position", "digest")
    with_siblings = hot_key_join(
        leaf_levels.withColumn("position", position),
        digests,
        ["tree", "position"],
        "left",
    )
    is_right_child = "shiftright(index, level) & 1 = 1"
    sibling = "coalesce(digest, '')"
    step = f"struct(IF({is_right_child}, {sibling}, '') AS before, IF({is_right_child}, '', {sibling}) AS after) AS step"
    return with_siblings.selectExpr(*leaf_levels.columns, step)


def postorder_position(size: int, level: int, index: int) -> int:
    """Return the log position of node ``index`` at ``level`` in a tree of ``size`` leaves."""
    last_leaf = min((index + 1) << level, size) - 1
    return 2 * last_leaf - last_leaf.bit_count() + level


def _build_parent_nodes(
    base: int, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build nodes up to level ``top`` from complete chunks at level ``base``, stacking only pending left children."""
    left_children: list[str] = []
    for batch in batches:
        nodes = []
        for tree, size, index, digest in zip(*batch.to_pydict().values()):
            level = base
            last_level = min(top, (size - 1).bit_length())
            if not base:
                nodes.append(
                    (
                        tree,
                        size,
                        level,
                        index,
                        postorder_position(size, level, index),
                        digest,
                    )
                )
            while level < last_level and (index % 2 or index == (size - 1) >> level):
                children = left_children.pop() + digest if index % 2 else digest
                level = level + 1
                index = index // 2
                digest = hashlib.sha256(children.encode()).hexdigest()
                nodes.append(
                    (
                        tree,
                        size,
                        level,
                        index,
                        postorder_position(size, level, index),
                        digest,
                    )
                )
            if level < last_level:
                left_children.append(digest)
        if nodes:
            column_names = [column.split()[0] for column in _NODES_SCHEMA.split(",")]
            yield pa.record_batch(list(zip(*nodes)), column_names)
