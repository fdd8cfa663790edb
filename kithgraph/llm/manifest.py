"""Merkle manifest for a dataset: a root digest that commits to every row, with a compact inclusion proof per row.

Rows are grouped, for example by language. Each group has a Merkle tree over its rows sorted by key, and the group
roots (*subroots*) are the leaves of a top-level tree. Given the root and a proof, a row can be verified without the
other rows. Digests are SHA-256 in lower-case hex, and parent nodes hash the hex text rather than the raw bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from kithgraph.joins import hot_key_join
from kithgraph.llm.merkle_log import (
    IS_ROOT_SQL,
    build_merkle_logs,
    explode_levels_sql,
    index_leaves,
    attach_proof_steps,
)
from kithgraph.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Leaves under the same node at this level share their remaining proof steps, which are looked up once per subtree.
SHARED_FROM_LEVEL = 5

# ID of the top-level tree. It cannot collide with a group's tree ID, as encoded group values are never empty.
_TOP_TREE_ID = ""
_TABLE_NAMES = ("entries", "groups", "log")
_SUMMARY_SCHEMA = "root string, fields array<string>, key string"


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (None for an empty dataset) and the tables used to build inclusion proofs.

    - ``entries``: each row's ``key``, ``leaf`` digest and ``index`` in a ``tree`` of ``size`` leaves
    - ``groups``: each ``group`` with its ``tree``, ``subroot`` and ``index`` among ``size`` groups
    - ``log``: the ``digest`` and ``level`` at every ``position`` of every ``tree``
    """

    root: str | None
    fields: Sequence[str]
    key: str
    entries: DataFrame
    groups: DataFrame
    log: DataFrame

    def write(self, path: str) -> None:
        """Write the manifest to a directory with no existing one. ``summary`` goes last as a completion marker."""
        for name in _TABLE_NAMES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        summary = self.log.sparkSession.createDataFrame(
            [(self.root, list(self.fields), self.key)], _SUMMARY_SCHEMA
        )
        summary.coalesce(1).write.parquet(f"{path}/summary")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        summary = spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        return cls(
            *summary, *(spark.read.parquet(f"{path}/{name}") for name in _TABLE_NAMES)
        )


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    group_col: str = "lang",
) -> Manifest:
    """Build a manifest over the given ``fields`` of every row, ignoring other columns and input row order.

    Null keys and groups sort first, and strings sort by their UTF-8 bytes. Every row becomes a leaf, including
    duplicates, and ties on the key are broken by leaf digest. Null and empty fields hash differently. Fields of any
    length are hashed in full during the scan, so their digests are shuffled instead of their contents.
    """
    hashed = df.select(
        _encode_field(group_col).alias("tree"),
        col(key).alias("key"),
        leaf_digest(fields).alias("leaf"),
    )
    entries = index_leaves(materialize(hashed), "key", "leaf")
    group_logs = build_merkle_logs(entries)

    group_value = when(col("tree") != "-", expr("substr(tree, instr(tree, ':') + 1)"))
    subroots = group_logs.where(IS_ROOT_SQL).select(
        lit(_TOP_TREE_ID).alias("tree"),
        group_value.cast(df.schema[group_col].dataType).alias("group"),
        col("tree").alias("own_tree"),
        col("digest").alias("leaf"),
    )
    subroots = index_leaves(subroots, "group")
    top_log = build_merkle_logs(subroots)
    root_row = top_log.where(IS_ROOT_SQL).first()
    groups = subroots.selectExpr(
        "group", "own_tree AS tree", "leaf AS subroot", "index", "size"
    )
    log = group_logs.union(top_log).select("tree", "position", "level", "digest")
    return Manifest(root_row and root_row.digest, fields, key, entries, groups, log)


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<text>``, or as ``-`` if it is null."""
    return sha2(concat(*map(_encode_field, fields)), 256)


def attach_proofs(manifest: Manifest, entries: DataFrame) -> DataFrame:
    """Add the ``subroot`` and inclusion ``proof`` to any subset of the manifest's ``entries``.

    A proof has one step per level (see ``merkle_log.attach_proof_steps``). Rows with a null ``tree`` get nulls.
    """
    shared_level = SHARED_FROM_LEVEL
    with_subtree = entries.withColumn(
        "run", expr(f"shiftleft(shiftright(index, {shared_level}), {shared_level})")
    )
    leaves = with_subtree.where("tree IS NOT NULL").select(
        "tree", "size", "index", "run"
    )
    lower_steps = (
        leaves.drop("run")
        .distinct()
        .selectExpr("*", explode_levels_sql(highest=shared_level - 1))
    )
    lower_steps = attach_proof_steps(
        lower_steps, manifest.log.where(col("level") < shared_level)
    )
    lower_steps = lower_steps.groupBy("tree", "index").agg(
        expr("sort_array(collect_list(struct(level, step))).step AS near")
    )

    group_positions = manifest.groups.selectExpr(
        "tree", "subroot", "index AS group_index", "size AS group_count"
    )
    subtrees = materialize(
        hot_key_join(leaves.drop("index").distinct(), group_positions, "tree")
    )
    subtrees = subtrees.withColumnRenamed("tree", "own_tree")
    group_levels = subtrees.selectExpr(
        "own_tree",
        "run",
        "own_tree AS tree",
        "size",
        "run AS index",
        explode_levels_sql(shared_level),
    )
    top_leaves = subtrees.selectExpr(
        "own_tree",
        "run",
        f"'{_TOP_TREE_ID}' AS tree",
        "group_count AS size",
        "group_index AS index",
    )
    upper_log = manifest.log.where(
        (col("level") >= shared_level) | (col("tree") == _TOP_TREE_ID)
    )
    upper_steps = attach_proof_steps(
        group_levels.union(top_leaves.selectExpr("*", explode_levels_sql())), upper_log
    ).groupBy("own_tree", "run")
    upper_steps = upper_steps.agg(
        expr(
            "sort_array(collect_list(struct(tree <> own_tree AS is_top, level, step))).step AS far"
        )
    )
    upper_steps = subtrees.join(upper_steps, ["own_tree", "run"], "left").selectExpr(
        "own_tree AS tree", "run", "subroot", "far"
    )

    with_steps = hot_key_join(
        hot_key_join(with_subtree, lower_steps, ["tree", "index"], "left"),
        upper_steps,
        ["tree", "run"],
        "left",
    )
    proof = expr("IF(tree IS NULL, NULL, flatten(array_compact(array(near, far))))")
    return with_steps.withColumn("proof", proof).drop("run", "near", "far")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash a proof's sibling digests, concatenated in leaf-to-root order."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def verify_rows(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Verify each row of ``df`` by recomputing the root from the row's digest and the manifest's proof for its key.

    Returns each row's key, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``, the recomputed
    ``folded_root``, and a ``verified`` flag that is true if the roots match. If several entries share a key, the
    first with a matching digest is used, falling back to the first overall. Key matching is null-safe. A row with an
    unmatched key has no proof and fails verification. Inclusion proofs cannot detect missing rows; compare roots
    for that.
    """
    hashed = df.select(
        col(manifest.key).alias("key"), leaf_digest(manifest.fields).alias("own_leaf")
    )
    entries = manifest.entries.withColumn("name", _encode_field("key"))
    first_entry = F.min(struct("tree", "index", "size", "leaf"))
    exact_lookup = entries.groupBy("name", col("leaf").alias("own_leaf")).agg(
        first_entry.alias("equal")
    )
    matched = hot_key_join(
        hashed.withColumn("name", _encode_field("key")),
        exact_lookup,
        ["name", "own_leaf"],
        "left",
    )
    matched = hot_key_join(
        matched, entries.groupBy("name").agg(first_entry.alias("first")), "name", "left"
    )
    best_matches = matched.withColumn("entry", coalesce("equal", "first")).select(
        "key", "own_leaf", "entry.*"
    )
    recomputed = attach_proofs(manifest, materialize(best_matches)).select(
        "key",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        "proof",
        compute_root_from_proof(col("own_leaf"), col("proof")).alias("folded_root"),
    )
    results = recomputed.withColumn(
        "verified", expr("coalesce(folded_root = root, false)")
    )
    return results.withColumnRenamed("key", manifest.key)


def _encode_field(name: str) -> Column:
    text = col(name).cast("string")
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
