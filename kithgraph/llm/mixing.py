"""Mix sources to target weights by apportioning fixed-size blocks of words with the Sainte-Lague method.

1. Each source's *target* is its weighted share of the total word count, capped at a maximum number of epochs.
2. Blocks are allocated one at a time to the source with the highest quotient ``target / (2 * blocks so far + 1)``.
   Consecutive blocks form a shard, so every shard gets integer quotas close to the target mix. A source's last
   block holds only the remainder of its target, so even a tiny source in a large corpus gets its share.
3. Each source's documents are concatenated in a seeded random order, repeated per epoch and split into blocks, which
   fill the quotas in sequence.

Everything runs as DataFrame operations. The only table processed by a single task has one row per source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from kithgraph.joins import hot_key_join
from kithgraph.llm.words import truncate_to_words, split_words
from kithgraph.operators.tables import with_prefix_sum
from kithgraph.scratch import materialize, materialize_lookup, materialize_measured

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    - ``usage``: each input row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``
    - ``quotas``: the number of ``blocks`` per ``shard`` and ``source``
    - ``excerpts``: each excerpt's ``shard``, ``doc_id``, ``epoch``, zero-based ``first_word`` and number of ``words``
    """

    usage: DataFrame
    quotas: DataFrame
    excerpts: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_epochs: int = 3,
    block_words: int = 512,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with the same total word count as ``docs``, using its ``doc_id``, ``source`` and ``text`` columns.

    ``weights`` is a mapping from source to weight (unlisted sources get 0), or a sequence cycled over the sources in
    code-point order. Null is a valid source and sorts last. No document is sampled more than ``max_epochs`` times;
    a source's shortfall is redistributed among the others by weight. Quotient ties go to the earlier source.
    Null and empty texts have size 0 and are never sampled. Rows with null or duplicate IDs still count, other
    columns are ignored, and empty input yields an empty plan. The plan is deterministic.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            size(split_words(col("text"))).cast("long").alias("size"),
        )
    )
    sources, metrics = materialize_measured(
        _compute_source_targets(doc_sizes, weights, max_epochs),
        words="coalesce(sum(goal), 0)",
    )
    allocations = _allocate_sainte_lague(sources, metrics["words"], block_words)
    quotas = allocations.groupBy(
        expr(f"seat div {blocks_per_shard}").alias("shard"), "source_number"
    )
    quotas = quotas.agg(count("*").alias("blocks"), F.min("held").alias("first_block"))

    doc_offsets = materialize(_assign_word_offsets(doc_sizes, sources, seed))
    excerpts = _compute_shard_excerpts(doc_offsets, quotas, block_words, max_epochs)
    sampled_words = excerpts.groupBy("source_number", "start", "size").agg(
        F.sum("words").alias("taken")
    )
    usage = doc_offsets.join(
        sampled_words, ["source_number", "start", "size"], "left"
    ).fillna(0, ["taken"])
    return MixPlan(
        usage.select("doc_id", "size", "source_size", "target", "taken"),
        hot_key_join(quotas, sources, "source_number").select(
            "shard", "source", "blocks"
        ),
        excerpts.select("shard", "doc_id", "epoch", "first_word", "words"),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Emit each row of ``docs`` as often as planned, truncating the last copy's ``text`` to the remaining word count.

    Rows with a duplicate or null ``doc_id`` split their planned word count evenly.
    """
    word_budgets = plan.usage.groupBy(col("doc_id").alias("planned_id"))
    word_budgets = word_budgets.agg(
        F.max("size").alias("size"), ceil(avg("taken")).alias("taken")
    ).where("taken > 0")
    sampled_docs = docs.selectExpr("struct(*) AS doc").join(
        materialize_lookup(word_budgets), expr("doc.doc_id <=> planned_id")
    )
    copies = sampled_docs.withColumn(
        "words_left", expr("explode(sequence(taken, 1, -size))")
    )
    text = when(
        expr("words_left < size"), truncate_to_words(col("doc.text"), col("words_left"))
    )
    return copies.select(
        col("doc").withField("text", text.otherwise(col("doc.text"))).alias("doc")
    ).select("doc.*")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: ``min(capacity, level * weight)``, summing to the total word count.

    Sources are sorted by the level at which they reach capacity. Each yields a candidate level by assuming that
    exactly the preceding sources are saturated; the true level is the maximum of these candidates.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_docs")
    )
    sources = sources.withColumn(
        "source_number", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumns(
        {"weight": _source_weight(weights), "most": col("source_size") * max_epochs}
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide("most", "weight").asc_nulls_last(), "source_number"
    )
    saturated_words = F.sum("most").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("most")
    remaining_weight = F.sum("weight").over(global_window) - coalesce(
        F.sum("weight").over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0.0),
    )
    level = when(
        col("weight") > 0,
        try_divide(
            F.sum("source_size").over(global_window) - saturated_words, remaining_weight
        ),
    )
    with_level = sources.withColumn("level", level).withColumn(
        "level", F.max("level").over(global_window)
    )
    target = least(
        col("most").cast("double"), coalesce("level", lit(0.0)) * col("weight")
    )
    rounded_target = F.round(target).cast("long").alias("goal")
    return with_level.select(
        "source",
        "source_number",
        "source_size",
        "source_docs",
        target.alias("target"),
        rounded_target,
    )


def _source_weight(weights: Weights) -> Column:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("there must be weights, and none below 0")
    if not isinstance(weights, Mapping):
        return get(
            lit([float(weight) for weight in weights]),
            col("source_number") % len(weights),
        )
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _allocate_sainte_lague(
    sources: DataFrame, total_words: int, block_words: int
) -> DataFrame:
    """Return one row per block with its source, allocation order (``seat``) and index within the source (``held``)."""
    bucket_size = math.isqrt(total_words // block_words) + 1
    block_counts = sources.where("goal > 0").selectExpr(
        "source_number", "target", f"(goal - 1) div {block_words} + 1 bids"
    )
    chunks = block_counts.withColumn(
        "first_bid", expr(f"explode(sequence(0L, bids - 1, {bucket_size}L))")
    )
    chunks = chunks.repartition(
        sources.sparkSession.sparkContext.defaultParallelism,
        "source_number",
        "first_bid",
    )
    blocks = chunks.withColumn(
        "held",
        expr(
            f"explode(sequence(first_bid, least(first_bid + {bucket_size}, bids) - 1))"
        ),
    )
    blocks = blocks.selectExpr(
        "source_number", "held", "target / (2 * held + 1) AS quotient"
    )
    estimated_rank = total_words / (2 * col("quotient"))
    order = [desc("quotient"), "source_number"]
    return with_prefix_sum(
        blocks, "seat", lit(1), floor(estimated_rank / bucket_size), order
    )


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's ``start`` word offset within its source, in seeded random order."""
    docs = doc_sizes.join(
        sources.withColumnRenamed("source", "name"), expr("source <=> name")
    ).drop("source", "name")
    sort_hash = xxhash64(lit(seed), "doc_id", "size")
    bucket = pmod(sort_hash, ceil(sqrt("source_docs")))
    return with_prefix_sum(
        docs,
        "start",
        col("size"),
        bucket,
        [sort_hash, "doc_id", "size"],
        ["source_number"],
    )


def _compute_shard_excerpts(
    doc_offsets: DataFrame, quotas: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Compute the word range that each document contributes to each shard in each epoch."""
    block = expr("explode(sequence(first_block, first_block + blocks - 1)) AS block")
    doc_epochs = doc_offsets.where("size > 0").withColumn(
        "epoch", expr(f"explode(sequence(0, {max_epochs - 1}))")
    )
    doc_epochs = doc_epochs.withColumn("at", expr("epoch * source_size + start")).where(
        "at < goal"
    )
    overlapping_blocks = expr(
        f"explode(sequence(at div {block_words}, (at + size - 1) div {block_words}))"
    )
    # Force a sort-merge join: Spark estimates the size from the sources before the explode, and would broadcast.
    blocks = quotas.select("shard", "source_number", block).hint("merge")
    doc_blocks = doc_epochs.withColumn("block", overlapping_blocks).join(
        blocks, ["source_number", "block"]
    )
    spans = doc_blocks.groupBy(
        "source_number", "start", "size", "doc_id", "epoch", "shard"
    ).agg(
        expr(f"greatest(0, min(block * {block_words} - at)) AS first_word"),
        expr(
            f"least(size, max(least((block + 1) * {block_words}, goal) - at)) AS end_word"
        ),
    )
    return spans.withColumn("words", expr("end_word - first_word"))
