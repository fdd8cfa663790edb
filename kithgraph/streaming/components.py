"""Incrementally update each user's connected component from a stream of friendships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.joins import hot_key_join
from kithgraph.operators.components import component_merges, component_sizes
from kithgraph.sources.inputs import read_table
from kithgraph.sources.keyed import BucketedTable
from kithgraph.sources.published import PublishedTable
from kithgraph.streaming.feeds import Feed


def stream_components(
    spark: SparkSession, data_dir: str, feed: Feed, out_dir: str
) -> DataFrame:
    """Maintain ``component_labels`` from a feed of friendships, and return each user's component with its size.

    Friendships are append-only, so components can only merge and the labels are the only state needed. Each
    micro-batch is processed as a graph of the components it connects, without rereading earlier friendships. The
    result is published as ``component_merges``, and only users whose component label changes are upserted.
    """
    labels = BucketedTable(spark, f"{out_dir}/component_labels", ["id"])
    merges = PublishedTable(spark, f"{out_dir}/component_merges")

    def apply_merges() -> None:
        updates = hot_key_join(labels.read(), merges.read(), "component")
        labels.upsert(updates.selectExpr("id", "merged_into AS component"), ["id"])

    def process_batch(friendships: DataFrame) -> None:
        batch_merges = component_merges(
            labels.read(), friendships.selectExpr("src_id AS src", "dst_id AS dst")
        )
        if merges.replace(
            batch_merges.where("id <> component").toDF("component", "merged_into")
        ):
            apply_merges()

    if not labels.exists():
        labels.replace(
            read_table(spark, data_dir, "users").selectExpr("id", "id AS component")
        )
    elif merges.exists():
        # An interrupted run may have left some users of a merged component with a stale label.
        apply_merges()
    feed.apply(spark, "friendships", f"{out_dir}/_progress/components", process_batch)
    labels_with_size = hot_key_join(
        labels.read(), component_sizes(labels.read()), "component"
    )
    return labels_with_size.withColumnRenamed("size", "component_size")
