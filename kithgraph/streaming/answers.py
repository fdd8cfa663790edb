"""Answer streaming path requests by looking up precomputed distances and cached paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kithgraph.graph import PropertyGraph
from kithgraph.joins import hot_key_join
from kithgraph.operators.frontier import MAX_HOPS
from kithgraph.plans.access import REQUEST, RegionalTies, with_known_parties
from kithgraph.plans.introductions import (
    PAIR_KEYS,
    get_distance_vector_table,
    key_customer_distance_vectors,
    get_warm_path_table,
)
from kithgraph.plans.network import IS_KEY_CUSTOMER, IS_STAFF, read_network
from kithgraph.plans.privacy import get_erased_ids, filter_usable_vertices
from kithgraph.scratch import materialize, materialize_and_count, create_scratch_folder
from kithgraph.sources.inputs import read_table
from kithgraph.sources.published import PublishedTable
from kithgraph.streaming.feeds import Feed
from kithgraph.streaming.logs import MonthlyLog, get_distinct_months, with_month

ANSWER_SCHEMA = (
    "request_id bigint, requester_id string, staff_id string, customer_id string, "
    "status string, total_strength double, hops int"
)
GOVERNED_ANSWER_SCHEMA = "request_id bigint, status string, total_strength double, hops int, path array<string>"

_STATUS_EXPR = """CASE
    WHEN is_staff IS NULL THEN 'unknown_staff'
    WHEN is_customer IS NULL THEN 'not_key_customer'
    WHEN total_strength IS NULL THEN 'no_path'
    ELSE 'answered' END"""


def stream_request_answers(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    out_dir: str,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Answer each path request in the feed once from the stored distance vectors and return the ``answers`` table.

    The vectors are computed if missing from ``out_dir``; a refresh by ``key_customer_distance_vectors`` takes effect in
    the next micro-batch. If ``stream_path_refresh`` writes to the same directory, its paths are used instead. Each
    batch reads the staff distances and the answer partitions for its own months. Entitlements are not enforced; see
    ``stream_governed_serving``.
    """
    parties = _materialize_parties(read_table(spark, data_dir, "net_vertices"))
    vectors, warm_paths = get_distance_vector_table(
        spark, out_dir
    ), get_warm_path_table(spark, out_dir)
    if not (vectors.table.exists() or warm_paths.exists()):
        key_customer_distance_vectors(spark, data_dir, out_dir, max_hops)
    staff_distances, cached_fingerprint = (
        PublishedTable(spark, f"{create_scratch_folder(spark)}/staff_distances"),
        None,
    )
    answer_log = MonthlyLog(spark, f"{out_dir}/answers", "request_id", ANSWER_SCHEMA)

    def load_distances() -> DataFrame:
        nonlocal cached_fingerprint
        if warm_paths.exists():
            return warm_paths.read()
        if (fingerprint := vectors.table.folder.fingerprint()) != cached_fingerprint:
            staff_vectors = vectors.read().join(
                parties.where(IS_STAFF), "id", "left_semi"
            )
            staff_distances.replace(
                staff_vectors.selectExpr(
                    "id AS staff_id", "customer_id", "dist AS total_strength", "hops"
                )
            )
            cached_fingerprint = fingerprint
        return staff_distances.read()

    def process_batch(batch: DataFrame) -> None:
        requests = with_month(batch.select(REQUEST).distinct(), "requested_at")
        distances = _filter_to_requested_pairs(load_distances(), batch)
        joined = hot_key_join(
            with_known_parties(requests, parties, IS_KEY_CUSTOMER),
            distances,
            PAIR_KEYS,
            "left",
        )
        columns = [
            "request_id",
            "requester_id",
            *PAIR_KEYS,
            f"{_STATUS_EXPR} AS status",
            "total_strength",
            "hops",
            "month_start",
        ]
        answer_log.enter(joined.selectExpr(*columns), get_distinct_months(requests))

    feed.apply(
        spark, "intro_requests", f"{out_dir}/_progress/request_answers", process_batch
    )
    return answer_log.read()


def stream_governed_serving(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    out_dir: str,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Serve a feed of path requests, enforcing consent, erasure and entitlements and auditing every request.

    Paths use only people who may be included in the graph and edges the requester could access for that purpose on
    the request date. Each customer's paths are computed once, for all region sets, on the first authorized request.
    Each request is written to ``request_audit`` first and then to ``governed_answers``, which is returned.
    """
    network = read_network(spark, data_dir)
    events = read_table(spark, data_dir, "vertex_events")
    vertices = materialize(filter_usable_vertices(network.vertices, events))
    parties = _materialize_parties(vertices)
    ties = RegionalTies(PropertyGraph(vertices, network.edges))
    grants = read_table(spark, data_dir, "entitlements")
    grants = materialize(
        hot_key_join(
            grants, get_erased_ids(events), {"requester_id": "id"}, "left_anti"
        )
    )
    chain_cache = _ChainCache(spark, ties, max_hops)
    audit_log = MonthlyLog(spark, f"{out_dir}/request_audit", "request_id")
    answer_log = MonthlyLog(
        spark, f"{out_dir}/governed_answers", "request_id", GOVERNED_ANSWER_SCHEMA
    )

    def process_batch(batch: DataFrame) -> None:
        requests = with_known_parties(
            batch.select(REQUEST).distinct(), parties, IS_KEY_CUSTOMER
        )
        requests = materialize(
            with_month(ties.with_views(requests, grants), "requested_at")
        )
        best_paths = chain_cache.warmest(
            requests.where("is_entitled AND is_staff AND is_customer")
        )
        joined = hot_key_join(requests, best_paths, [*PAIR_KEYS, *ties.view], "left")
        months = get_distinct_months(requests)
        results = materialize(
            joined.withColumn(
                "status", expr(f"IF(is_entitled, {_STATUS_EXPR}, 'not_entitled')")
            )
        )
        audit_log.enter(results.select(*REQUEST, "status", "month_start"), months)
        answer_log.enter(
            results.select(
                "request_id", "status", "total_strength", "hops", "path", "month_start"
            ),
            months,
        )

    feed.apply(
        spark, "intro_requests", f"{out_dir}/_progress/governed_serving", process_batch
    )
    return answer_log.read()


class _ChainCache:
    """Cache of candidate paths for each requested customer. Scoped to the current run because consent may change."""

    def __init__(self, spark: SparkSession, ties: RegionalTies, max_hops: int) -> None:
        self._ties = ties
        self._max_hops = max_hops
        scratch_dir = create_scratch_folder(spark)
        self._searched = PublishedTable(spark, f"{scratch_dir}/searched", "id string")
        self._options = PublishedTable(
            spark, f"{scratch_dir}/options", ties.options_schema
        )

    def warmest(self, requests: DataFrame) -> DataFrame:
        uncached_ids = (
            requests.selectExpr("customer_id AS id")
            .distinct()
            .join(self._searched.read(), "id", "left_anti")
        )
        uncached_ids, uncached_count = materialize_and_count(uncached_ids)
        if uncached_count:
            self._options.append_new(
                self._ties.chain_options(uncached_ids, self._max_hops), "customer_id"
            )
            self._searched.append_new(uncached_ids, "id")
        return self._ties.best_options(
            requests, _filter_to_requested_pairs(self._options.read(), requests)
        )


def _materialize_parties(vertices: DataFrame) -> DataFrame:
    return materialize(
        vertices.where(f"{IS_STAFF} OR ({IS_KEY_CUSTOMER})").select(
            "id", "type", "priority"
        )
    )


def _filter_to_requested_pairs(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Semi-join a large table to the requested pairs, to avoid shuffling all of it in a later outer join."""
    return df.join(requests.select(PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi")
