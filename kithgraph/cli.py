"""Command-line interface: ``python -m kithgraph <job> --input <folder> --output <folder>``.

Each report, batch job and streaming job is a subcommand, with its keyword parameters exposed as options.
"""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
import os
from argparse import BooleanOptionalAction
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kithgraph.plans import (
    access,
    accounts,
    activity,
    batch,
    history,
    introductions,
    learning,
    openings,
    organisations,
    privacy,
    scheduled,
    snapshots,
    social,
    structure,
    upkeep,
    validation,
    weighting,
)
from kithgraph.scratch import scratch_scope
from kithgraph.session import build_session
from kithgraph.sources.published import publish
from kithgraph.streaming.activity import stream_tie_activity
from kithgraph.streaming.answers import stream_governed_serving, stream_request_answers
from kithgraph.streaming.components import stream_components
from kithgraph.streaming.edges import stream_edge_merge, stream_path_refresh
from kithgraph.streaming.erasure import stream_opt_out_enforcement
from kithgraph.streaming.feeds import Feed

INPUT_DIR_ENV_VAR = "KITHGRAPH_INPUT_DIR"
OUTPUT_DIR_ENV_VAR = "KITHGRAPH_OUTPUT_DIR"
OPTION_PARSERS = {datetime.date: datetime.date.fromisoformat, int: int, float: float}

JOBS: tuple[Callable[..., DataFrame], ...] = (
    batch.graph_batch_run,
    batch.csv_typed_ingest,
    batch.social_analytics_job,
    batch.social_store_load,
    batch.account_store_load,
    batch.indirect_paths_job,
    batch.adhoc_graph_query,
    validation.input_validation_report,
    social.social_graph_counts,
    social.users_per_city,
    social.friendship_weight_stats,
    social.top_cities_by_friendships,
    social.city_friendship_flows,
    social.user_degrees,
    social.degree_distribution,
    social.neighbour_messages,
    social.pagerank,
    social.top_influencers,
    social.weighted_pagerank_converged,
    social.connected_components,
    social.component_sizes,
    social.strongly_connected_components,
    social.social_communities,
    social.triangle_counts,
    social.clustering_by_city,
    social.approx_triangle_total,
    social.approx_separation_profile,
    accounts.unify_vertices,
    accounts.mirror_connections,
    accounts.connection_type_counts,
    accounts.touchpoint_coverage,
    accounts.indirect_paths,
    accounts.hop_histogram,
    accounts.predicate_shortest_paths,
    accounts.farthest_pair_paths,
    accounts.nearest_staff_by_department,
    accounts.department_segment_reach,
    accounts.referral_reach,
    accounts.org_chart_rollup,
    introductions.introduction_report,
    introductions.warm_introductions,
    introductions.warm_chain_steps,
    introductions.tried_chain_review,
    introductions.pair_distance_index,
    introductions.independent_chains,
    openings.graph_pattern_matches,
    introductions.nightly_top_paths,
    scheduled.scheduled_warm_path_job,
    introductions.key_customer_distance_vectors,
    introductions.single_source_distances,
    introductions.single_source_warmest_paths,
    introductions.best_staff_per_customer,
    introductions.personal_tie_paths,
    introductions.mutual_contacts,
    introductions.introducer_options,
    structure.network_islands,
    structure.shortest_versus_warmest,
    structure.hop_limit_tradeoff,
    structure.connecting_points,
    structure.indispensable_contacts,
    structure.approx_broker_scores,
    structure.approx_staff_reach,
    structure.organisation_partitions,
    structure.paths_within_organisation,
    organisations.cross_organisation_routing,
    weighting.decayed_strengths,
    weighting.decayed_warmest_paths,
    weighting.hub_capped_ties,
    weighting.hub_damped_paths,
    activity.interaction_features,
    activity.approx_feature_quantiles,
    activity.approx_distinct_contacts,
    activity.stale_strong_ties,
    activity.calendar_ties,
    upkeep.network_edge_quarantine,
    upkeep.vertex_upsert,
    upkeep.daily_edge_refresh,
    history.edge_history,
    privacy.consented_network,
    privacy.consent_breach_review,
    privacy.opt_out_erasure,
    privacy.opt_out_path_impact,
    privacy.retention_purge,
    privacy.permitted_introductions,
    snapshots.store_snapshot,
    snapshots.snapshot_deletion_workflow,
    access.requester_visibility,
    access.entitled_request_paths,
    access.request_audit_log,
    access.audit_review,
    learning.learned_feature_weights,
    learning.learned_tie_strengths,
    learning.intro_success_scores,
    learning.learned_warmest_paths,
    stream_edge_merge,
    stream_path_refresh,
    stream_request_answers,
    stream_governed_serving,
    stream_tie_activity,
    stream_opt_out_enforcement,
    stream_components,
)

# Large results are unsorted, so previews of ranking jobs order by this column to show the top rows.
RANK_COLUMN_BY_JOB = {
    batch.social_analytics_job: "pagerank",
    social.pagerank: "pagerank",
    social.weighted_pagerank_converged: "pagerank",
    social.triangle_counts: "triangles",
    social.user_degrees: "degree",
    accounts.referral_reach: "reach",
    accounts.org_chart_rollup: "team_size",
    structure.connecting_points: "score",
    structure.approx_broker_scores: "score",
    structure.indispensable_contacts: "customers_at_risk",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kithgraph", description="Relationship-graph analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job. Reports write nothing themselves; with ``--output`` they are published by job name."""
    job_args = vars(options) | {
        "data_dir": options.input,
        "csv_dir": options.input,
        "out_dir": options.output,
    }
    _, *param_names = inspect.signature(options.job).parameters
    if "feed" in param_names:
        job_args["feed"] = Feed(
            options.feed, options.files_per_batch, options.poll_every
        )
    result = options.job(spark, **{name: job_args[name] for name in param_names})
    if options.output and "out_dir" not in param_names:
        return publish(result, f"{options.output}/{options.job.__name__}", verify=True)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kithgraph").setLevel(logging.INFO)
    with scratch_scope():
        result = run(build_session(), options)
        if options.job in RANK_COLUMN_BY_JOB:
            result = result.orderBy(
                result[RANK_COLUMN_BY_JOB[options.job]].desc(), result.columns[0]
            )
        result.show(options.show, truncate=120)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters

    def add_dir_option(flag: str, env_var: str, required: bool) -> None:
        default = os.environ.get(env_var)
        parser.add_argument(
            flag,
            default=default,
            required=required and not default,
            help=f"default: ${env_var}",
        )

    add_dir_option(
        "--input",
        INPUT_DIR_ENV_VAR,
        required="data_dir" in parameters or "csv_dir" in parameters,
    )
    add_dir_option("--output", OUTPUT_DIR_ENV_VAR, required="out_dir" in parameters)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    if "feed" in parameters:
        parser.add_argument(
            "--feed",
            required=True,
            help="the folder in which the feed's Parquet files land",
        )
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--poll-every",
            metavar="INTERVAL",
            help="keep running, such as every '1 minute'",
        )
    for name, parameter in parameters.items():
        if parameter.default is not parameter.empty and name != "out_dir":
            type_ = type(parameter.default)
            kwargs = (
                {"action": BooleanOptionalAction}
                if type_ is bool
                else {"type": OPTION_PARSERS.get(type_, str)}
            )
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, **kwargs, default=parameter.default, help="default: %(default)s"
            )
