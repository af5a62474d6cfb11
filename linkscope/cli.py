"""Command-line interface that builds a subcommand from each batch or streaming job's signature and docstring."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from linkscope.jobs import (
    benchmarks,
    components,
    costs,
    event_logs,
    expiry,
    generation,
    log_discovery,
    resumable,
    run_log_import,
    run_studies,
    traces,
    variant_studies,
)
from linkscope.session import build_session
from linkscope.sources.lines import Paths
from linkscope.streaming import edges, executions, runs
from linkscope.streaming.feeds import Feed

Job = Callable[..., Any]

JOBS = (
    components.label_graph,
    components.label_edge_lists,
    components.label_edge_csv,
    components.update_labels,
    expiry.store_edges,
    expiry.expire_edges,
    components.find_bridges,
    components.import_edge_lists,
    components.export_edge_list,
    components.export_largest_component,
    resumable.label_graph_resumably,
    traces.log_graph_run,
    traces.log_edge_list_runs,
    generation.generate_graph,
    generation.generate_graphs,
    generation.sweep_densities,
    costs.measure_edge_lists,
    benchmarks.benchmark_reducers,
    benchmarks.profile_edge_lists,
    event_logs.export_event_logs,
    event_logs.count_events,
    event_logs.list_applications,
    event_logs.recover_event_logs,
    log_discovery.attribute_query_inputs,
    log_discovery.tabulate_event_kinds,
    log_discovery.tabulate_job_properties,
    event_logs.import_plain_export,
    event_logs.total_export_metrics,
    event_logs.load_event_lines,
    variant_studies.compare_variants,
    variant_studies.compare_runs,
    variant_studies.compare_ui_variants,
    run_log_import.import_run_logs,
    run_log_import.import_run_steps,
    run_log_import.build_run_steps,
    run_studies.study_reducers,
    run_studies.study_densities,
    run_studies.study_dedup_methods,
    run_studies.study_scaling,
    run_studies.study_core_counts,
    run_studies.study_log_files,
    run_studies.model_run_times,
    edges.stream_components,
    edges.stream_distinct_edges,
    executions.stream_jobs,
    executions.stream_task_windows,
    runs.stream_run_progress,
)


def build_parser(
    jobs: Sequence[Job] = JOBS, program: str = "linkscope"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> None:
    """Run the job named on the command line. Pass a custom ``parser`` to expose jobs other than ``JOBS``."""
    args = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linkscope").setLevel(logging.INFO)
    if "feed" in args:
        args["feed"] = Feed(
            args["feed"],
            args["files_per_batch"],
            args["interval"],
            args["state_partitions"],
        )
    job_kwargs = {
        parameter.name: args[parameter.name]
        for parameter in _get_job_parameters(args["job"])
    }
    args["job"](spark or build_session(), **job_kwargs)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options: dict[str, Any] = {}
    if parameter.annotation is bool:
        options["action"] = argparse.BooleanOptionalAction
    elif parameter.annotation is int:
        options["type"] = int
    elif parameter.annotation in (Paths, Sequence[str]):
        options["nargs"] = "+"
    elif parameter.annotation is Feed:
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument("--state-partitions", type=int)
        subparser.add_argument(
            "--interval", help='keep following the feed, for example "1 minute"'
        )

    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)r", **options
        )
