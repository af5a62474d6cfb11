"""Benchmark label propagation variants and profile the Spark jobs of connected components runs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.text import parse_density_from_name
from linkscope.jobs.event_logs import export_event_logs
from linkscope.jobs.traces import trace_files
from linkscope.operators.graph.components import connected_components
from linkscope.operators.graph.propagation import Propagation
from linkscope.operators.parallel import imap_concurrently, map_concurrently
from linkscope.sources.delimited import write_delimited
from linkscope.sources.edge_lists import GraphFiles
from linkscope.sources.event_logs import recorded_events
from linkscope.sources.lines import Paths, open_text_files
from linkscope.sources.run_logs import write_run_log
from linkscope.storage.scratch import Stored, save, scratch_scope

# Variants keyed by the algo_type used in the studies. The first three differ in their
# reducer, and "distinct" differs from "min" in how it deduplicates pairs.
PROPAGATION_VARIANTS = {
    "sorted": Propagation("sorted", "group"),
    "min": Propagation("min", "group"),
    "zip": Propagation("zip", "group"),
    "distinct": Propagation("min", "distinct"),
}

INPUT_PROPERTY = "linkscope.input"


def benchmark_reducers(
    spark: SparkSession,
    input_paths: Paths,
    output_path: str,
    *,
    variants: Sequence[str] = tuple(PROPAGATION_VARIANTS),
    steps: bool = False,
    clock: str = "tasks",
) -> DataFrame:
    """Benchmark propagation variants on the same edge-list files, per iteration or, with ``steps``, per step.

    Writes a ``run_log`` of all individually measured timings, and per-file ``counts``. The ``tasks`` clock
    runs the files concurrently and attributes each file's task time to it. The ``shared`` clock instead times
    the Spark jobs of the whole set, under the name ``*``, and ``alone`` runs the files sequentially.
    """
    graphs = GraphFiles.of(open_text_files(spark, input_paths))
    return benchmark_variants(graphs, output_path, variants, steps=steps, clock=clock)


def benchmark_variants(
    graphs: GraphFiles,
    output_path: str,
    variants: Sequence[str] = tuple(PROPAGATION_VARIANTS),
    **how: bool | str,
) -> DataFrame:
    """Run each of the named ``variants`` and return the combined logs from :func:`trace_files`.

    The ``tasks`` clock excludes time spent waiting for a core, so variants run concurrently to use idle cores
    between each other's jobs. The other clocks time whole jobs, so with those the variants run sequentially.
    """
    if unknown := set(variants) - set(PROPAGATION_VARIANTS):
        raise ValueError(
            f"the variants are {list(PROPAGATION_VARIANTS)}, not {sorted(unknown)}"
        )

    def run_variant(name: str) -> DataFrame:
        return trace_files(graphs, PROPAGATION_VARIANTS[name], **how).withColumn(
            "algo_type", F.lit(name)
        )

    concurrent = how.get("clock", "tasks") == "tasks"
    logs = (
        map_concurrently(graphs.edges.sparkSession, run_variant, variants)
        if concurrent
        else map(run_variant, variants)
    )
    log = save(
        reduce(DataFrame.union, logs).withColumn(
            "edge_per_node", parse_density_from_name("filename")
        )
    )
    write_run_log(
        log.filter("NOT is_shared"),
        f"{output_path}/run_log",
        runs=["filename", "algo_type"],
    )
    write_delimited(log.drop("end_of_command"), f"{output_path}/counts")
    return log


def profile_edge_lists(
    spark: SparkSession,
    input_paths: Paths,
    output_path: str,
    *,
    concurrent_runs: int = 8,
) -> DataFrame:
    """Label edge-list files with event logging enabled, and export execution metrics for each file."""
    return profile_graphs(
        GraphFiles.of(open_text_files(spark, input_paths)), output_path, concurrent_runs
    )


def profile_graphs(
    graphs: GraphFiles, output_path: str, concurrent_runs: int = 8
) -> DataFrame:
    """Label each graph in separate Spark jobs, tagged with its file name.

    Writes the ``labels``, the ``event_log`` of the runs and the execution ``tables`` derived from it,
    and returns the tables' row counts. A job can only be attributed to a file if it processes no other,
    so file names are streamed to a small thread pool where each thread handles one file at a time.
    """
    spark = graphs.edges.sparkSession

    def label_file(indexed_graph: tuple[int, tuple[str, Stored]]) -> None:
        run_id, (name, edges) = indexed_graph
        spark.sparkContext.setLocalProperty(INPUT_PROPERTY, name)
        with scratch_scope(spark):
            labels = connected_components(
                edges.frame, edge_count=edges.rows
            ).withColumn("file_name", F.lit(name))
            labels.write.parquet(f"{output_path}/labels/run={run_id}")

    runs = enumerate(graphs.one_by_one())
    with recorded_events(spark, f"{output_path}/event_log"):
        for _ in imap_concurrently(spark, label_file, runs, concurrent_runs):
            pass
    return export_event_logs(
        spark,
        f"{output_path}/event_log",
        f"{output_path}/tables",
        input_property=INPUT_PROPERTY,
    )
