"""Compute connected components by label propagation and log each run's progress to convergence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators.graph.metered import meter_graphs
from linkscope.operators.graph.propagation import Propagation
from linkscope.operators.graph.traces import (
    TRACE_SCHEMA,
    trace_graphs,
    trace_iterations,
    trace_steps,
)
from linkscope.operators.rows import create_local_df
from linkscope.sources.edge_lists import GraphFiles
from linkscope.sources.lines import Paths, open_text_files
from linkscope.sources.run_logs import write_run_log
from linkscope.sources.tables import read_table
from linkscope.storage.scratch import scratch_path, scratch_scope

CLOCKS = ("tasks", "shared", "alone")


def log_graph_run(
    spark: SparkSession,
    edges_path: str,
    output_path: str,
    *,
    reducer: str = "min",
    steps: bool = False,
    by_cores: bool = False,
) -> DataFrame:
    """Run propagation on a Parquet edge table, logging each iteration, or each step if ``steps`` is set.

    Writes ``run_log`` as CSV and the final ``pairs`` as Parquet. With ``by_cores``, the log records
    the core count instead of the reducer, for comparing clusters of different sizes.
    """
    edges = read_table(spark, edges_path, "graph_edges")
    trace = (trace_steps if steps else trace_iterations)(edges, Propagation(reducer))
    run_config = {
        "filename": edges_path,
        "algo_type": reducer,
        "nb_cores": spark.sparkContext.defaultParallelism,
    }
    log = trace.log.withColumns(
        {name: F.lit(value) for name, value in run_config.items()}
    )
    write_run_log(log, f"{output_path}/run_log", "cores" if by_cores else "variant")
    trace.pairs.write.parquet(f"{output_path}/pairs")
    return log


def log_edge_list_runs(
    spark: SparkSession,
    input_paths: Paths,
    output_path: str,
    *,
    reducer: str = "min",
    steps: bool = False,
    clock: str = "shared",
) -> DataFrame:
    """Run propagation to convergence on every edge-list file, and write a single CSV ``run_log``.

    ``clock`` selects the timing mode. With ``shared``, the files are processed together and their rows record
    when each step ended for the whole batch. Their algo_type gets a ``-shared`` suffix so that studies do not
    mistake this for per-file time, and the batch itself is logged as ``*``. With ``tasks``, each file is
    logged with its own processing time. With ``alone``, the files are processed sequentially.
    """
    graphs = GraphFiles.of(open_text_files(spark, input_paths))
    algo_type = F.when(F.col("is_shared"), f"{reducer}-shared").otherwise(reducer)
    log = trace_files(graphs, Propagation(reducer), steps, clock).withColumn(
        "algo_type", algo_type
    )
    write_run_log(log, f"{output_path}/run_log", runs=["filename", "whole_set"])
    return log


def trace_files(
    graphs: GraphFiles, method: Propagation, steps: bool = False, clock: str = "tasks"
) -> DataFrame:
    """Return log rows per ``filename``. The shared clock flags them ``is_shared`` and adds ``whole_set`` batch rows."""
    if clock not in CLOCKS:
        raise ValueError(f"the clock must be one of {CLOCKS}")
    if clock == "shared":
        trace = trace_graphs(graphs.edges, graphs.names, method, steps)
        per_file_log = trace.counts.join(
            F.broadcast(trace.log.drop("accum", "length")), ["loop_counter", "command"]
        )
        batch_log = trace.log.selectExpr(
            "'*' AS file_name", "*", "true AS whole_set", "false AS is_shared"
        )
        log = batch_log.unionByName(
            per_file_log.selectExpr("*", "false AS whole_set", "true AS is_shared")
        )
        return log.withColumnRenamed("file_name", "filename")
    if clock == "tasks":
        log = meter_graphs(graphs.edges, graphs.names, method, steps).log
    else:
        log = _trace_sequentially(graphs, method, steps)
    log = log.selectExpr("*", "false AS whole_set", "false AS is_shared")
    return log.withColumnRenamed("file_name", "filename")


def _trace_sequentially(
    graphs: GraphFiles, method: Propagation, steps: bool
) -> DataFrame:
    spark = graphs.edges.sparkSession
    staging_path = scratch_path(spark, "logs")
    schema = f"file_name STRING, {TRACE_SCHEMA}, hub_rows BIGINT"
    create_local_df(spark, [], schema).write.parquet(staging_path)
    for name, edges in graphs.one_by_one():
        with scratch_scope(spark):
            names_df = create_local_df(spark, [(name,)], "file_name STRING")
            log = trace_graphs(
                edges.frame.withColumn("file_name", F.lit(name)),
                names_df,
                method,
                steps,
            ).log
            log.withColumn("file_name", F.lit(name)).write.parquet(
                staging_path, mode="append"
            )
    return spark.read.schema(schema).parquet(staging_path)
