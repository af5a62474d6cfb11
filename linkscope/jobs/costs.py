"""Measure the processing time of each graph in a shared connected components run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.regression import fit_line
from linkscope.functions.text import parse_density_from_name
from linkscope.operators.graph.metered import meter_graphs
from linkscope.operators.graph.propagation import Propagation, labels_from_pairs
from linkscope.sources.edge_lists import GraphFiles
from linkscope.sources.lines import Paths, open_text_files
from linkscope.sources.run_logs import write_run_log
from linkscope.storage.scratch import save


def measure_edge_lists(
    spark: SparkSession, input_paths: Paths, output_path: str, *, reducer: str = "min"
) -> DataFrame:
    """Label all edge-list files in one run, and measure the processing time of each file.

    Writes the ``labels``, per-file timings and counts in ``iterations`` and as a ``run_log``, and per-file
    totals in ``files``, which are also returned. Files whose name ends in a density are aggregated in
    ``densities``, and ``density_line`` holds a linear fit of their mean seconds against density.
    """
    graphs = GraphFiles.of(open_text_files(spark, input_paths))
    trace = meter_graphs(graphs.edges, graphs.names, Propagation(reducer), steps=True)
    labels_from_pairs(graphs.edges, trace.pairs, ["file_name"]).write.parquet(
        f"{output_path}/labels"
    )
    log = trace.log.withColumn("edge_per_node", parse_density_from_name("file_name"))
    write_run_log(
        log.withColumnRenamed("file_name", "filename"),
        f"{output_path}/run_log",
        "density",
    )

    iteration_stats = (
        log.filter("loop_counter > 0")
        .groupBy("file_name", "edge_per_node", "loop_counter")
        .agg(
            F.expr("sum(if(command = 'it_map', length, 0)) div 2 AS pairs_in"),
            F.expr("max(accum) AS accum"),
            F.expr("sum(if(command = 'ded_reduce', length, 0)) AS length"),
            F.expr("sum(seconds) AS seconds"),
        )
    )
    file_stats = (
        save(iteration_stats, f"{output_path}/iterations")
        .groupBy("file_name", "edge_per_node")
        .agg(
            F.expr("min_by(pairs_in, loop_counter) AS edges"),
            F.expr("max(loop_counter) AS rounds"),
            F.expr("sum(pairs_in) AS pairs_in"),
            F.expr("sum(seconds) AS seconds"),
        )
    )
    file_stats = save(file_stats, f"{output_path}/files")
    density_stats = (
        file_stats.filter("edge_per_node IS NOT NULL")
        .groupBy("edge_per_node")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(edges) AS edges"),
            F.expr("sum(seconds) AS seconds"),
            F.expr("avg(seconds) AS mean_seconds"),
        )
    )
    density_fit = save(density_stats, f"{output_path}/densities").agg(
        *fit_line("mean_seconds", "edge_per_node")
    )
    density_fit.write.parquet(f"{output_path}/density_line")
    return file_stats
