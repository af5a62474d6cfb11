"""Generate random graphs as edge lists and measure their connectivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators.graph.generation import (
    generate_requested_graphs,
    resolve_request_sizes,
)
from linkscope.operators.graph.metered import meter_graphs
from linkscope.operators.rows import create_local_df, with_columns_once
from linkscope.sources.edge_lists import read_edge_list, write_requested_graphs
from linkscope.sources.lines import quarantine
from linkscope.sources.run_logs import write_run_log
from linkscope.sources.tables import SCHEMAS, read_table
from linkscope.storage.scratch import save


def generate_graph(
    spark: SparkSession,
    size: str,
    output_path: str,
    edges_per_node: int,
    *,
    seed: int = 0,
) -> None:
    """Write one random graph as an edge list of approximately ``size``, such as ``10M``."""
    request = create_local_df(
        spark, [(1, size, edges_per_node)], SCHEMAS["graph_requests"]
    )
    resolved_request = save(resolve_request_sizes(request))
    if reason := resolved_request.first().reason:
        raise ValueError(
            f"cannot generate {size!r} at {edges_per_node} edges per node: {reason}"
        )
    write_requested_graphs(
        generate_requested_graphs(resolved_request, seed), output_path
    )


def generate_graphs(
    spark: SparkSession, requests_path: str, output_path: str, *, seed: int = 0
) -> DataFrame:
    """Write a random graph for each request in a Parquet table, and return their edges.

    Writes ``graphs``, with one directory per request, and ``quarantine``, with the invalid requests
    and their rejection reasons.
    """
    return generate_requested_graphs(
        _write_graphs(spark, requests_path, output_path, seed), seed
    )


def sweep_densities(
    spark: SparkSession,
    requests_path: str,
    output_path: str,
    *,
    seed: int = 0,
    steps: bool = False,
) -> DataFrame:
    """Generate the requested graphs, read them back and summarize their connected components.

    Writes ``graphs``, ``quarantine``, all ``labels``, the ``summary`` and a single ``run_log``, with one row
    per iteration, or per step if ``steps`` is set. The graphs are processed together, but each is logged
    with its own processing time so that ``study-densities`` can compare them.
    """
    valid_requests = _write_graphs(spark, requests_path, output_path, seed)
    raw_edges = read_edge_list(spark, f"{output_path}/graphs")
    # Evaluate the id once, or a join's null check would derive it from the path again for every row.
    edges = with_columns_once(raw_edges, request_id=F.expr("bigint(file_name)")).select(
        "request_id", "src", "dst"
    )
    filename_expr = "concat('graph_', request_id, '_', size_text, '_', edges_per_node, '.txt') AS filename"
    run_configs = valid_requests.selectExpr(
        "request_id", filename_expr, "edges_per_node AS edge_per_node"
    )

    log, pairs = meter_graphs(edges, run_configs.select("request_id"), steps=steps)
    write_run_log(
        log.join(run_configs, "request_id"), f"{output_path}/run_log", "density"
    )

    roots = pairs.selectExpr("request_id", "dst AS node", "dst AS component").distinct()
    labels = save(
        roots.union(pairs.select("request_id", "src", "dst")), f"{output_path}/labels"
    )
    component_stats = (
        labels.groupBy("request_id", "component")
        .count()
        .groupBy("request_id")
        .agg(
            F.expr("sum(count) AS linked_nodes"),
            F.expr("count(*) AS components"),
            F.expr("max(count) AS largest"),
        )
    )
    sizes = valid_requests.selectExpr(
        "request_id", "2L * edges_per_node AS mean_degree", "nodes", "edges"
    )
    return save(sizes.join(component_stats, "request_id"), f"{output_path}/summary")


def _write_graphs(
    spark: SparkSession, requests_path: str, output_path: str, seed: int
) -> DataFrame:
    """Write the graphs, quarantine invalid requests and return the valid ones."""
    resolved_requests = save(
        resolve_request_sizes(read_table(spark, requests_path, "graph_requests"))
    )
    quarantine(
        resolved_requests.filter("reason IS NOT NULL").drop("nodes", "edges"),
        f"{output_path}/quarantine",
    )
    valid_requests = resolved_requests.filter("reason IS NULL").drop("reason")
    write_requested_graphs(
        generate_requested_graphs(valid_requests, seed), f"{output_path}/graphs"
    )
    return valid_requests
