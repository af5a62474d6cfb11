"""Queries that find connected components."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from linkscope.jobs.benchmarks import profile_graphs, benchmark_variants
from linkscope.jobs.components import (
    export_largest_component,
    label_graph,
    update_labels,
)
from linkscope.jobs.expiry import StoredGraph, expire_edges
from linkscope.jobs.generation import sweep_densities
from linkscope.jobs.resumable import ResumableRun, label_graph_resumably
from linkscope.jobs.traces import log_graph_run
from linkscope.operators.graph import (
    audit,
    bridges,
    components,
    forest,
    incremental,
    statistics,
)
from linkscope.sources.edge_lists import GraphFiles, parse_edges
from linkscope.sources.lines import TextFiles
from linkscope.sources.tables import load_lines, load_table, table_path
from linkscope.storage.scratch import save, scratch_path, store

# Minimum quantity for an order line to count as a bulk purchase.
BULK_QUANTITY = 46

# Time to live of an incoming edge, measured from when it was seen.
EDGE_TTL = timedelta(hours=168)

_COUNT_COLUMNS = ("loop_counter", "command", "accum", "length")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each node with the smallest id in its component."""
    return label_graph(
        spark, table_path(data_dir, "graph_edges"), scratch_path(spark, "labels")
    )


def components_iteration_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and remaining pair counts for each iteration of a propagation run."""
    log = log_graph_run(
        spark, table_path(data_dir, "graph_edges"), scratch_path(spark, "run")
    )
    return log.select(*_COUNT_COLUMNS)


def components_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each of the six steps in every iteration of a propagation run."""
    edges_path = table_path(data_dir, "graph_edges")
    return log_graph_run(
        spark, edges_path, scratch_path(spark, "run"), steps=True
    ).select(*_COUNT_COLUMNS)


def components_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause a run after two iterations, resume it, and return both its final and checkpointed labels."""
    state_path = scratch_path(spark, "state")
    run = ResumableRun(spark, state_path)
    run.proceed(table_path(data_dir, "graph_edges"), until=2)
    saved_labels = run.provisional_labels()
    return label_graph_resumably(spark, state_path, scratch_path(spark, "run")).join(
        saved_labels, "node", "left"
    )


def component_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's depth and parent in a shortest-path tree rooted at its component's smallest id."""
    return forest.build_spanning_forest(load_table(spark, data_dir, "graph_edges"))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and edges in each component."""
    return statistics.compute_component_sizes(
        load_table(spark, data_dir, "graph_edges")
    )


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph in one row: size, mean degree, component count and largest component size."""
    return statistics.summarize_graph(load_table(spark, data_dir, "graph_edges"))


def components_with_isolated_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all nodes declared in each graph file, including isolated nodes."""
    lines = load_lines(spark, data_dir, "edge_file_lines")
    labels = components.connected_components(save(parse_edges(lines)), ["file_name"])
    return components.with_isolated_nodes(
        labels, audit.get_declared_nodes(lines), ["file_name"]
    )


def largest_component_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edges of the largest component and export them as an edge list."""
    edges_path = table_path(data_dir, "graph_edges")
    return export_largest_component(spark, edges_path, scratch_path(spark, "largest"))


def same_component_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each incoming edge's endpoints are already connected in the stored graph."""
    labels = store(
        components.connected_components(load_table(spark, data_dir, "graph_edges"))
    )
    arrivals = load_table(spark, data_dir, "edge_arrivals").select(
        "arrival_id", "src", "dst"
    )
    return incremental.classify_edges(labels, arrivals.distinct()).drop("src", "dst")


def components_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph's labels, merge in the incoming edges, and report the label changes."""
    labels_path = scratch_path(spark, "labels")
    update_labels(spark, table_path(data_dir, "graph_edges"), labels_path)
    return update_labels(spark, table_path(data_dir, "edge_arrivals"), labels_path)


def components_edge_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph with all incoming edges, expire those past their TTL, and report the label changes.

    The cutoff is one week (``EDGE_TTL``) before the latest ``received_at``.
    """
    graph_path = scratch_path(spark, "graph")
    arrivals = load_table(spark, data_dir, "edge_arrivals")
    permanent_edges = load_table(spark, data_dir, "graph_edges")
    StoredGraph(spark, graph_path).add(
        arrivals.unionByName(permanent_edges, allowMissingColumns=True)
    )
    (latest_micros,) = arrivals.selectExpr(
        "coalesce(max(unix_micros(received_at)), 0)"
    ).first()
    latest_received_at = datetime.fromtimestamp(0, UTC) + timedelta(
        microseconds=latest_micros
    )
    return expire_edges(spark, graph_path, (latest_received_at - EDGE_TTL).isoformat())


def component_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bridge edge and the subgraph that removing it would disconnect."""
    return bridges.bridges(load_table(spark, data_dir, "graph_edges"))


def components_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how components split when nodes with more than 100 neighbors are removed."""
    edges = load_table(spark, data_dir, "graph_edges")
    return statistics.components_without_hubs(edges, max_neighbors=100)


def component_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily graph growth as incoming edges add nodes and merge components."""
    return incremental.compute_daily_growth(
        load_table(spark, data_dir, "graph_edges"),
        load_table(spark, data_dir, "edge_arrivals"),
    )


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of parts linked by bulk purchases in the same order."""
    line_items = load_table(spark, data_dir, "lineitem")
    bulk_items = line_items.filter(
        f"l_quantity >= {BULK_QUANTITY} AND NOT isnan(l_quantity)"
    )
    return components.shared_group_components(
        bulk_items, group="l_orderkey", item="l_partkey"
    )


def density_sweep_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random graph for each valid request and measure its connectivity."""
    return sweep_densities(
        spark, table_path(data_dir, "graph_requests"), scratch_path(spark, "sweep")
    )


def reducer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark all reducers and both deduplication strategies, returning timings and counts per graph file."""
    return benchmark_variants(
        _load_graph_files(spark, data_dir), scratch_path(spark, "benchmark")
    )


def profile_components_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the Spark jobs, stages and tasks needed to label each graph file, using the event log."""
    return profile_graphs(
        _load_graph_files(spark, data_dir), scratch_path(spark, "profile")
    )


def _load_graph_files(spark: SparkSession, data_dir: str) -> GraphFiles:
    lines = load_lines(spark, data_dir, "edge_file_lines")
    return GraphFiles.of(TextFiles(lines.select("file_name").distinct(), lines))
