"""Graph queries for individual algorithm steps, degree statistics and edge list files."""

from pyspark.sql import DataFrame, SparkSession

from linkscope.jobs.components import export_edge_list
from linkscope.jobs.generation import generate_graphs
from linkscope.operators.graph import (
    audit,
    generation,
    neighbors,
    propagation,
    statistics,
)
from linkscope.sources.edge_lists import parse_edges, read_edge_list
from linkscope.sources.tables import load_lines, load_table, table_path
from linkscope.storage.scratch import scratch_path


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge in both directions."""
    return neighbors.symmetrize(load_table(spark, data_dir, "graph_edges"))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists sorted in ascending order, with one row per node."""
    return neighbors.build_adjacency_lists(load_table(spark, data_dir, "graph_edges"))


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists sorted in ascending order and split into pages of bounded size."""
    return neighbors.build_adjacency_pages(load_table(spark, data_dir, "graph_edges"))


def min_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's minimum neighbor, its degree and whether it propagates a smaller ID."""
    return neighbors.find_min_neighbors(load_table(spark, data_dir, "graph_edges"))


def propagate_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairs for one propagation step by joining each node's neighbors to their minimum."""
    return propagation.propagate(
        load_table(spark, data_dir, "graph_edges"), reducer="min"
    )


def propagate_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairs for one propagation step by sorting each node's neighbors."""
    return propagation.propagate(
        load_table(spark, data_dir, "graph_edges"), reducer="sorted"
    )


def propagate_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairs for one propagation step from an array of each node's neighbors."""
    return propagation.propagate(
        load_table(spark, data_dir, "graph_edges"), reducer="zip"
    )


def dedup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ordered pairs and count the occurrences of each."""
    return neighbors.dedup_pairs(load_table(spark, data_dir, "graph_edges"))


def count_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new pairs that the first propagation step would emit."""
    return propagation.count_new_pairs(load_table(spark, data_dir, "graph_edges"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution to identify data skew before a run."""
    return statistics.compute_degree_distribution(
        load_table(spark, data_dir, "graph_edges")
    )


def approx_hub_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find nodes that account for at least 0.2% of all edge endpoints."""
    hubs = statistics.find_hub_nodes(
        load_table(spark, data_dir, "graph_edges"), min_share=0.002
    )
    return hubs.withColumnRenamed("degree", "approx_degree")


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct node and edge counts of each graph file."""
    edges = parse_edges(load_lines(spark, data_dir, "edge_file_lines"))
    return statistics.approx_graph_size(edges, ["file_name"])


def edge_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each graph file against its header."""
    return audit.audit_edge_files(load_lines(spark, data_dir, "edge_file_lines"))


def write_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph as an edge list, read it back and count the occurrences of each pair."""
    output_path = scratch_path(spark, "edge-list")
    export_edge_list(spark, table_path(data_dir, "graph_edges"), output_path)
    return neighbors.dedup_pairs(read_edge_list(spark, output_path))


def random_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a uniform random baseline graph with the same node and edge counts as the stored graph."""
    num_nodes, num_edges = statistics.count_nodes_and_edges(
        load_table(spark, data_dir, "graph_edges")
    )
    return generation.generate_random_graph(spark, num_nodes, num_edges)


def generate_sized_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random graph of the requested size and density for each valid request."""
    requests_path = table_path(data_dir, "graph_requests")
    edges = generate_graphs(spark, requests_path, scratch_path(spark, "generated"))
    return edges.select("request_id", "edge_no", "nodes", "src", "dst")
