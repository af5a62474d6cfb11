"""Label the connected components of stored graphs."""

from pyspark.sql import DataFrame, SparkSession

from linkscope.operators.graph.bridges import bridges
from linkscope.operators.graph.components import connected_components
from linkscope.operators.graph.convergence import MAX_ITERATIONS
from linkscope.operators.graph.incremental import compare_labels, compute_label_changes
from linkscope.operators.graph.neighbors import drop_incomplete_edges
from linkscope.operators.graph.statistics import (
    count_nodes_and_edges,
    extract_largest_component,
)
from linkscope.operators.parallel import repartition_for_write
from linkscope.sources.edge_lists import read_edge_csv, read_edge_list, write_edge_list
from linkscope.sources.lines import Paths
from linkscope.sources.tables import read_table
from linkscope.storage.keyed_table import KeyedTable
from linkscope.storage.scratch import save


def label_graph(
    spark: SparkSession,
    edges_path: str,
    output_path: str,
    *,
    method: str = "contraction",
    include_roots: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Label the connected components of a Parquet edge table, and write the labels as a table."""
    labels = connected_components(
        read_table(spark, edges_path, "graph_edges"),
        method=method,
        include_roots=include_roots,
        max_iterations=max_iterations,
    )
    return save(labels, output_path)


def label_edge_lists(
    spark: SparkSession,
    input_paths: Paths,
    output_path: str,
    *,
    strict: bool = False,
    include_roots: bool = False,
) -> DataFrame:
    """Label each edge-list text file as a separate graph.

    Writes ``labels``, partitioned by file name, and ``quarantine``, with the malformed lines. With
    ``strict``, a malformed line fails the job.
    """
    edges = read_edge_list(
        spark, input_paths, strict=strict, quarantine_path=f"{output_path}/quarantine"
    )
    return _label_files(edges, f"{output_path}/labels", include_roots)


def label_edge_csv(
    spark: SparkSession,
    input_paths: Paths,
    output_path: str,
    *,
    separator: str = "\t",
    include_roots: bool = False,
) -> DataFrame:
    """Label each delimited edge file as a separate graph, and write ``labels`` partitioned by file name."""
    edges = save(read_edge_csv(spark, input_paths, separator))
    return _label_files(edges, f"{output_path}/labels", include_roots)


def label_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the label table maintained by batch merges and streaming jobs."""
    return KeyedTable(
        spark,
        table_path,
        "node BIGINT, component BIGINT",
        ["node"],
        indexes=[["component"]],
    )


def merge_edges(table: KeyedTable, edges: DataFrame) -> None:
    """Merge ``edges`` into a label table, reading only the affected buckets and upserting only changed labels.

    The merge is idempotent, so it is safe to retry after an interruption.
    """
    if table.exists():
        table.upsert(compute_label_changes(table.read, edges))
    else:
        table.upsert(connected_components(edges))


def update_labels(spark: SparkSession, edges_path: str, table_path: str) -> DataFrame:
    """Merge a Parquet edge table into a label table, creating it if it does not exist.

    Returns every node with its label before and after the merge.
    """
    table = label_table(spark, table_path)
    previous_labels = table.read()
    merge_edges(table, read_table(spark, edges_path, "graph_edges"))
    return compare_labels(previous_labels, table.read())


def find_bridges(spark: SparkSession, edges_path: str, output_path: str) -> DataFrame:
    """Write the bridges of a Parquet edge table: the edges whose removal would disconnect a component."""
    return save(bridges(read_table(spark, edges_path, "graph_edges")), output_path)


def import_edge_lists(
    spark: SparkSession, input_paths: Paths, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Convert edge-list text files to one Parquet table of ``edges``, with malformed lines in ``quarantine``."""
    edges = read_edge_list(
        spark, input_paths, strict=strict, quarantine_path=f"{output_path}/quarantine"
    )
    return save(edges, f"{output_path}/edges")


def export_edge_list(spark: SparkSession, edges_path: str, output_path: str) -> None:
    """Write a Parquet edge table as a tab-separated edge list with a header."""
    _export_edge_list(
        drop_incomplete_edges(read_table(spark, edges_path, "graph_edges")),
        output_path,
        edges_path,
    )


def export_largest_component(
    spark: SparkSession, edges_path: str, output_path: str
) -> DataFrame:
    """Write the largest component as an edge list without duplicate edges or self-loops."""
    edges = save(
        extract_largest_component(read_table(spark, edges_path, "graph_edges"))
    )
    _export_edge_list(edges, output_path, f"the largest component of {edges_path}")
    return edges


def _label_files(edges: DataFrame, path: str, include_roots: bool) -> DataFrame:
    labels = connected_components(edges, ["file_name"], include_roots=include_roots)
    repartition_for_write(labels, "file_name", "node").write.partitionBy(
        "file_name"
    ).parquet(path)
    saved_labels = edges.sparkSession.read.schema(labels.schema).parquet(path)
    return saved_labels.selectExpr(
        "coalesce(file_name, '') AS file_name", "node", "component"
    )


def _export_edge_list(edges: DataFrame, path: str, source: str) -> None:
    node_count, edge_count = count_nodes_and_edges(edges)
    write_edge_list(
        edges,
        path,
        request=f"export of {source}",
        node_count=node_count,
        edge_count=edge_count,
    )
