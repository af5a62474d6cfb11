"""Validate edge-list files against their headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.joins import lookup_join
from linkscope.operators.rows import explode_range
from linkscope.sources.edge_lists import classify_edge_lines, parse_declared_sizes
from linkscope.storage.scratch import store


def get_declared_nodes(lines: DataFrame) -> DataFrame:
    """Return a ``file_name`` and ``node`` row for each id from 1 to the node count in the file's header."""
    return explode_range(parse_declared_sizes(lines), "declared_nodes", "node").select(
        "file_name", "node"
    )


def audit_edge_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind, self-loops, duplicate edges and edges with ids outside the declared range."""
    headers = store(parse_declared_sizes(lines))
    line_counts = (
        classify_edge_lines(lines)
        .groupBy(
            "file_name",
            "kind",
            F.expr("if(kind = 'edge', least(src, dst), NULL) AS low"),
            F.expr("if(kind = 'edge', greatest(src, dst), NULL) AS high"),
        )
        .agg(F.expr("count(*) AS copies"))
    )
    return (
        lookup_join(
            line_counts, headers.frame, ["file_name"], "left", table_rows=headers.rows
        )
        .groupBy("file_name")
        .agg(
            F.expr("sum(if(kind = 'comment', copies, 0)) AS comment_lines"),
            F.expr("sum(if(kind = 'edge', copies, 0)) AS edges"),
            F.expr("sum(if(kind = 'bad', copies, 0)) AS bad_lines"),
            F.expr("sum(if(low = high, copies, 0)) AS self_loops"),
            F.expr("sum(if(kind = 'edge', copies - 1, 0)) AS repeated_edges"),
            F.expr("max(declared_nodes) AS declared_nodes"),
            F.expr("max(expected_edges) AS expected_edges"),
            F.expr("""sum(if(low < 1 OR high > declared_nodes, copies, 0))
                   FILTER (WHERE declared_nodes IS NOT NULL) AS out_of_range"""),
        )
    )
