"""Read and write text edge lists: one ``src<TAB>dst`` line per edge, with ``#`` marking comments."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.text import COUNT, SIGNED_INTEGER
from linkscope.operators.parallel import repartition_for_write
from linkscope.operators.rows import with_columns_once
from linkscope.sources.lines import Paths, TextFiles, quarantine, read_lines
from linkscope.sources.tables import SCHEMAS
from linkscope.storage.scratch import Stored, save, scratch_path

# Prefixes of the four header lines written to an edge list.
LAUNCH_HEADER = "# Launched at "
REQUEST_HEADER = "# User input was: "
NODES_HEADER = "# Number of nodes is "
EDGES_HEADER = "# Expected number of edges is "

_EDGE_LINE_PATTERN = rf"\A\s*({SIGNED_INTEGER})\s+({SIGNED_INTEGER})(?:\s|\z)"


class MalformedEdgeLineError(ValueError):
    """Raised when a line of an edge list is neither an edge nor a comment."""


class GraphFiles(NamedTuple):
    """A set of graphs: ``names`` has each ``file_name``, even for empty graphs, and ``edges`` the materialized edges."""

    names: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, files: TextFiles) -> "GraphFiles":
        """Parse edge list files and materialize their edges."""
        return cls(files.names, save(parse_edges(files.lines)))

    def one_by_one(self) -> Iterator[tuple[str, Stored]]:
        """Yield each graph's name and a stored table that has its edge count and scans only its edges.

        Names are fetched one partition at a time. The largest graphs come first to avoid stragglers.
        """
        spark = self.edges.sparkSession
        path = scratch_path(spark, "edges")
        digest = F.sha2(F.coalesce("file_name", F.lit("")), 256).alias("digest")
        partitioned_edges = repartition_for_write(self.edges, "file_name", "src", "dst")
        partitioned_edges.select("*", digest).write.partitionBy("digest").parquet(path)
        edge_counts = (
            self.edges.groupBy("file_name")
            .count()
            .groupBy(digest)
            .agg(F.expr("sum(count) AS count"))
        )
        files = (
            self.names.select(digest, "file_name")
            .join(edge_counts, "digest", "left")
            .fillna(0, ["count"])
        )

        def read_partition(file_digest: str, count: int) -> Stored:
            partition_paths = [f"{path}/digest={file_digest}"] if count else []
            return Stored(
                spark.read.schema(self.edges.schema).parquet(*partition_paths),
                count,
                {},
            )

        file_rows = save(files).orderBy(F.desc("count")).toLocalIterator()
        return (
            (name, read_partition(file_digest, count))
            for file_digest, name, count in file_rows
        )


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``src``, ``dst`` and the ``kind`` of each ``line``: comment, edge or bad.

    Any line containing ``#`` is a comment. An edge line starts with two whitespace-separated 64-bit
    integers; any further fields are ignored.
    """
    src, dst = (
        F.regexp_extract("line", _EDGE_LINE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return with_columns_once(lines, src=src, dst=dst).selectExpr(
        "*",
        """CASE WHEN contains(line, '#') THEN 'comment'
                WHEN src IS NULL OR dst IS NULL THEN 'bad'
                ELSE 'edge' END AS kind""",
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``src`` and ``dst`` for every edge line."""
    return (
        classify_edge_lines(lines)
        .filter("kind = 'edge'")
        .select("file_name", "src", "dst")
    )


def parse_declared_sizes(lines: DataFrame) -> DataFrame:
    """Return ``declared_nodes`` and ``expected_edges`` for each file whose header declares either count."""

    def first_header_value(header: str) -> Column:
        number = F.regexp_extract("line", rf"\A{header}({COUNT})\z", 1).try_cast(
            "bigint"
        )
        return F.min_by(number, F.when(number.isNotNull(), F.col("position")))

    line = F.col("line")
    return (
        lines.filter(line.startswith(NODES_HEADER) | line.startswith(EDGES_HEADER))
        .groupBy("file_name")
        .agg(
            first_header_value(NODES_HEADER).alias("declared_nodes"),
            first_header_value(EDGES_HEADER).alias("expected_edges"),
        )
    )


def read_edge_list(
    spark: SparkSession,
    paths: Paths,
    *,
    strict: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read whitespace-separated edge lists as ``file_name``, ``src`` and ``dst``.

    Malformed lines are written to ``quarantine_path`` if it is set. With ``strict`` they also raise
    :class:`MalformedEdgeLineError` before any graph processing starts. With either option, the parsed
    lines are materialized so that the text is parsed only once.
    """
    lines = classify_edge_lines(read_lines(spark, paths))
    if strict or quarantine_path:
        lines = save(
            lines.selectExpr(
                "file_name",
                "src",
                "dst",
                "kind",
                "if(kind = 'bad', line, NULL) AS line",
            )
        )
    malformed_lines = lines.filter("kind = 'bad'").select("file_name", "line")
    quarantine(malformed_lines, quarantine_path)
    if strict and (example := malformed_lines.first()):
        raise MalformedEdgeLineError(
            f"{example.file_name}: {example.line!r} is not an edge"
        )
    return lines.filter("kind = 'edge'").select("file_name", "src", "dst")


def read_edge_csv(
    spark: SparkSession, paths: Paths, separator: str = "\t"
) -> DataFrame:
    """Read delimited edge files as ``file_name``, ``src`` and ``dst``, dropping non-edge lines.

    The first two fields must be 64-bit integers, optionally double-quoted. Only these are passed to
    the CSV parser, which would otherwise accept unclosed quotes and fail on lines with too many fields.
    """
    field_pattern = f'(?:{SIGNED_INTEGER}|"{SIGNED_INTEGER}")'
    sep = re.escape(separator)
    edge_text = F.regexp_extract(
        "line", rf"\A({field_pattern}{sep}{field_pattern})(?:{sep}|\z)", 1
    )
    parsed = with_columns_once(
        read_lines(spark, paths),
        edge=F.from_csv(edge_text, SCHEMAS["graph_edges"], {"sep": separator}),
    )
    return parsed.select("file_name", "edge.*").dropna(subset=["src", "dst"])


def _format_edge_line() -> Column:
    return F.concat_ws("\t", "src", "dst")


def _format_header(request: Column, node_count: Column, edge_count: Column) -> Column:
    return F.format_string(
        f"{LAUNCH_HEADER}%s\n{REQUEST_HEADER}%s\n{NODES_HEADER}%s\n{EDGES_HEADER}%s",
        F.lit(datetime.now(UTC).ctime()),
        F.translate(request, "\r\n", "  "),
        node_count,
        edge_count,
    )


def write_edge_list(
    edges: DataFrame, path: str, *, request: str, node_count: int, edge_count: int
) -> None:
    """Write one graph as a directory of part files, with the header in the first file."""
    header = _format_header(F.lit(request), F.lit(node_count), F.lit(edge_count))
    header_df = edges.sparkSession.range(1, numPartitions=1).select(
        header.alias("line")
    )
    header_df.union(edges.select(_format_edge_line())).write.text(path)


def write_requested_graphs(edges: DataFrame, path: str) -> None:
    """Write each generated graph to its own ``request_id=<id>`` partition.

    Every row must include its request columns and ``edge_no``. The header is prepended to edge 1, so a
    small graph produces one file, while a large one is written by many tasks.
    """
    request = F.format_string(
        "requested size = %s, nb_edges_per_node = %s", "size_text", "edges_per_node"
    )
    header = F.when(
        F.col("edge_no") == 1, _format_header(request, F.col("nodes"), F.col("edges"))
    )
    (
        edges.select(
            "request_id",
            "edge_no",
            F.concat_ws("\n", header, _format_edge_line()).alias("line"),
        )
        .sortWithinPartitions("request_id", "edge_no")
        .drop("edge_no")
        .write.partitionBy("request_id")
        .text(path)
    )
