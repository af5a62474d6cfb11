"""Incrementally update component labels or a table of distinct edges from an edge stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.jobs.components import label_table, merge_edges
from linkscope.operators.graph.neighbors import canonicalize_edges
from linkscope.storage.keyed_table import KeyedTable
from linkscope.streaming.feeds import (
    Feed,
    foreach_batch,
    deduplicate_stream,
    upsert_stream,
)

EDGE_TABLE_SCHEMA = "src BIGINT, dst BIGINT, sightings BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"


def stream_components(spark: SparkSession, feed: Feed, output_path: str) -> DataFrame:
    """Merge incoming edges into the label ``table`` and return its rows.

    The table is the only state. An edge that connects two components relabels the one with the larger
    label, regardless of which micro-batches its nodes arrived in.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_edges(
            label_table(batch_df.sparkSession, f"{output_path}/table"), batch_df
        )

    feed.run(
        spark,
        f"{output_path}/checkpoint",
        labels=foreach_batch(feed.read(spark, "edge_arrivals"), merge_batch),
    )
    return label_table(spark, f"{output_path}/table").read()


def stream_distinct_edges(
    spark: SparkSession, feed: Feed, output_path: str
) -> DataFrame:
    """Maintain a ``table`` of undirected edges with occurrence counts and first/last seen timestamps.

    Redelivered records are deduplicated. Rows with a null endpoint are written to ``quarantine``.
    """
    table = KeyedTable(spark, f"{output_path}/table", EDGE_TABLE_SCHEMA, ["src", "dst"])
    arrivals_df = feed.read(spark, "edge_arrivals")
    edge_stats_df = (
        deduplicate_stream(canonicalize_edges(arrivals_df, ["arrival_id", "seen_at"]))
        .groupBy("src", "dst")
        .agg(
            F.expr("count(*) AS sightings"),
            F.expr("min(seen_at) AS first_seen"),
            F.expr("max(seen_at) AS last_seen"),
        )
    )
    invalid_df = arrivals_df.filter("src IS NULL OR dst IS NULL")
    feed.run(
        spark,
        f"{output_path}/checkpoint",
        edges=upsert_stream(edge_stats_df, table),
        quarantine=invalid_df.writeStream.format("json").option(
            "path", f"{output_path}/quarantine"
        ),
    )
    return table.read()
