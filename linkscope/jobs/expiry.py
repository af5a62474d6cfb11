"""Incrementally maintain a stored graph and its labels as edges are added and expire."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.jobs.components import label_table, merge_edges
from linkscope.operators.graph.incremental import compare_labels, relabel_after_removal
from linkscope.operators.graph.neighbors import canonicalize_edges
from linkscope.sources.tables import read_table
from linkscope.storage.keyed_table import KeyedTable
from linkscope.storage.scratch import save, store
from linkscope.storage.versions import Versions

# An edge with a null last_seen never expires.
EDGE_SCHEMA = "src BIGINT, dst BIGINT, last_seen TIMESTAMP"


class StoredGraph:
    """The distinct undirected ``edges`` of a graph, and the component ``labels`` of their endpoints.

    Each change is recorded in a write-ahead log, then applied to each table in one commit. An interruption
    leaves both tables intact and at most one change behind, and the next change replays the pending one first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.edges = KeyedTable(
            spark, f"{path}/edges", EDGE_SCHEMA, ["src", "dst"], indexes=[["src"]]
        )
        self.labels = label_table(spark, f"{path}/labels")
        self._changes = Versions(spark, f"{path}/changes")

    def add(self, new_edges: DataFrame) -> None:
        """Upsert edges with their ``seen_at`` timestamps. An existing edge keeps the later timestamp."""
        self.catch_up()
        updates = canonicalize_edges(new_edges, ["seen_at"]).withColumnRenamed(
            "seen_at", "last_seen"
        )
        if self.edges.exists():
            updates = save(updates)
            updates = updates.unionByName(
                self.edges.read(only=updates.select("src", "dst"))
            )
        last_seen = F.expr(
            "if(any(last_seen IS NULL), NULL, max(last_seen)) AS last_seen"
        )
        self._apply(updates.groupBy("src", "dst").agg(last_seen), deleted=False)

    def expire(self, cutoff: datetime) -> None:
        """Delete edges last seen before ``cutoff``. Only components that lose an edge are recomputed."""
        self.catch_up()
        is_expired = F.col("last_seen") < F.lit(cutoff)
        candidate_keys = self.edges.history().filter(is_expired).select("src", "dst")
        self._apply(
            self.edges.read(only=candidate_keys).filter(is_expired), deleted=True
        )

    def catch_up(self) -> None:
        """Finish applying the last change if it was interrupted."""
        change_count = self._changes.count()
        if self.labels.commits() == change_count:
            return
        deleted = self._changes.newest_facts()["deleted"]
        changed_edges = self._changes.spark.read.schema(EDGE_SCHEMA).parquet(
            self._changes.newest()
        )
        if self.edges.commits() < change_count:
            self.edges.upsert(changed_edges.withColumn("deleted", F.lit(deleted)))
        if deleted:
            self.labels.upsert(
                relabel_after_removal(self.labels.read, self.edges.read, changed_edges)
            )
        else:
            merge_edges(self.labels, changed_edges)

    def _apply(self, edges: DataFrame, deleted: bool) -> None:
        change_dir = self._changes.new_folder()
        if store(edges, change_dir).rows:
            self._changes.commit(change_dir, deleted=deleted)
            self.catch_up()


def store_edges(spark: SparkSession, edges_path: str, graph_path: str) -> None:
    """Merge a Parquet edge table into the ``edges`` and ``labels`` of a stored graph, creating it if needed.

    An edge can expire only if all its rows have a ``seen_at`` timestamp.
    """
    StoredGraph(spark, graph_path).add(read_table(spark, edges_path, "edge_arrivals"))


def expire_edges(spark: SparkSession, graph_path: str, cutoff: str) -> DataFrame:
    """Delete edges last seen before an ISO timestamp from a stored graph, and update its labels.

    A ``cutoff`` without a time zone is treated as UTC. Components that become disconnected are split, and
    isolated nodes are deleted. Returns every node with its label before and after the expiry.
    """
    graph = StoredGraph(spark, graph_path)
    cutoff_time = datetime.fromisoformat(cutoff)
    previous_labels = graph.labels.read()
    graph.expire(cutoff_time if cutoff_time.tzinfo else cutoff_time.replace(tzinfo=UTC))
    return compare_labels(previous_labels, graph.labels.read())
