"""Adjacency table for repeated neighbor lookups during graph traversal."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.limits import TASK_ROWS
from linkscope.operators.graph.neighbors import explode_neighbors
from linkscope.operators.joins import find_hot_keys, is_broadcastable
from linkscope.storage.scratch import Stored, save_bucketed

# Target number of edges per bucket, as a multiple of the per-task row limit.
_TASKS_PER_BUCKET = 2


class Arcs(NamedTuple):
    """Adjacency table whose ``rows`` hold a ``node`` and ``neighbor`` pair for each direction of each edge.

    Large graphs are bucketed by node so that joins never reshuffle the arcs. High-degree nodes
    (``hubs``) are spread across buckets by a ``salt`` to limit skew.
    """

    rows: DataFrame
    hubs: DataFrame | None

    @classmethod
    def of(cls, edges: Stored, nodes: Stored) -> "Arcs":
        """Build arcs from distinct ``edges``, excluding self-loops. ``nodes`` provides each node's ``degree``."""
        spark = edges.frame.sparkSession
        arcs = explode_neighbors(edges.frame.filter("src != dst"))
        if is_broadcastable(spark, nodes.rows):
            return cls(arcs, None)
        hubs = F.broadcast(
            find_hot_keys(
                arcs, ["node"], nodes.frame.withColumnRenamed("degree", "count")
            ).frame
        )
        salt = "coalesce(pmod(hash(neighbor), salts), 0) AS salt"
        salted = arcs.join(hubs, "node", "left").selectExpr("node", salt, "neighbor")
        num_buckets = max(
            spark.sparkContext.defaultParallelism,
            edges.rows // (_TASKS_PER_BUCKET * TASK_ROWS.of(spark)),
        )
        return cls(save_bucketed(salted, ["node", "salt"], num_buckets), hubs)

    def leaving(self, nodes: Stored) -> DataFrame:
        """Join ``nodes`` to their outgoing arcs, returning one row per node and ``neighbor``."""
        spark = self.rows.sparkSession
        if self.hubs is None or is_broadcastable(spark, nodes.rows):
            return self.rows.join(F.broadcast(nodes.frame), "node").drop("salt")
        salt = "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
        salted = nodes.frame.join(self.hubs, "node", "left").selectExpr("*", salt)
        return self.rows.join(salted.hint("shuffle_hash"), ["node", "salt"]).drop(
            "salt", "salts"
        )
