"""Trace RDD lineage back to the source RDDs."""

from pyspark.sql import DataFrame

from linkscope.operators.events.parsing import STAGE_COMPLETED, filter_by_kind
from linkscope.operators.joins import lookup_join
from linkscope.operators.ordering import first_per_key
from linkscope.operators.paths import compute_shortest_distances
from linkscope.storage.scratch import store


def find_rdd_sources(events: DataFrame) -> DataFrame:
    """Return the sources of each RDD, with the minimum number of ``hops`` to each source.

    Only parents that appear in the log and have a smaller id are followed. A source is an RDD with no
    such parents, and is listed as its own source at 0 hops.
    """
    rdd_entries = (
        filter_by_kind(events, STAGE_COMPLETED)
        .selectExpr("app_id", "position", "posexplode(rdds) AS (place, rdd)")
        .selectExpr(
            "app_id",
            "rdd.rdd_id",
            "rdd.name",
            "rdd.parent_ids",
            "struct(position, place) AS position",
        )
    )
    unique_rdds = first_per_key(
        rdd_entries.filter("rdd_id IS NOT NULL"), ["app_id", "rdd_id"]
    )
    stored = store(unique_rdds, bytes="coalesce(sum(octet_length(name)), 0)")
    rdds = stored.frame
    targets = rdds.selectExpr("app_id", "rdd_id AS target", "name")
    edges = (
        rdds.selectExpr(
            "app_id",
            "rdd_id AS node",
            "explode(parent_ids) AS target",
            "1L AS distance",
        )
        .filter("target < node")
        .join(targets, ["app_id", "target"], "left_semi")
    )
    sources = rdds.selectExpr(
        "app_id", "rdd_id AS node", "rdd_id AS target", "0L AS distance"
    ).join(edges, ["app_id", "node"], "left_anti")
    distances = compute_shortest_distances(edges, sources, ["app_id"])
    lineage = lookup_join(
        distances,
        targets,
        ["app_id", "target"],
        table_rows=stored.rows,
        table_bytes=stored.totals["bytes"],
    )
    return lineage.selectExpr(
        "app_id",
        "node AS rdd_id",
        "target AS source_id",
        "name AS source_name",
        "int(distance) AS hops",
    )
