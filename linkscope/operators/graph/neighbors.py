"""Node-centric views of an edge list: symmetric edges, degrees and adjacency lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.limits import LIST_LENGTH
from linkscope.operators.joins import lookup_join
from linkscope.operators.ordering import with_row_numbers
from linkscope.storage.scratch import store


def drop_incomplete_edges(
    edges: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop edges with a null endpoint and select ``extra_columns``, ``src`` and ``dst``."""
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL").select(
        *extra_columns, "src", "dst"
    )


def canonicalize_edges(
    edges: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return every complete edge with its smaller endpoint as ``src``."""
    return drop_incomplete_edges(edges, extra_columns).selectExpr(
        *extra_columns, "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )


def explode_neighbors(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a (``node``, ``neighbor``) row for each endpoint of each complete edge, in a single scan."""
    return drop_incomplete_edges(edges, by).selectExpr(
        *by, "stack(2, src, dst, dst, src) AS (node, neighbor)"
    )


def distinct_nodes(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``node`` that is an endpoint of a complete edge."""
    return explode_neighbors(edges, by).drop("neighbor").distinct()


def symmetrize(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every complete edge in both directions, without deduplicating."""
    return explode_neighbors(edges, by).toDF(*by, "src", "dst")


def dedup_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ordered pairs, counting the occurrences of each in ``copies``."""
    return (
        drop_incomplete_edges(pairs, by)
        .groupBy(*by, "src", "dst")
        .agg(F.expr("count(*) AS copies"))
    )


def compute_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``degree`` of each node. Duplicate edges each count, and a self-loop counts twice."""
    return (
        explode_neighbors(edges, by)
        .groupBy(*by, "node")
        .agg(F.expr("count(*) AS degree"))
    )


def find_min_neighbors(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each node's ``min_neighbor`` and ``degree``. ``emits`` is true if that neighbor is smaller than the node."""
    return (
        explode_neighbors(edges, by)
        .groupBy(*by, "node")
        .agg(F.expr("min(neighbor) AS min_neighbor"), F.expr("count(*) AS degree"))
        .selectExpr("*", "min_neighbor < node AS emits")
    )


def build_adjacency_pages(edges: DataFrame) -> DataFrame:
    """Return each node's ``neighbors`` in ascending order, duplicates included, in numbered pages of bounded size.

    Most nodes have only ``page`` 0. Paging supports hubs of any degree.
    """
    short_lists, hub_pages = _short_lists_and_hub_pages(edges)
    return short_lists.selectExpr("node", "0L AS page", "neighbors").unionByName(
        hub_pages
    )


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return one row per node with its ``degree`` and all its ``neighbors`` in ascending order.

    A hub's pages are sorted in parallel and only concatenated at the end, but its list must still fit
    in one row of at most 2 GB. Use :func:`build_adjacency_pages` if it might not.
    """
    short_lists, hub_pages = _short_lists_and_hub_pages(edges)
    concat_pages_sql = "flatten(sort_array(collect_list(struct(page, neighbors))).neighbors) AS neighbors"
    adjacency_lists = short_lists.unionByName(
        hub_pages.groupBy("node").agg(F.expr(concat_pages_sql))
    )
    return adjacency_lists.selectExpr("*", "bigint(size(neighbors)) AS degree")


def _short_lists_and_hub_pages(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    page_size = LIST_LENGTH.of(edges.sparkSession)
    hubs = store(compute_degrees(edges).filter(f"degree > {page_size}").select("node"))
    non_hub_rows, hub_rows = (
        lookup_join(
            explode_neighbors(edges),
            hubs.frame,
            ["node"],
            join_type,
            table_rows=hubs.rows,
        )
        for join_type in ("left_anti", "left_semi")
    )
    sorted_neighbors = F.expr("sort_array(collect_list(neighbor)) AS neighbors")
    short_lists = non_hub_rows.repartition("node").groupBy("node").agg(sorted_neighbors)
    if not hubs.rows:
        return short_lists, short_lists.limit(0).selectExpr(
            "node", "0L AS page", "neighbors"
        )
    # Break ties by input partition id so that duplicates of one edge can span several sort ranges.
    hub_rows = hub_rows.withColumn("origin", F.spark_partition_id())
    numbered_rows = with_row_numbers(hub_rows, ["node"], ["neighbor", "origin"], "nth")
    return short_lists, numbered_rows.groupBy(
        "node", F.expr(f"(nth - 1) div {page_size} AS page")
    ).agg(sorted_neighbors)
