"""Size, degree and hub statistics for graphs and their connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.graph.components import connected_components
from linkscope.operators.graph.contraction import contract
from linkscope.operators.graph.incremental import compute_label_changes
from linkscope.operators.graph.neighbors import (
    drop_incomplete_edges,
    compute_degrees,
    explode_neighbors,
    canonicalize_edges,
)
from linkscope.operators.joins import lookup_join
from linkscope.operators.ordering import with_running_totals
from linkscope.operators.parallel import task_count
from linkscope.storage.scratch import save, store

# 2^14 registers give a standard error of 0.8%, in 16 KB per sketch.
_SKETCH_BITS = 14


def count_nodes_and_edges(edges: DataFrame) -> tuple[int, int]:
    """Count distinct nodes and complete edges, including duplicate edges."""
    return tuple(
        compute_degrees(edges)
        .selectExpr("count(*)", "coalesce(sum(degree) div 2, 0)")
        .first()
    )


def compute_component_sizes(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``nodes`` and ``edges`` per ``component``, including duplicate edges and self-loops."""
    return (
        contract(edges, by)
        .groupBy(*by, "component")
        .agg(F.expr("count(*) AS nodes"), F.expr("sum(degree) div 2 AS edges"))
    )


def summarize_graph(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``nodes``, ``edges``, ``mean_degree``, ``components`` and the ``largest`` component size."""
    return (
        compute_component_sizes(edges, by)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(nodes), 0) AS nodes"),
            F.expr("coalesce(sum(edges), 0) AS edges"),
            F.expr("2 * sum(edges) / sum(nodes) AS mean_degree"),
            F.expr("count(*) AS components"),
            F.expr("coalesce(max(nodes), 0) AS largest"),
        )
    )


def compute_degree_distribution(edges: DataFrame) -> DataFrame:
    """Count ``nodes`` per ``degree``, with the ``tail_share`` of edge endpoints at or above that degree."""
    histogram = store(
        compute_degrees(edges).groupBy("degree").agg(F.expr("count(*) AS nodes")),
        ends="coalesce(sum(degree * nodes), 0)",
    )
    sliced = histogram.frame.selectExpr("*", "-(degree div 4096) AS slice")
    cumulative = with_running_totals(sliced, [], ["degree DESC"], tail="degree * nodes")
    return cumulative.selectExpr(
        "degree", "nodes", f"tail / {histogram.totals['ends']} AS tail_share"
    )


def extract_largest_component(edges: DataFrame) -> DataFrame:
    """Return the distinct edges of the ``component`` with the most nodes, smaller endpoint first.

    Ties are broken by the smallest component id. Self-loops are excluded.
    """
    labels = save(connected_components(edges))
    sizes = labels.groupBy("component").agg(F.expr("count(*) AS nodes"))
    component_id, node_count = sizes.orderBy(F.desc("nodes"), "component").first() or (
        0,
        0,
    )
    members = labels.filter(F.col("component") == component_id).toDF("src", "component")
    canonical_edges = canonicalize_edges(edges).filter("src != dst")
    return lookup_join(
        canonical_edges, members, ["src"], table_rows=node_count
    ).distinct()


def components_without_hubs(edges: DataFrame, max_neighbors: int = 100) -> DataFrame:
    """Return each node's ``component``, and its ``split_component`` after removing all hubs.

    ``is_hub`` is true for nodes with more than ``max_neighbors`` distinct neighbors. Components are
    computed without the hubs first, and the hub edges are then merged in incrementally.
    """
    canonical_edges = save(canonicalize_edges(edges).distinct())
    nodes = store(
        explode_neighbors(canonical_edges)
        .groupBy("node")
        .agg(
            F.expr(f"count_if(neighbor != node) > {max_neighbors} AS is_hub"),
            F.count("*").alias("count"),
        ),
        hubs="count_if(is_hub)",
    )
    for endpoint in ("src", "dst"):
        hubs = nodes.frame.filter("is_hub").toDF(endpoint, f"{endpoint}_hub", "count")
        canonical_edges = lookup_join(
            canonical_edges,
            hubs.drop("count"),
            [endpoint],
            "left",
            table_rows=nodes.totals["hubs"],
            key_counts=hubs,
        )
    split_labels = save(
        connected_components(
            canonical_edges.filter("src_hub IS NULL AND dst_hub IS NULL")
        )
    )
    changes = compute_label_changes(
        lambda _: split_labels, canonical_edges.filter("src_hub OR dst_hub")
    )
    return (
        nodes.frame.join(split_labels.toDF("node", "split"), "node", "left")
        .join(changes, "node", "left")
        .selectExpr(
            "node",
            "is_hub",
            "coalesce(component, split, node) AS component",
            "if(is_hub, NULL, coalesce(split, node)) AS split_component",
        )
    )


def approx_graph_size(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``edges`` exactly, and estimate distinct nodes and unordered pairs with HyperLogLog."""

    def build_sketch_sql(expr: str) -> str:
        return f"hll_sketch_agg({expr}, {_SKETCH_BITS})"

    pair_hash = "xxhash64(least(src, dst), greatest(src, dst))"
    return (
        drop_incomplete_edges(edges, by)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS edges"),
            F.expr(
                f"hll_sketch_estimate(hll_union({build_sketch_sql('src')}, {build_sketch_sql('dst')})) AS approx_nodes"
            ),
            F.expr(
                f"hll_sketch_estimate({build_sketch_sql(pair_hash)}) AS approx_pairs"
            ),
        )
    )


def find_hub_nodes(edges: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the nodes whose ``degree`` is at least ``min_share`` of all edge endpoints (``total_ends``).

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A
    second scan counts only those candidates, so the edges are never shuffled.
    """
    endpoints = explode_neighbors(edges).select("node")
    # A single task merges all per-partition sketches, so their number must not grow with the input.
    sketch = endpoints.coalesce(task_count(edges.sparkSession)).freqItems(
        ["node"], min_share / 2
    )
    candidates = sketch.selectExpr("explode(node_freqItems) AS hub")
    counts = store(
        endpoints.join(F.broadcast(candidates), F.expr("node = hub"), "left")
        .groupBy("hub")
        .count(),
        ends="coalesce(sum(count), 0)",
    )
    total_endpoints = counts.totals["ends"]
    hubs = counts.frame.filter(
        f"hub IS NOT NULL AND count >= {min_share}BD * {total_endpoints}"
    )
    return hubs.selectExpr(
        "hub AS node", "count AS degree", f"{total_endpoints}L AS total_ends"
    )
