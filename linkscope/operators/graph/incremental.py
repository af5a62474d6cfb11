"""Incrementally update component labels for added or removed edges, without a full recompute.

New edges can only merge components, so they are rewritten as edges between their endpoints'
components, and only that much smaller graph is solved. Removed edges can only split their own components.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.time import utc_day_number
from linkscope.operators.graph.components import connected_components
from linkscope.operators.graph.contraction import relabel_endpoints
from linkscope.operators.graph.neighbors import (
    distinct_nodes,
    explode_neighbors,
    canonicalize_edges,
)
from linkscope.operators.joins import lookup_join
from linkscope.operators.rows import create_local_df
from linkscope.storage.scratch import Stored, save, store

# Number of days processed per batch. This also caps how many times an edge is replicated.
_DAYS_PER_BATCH = 31

_GROWTH_SCHEMA = "seen_on DATE, nodes BIGINT, components BIGINT, largest BIGINT"

# Takes a DataFrame of lookup keys and returns a table's current matching rows, or a superset of them.
LookupFn = Callable[[DataFrame], DataFrame]


def compute_label_changes(lookup_labels: LookupFn, edges: DataFrame) -> DataFrame:
    """Return the new ``component`` of every ``node`` that ``edges`` add or relabel.

    Labels are looked up for the edge endpoints and for components that get merged into another.
    """
    distinct_edges = store(canonicalize_edges(edges).distinct())
    endpoints = _lookup_endpoint_components(
        lookup_labels(distinct_nodes(distinct_edges.frame)),
        distinct_edges.frame,
        distinct_edges.rows,
    )
    contracted_labels = connected_components(
        save(relabel_endpoints(distinct_edges.frame, endpoints).distinct())
    )
    is_relabeled = "is_new IS NULL AND node != component"
    new_nodes = endpoints.frame.filter("is_new").select("node", "is_new")
    merged = store(
        contracted_labels.join(new_nodes, "node", "left"),
        moved=f"count_if({is_relabeled})",
    )
    added = merged.frame.filter("is_new").drop("is_new")
    if not merged.totals["moved"]:
        return added
    component_mapping = merged.frame.filter(is_relabeled).selectExpr(
        "node AS component", "component AS merged"
    )
    members = lookup_join(
        lookup_labels(component_mapping.select("component")),
        component_mapping,
        ["component"],
        table_rows=merged.totals["moved"],
    )
    return added.union(members.select("node", "merged"))


def relabel_after_removal(
    lookup_labels: LookupFn, lookup_edges: LookupFn, removed_edges: DataFrame
) -> DataFrame:
    """Return the new ``component`` and a ``deleted`` flag for every ``node`` that ``removed_edges`` relabel or delete.

    ``lookup_labels`` reads the labels from before the removal, while ``lookup_edges`` reads the
    remaining edges. Both lookups must return exact matches only.
    """
    affected_components = (
        lookup_labels(removed_edges.selectExpr("src AS node"))
        .select("component")
        .distinct()
    )
    members = save(lookup_labels(save(affected_components)))
    new_labels = connected_components(
        save(lookup_edges(members.selectExpr("node AS src")).select("src", "dst"))
    )
    changed = compare_labels(members, new_labels).filter("change != 'unchanged'")
    return changed.selectExpr("node", "component", "change = 'deleted' AS deleted")


def apply_changes(labels: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``labels``. Labels only ever decrease, so each node keeps its minimum."""
    return (
        labels.unionByName(changes)
        .groupBy("node")
        .agg(F.expr("min(component) AS component"))
    )


def compare_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each node with its ``old_component``, new ``component`` and ``change`` type."""
    old_labels = before.withColumnRenamed("component", "old_component")
    return after.join(old_labels, "node", "full").selectExpr(
        "node",
        "old_component",
        "component",
        """CASE WHEN old_component IS NULL THEN 'inserted'
                WHEN component IS NULL THEN 'deleted'
                WHEN old_component != component THEN 'updated'
                ELSE 'unchanged' END AS change""",
    )


def classify_edges(labels: Stored, edges: DataFrame) -> DataFrame:
    """Add both endpoints' components and a ``verdict`` describing how each edge would affect the graph.

    The verdict is ``invalid`` for a null endpoint, ``new_node`` for an unlabeled endpoint,
    ``connected`` for an edge within one component, or ``bridge`` for an edge between two.
    """
    labeled_edges = edges
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.frame.selectExpr(
            f"node AS {endpoint}", f"component AS {endpoint}_component"
        )
        labeled_edges = lookup_join(
            labeled_edges, endpoint_labels, [endpoint], "left", table_rows=labels.rows
        )
    return labeled_edges.selectExpr(
        *edges.columns,
        "src_component",
        "dst_component",
        """CASE WHEN src IS NULL OR dst IS NULL THEN 'invalid'
                WHEN src_component IS NULL OR dst_component IS NULL THEN 'new_node'
                WHEN src_component = dst_component THEN 'connected'
                ELSE 'bridge' END AS verdict""",
    )


def compute_daily_growth(base_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the ``nodes`` and ``components`` counts and the ``largest`` size after each UTC day in ``new_edges``.

    A new edge counts from its ``seen_at`` date onward. Only the list of days is collected to the driver.
    """
    dated_edges = canonicalize_edges(
        new_edges.withColumn("day", utc_day_number("seen_at")), ["day"]
    )
    distinct_edges = store(dated_edges.distinct(), days="collect_set(day)")
    days = sorted(distinct_edges.totals["days"])
    labels = connected_components(base_edges)
    growth_dfs = [create_local_df(new_edges.sparkSession, [], _GROWTH_SCHEMA)]
    while days:
        batch_days = days[:_DAYS_PER_BATCH]
        days = days[_DAYS_PER_BATCH:]
        edges = distinct_edges.frame.filter(
            f"day BETWEEN {batch_days[0]} AND {batch_days[-1]}"
        )
        labels = save(labels)
        growth_dfs.append(
            _growth_in_period(labels, edges, distinct_edges.rows, batch_days)
        )
        if days:
            labels = apply_changes(
                labels, compute_label_changes(lambda _: labels, edges)
            )
    return reduce(DataFrame.unionByName, growth_dfs)


def _lookup_endpoint_components(
    labels: DataFrame, edges: DataFrame, edge_count: int
) -> Stored:
    """Return each endpoint with its component as ``leader``. Unlabeled nodes map to themselves and have ``is_new`` set."""
    endpoints = explode_neighbors(edges).select("node")
    existing_labels = lookup_join(
        labels, endpoints.distinct(), ["node"], "left_semi", table_rows=2 * edge_count
    )
    return store(
        existing_labels.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.expr("coalesce(min(component), node) AS leader"),
            F.expr("min(component) IS NULL AS is_new"),
            F.expr("count_if(component IS NULL) AS degree"),
        )
    )


def _growth_in_period(
    labels: DataFrame, edges: DataFrame, edge_count: int, days: list[int]
) -> DataFrame:
    """Compute growth statistics, treating each day as a separate graph of the period's edges up to that day."""
    component_sizes = store(
        labels.groupBy(F.expr("component AS node")).agg(F.expr("count(*) AS size")),
        nodes="coalesce(sum(size), 0)",
        largest="coalesce(max(size), 0)",
    )
    days_sql = ", ".join(map(str, days))
    cumulative_edges = (
        canonicalize_edges(
            relabel_endpoints(
                edges, _lookup_endpoint_components(labels, edges, edge_count)
            ),
            ["day"],
        )
        .groupBy("src", "dst")
        .agg(F.expr("min(day) AS since"))
        .selectExpr("*", f"explode(array({days_sql})) AS day")
        .filter("day >= since")
    )
    merged_components = (
        connected_components(save(cumulative_edges), ["day"])
        .join(component_sizes.frame, "node", "left")
        .groupBy("day", "component")
        .agg(
            F.expr("sum(coalesce(size, 1)) AS nodes"),
            F.expr("count_if(size IS NULL) AS new_nodes"),
            F.expr("count(size) AS absorbed"),
        )
    )
    return merged_components.groupBy(F.expr("date_from_unix_date(day) AS seen_on")).agg(
        F.expr(f"{component_sizes.totals['nodes']} + sum(new_nodes) AS nodes"),
        F.expr(f"{component_sizes.rows} - sum(absorbed) + count(*) AS components"),
        F.expr(f"greatest({component_sizes.totals['largest']}, max(nodes)) AS largest"),
    )
