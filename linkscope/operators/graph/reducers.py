"""One propagation step: each node propagates its minimum neighbor to its other neighbors.

A node whose minimum neighbor ``m`` is less than its own id emits its own pair ``(node, m)`` and,
excluding one occurrence of ``m``, a new pair ``(v, m)`` for each remaining neighbor ``v``. Output rows
have ``src``, ``dst``, ``copies`` (the pair's multiplicity) and ``new_copies``, which is 0 for a node's
own pair and equal to ``copies`` otherwise.

All three reducers produce the same rows. ``min`` joins neighbors to an aggregated minimum, ``sorted``
sorts them in a window, and ``zip`` collects them into an array. Only a join can split a node across
tasks, so hubs (nodes whose neighbors exceed the per-task row limit) always use the join path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.limits import TASK_ROWS
from linkscope.operators.graph.neighbors import explode_neighbors
from linkscope.operators.joins import lookup_join


def emitting_nodes(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each ``node`` that has a smaller neighbor, with its ``min_neighbor``."""
    return (
        pairs.filter("src != dst")
        .groupBy(*by, F.expr("greatest(src, dst) AS node"))
        .agg(F.expr("min(least(src, dst)) AS min_neighbor"))
    )


def explode_neighbors_with_counts(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode distinct ``pairs`` into one (``node``, ``neighbor``) row per endpoint, keeping ``copies``."""
    return explode_neighbors(pairs, [*by, "copies"])


def hubs(neighbors: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each ``node`` that exceeds the per-task row limit, with its row ``count`` and ``min_neighbor``."""
    return (
        neighbors.groupBy(*by, "node")
        .agg(F.expr("min(neighbor) AS min_neighbor"), F.expr("count(*) AS count"))
        .filter(f"count > {TASK_ROWS.of(neighbors.sparkSession)}")
    )


def route_neighbors(
    neighbors: DataFrame, by: Sequence[str], reducer: str, rows: int
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split ``neighbors`` into the rows that ``reducer`` processes per node and the rows that it joins.

    ``rows`` is an upper bound on the input row count. Either result is None if it is known to be
    empty. When hubs are split off, their rows include a ``hub_minimum`` column.
    """
    max_hubs = rows // TASK_ROWS.of(neighbors.sparkSession)
    if reducer == "min":
        return None, neighbors
    if not max_hubs:
        return neighbors, None
    hub_minima = hubs(neighbors, by).selectExpr(
        *by, "node", "min_neighbor AS hub_minimum"
    )
    flagged = lookup_join(
        neighbors, hub_minima, [*by, "node"], "left", table_rows=max_hubs
    )
    return flagged.filter("hub_minimum IS NULL").drop("hub_minimum"), flagged.filter(
        "hub_minimum IS NOT NULL"
    )


def emit_by_join(
    neighbors: DataFrame, by: Sequence[str], emitters: DataFrame, max_emitters: int
) -> DataFrame:
    """Emit pairs by joining ``neighbors`` to ``emitters``, which has at most ``max_emitters`` rows."""
    return emit_pairs(
        lookup_join(neighbors, emitters, [*by, "node"], table_rows=max_emitters), by
    )


def emit_from_lists(
    neighbors: DataFrame, by: Sequence[str], reducer: str, rows: int
) -> DataFrame:
    """Emit pairs with the ``sorted`` or ``zip`` reducer. ``rows`` is an upper bound on the input row count."""
    list_neighbors, join_neighbors = route_neighbors(neighbors, by, reducer, rows)
    if reducer == "sorted":
        window = f"OVER (PARTITION BY {', '.join([*by, 'node'])} ORDER BY neighbor ROWS UNBOUNDED PRECEDING)"
        with_min = list_neighbors.selectExpr(
            "*", f"first(neighbor) {window} AS min_neighbor"
        )
    else:
        with_min = collect_neighbors(list_neighbors, by).selectExpr(
            *by, "node", "min_neighbor", "inline(list)"
        )
    if join_neighbors is not None:
        with_min = with_min.unionByName(
            join_neighbors.withColumnRenamed("hub_minimum", "min_neighbor")
        )
    return emit_pairs(with_min.filter("min_neighbor < node"), by)


def collect_neighbors(
    neighbors: DataFrame, by: Sequence[str], in_order: bool = False
) -> DataFrame:
    """Collect each node's neighbors into ``list``, sorted if ``in_order``, and add its ``min_neighbor``."""
    list_sql = "collect_list(struct(neighbor, copies))"
    return (
        neighbors.repartition(*by, "node")
        .groupBy(*by, "node")
        .agg(F.expr(f"sort_array({list_sql})" if in_order else list_sql).alias("list"))
        .withColumn(
            "min_neighbor",
            F.expr("list[0].neighbor" if in_order else "array_min(list.neighbor)"),
        )
    )


def emit_pairs(neighbors: DataFrame, by: Sequence[str]) -> DataFrame:
    """Emit pairs for emitting nodes' neighbors. One copy of the minimum neighbor becomes the node's own pair."""
    is_min = "bigint(neighbor = min_neighbor)"
    stack_sql = f"stack(2, node, {is_min}, 0L, neighbor, copies - {is_min}, copies - {is_min}) AS (src, copies, new_copies)"
    pairs = neighbors.selectExpr(*by, "min_neighbor AS dst", stack_sql).filter(
        "copies > 0"
    )
    return pairs.select(*by, "src", "dst", "copies", "new_copies")
