"""Label every node with the smallest id in its connected component."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.graph.contraction import contract
from linkscope.operators.graph.convergence import MAX_ITERATIONS
from linkscope.operators.graph.propagation import Propagation, labels_from_pairs
from linkscope.operators.joins import lookup_join
from linkscope.storage.scratch import save, store


def connected_components(
    edges: DataFrame,
    by: Sequence[str] = (),
    *,
    method: str = "contraction",
    include_roots: bool = True,
    max_iterations: int = MAX_ITERATIONS,
    edge_count: int | None = None,
) -> DataFrame:
    """Return the ``component`` of every ``node``, ignoring edges with a missing endpoint.

    ``method`` is ``contraction``, the fastest, or one of the propagation reducers ``min``,
    ``sorted`` and ``zip``. If ``include_roots`` is false, each component's smallest node is omitted.
    Raises ``NotConvergedError`` after ``max_iterations``. Passing ``edge_count`` lets contraction skip small jobs.
    """
    if method == "contraction":
        labels = contract(edges, by, max_iterations, edge_count).drop("degree")
    else:
        *_, last_iteration = Propagation(
            method, by=by, max_iterations=max_iterations
        ).iterate(edges)
        labels = labels_from_pairs(edges, last_iteration.pairs.frame, by)
    return labels if include_roots else labels.filter("node != component")


def with_isolated_nodes(
    labels: DataFrame, nodes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add unlabelled ``nodes`` as singleton components, flagged as ``isolated``."""
    keys = [*by, "node"]
    return (
        labels.unionByName(nodes.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.expr("min(component) AS label"))
        .selectExpr(
            *keys, "coalesce(label, node) AS component", "label IS NULL AS isolated"
        )
    )


def shared_group_components(members: DataFrame, group: str, item: str) -> DataFrame:
    """Return ``node``, ``component`` and ``component_size`` for items that share a group with another item.

    Linking each item to the smallest one in its group connects the same items as linking all
    pairs, with at most one edge per input row.
    """
    members = members.selectExpr(group, f"{item} AS src").dropna()
    groups = store(
        members.groupBy(group).agg(
            F.expr("min(src) AS dst"), F.expr("count(*) AS count")
        )
    )
    edges = lookup_join(
        members,
        groups.frame.drop("count"),
        [group],
        table_rows=groups.rows,
        key_counts=groups.frame,
    )
    labels = save(
        connected_components(save(edges.filter("src != dst").select("src", "dst")))
    )
    sizes = store(labels.groupBy("component").count())
    with_sizes = lookup_join(
        labels,
        sizes.frame,
        ["component"],
        table_rows=sizes.rows,
        key_counts=sizes.frame,
    )
    return with_sizes.selectExpr("node", "component", "count AS component_size")
