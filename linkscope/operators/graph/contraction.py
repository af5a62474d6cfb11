"""Connected components by graph contraction.

Each node selects a candidate from itself and its neighbors, and takes that candidate's selection as its
leader. Edges are rewritten to connect leaders, so the graph never grows. Selecting the smallest id
shrinks most graphs fastest. When that stalls, as on a path with increasing ids, selection is randomized
instead, and each level is then expected to remove a constant fraction of the nodes (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Once no edges remain, labels are propagated
back down the levels.

Every level is materialized on shared storage, so losing an executor only recomputes its part of one step.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.limits import TASK_ROWS
from linkscope.operators.batches import columns_to_numpy
from linkscope.operators.graph.convergence import MAX_ITERATIONS, NotConvergedError
from linkscope.operators.graph.neighbors import (
    drop_incomplete_edges,
    explode_neighbors,
    canonicalize_edges,
)
from linkscope.operators.joins import is_broadcastable, lookup_join
from linkscope.storage.scratch import Stored, save, store

logger = logging.getLogger(__name__)

# Switch from min-id to randomized selection once more than this fraction of nodes would remain as leaders.
_MAX_REMAINING_RATIO = 0.75


class _Level(NamedTuple):
    """The ``leader`` and ``degree`` of each node in a level, and whether leader selection was randomized."""

    leaders: Stored
    by_lot: bool


def contract(
    edges: DataFrame,
    by: Sequence[str] = (),
    max_iterations: int = MAX_ITERATIONS,
    edge_count: int | None = None,
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest id connected to it) and its ``degree``.

    ``edges`` is read more than once, so materialize it first if it is expensive to compute. Given the ``edge_count``
    of a single graph, all levels that fit in one task run in a single Spark job instead of several jobs each.
    """
    edges = drop_incomplete_edges(edges, by)
    labels = None
    label_rows = 0
    local_threshold = (
        0 if by or edge_count is None else TASK_ROWS.of(edges.sparkSession)
    )
    if local_threshold and edge_count <= local_threshold:
        return _contract_locally(edges)
    levels, remaining = _contract_until_small(
        edges, by, max_iterations, local_threshold
    )
    if remaining.rows:
        labels = save(_contract_locally(remaining.frame))
        label_rows = 2 * remaining.rows
    while levels:
        leaders, is_randomized = levels.pop()
        labels = _inherit_leader_labels(leaders, labels, label_rows, by)
        label_rows = leaders.rows
        # A component's smallest id survives every min-id level, so it is present in the first randomized level.
        if is_randomized and not (levels and levels[-1].by_lot):
            labels = _label_by_min_id(save(labels), by)
    return labels


def group_by_neighborhood(edges: DataFrame, max_total_degree: int) -> DataFrame:
    """Assign each ``node`` to a ``group`` of nearby nodes. Only singleton groups may exceed ``max_total_degree``.

    A group consists of the nodes contracted into one leader, at the highest level that stays within the limit.
    """
    levels = [
        level.leaders
        for level in _contract_until_small(
            drop_incomplete_edges(edges), (), MAX_ITERATIONS
        )[0]
    ]
    nodes = levels[0].frame.selectExpr(
        "node", "node AS top", "degree", "xxhash64(0, node) AS group"
    )
    for level_no, leaders in enumerate(levels, 1):
        leader_lookup = leaders.frame.selectExpr("node AS top", "leader")
        relabelled = lookup_join(
            nodes, leader_lookup, ["top"], "left", table_rows=leaders.rows
        )
        relabelled = save(
            relabelled.selectExpr(
                "node", "coalesce(leader, top) AS top", "degree", "group"
            )
        )
        sizes = relabelled.groupBy("top").agg(
            F.expr("sum(degree) AS ends"), F.expr("count(*) AS count")
        )
        nodes = lookup_join(
            relabelled, sizes, ["top"], table_rows=leaders.rows, key_counts=sizes
        ).selectExpr(
            "node",
            "top",
            "degree",
            f"if(ends <= {max_total_degree}, xxhash64({level_no}, top), group) AS group",
        )
    return nodes.select("node", "group")


def relabel_endpoints(
    edges: DataFrame, leaders: Stored, by: Sequence[str] = ()
) -> DataFrame:
    """Replace both endpoints of every edge with their leaders.

    ``leaders`` must contain the ``leader`` and ``degree`` of every ``node`` that occurs in ``edges``.
    """
    columns = edges.columns
    for endpoint in ("src", "dst"):
        leader_lookup = leaders.frame.selectExpr(
            *by, f"node AS {endpoint}", "leader", "degree AS count"
        )
        matched = lookup_join(
            edges,
            leader_lookup.drop("count"),
            [*by, endpoint],
            table_rows=leaders.rows,
            key_counts=leader_lookup,
        )
        edges = matched.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges.select(*columns)


def _contract_until_small(
    edges: DataFrame, by: Sequence[str], max_levels: int, max_edges: int = 0
) -> tuple[list[_Level], Stored]:
    """Contract until at most ``max_edges`` edges remain, and return the levels and the remaining edges."""
    levels: list[_Level] = []
    previous = None
    while len(levels) < max_levels:
        candidates, is_randomized = _choose_next_leaders(edges, by, levels)
        level = _Level(_compress_paths(candidates, by), is_randomized)
        levels.append(level)
        leader_edges = relabel_endpoints(edges, level.leaders, by).filter("src != dst")
        remaining = store(canonicalize_edges(leader_edges, by).distinct())
        logger.info(
            "level %d: %d nodes, %d edges left",
            len(levels),
            level.leaders.rows,
            remaining.rows,
        )
        if previous:
            previous.discard()
        if remaining.rows <= max_edges:
            return levels, remaining
        previous, edges = remaining, remaining.frame
    raise NotConvergedError(max_levels)


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract edges that are known to fit in a single task, where full path compression is possible."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (
            edge_arrays := [
                np.stack(columns_to_numpy(batch, "src", "dst")) for batch in batches
            ]
        ):
            return
        nodes, endpoints, degrees = np.unique(
            np.hstack(edge_arrays), return_inverse=True, return_counts=True
        )
        endpoints = endpoints.reshape(2, -1)
        leaders = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(leaders, endpoints.max(axis=0), endpoints.min(axis=0))
            while ((next_leaders := leaders[leaders]) != leaders).any():
                leaders = next_leaders
            endpoints = leaders[endpoints]
        yield pa.record_batch(
            {"node": nodes, "component": nodes[leaders], "degree": degrees}
        )

    coalesced = edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst").coalesce(1)
    return coalesced.mapInArrow(
        contract_partition, "node BIGINT, component BIGINT, degree BIGINT"
    )


def _choose_next_leaders(
    edges: DataFrame, by: Sequence[str], previous_levels: Sequence[_Level]
) -> tuple[Stored, bool]:
    """Return candidate leaders and whether selection was randomized, which it is once min-id selection stalls."""
    if not (previous_levels and previous_levels[-1].by_lot):
        leaders = store(
            _choose_leaders(edges, by, "least(node, min(neighbor))"),
            survivors=f"approx_count_distinct(xxhash64({', '.join([*by, 'leader'])}))",
        )
        if leaders.totals["survivors"] <= _MAX_REMAINING_RATIO * leaders.rows:
            return leaders, False
        leaders.discard()
    node_hash, neighbor_hash = (
        f"xxhash64({len(previous_levels)}, {name})" for name in ("node", "neighbor")
    )
    leader_sql = f"if({node_hash} < min({neighbor_hash}), node, min_by(neighbor, {neighbor_hash}))"
    return store(_choose_leaders(edges, by, leader_sql)), True


def _compress_paths(candidates: Stored, by: Sequence[str]) -> Stored:
    """Point each node to its leader's leader. This single self-join nearly halves the number of levels."""
    next_leaders = candidates.frame.selectExpr(
        *by, "node AS leader", "leader AS onward"
    )
    matched = lookup_join(
        candidates.frame, next_leaders, [*by, "leader"], table_rows=candidates.rows
    )
    leaders = matched.selectExpr(*by, "node", "onward AS leader", "degree")
    if is_broadcastable(leaders.sparkSession, candidates.rows):
        return candidates.subset(leaders)
    stored = store(leaders)
    candidates.discard()
    return stored


def _choose_leaders(edges: DataFrame, by: Sequence[str], leader_sql: str) -> DataFrame:
    return (
        explode_neighbors(edges, by)
        .groupBy(*by, "node")
        .agg(F.expr(f"{leader_sql} AS leader"), F.expr("count(*) AS degree"))
    )


def _inherit_leader_labels(
    leaders: Stored, labels: DataFrame | None, label_rows: int, by: Sequence[str]
) -> DataFrame:
    """Assign each node its leader's label, falling back to the leader's id if the leader is unlabelled."""
    if labels is None:
        return leaders.frame.withColumnRenamed("leader", "component")
    leader_labels = labels.filter("node != component").selectExpr(
        *by, "node AS leader", "component"
    )
    matched = lookup_join(
        leaders.frame, leader_labels, [*by, "leader"], "left", table_rows=label_rows
    )
    return matched.selectExpr(
        *by, "node", "coalesce(component, leader) AS component", "degree"
    )


def _label_by_min_id(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [*by, "component"]
    min_ids = store(
        labels.groupBy(*keys).agg(
            F.expr("min(node) AS smallest"), F.expr("count(*) AS count")
        )
    )
    matched = lookup_join(
        labels,
        min_ids.frame.drop("count"),
        keys,
        table_rows=min_ids.rows,
        key_counts=min_ids.frame,
    )
    return matched.selectExpr(*by, "node", "smallest AS component", "degree")
