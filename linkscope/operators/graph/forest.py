"""Build a shortest-path tree for each component, showing how each node connects to the root."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.limits import TASK_ROWS
from linkscope.operators.batches import map_groups
from linkscope.operators.graph.arcs import Arcs
from linkscope.operators.graph.contraction import contract, group_by_neighborhood
from linkscope.operators.graph.neighbors import canonicalize_edges
from linkscope.operators.joins import lookup_join
from linkscope.storage.scratch import Stored, save, store

# Interval, in steps, for pruning nodes whose distance is final, along with their incoming paths.
_STEPS_PER_SWEEP = 8

# After this many steps, the search is deep enough to justify the cost of grouping the remaining nodes.
_PLAIN_STEPS = 3 * _STEPS_PER_SWEEP

# Stop level-by-level BFS once most nodes are visited and this many more levels of the current size would not finish.
_NARROW_LEVELS = 8


class BfsResult(NamedTuple):
    """The ``tree`` of :func:`build_spanning_forest`, the traversed ``arcs``, and the ``depth`` of its wide levels."""

    tree: DataFrame
    arcs: DataFrame
    depth: int


def build_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, its shortest distance from the root in ``hops``, and its ``parent``.

    The parent is the smallest neighbor one hop closer to the root, or null for the root itself.
    """
    return bfs_from_roots(edges).tree


def bfs_from_roots(edges: DataFrame) -> BfsResult:
    """Run a multi-source breadth-first search from the smallest id of each component.

    Wide levels are expanded one at a time, each shuffling only its outgoing arcs. Below them, the search
    traverses each chain of degree-2 nodes in one step and, in deep graphs, entire neighborhoods of bounded
    size. The number of steps is therefore not proportional to path length.
    """
    distinct_edges = store(canonicalize_edges(edges).distinct())
    labels = store(contract(distinct_edges.frame))
    arcs = Arcs.of(distinct_edges, labels)
    roots = labels.frame.filter("node = component")
    levels = [
        store(
            roots.selectExpr(
                "node", "component", "0 AS hops", "nullif(node, node) AS parent"
            )
        )
    ]
    while (
        unvisited_count := labels.rows - sum(level.rows for level in levels)
    ) and len(levels) < _PLAIN_STEPS:
        if _NARROW_LEVELS * levels[-1].rows < unvisited_count < labels.rows / 2:
            break
        levels.append(store(_expand_frontier(arcs, levels)))
    tree = reduce(DataFrame.union, (level.frame for level in levels))
    if unvisited_count:
        unvisited = store(labels.frame.join(tree, "node", "left_anti"))
        tree = tree.union(
            _search_remaining_levels(
                levels,
                unvisited,
                save(arcs.leaving(unvisited).select("node", "neighbor")),
            )
        )
    return BfsResult(tree, arcs.rows, len(levels) - 1)


def _expand_frontier(arcs: Arcs, levels: list[Stored]) -> DataFrame:
    """Return the next BFS level: the frontier's neighbors that are not in either of the last two levels."""
    candidates = arcs.leaving(levels[-1]).selectExpr(
        "neighbor AS node", "component", "node AS parent"
    )
    visited = (level.frame.selectExpr("node", "NULL", "NULL") for level in levels[-2:])
    return (
        reduce(DataFrame.union, visited, candidates)
        .groupBy("node")
        .agg(
            *map(
                F.expr,
                (
                    "min(component) AS component",
                    "min(parent) AS parent",
                    "any(parent IS NULL) AS known",
                ),
            )
        )
        .filter("NOT known")
        .selectExpr("node", "component", f"{len(levels)} AS hops", "parent")
    )


def _search_remaining_levels(
    levels: list[Stored], nodes: Stored, arcs: DataFrame
) -> DataFrame:
    """Return the tree rows for the ``nodes`` deeper than all ``levels``, given their outgoing ``arcs``."""
    sources = levels[-1].frame.join(
        arcs.selectExpr("neighbor AS node").distinct(), "node", "left_semi"
    )
    distances = _propagate_distances(
        sources, _past_chains(arcs), first_step=len(levels)
    )
    neighbor_distances = distances.frame.selectExpr("node AS neighbor", "hops")
    nearest = (
        lookup_join(arcs, neighbor_distances, ["neighbor"], table_rows=distances.rows)
        .groupBy("node")
        .agg(F.expr("min(struct(hops, neighbor)) AS nearest"))
    )
    return nodes.frame.join(nearest, "node").selectExpr(
        "node",
        "component",
        "int(nearest.hops + 1) AS hops",
        "nearest.neighbor AS parent",
    )


def _past_chains(arcs: DataFrame) -> DataFrame:
    """Compress degree-2 chains into weighted paths of ``node``, ``source`` and ``length``.

    Each outgoing arc is extended to the first start, leaf or branch node, which becomes its ``source``.
    ``via`` tracks the preceding node to preserve direction along a chain. Each self-join doubles the path length.
    """
    chain_nodes = store(arcs.groupBy("node").count().filter("count = 2").select("node"))

    def with_chain_flag(
        paths: DataFrame, endpoint_col: str, flag_col: str
    ) -> DataFrame:
        flags = chain_nodes.frame.selectExpr(
            f"node AS {endpoint_col}", f"true AS {flag_col}"
        )
        return lookup_join(
            paths, flags, [endpoint_col], "left", table_rows=chain_nodes.rows
        ).fillna({flag_col: False})

    paths = arcs.selectExpr(
        "node", "neighbor AS first", "node AS via", "neighbor AS source", "1L AS length"
    )
    paths = save(
        with_chain_flag(with_chain_flag(paths, "node", "from_chain"), "source", "open")
    )
    state = store(paths.filter("from_chain OR open"), open="count_if(open)")
    while state.totals["open"]:
        next_paths = state.frame.filter("from_chain").selectExpr(
            "node AS source", "struct(*) AS next"
        )
        extended = (
            lookup_join(
                state.frame.filter("open"),
                next_paths,
                ["source"],
                table_rows=2 * chain_nodes.rows,
            )
            .filter("next.first != via")
            .withColumn("length", F.expr("length + next.length"))
            .select(
                "node",
                "first",
                "from_chain",
                "next.via",
                "next.source",
                "next.open",
                "length",
            )
        )
        previous = state
        state = store(
            state.frame.filter("NOT open").unionByName(extended), open="count_if(open)"
        )
        previous.discard()
    return (
        paths.filter("NOT (from_chain OR open)")
        .unionByName(state.frame)
        .select("node", "source", "length")
    )


def _propagate_distances(
    sources: DataFrame, paths: DataFrame, first_step: int
) -> Stored:
    """Compute the minimum ``hops`` to each ``node``, propagating only from nodes whose distance just improved."""
    metrics = {"nearer": "count_if(nearer)", "nearest": "min(if(nearer, hops, NULL))"}
    state = store(
        sources.selectExpr("node", "bigint(hops) AS hops", "true AS nearer"), **metrics
    )
    active, settled, groups = state.frame, [], None
    for step in count(first_step):
        if not (frontier_size := state.totals["nearer"]):
            rows = state.rows + sum(table.rows for table in settled)
            return Stored(
                reduce(DataFrame.union, (table.frame for table in settled), active),
                rows,
                {},
            )
        if step % _STEPS_PER_SWEEP == 0:
            is_final = f"NOT nearer AND hops <= {state.totals['nearest']}"
            settled.append(final := store(active.filter(is_final)))
            paths = save(
                lookup_join(
                    paths,
                    final.frame.select("node"),
                    ["node"],
                    "left_anti",
                    table_rows=final.rows,
                )
            )
            active = active.filter(f"NOT ({is_final})")
        frontier = active.filter("nearer").selectExpr("node AS source", "hops")
        candidates = lookup_join(
            paths, frontier, ["source"], table_rows=frontier_size
        ).selectExpr("node", "hops + length")
        if step >= _PLAIN_STEPS:
            groups = groups or _Groups.of(paths)
            candidates = candidates.union(groups.offers(frontier, frontier_size))
        min_distances = (
            active.selectExpr("node", "hops", "hops AS before")
            .union(candidates.selectExpr("*", "NULL"))
            .groupBy("node")
            .agg(
                F.expr("min(hops) AS hops"),
                F.expr("NOT min(hops) <=> min(before) AS nearer"),
            )
        )
        previous = state
        state = store(min_distances, **metrics)
        previous.discard()
        active = state.frame


class _Groups(NamedTuple):
    """Node neighborhoods: ``members`` maps ``source`` to ``group``, and ``inner`` holds the intra-group paths."""

    members: Stored
    inner: DataFrame

    @classmethod
    def of(cls, paths: DataFrame) -> "_Groups":
        edges = paths.selectExpr("node AS src", "source AS dst")
        members = store(
            group_by_neighborhood(edges, TASK_ROWS.of(paths.sparkSession)).toDF(
                "source", "group"
            )
        )
        grouped_paths = lookup_join(
            paths, members.frame, ["source"], table_rows=members.rows
        )
        node_groups = members.frame.toDF("node", "group")
        return cls(
            members,
            save(
                lookup_join(
                    grouped_paths,
                    node_groups,
                    ["node", "group"],
                    table_rows=members.rows,
                )
            ),
        )

    def offers(self, frontier: DataFrame, rows: int) -> DataFrame:
        """Return candidate ``hops`` for each ``node`` reachable from the ``frontier`` without leaving a group."""
        sources = lookup_join(self.members.frame, frontier, ["source"], table_rows=rows)
        active_paths = lookup_join(
            self.inner, sources.select("group").distinct(), ["group"], table_rows=rows
        )
        search_input = active_paths.unionByName(sources, allowMissingColumns=True)
        return map_groups(
            search_input, ["group"], _run_local_dijkstra, "node BIGINT, hops BIGINT"
        )


def _run_local_dijkstra(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Run Dijkstra's algorithm over the weighted paths in a batch, using rows with non-null ``hops`` as sources."""
    adjacency = defaultdict(list)
    heap = []
    distances = {}
    for source, node, length, hops in zip(
        *batch.select(["source", "node", "length", "hops"]).to_pydict().values()
    ):
        if hops is None:
            adjacency[source].append((length, node))
        else:
            heapq.heappush(heap, (hops, source))
    while heap:
        hops, source = heapq.heappop(heap)
        distances.setdefault(source, hops)
        for length, node in adjacency.pop(source, ()):
            heapq.heappush(heap, (hops + length, node))
    yield pa.record_batch({"node": list(distances), "hops": list(distances.values())})
