"""Shortest paths in DAGs whose edges always point to a smaller id, such as lineage graphs."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.joins import lookup_join
from linkscope.storage.scratch import Stored, save, store

# Maximum unresolved links for a node to count as narrow. No node gains more than the square of this value.
_NARROW_THRESHOLD = 8

# Number of steps between sweeps that prune resolved, unreferenced nodes from the working set.
_STEPS_PER_SWEEP = 8

# Each task resolves links within a range of 2**_RANGE_BITS ids, skipping nodes above the path limit.
_RANGE_BITS = 12
_MAX_PATHS_PER_NODE = 64


def compute_shortest_distances(
    links: DataFrame, terminal_edges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the shortest ``distance`` from each ``node`` to the ``target`` of each reachable terminal edge.

    Both inputs have the ``by`` columns, then ``node``, ``target`` and ``distance`` as BIGINT. A
    path follows any number of links and ends with one terminal edge. Distances may be negative.

    Each node tracks its completed paths and unresolved links. At each step, a link to a node with at
    most one unresolved link is replaced by that node's paths (pointer jumping). This halves chains and
    resolves at least one level of any graph. Links between narrow nodes are also replaced, within id
    ranges that double at each step, which halves ladder graphs. There is no further fan-out, so the row
    count stays linear in the links and the result. Graphs that are both wide and deep remain unresolved
    after several steps. Tasks then resolve all links within id ranges, which takes one step per range
    instead of one per level.
    """
    state = _dedup_paths(
        links.selectExpr("*", "false AS arrived").unionByName(
            terminal_edges.selectExpr("*", "true AS arrived")
        ),
        by,
    )
    paths, resolved_dfs = state.frame, []
    for step in count(1):
        if not state.totals["open"]:
            return reduce(DataFrame.unionByName, resolved_dfs, paths).select(
                *by, "node", "target", "distance"
            )
        previous_state = state
        state = _dedup_paths(_extend_paths(paths, state.rows, step, by), by)
        previous_state.discard()
        paths = state.frame
        if step % _STEPS_PER_SWEEP == 0 and 0 < 2 * state.totals["open"] < state.rows:
            active_nodes = (
                paths.filter("NOT arrived")
                .selectExpr(*by, "explode(array(node, target)) AS node")
                .distinct()
            )
            resolved_dfs.append(
                save(paths.join(active_nodes, [*by, "node"], "left_anti"))
            )
            paths = paths.join(active_nodes, [*by, "node"], "left_semi")
        if step % _STEPS_PER_SWEEP == 0 and state.totals["wide"]:
            previous_state = state
            state = _dedup_paths(_extend_paths_within_ranges(paths, by), by)
            previous_state.discard()
            paths = state.frame


def _dedup_paths(paths: DataFrame, by: Sequence[str]) -> Stored:
    """Deduplicate paths, keeping the shortest, and materialize the result.

    Adds each node's path count (``held``) and unresolved link count (``open``), and flags its
    unresolved link with the smallest target (``is_first``).
    """
    node_window = f"OVER (PARTITION BY {', '.join([*by, 'node'])})"
    return store(
        paths.repartition(*by, "node")
        .groupBy(*by, "node", "target", "arrived")
        .agg(F.expr("min(distance) AS distance"))
        .selectExpr(
            "*",
            f"count(*) {node_window} AS held",
            f"count_if(NOT arrived) {node_window} AS open",
            f"NOT arrived AND target = min(if(arrived, NULL, target)) {node_window} AS is_first",
        ),
        open="count_if(NOT arrived)",
        wide=f"count_if(held > {_NARROW_THRESHOLD} AND NOT arrived)",
    )


def _extend_paths(
    paths: DataFrame, max_rows: int, step: int, by: Sequence[str]
) -> DataFrame:
    # One row per wide node is enough to distinguish a deferred link from a dead end.
    next_hops = paths.filter(f"open <= {_NARROW_THRESHOLD} OR is_first").selectExpr(
        *by, "node AS target", "struct(target, arrived, distance, open) AS next"
    )
    in_range = f"shiftright(node ^ target, {min(step, 63)}) = 0"
    can_extend = f"next.open <= 1 OR greatest(open, next.open) <= {_NARROW_THRESHOLD} AND {in_range}"
    extended = lookup_join(
        paths.filter("NOT arrived"), next_hops, [*by, "target"], table_rows=max_rows
    ).selectExpr(
        *by,
        "node",
        f"if({can_extend}, next.target, target) AS target",
        f"({can_extend}) AND next.arrived AS arrived",
        f"distance + if({can_extend}, next.distance, 0) AS distance",
    )
    return paths.filter("arrived").select(*extended.columns).union(extended)


def _extend_paths_within_ranges(paths: DataFrame, by: Sequence[str]) -> DataFrame:
    within_limit, over_limit = (
        paths.filter(condition).select(*by, "node", "target", "arrived", "distance")
        for condition in (
            f"held <= {_MAX_PATHS_PER_NODE}",
            f"held > {_MAX_PATHS_PER_NODE}",
        )
    )
    grouped_by_range = within_limit.groupBy(*by, F.shiftright("node", _RANGE_BITS))
    return grouped_by_range.applyInArrow(
        _extend_paths_in_id_order, within_limit.schema.toNullable()
    ).union(over_limit)


def _extend_paths_in_id_order(rows: pa.Table) -> pa.Table:
    """Replace each link within the group with its target's paths, unless the node would exceed the path limit."""
    path_cols = rows.column_names[-4:]
    input_paths = defaultdict(dict)
    extended_paths = {}
    for node, target, arrived, distance in zip(
        *rows.select(path_cols).to_pydict().values()
    ):
        input_paths[node][target, arrived] = distance
    for node in sorted(input_paths):
        merged = {}
        for (target, arrived), distance in input_paths[node].items():
            next_hops = (
                {(target, arrived): 0}
                if arrived or target not in extended_paths
                else extended_paths[target]
            )
            for endpoint, next_distance in next_hops.items():
                merged[endpoint] = min(
                    distance + next_distance,
                    merged.get(endpoint, distance + next_distance),
                )
        extended_paths[node] = (
            merged if len(merged) <= _MAX_PATHS_PER_NODE else input_paths[node]
        )
    records = [
        (node, *endpoint, distance)
        for node, paths in extended_paths.items()
        for endpoint, distance in paths.items()
    ]
    group_keys = rows.drop_columns(path_cols).take([0] * len(records))
    return pa.table([*group_keys.columns, *map(list, zip(*records))], rows.column_names)
