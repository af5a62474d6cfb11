"""Find bridges: edges whose removal disconnects a component.

Every spanning tree contains all bridges. A tree edge is a bridge if no other edge leaves the subtree
below it. Each edge contributes a 128-bit hash to both endpoints. Under XOR, the hashes of edges within
a subtree cancel, while those of edges leaving it remain (Pritchard and Thurimella, "Fast computation
of small cuts via cycle space sampling", 2011). Only subtree aggregates are therefore needed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.graph.forest import bfs_from_roots
from linkscope.operators.joins import lookup_join
from linkscope.storage.scratch import save, store

_HASH_COLUMNS = ("high_mark", "low_mark")


def bridges(edges: DataFrame) -> DataFrame:
    """Return each bridge's ``src``, ``dst`` and ``component``, with ``src < dst``. Duplicate edges count as one.

    Removing the bridge disconnects ``cut_nodes`` nodes from the component's smallest id, forming ``cut_component``.
    """
    bfs = bfs_from_roots(edges)
    node_hashes = bfs.arcs.groupBy("node").agg(
        *(
            F.expr(f"bit_xor({_edge_hash_sql(hash_col, 'neighbor')}) AS {hash_col}")
            for hash_col in _HASH_COLUMNS
        )
    )
    node_values = save(bfs.tree.join(node_hashes, "node")).selectExpr(
        "*", "1L AS cut_nodes", "node AS cut_component"
    )
    aggregates = {
        "cut_nodes": "sum",
        "cut_component": "min",
        **dict.fromkeys(_HASH_COLUMNS, "bit_xor"),
    }
    return (
        _aggregate_subtrees_by_level(node_values, bfs.depth, aggregates)
        .filter("parent IS NOT NULL")
        .filter(
            " AND ".join(
                f"{hash_col} = {_edge_hash_sql(hash_col, 'parent')}"
                for hash_col in _HASH_COLUMNS
            )
        )
        .selectExpr(
            "least(node, parent) AS src",
            "greatest(node, parent) AS dst",
            "component",
            "cut_nodes",
            "cut_component",
        )
    )


def over_subtrees(forest: DataFrame, **aggregates: str) -> DataFrame:
    """Apply each column's named aggregate over every ``node`` and its descendants. Roots have a null ``parent``.

    Uses pointer doubling: each node holds the aggregate of k levels of its subtree and points to its k-th
    ancestor. Merging into that ancestor doubles k, so the iteration count is logarithmic in the tree height.
    """
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}") for name, agg_func in aggregates.items()
    ]
    state = store(
        forest.select("node", "parent", *aggregates), climbing="count(parent)"
    )
    while active_count := state.totals["climbing"]:
        active = state.frame.filter("parent IS NOT NULL")
        ancestors = active.selectExpr("node AS parent", "parent AS ancestor")
        jumps = lookup_join(
            active.select("node", "parent"),
            ancestors,
            ["parent"],
            table_rows=active_count,
        )
        merged = (
            state.frame.drop("parent")
            .union(active.drop("node"))
            .unionByName(jumps.drop("parent"), allowMissingColumns=True)
            .groupBy("node")
            .agg(F.expr("min(ancestor) AS parent"), *agg_exprs)
        )
        previous = state
        state = store(merged, climbing="count(parent)")
        previous.discard()
    return state.frame.drop("parent")


def _aggregate_subtrees_by_level(
    tree: DataFrame, depth: int, aggregates: dict[str, str]
) -> DataFrame:
    """Aggregate subtrees as :func:`over_subtrees` does for non-root nodes, keeping ``parent`` and ``component``.

    Pointer doubling shuffles every node on each iteration, so it is used only from ``depth`` down. Each wide
    level above that is shuffled once, together with its children's aggregates.
    """
    tree_cols = ["node", "parent", "component", "hops"]
    agg_exprs = [
        F.expr(f"{aggregates.get(name, 'min')}({name}) AS {name}")
        for name in [*tree_cols[1:], *aggregates]
    ]
    deep_nodes = tree.filter(f"hops >= {depth}")
    totals = over_subtrees(
        deep_nodes.withColumn("parent", F.expr(f"if(hops > {depth}, parent, NULL)")),
        **aggregates,
    )
    levels = [save(deep_nodes.select(*tree_cols).join(totals, "node"))]
    for hops in range(depth - 1, 0, -1):
        children = (
            levels[-1]
            .filter(f"hops = {hops + 1}")
            .selectExpr("parent AS node", *aggregates)
        )
        level = tree.filter(f"hops = {hops}").unionByName(
            children, allowMissingColumns=True
        )
        levels.append(save(level.groupBy("node").agg(*agg_exprs)))
    return reduce(DataFrame.unionByName, levels)


def _edge_hash_sql(hash_col: str, endpoint_col: str) -> str:
    return f"xxhash64('{hash_col}', least(node, {endpoint_col}), greatest(node, {endpoint_col}))"
