"""Test that traversing graphs thousands of edges deep takes few Spark steps."""

import random
from collections import deque

import pytest

from linkscope.limits import TASK_ROWS
from linkscope.operators import paths
from linkscope.operators.graph import forest
from linkscope.operators.rows import create_local_df
from tests.support import edge_table, neighbor_lists, rows


def spy_on_steps(monkeypatch, module):
    calls, original = [], module.store
    monkeypatch.setattr(
        module,
        "store",
        lambda *args, **kwargs: calls.append(kwargs) or original(*args, **kwargs),
    )
    return calls


def make_ladder_graph(num_nodes):
    ids = random.Random(0).sample(range(-(10**6), 10**6), num_nodes)
    return [(ids[i], ids[i + 1]) for i in range(0, num_nodes, 2)] + list(
        zip(ids, ids[2:])
    )


@pytest.mark.parametrize(
    ("nodes", "task_rows", "plain_steps"), [(2000, 500_000, 24), (120, 200, 2)]
)
def test_ladder_spanning_forest_matches_bfs_in_few_steps(
    spark, configure, monkeypatch, nodes, task_rows, plain_steps
):
    configure({TASK_ROWS.key: task_rows})
    monkeypatch.setattr(forest, "_PLAIN_STEPS", plain_steps)
    adjacency = neighbor_lists(make_ladder_graph(nodes))
    store_calls = spy_on_steps(monkeypatch, forest)
    hops = {min(adjacency): 0}
    queue = deque([min(adjacency)])
    while queue:
        for neighbor in adjacency[node := queue.popleft()]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    assert rows(
        forest.build_spanning_forest(edge_table(spark, make_ladder_graph(nodes)))
    ) == [
        (
            node,
            min(adjacency),
            hops[node],
            next(
                (neighbor for neighbor in neighbors if hops[neighbor] < hops[node]),
                None,
            ),
        )
        for node, neighbors in sorted(adjacency.items())
    ]
    assert len(store_calls) < 40


def test_shortest_distances_on_deep_dag_take_one_step_per_id_range(spark, monkeypatch):
    monkeypatch.setattr(paths, "_RANGE_BITS", 9)
    rng = random.Random(0)
    store_calls = spy_on_steps(monkeypatch, paths)
    edges = [
        (node, node - offset, rng.randint(-5, 9))
        for node in range(2000)
        for offset in range(1, 11)
    ]
    edges += [(1500, target, 900) for target in range(1400, 1480)]
    target_edges = [(0, 70, 0), (700, 71, 3)]
    shortest = {(node, target): distance for node, target, distance in target_edges}
    for node, parent, distance in sorted(edges):
        for target in (target for target in (70, 71) if (parent, target) in shortest):
            shortest[node, target] = min(
                shortest.get((node, target), 10**9), shortest[parent, target] + distance
            )
    dfs = (
        create_local_df(spark, data, "node BIGINT, target BIGINT, distance BIGINT")
        for data in (edges, target_edges)
    )
    assert rows(paths.compute_shortest_distances(*dfs, by=[])) == sorted(
        (*key, value) for key, value in shortest.items()
    )
    assert len(store_calls) < 20
