import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkscope.operators.graph import statistics
from linkscope.operators.graph.components import (
    connected_components,
    shared_group_components,
    with_isolated_nodes,
)
from linkscope.operators.graph.convergence import NotConvergedError
from linkscope.operators.graph.forest import build_spanning_forest
from linkscope.operators.rows import create_local_df
from tests.support import (
    make_edge_case_graph,
    drop_null_edges,
    edge_table,
    neighbor_lists,
    rows,
    reference_labels,
)


@settings(deadline=None, database=None, max_examples=4)
@given(
    edges=st.lists(
        st.tuples(st.integers(-40, 40), st.integers(-40, 40)), min_size=1, max_size=80
    )
)
def test_components_match_reference_on_random_graphs(spark, edges):
    assert dict(
        rows(connected_components(edge_table(spark, edges)))
    ) == reference_labels(edges)


def test_plan_has_no_python_udfs_or_single_partition_exchange(spark, capsys):
    connected_components(edge_table(spark, make_edge_case_graph())).explain()
    assert not re.search("Python|Arrow|SinglePartition", capsys.readouterr().out)


def test_contraction_matches_reference(spark, either_plan):
    edges = make_edge_case_graph()
    assert rows(connected_components(edge_table(spark, edges))) == sorted(
        reference_labels(edges).items()
    )


def test_long_ascending_path_converges_in_logarithmic_iterations(
    spark, large_data_plans
):
    path = [(node, node + 1) for node in range(-100, 200)]
    labels = connected_components(edge_table(spark, path), max_iterations=12)
    assert rows(labels) == [(node, -100) for node in range(-100, 201)]


def test_labels_are_min_node_ids_when_randomization_starts_after_first_level(
    spark, large_data_plans
):
    path_edges = [(node, node + 1) for node in range(120)]
    leaf_edges = [
        (node, 1000 + 4 * node + leaf) for node in range(120) for leaf in range(4)
    ]
    edges = path_edges + leaf_edges + [(-5, -4)]
    assert dict(
        rows(connected_components(edge_table(spark, edges)))
    ) == reference_labels(edges)


@pytest.mark.parametrize("method", ["contraction", "min", "sorted", "zip"])
def test_all_methods_support_excluding_roots(spark, method):
    edges = edge_table(spark, [(3, 2), (2, 1), (5, 5), (7, 6), (None, 9)])
    labels = connected_components(edges, method=method, include_roots=False)
    assert rows(labels) == [(2, 1), (3, 1), (7, 6)]


@pytest.mark.parametrize("method", ["contraction", "min"])
def test_returns_no_labels_without_valid_edges(spark, method):
    assert (
        rows(connected_components(edge_table(spark, [(None, 1)]), method=method)) == []
    )


def test_components_are_computed_per_grouping_key(spark, either_plan):
    graphs = {
        "large": make_edge_case_graph(1),
        "small": [(500, 1000), (1000, 1001)],
        "loop": [(4, 4)],
    }
    keyed_edges = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    labels = connected_components(
        create_local_df(spark, keyed_edges, "name STRING, src BIGINT, dst BIGINT"),
        ["name"],
    )
    assert rows(labels) == sorted(
        (name, *label)
        for name, edges in graphs.items()
        for label in reference_labels(edges).items()
    )


@pytest.mark.parametrize("method", ["contraction", "min"])
def test_raises_if_not_converged_within_max_iterations(spark, either_plan, method):
    path = edge_table(spark, [(node, node + 1) for node in range(500)])
    with pytest.raises(NotConvergedError):
        connected_components(path, method=method, max_iterations=1)


def test_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="reducer"):
        connected_components(edge_table(spark, []), method="fastest")


def test_isolated_nodes_become_singleton_components(spark):
    labels = create_local_df(
        spark, [(1, 1), (2, 1), (9, 9)], "node BIGINT, component BIGINT"
    )
    nodes = create_local_df(spark, [(1,), (2,), (3,)], "node BIGINT")
    assert rows(with_isolated_nodes(labels, nodes)) == [
        (1, 1, False),
        (2, 1, False),
        (3, 3, True),
        (9, 9, False),
    ]


def test_items_are_linked_through_shared_groups(spark):
    members = [
        (1, 30),
        (1, 20),
        (1, 20),
        (2, 30),
        (2, 40),
        (3, 50),
        (3, 50),
        (3, None),
        (4, 60),
        (4, 70),
    ]
    groups = shared_group_components(
        create_local_df(spark, members, "basket BIGINT, item BIGINT"), "basket", "item"
    )
    assert rows(groups) == [
        (20, 20, 3),
        (30, 20, 3),
        (40, 20, 3),
        (60, 60, 2),
        (70, 60, 2),
    ]


def test_component_sizes_count_duplicate_edges_and_self_loops(spark, large_data_plans):
    edges = make_edge_case_graph() + [(node, node + 1) for node in range(2000, 3000)]
    labels = reference_labels(edges)
    node_counts = Counter(labels.values())
    edge_counts = Counter(labels[src] for src, _ in drop_null_edges(edges))
    assert rows(statistics.compute_component_sizes(edge_table(spark, edges))) == sorted(
        (component, size, edge_counts[component])
        for component, size in node_counts.items()
    )


def test_summarizes_empty_graph(spark):
    assert rows(statistics.summarize_graph(edge_table(spark, []))) == [
        (0, 0, None, 0, 0)
    ]


def test_largest_component_breaks_ties_by_smallest_id(spark):
    edges = edge_table(
        spark, [(8, 7), (8, 9), (7, 9), (3, 2), (2, 3), (3, 3), (3, -1), (5, 6)]
    )
    assert rows(statistics.extract_largest_component(edges)) == [
        (-1, 3, -1),
        (2, 3, -1),
    ]


def test_removing_hubs_splits_components(spark, either_plan):
    edges = make_edge_case_graph() + [
        (441, 442),
        (600, 500),
        (600, 601),
        (600, 602),
        (600, 603),
        (600, 604),
    ]
    hubs = {
        node
        for node, neighbors in neighbor_lists(edges).items()
        if len(set(neighbors) - {node}) > 4
    }
    labels_without_hubs = reference_labels(
        [edge for edge in edges if not hubs & set(edge)]
    )
    assert rows(
        statistics.components_without_hubs(edge_table(spark, edges), max_neighbors=4)
    ) == [
        (
            node,
            node in hubs,
            component,
            None if node in hubs else labels_without_hubs.get(node, node),
        )
        for node, component in sorted(reference_labels(edges).items())
    ]


def test_spanning_forest_follows_shortest_paths_through_long_chains_and_cycles(spark):
    cycle = [(3000 + i, 3000 + (i + 1) % 40) for i in range(40)]
    chain = [
        (441, 2000),
        *((node, node + 1) for node in range(2000, 2300)),
        (2300, 442),
        (2100, 2900),
    ]
    edges = make_edge_case_graph() + cycle + chain
    labels = reference_labels(edges)
    neighbors = neighbor_lists(edges)
    visited = {root: (0, None) for root in labels.values()}
    frontier = sorted(visited)
    while frontier:
        reached = {
            neighbor: (visited[node][0] + 1, node)
            for node in reversed(frontier)
            for neighbor in neighbors[node]
        }
        frontier = sorted(reached.keys() - visited.keys())
        visited = reached | visited
    expected = sorted((node, labels[node], *visited[node]) for node in labels)
    assert rows(build_spanning_forest(edge_table(spark, edges))) == expected
