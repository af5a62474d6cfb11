from collections import Counter
from itertools import batched

import pytest

from linkscope.limits import LIST_LENGTH
from linkscope.operators.graph import neighbors, statistics
from linkscope.operators.graph.generation import generate_random_graph
from linkscope.operators.rows import create_local_df
from tests.support import make_edge_case_graph, edge_table, neighbor_lists, rows


def test_adjacency_lists_are_complete_and_sorted(spark, either_plan):
    edges = make_edge_case_graph()
    assert rows(neighbors.build_adjacency_lists(edge_table(spark, edges))) == sorted(
        (node, neighbor_ids, len(neighbor_ids))
        for node, neighbor_ids in neighbor_lists(edges).items()
    )


def test_adjacency_lists_are_paginated_at_length_limit(spark, large_data_plans):
    edges = make_edge_case_graph()
    assert rows(neighbors.build_adjacency_pages(edge_table(spark, edges))) == sorted(
        (node, page_number, list(page))
        for node, neighbor_ids in neighbor_lists(edges).items()
        for page_number, page in enumerate(batched(neighbor_ids, LIST_LENGTH.of(spark)))
    )


def test_tail_shares_accumulate_across_degree_buckets(spark):
    edges = make_edge_case_graph() + [(-1000, -1001)] * 5000 + [(-2000, -2000)] * 6000
    node_counts = Counter(
        len(neighbor_ids) for neighbor_ids in neighbor_lists(edges).values()
    )
    degree_sums = {degree: degree * count for degree, count in node_counts.items()}
    assert rows(statistics.compute_degree_distribution(edge_table(spark, edges))) == [
        (
            degree,
            count,
            pytest.approx(
                sum(n for d, n in degree_sums.items() if d >= degree)
                / sum(degree_sums.values())
            ),
        )
        for degree, count in sorted(node_counts.items())
    ]


def test_finds_hubs_when_node_count_far_exceeds_sketch_capacity(spark):
    edges = [(2 * i, 2 * i + 1) for i in range(9_000)] + [(None, 5)]
    edges += [(-1, leaf) for leaf in range(921)] + [(-2, leaf) for leaf in range(40)]
    edges += [(leaf, -3) for leaf in range(39)]
    hubs = statistics.find_hub_nodes(
        edge_table(spark, edges).repartition(5), min_share=0.002
    )
    assert rows(hubs) == [(-2, 40, 20_000), (-1, 921, 20_000)]


def test_empty_graph_has_no_hubs(spark):
    assert rows(statistics.find_hub_nodes(edge_table(spark, []))) == []


def test_approx_graph_size_is_within_five_percent(spark):
    large = [
        (src, dst) for _, src, dst in rows(generate_random_graph(spark, 40_000, 60_000))
    ]
    graphs = {
        "large": large + [(dst, src) for src, dst in large],
        "tiny": [(1, 2), (2, 1), (3, 3)],
    }
    keyed_edges = [
        (name, *edge) for name, edges in graphs.items() for edge in edges
    ] + [("none", None, 1)]
    estimates = statistics.approx_graph_size(
        create_local_df(spark, keyed_edges, "name STRING, src BIGINT, dst BIGINT"),
        ["name"],
    )
    assert rows(estimates) == [
        (
            name,
            len(edges),
            pytest.approx(len(neighbor_lists(edges)), rel=0.05),
            pytest.approx(len(set(map(frozenset, edges))), rel=0.05),
        )
        for name, edges in graphs.items()
    ]
