from linkscope.operators.graph import bridges as module
from linkscope.operators.graph.bridges import bridges
from tests.support import (
    make_edge_case_graph,
    drop_null_edges,
    edge_table,
    rows,
    reference_labels,
)


def reference_bridges(edges):
    """Find bridges by removing each edge in turn and recomputing the connected components."""
    undirected_edges = {tuple(sorted(edge)) for edge in drop_null_edges(edges)}
    original_labels = reference_labels(undirected_edges)
    for src, dst in sorted(undirected_edges):
        labels = reference_labels(
            undirected_edges - {(src, dst)} | {(src, src), (dst, dst)}
        )
        if labels[src] != labels[dst]:
            detached_label = max(labels[src], labels[dst])
            yield src, dst, original_labels[src], list(labels.values()).count(
                detached_label
            ), detached_label


def test_finds_edges_whose_removal_splits_a_component(spark):
    cycle_edges = [
        (base + node, base + (node + 1) % 9)
        for base in (2000, 2010)
        for node in range(9)
    ]
    edges = (
        make_edge_case_graph(3) + cycle_edges + [(2004, 2015), (2011, 1999), (440, 441)]
    )
    assert rows(bridges(edge_table(spark, edges))) == list(reference_bridges(edges))


def test_self_loops_and_null_edges_are_not_bridges(spark):
    assert rows(bridges(edge_table(spark, [(1, 1), (None, 2)]))) == []


def test_pointer_doubling_aggregates_only_nodes_below_wide_levels(spark, monkeypatch):
    forest_sizes = []
    over_subtrees = module.over_subtrees

    def over_subtrees_spy(forest, **aggregates):
        forest_sizes.append(forest.count())
        return over_subtrees(forest, **aggregates)

    monkeypatch.setattr(module, "over_subtrees", over_subtrees_spy)
    edges = (
        [(node // 6, node) for node in range(1, 200)]
        + [(node, node + 1) for node in range(199, 215)]
        + [(40, 90)]
    )
    assert rows(bridges(edge_table(spark, edges))) == list(reference_bridges(edges))
    assert sum(forest_sizes) < 20
