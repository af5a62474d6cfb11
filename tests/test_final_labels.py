from linkscope.operators.graph.propagation import labels_from_pairs
from tests.support import make_edge_case_graph, edge_table, rows, reference_labels


def test_labels_from_pairs_includes_self_loops_and_shuffles_once(spark, capsys):
    edges = make_edge_case_graph() + [(500, 500), (8000, 8000)]
    expected = reference_labels(edges)
    pairs = [(node, root) for node, root in expected.items() if node != root]
    labels = labels_from_pairs(edge_table(spark, edges), edge_table(spark, pairs))
    labels.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert rows(labels) == sorted(expected.items())
