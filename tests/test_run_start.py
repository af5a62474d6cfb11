from linkscope.limits import BROADCAST_ROWS
from linkscope.operators.graph import propagation
from tests.support import edge_table


def test_counts_nodes_only_when_broadcast_is_possible(spark, configure, monkeypatch):
    configure({BROADCAST_ROWS.key: 20})
    dense_edges = [(src, dst) for src in range(15) for dst in range(src)]
    assert (
        propagation.Propagation().start(edge_table(spark, dense_edges)).most_emitters
        == 15
    )
    monkeypatch.delattr(propagation, "distinct_nodes")
    path_edges = [(node, node + 1) for node in range(200)]
    assert (
        propagation.Propagation().start(edge_table(spark, path_edges)).most_emitters
        == 200
    )
