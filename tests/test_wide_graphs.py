"""Test that wide BFS levels are traversed without reshuffling all of the graph's arcs."""

from linkscope.operators.graph import forest
from linkscope.operators.graph.arcs import Arcs
from linkscope.operators.graph.neighbors import compute_degrees
from linkscope.storage.scratch import store
from tests.support import edge_table, neighbor_lists, rows

STAR_EDGES = [(0, leaf) for leaf in range(1, 101)]


def test_stored_arcs_are_not_shuffled_on_join_and_leave_no_catalog_table(
    spark, large_data_plans, capsys
):
    stored_edges = store(edge_table(spark, STAR_EDGES))
    arcs = Arcs.of(stored_edges, store(compute_degrees(stored_edges.frame)))
    outgoing_df = arcs.leaving(store(spark.range(10).toDF("node")))
    outgoing_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert rows(outgoing_df) == [
        (node, neighbor)
        for node in range(10)
        for neighbor in neighbor_lists(STAR_EDGES)[node]
    ]
    assert arcs.rows.filter("node = 0").select("salt").distinct().count() > 1
    assert not rows(spark.sql("SHOW TABLES LIKE 'linkscope_*'"))


def test_distance_search_runs_only_on_subgraph_below_wide_levels(spark, monkeypatch):
    input_row_counts = []
    original_search = forest._past_chains
    monkeypatch.setattr(
        forest,
        "_past_chains",
        lambda *args: input_row_counts.append(args[0].count())
        or original_search(*args),
    )
    tail_edges = [(node, node + 1) for node in range(100, 120)]
    assert rows(
        forest.build_spanning_forest(
            edge_table(spark, [*STAR_EDGES, *tail_edges, (7, 101), (7, 8)])
        )
    ) == [
        (0, 0, 0, None),
        *((leaf, 0, 1, 0) for _, leaf in STAR_EDGES),
        (101, 0, 2, 7),
        *((node, 0, node - 99, parent) for parent, node in tail_edges[1:]),
    ]
    assert sum(input_row_counts) < 2 * len(tail_edges)
