import pytest

from linkscope.jobs.expiry import StoredGraph, expire_edges, store_edges
from linkscope.limits import BUCKET_ROWS
from linkscope.operators.graph import incremental
from tests.support import after_noon, edge_table, rows, table, reference_labels

PERMANENT_EDGES = [(1, 2), (5, 6), (20, 21), (21, 22), (None, 3)]
EDGE_ARRIVALS = [
    (2, 5, 0),
    (2, 1, 0),
    (0, 1, 0),
    (6, 7, 0),
    (7, 6, 9),
    (8, 8, 0),
    (9, 9, 9),
    (9, 1, 4),
    (30, 31, 5),
]


def expected_labels_after_expiry(cutoff):
    return sorted(
        reference_labels(
            PERMANENT_EDGES
            + [(src, dst) for src, dst, second in EDGE_ARRIVALS if second >= cutoff]
        ).items()
    )


@pytest.fixture
def graph_path(spark, tmp_path):
    edge_table(spark, PERMANENT_EDGES).write.parquet(f"{tmp_path}/lasting")
    arrivals = [
        {"src": src, "dst": dst, "seen_at": after_noon(second)}
        for src, dst, second in EDGE_ARRIVALS
    ]
    table(spark, "edge_arrivals", arrivals).write.parquet(f"{tmp_path}/seen")
    for name in ("lasting", "seen"):
        store_edges(spark, f"{tmp_path}/{name}", f"{tmp_path}/graph")
    return f"{tmp_path}/graph"


def test_expiry_recomputes_only_affected_components_and_is_idempotent(
    spark, graph_path, monkeypatch
):
    recomputed = []
    original = incremental.connected_components
    monkeypatch.setattr(
        incremental,
        "connected_components",
        lambda df: recomputed.extend(rows(df)) or original(df),
    )
    changes = expire_edges(spark, graph_path, "2024-03-05 12:00:05")
    assert rows(changes.filter("change != 'unchanged'")) == [
        (0, 0, None, "deleted"),
        *(
            (node, 0, label, "updated")
            for node, label in [(1, 1), (2, 1), (5, 5), (6, 5), (7, 5)]
        ),
        (8, 8, None, "deleted"),
        (9, 0, 9, "updated"),
    ]
    assert recomputed == [(1, 2), (5, 6), (6, 7), (9, 9)]
    rerun_changes = expire_edges(spark, graph_path, after_noon(5).isoformat())
    assert rows(rerun_changes) == [
        (node, label, label, "unchanged")
        for node, label in expected_labels_after_expiry(5)
    ]
    assert StoredGraph(spark, graph_path).edges.read().count() == 7


def test_interrupted_expiry_is_completed_by_next_run(
    spark, graph_path, configure, monkeypatch
):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    configure({BUCKET_ROWS.key: 3})
    graph = StoredGraph(spark, graph_path)
    monkeypatch.setattr(graph.labels, "upsert", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        graph.expire(after_noon(1))
    assert rows(graph.labels.read()) == expected_labels_after_expiry(0)
    expire_edges(spark, graph_path, after_noon(6).isoformat())
    assert rows(graph.labels.read()) == expected_labels_after_expiry(6)
