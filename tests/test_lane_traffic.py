"""Tests for the shuffle volume and partition assignment of a partitioned iteration."""

from linkscope.limits import TASK_ROWS
from linkscope.operators.graph.parcels import decode_blocks
from linkscope.operators.graph.propagation import Propagation
from tests.support import edge_table, rows, reference_propagation


def run_lane_iteration(spark, edges):
    return (
        Propagation()
        .in_lanes(Propagation().start(edge_table(spark, edges)))
        .filter("src IS NOT NULL")
    )


def test_only_hub_pairs_span_multiple_partitions(spark, configure):
    configure({TASK_ROWS.key: 40})
    edges = [(node, node + 1) for node in range(200)] + [
        (node, 999) for node in range(200)
    ]
    pairs = run_lane_iteration(spark, edges)
    assert rows(pairs.select("src", "dst")) == sorted(
        {pair[:2] for pair in reference_propagation(edges)}
    )
    partition_counts = (
        pairs.selectExpr("src", "spark_partition_id()")
        .distinct()
        .groupBy("src")
        .count()
    )
    assert rows(partition_counts.filter("count > 1").select("src")) == [(999,)]


def test_only_one_neighbor_is_shuffled_for_non_emitting_hub(
    spark, configure, monkeypatch
):
    configure({TASK_ROWS.key: 40})
    stages, df_class = [], type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: stages.append(map_in_arrow(*args)) or stages[-1],
    )
    star_edges = [(leaf, 0) for leaf in range(1, 101)]
    assert (
        rows(run_lane_iteration(spark, star_edges).select("src", "dst")) == star_edges
    )
    shuffled_columns = decode_blocks(
        stages[0].toArrow()["parcel"].drop_null().to_pylist(), 4
    )
    assert sorted(shuffled_columns[0]) == list(range(101))
