"""Tests for the skew-handling operators that distribute a hot key across tasks."""

import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from linkscope.limits import BROADCAST_BYTES, BROADCAST_ROWS, TASK_ROWS
from linkscope.operators import paths
from linkscope.operators.intervals import with_lowest_covering
from linkscope.operators.joins import null_safe_join, size_aware_join, lookup_join
from linkscope.operators.ordering import (
    first_per_key,
    with_previous,
    with_running_totals,
    with_range_slices,
)
from linkscope.operators.ratios import compute_pairwise_ratios
from linkscope.operators.rows import create_local_df
from linkscope.storage.scratch import store
from tests.support import sort_rows, rows

ROWS = 60_000


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which half of the rows are duplicates with key 0."""
    return spark.range(ROWS, numPartitions=8).selectExpr("if(id % 2 = 0, 0, id) AS key")


def max_task_row_fraction(df):
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    return max(count for _, count in rows(partition_counts_df)) / ROWS


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_lookup_join_salts_hot_key_without_aqe(spark, configure, hot_rows, key):
    configure(
        {
            BROADCAST_ROWS.key: 10,
            TASK_ROWS.key: 1_000,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 32}
    )
    lookup_df = spark.range(ROWS).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(
        hot_rows.selectExpr(f"{key} AS key"),
        lookup_df,
        ["key"],
        "left",
        table_rows=ROWS,
    )
    assert joined_df.filter("value <=> -key").count() == joined_df.count() == ROWS
    assert max_task_row_fraction(joined_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, large_data_plans, how):
    fact_rows = (
        [(1, n) for n in range(100)]
        + [(2, n) for n in range(100)]
        + [(None, 0)] * 50
        + [(3, 0), (4, 0)]
    )
    facts_df = create_local_df(spark, fact_rows, "key BIGINT, n BIGINT")
    lookup_df = create_local_df(
        spark, [(key, str(key)) for key in (1, 3, 5, 6, 7)], "key BIGINT, name STRING"
    )
    assert rows(lookup_join(facts_df, lookup_df, ["key"], how, table_rows=5)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_null_safe_join_with_own_aggregate_allows_aqe_skew_split(configure, hot_rows):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = hot_rows.withColumn("payload", F.rand(0))
    joined_df = null_safe_join(
        facts_df, facts_df.groupBy("key").count(), ["key"]
    ).withColumn("task", F.spark_partition_id())
    partition_ids = [
        partition_id for key, *_, partition_id in rows(joined_df) if key == 0
    ]
    assert len(partition_ids) == ROWS // 2
    assert len(set(partition_ids)) >= 4


def test_null_safe_join_matches_null_keys(spark):
    facts_df = create_local_df(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key STRING, n INT"
    )
    lookup_df = create_local_df(spark, [(None, 10), ("a", 20)], "key STRING, value INT")
    assert rows(null_safe_join(facts_df, lookup_df, ["key"], "left")) == [
        ("a", 2, 20),
        ("b", 3, None),
        (None, 1, 10),
    ]


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_size_aware_join_splits_hot_key_even_if_null(spark, configure, hot_rows, key):
    configure(
        {
            BROADCAST_ROWS.key: 10,
            TASK_ROWS.key: 1_000,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 32}
    )
    lookup_df = (
        spark.range(ROWS).toDF("key").selectExpr(f"{key} AS key", "-key AS value")
    )
    joined_df = size_aware_join(
        hot_rows.selectExpr(f"{key} AS key", "map('a', 1) AS tags"), lookup_df, ["key"]
    )
    assert joined_df.columns == ["key", "tags", "value"]
    assert (
        joined_df.filter("value = -coalesce(key, 0)").count()
        == joined_df.count()
        == ROWS
    )
    assert max_task_row_fraction(joined_df) < 0.25


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (1_000, False)])
def test_size_aware_join_respects_broadcast_byte_limit(
    spark, configure, hot_rows, limit, is_broadcast
):
    configure({BROADCAST_BYTES.key: limit})
    lookup_df = create_local_df(
        spark, [(0, "x" * 5_000), (1, None)], "key BIGINT, name STRING"
    )
    joined_df = size_aware_join(
        hot_rows, lookup_df, ["key"], "left", row_bytes="octet_length(name)"
    )
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_first_per_key_preserves_nulls(spark):
    input_rows = [(1, 5, "late"), (1, 2, None), (1, 2, None), (2, 9, "only")]
    df = create_local_df(spark, input_rows, "key INT, position INT, value STRING")
    assert rows(first_per_key(df, ["key"])) == [(1, None), (2, "only")]


def test_with_previous_lags_across_slices_and_gaps(spark):
    positions = [-5000, -1, 0, 1, 4095, 4096, 4097, 100_000, 2**31 - 1]
    input_rows = [
        (run, pos, None if pos == 4095 else pos + run)
        for run in (0, -1)
        for pos in positions
    ]
    df = create_local_df(
        spark, input_rows + input_rows[:3], "run INT, place INT, value INT"
    )
    expected = [
        (*row, None if row[1] == positions[0] else input_rows[i - 1][2])
        for i, row in enumerate(input_rows)
    ]
    lagged_df = with_previous(df, ["run"], ["place"], ["value"])
    assert rows(lagged_df.drop("repeats")) == sort_rows(expected)
    assert rows(lagged_df.groupBy("run").sum("repeats")) == [(-1, 0), (0, 3)]


def test_pairwise_ratios_distribute_single_group_across_partitions(spark):
    totals_df = spark.range(1200).selectExpr(
        "string(NULL) AS study", "id AS density", "1d AS seconds"
    )
    pairs_df = compute_pairwise_ratios(totals_df, ["study"], "density")
    partition_counts = [
        count for _, count in rows(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_counts) == 1200 * 1199
    assert max(partition_counts) < sum(partition_counts) / 2


def test_lookup_join_does_not_broadcast_few_rows_over_byte_limit(spark, capsys):
    lookup_df = spark.range(3).selectExpr("id", "string(id) AS text")
    lookup_join(
        spark.range(9), lookup_df, ["id"], table_rows=3, table_bytes=2**30
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_running_totals_for_hot_key_are_distributed_and_exact(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    input_rows = sorted((0 if n % 3 else n % 50, n, n % 11 - 5) for n in range(3_000))
    sliced_df = with_range_slices(
        create_local_df(spark, input_rows, "key INT, n INT, amount INT"), ["key"], ["n"]
    )
    assert max(count for _, count in rows(sliced_df.groupBy("slice").count())) < 600

    totals = [
        total
        for _, group in groupby(input_rows, lambda row: row[0])
        for total in accumulate(r[2] for r in group)
    ]
    assert rows(with_running_totals(sliced_df, ["key"], ["n"], total="amount")) == [
        (*row, total) for row, total in zip(input_rows, totals)
    ]


def test_with_lowest_covering_returns_min_value_of_overlapping_intervals(spark):
    rng = random.Random(3)
    intervals = [
        (n % 2, rng.randint(-70, 70), rng.randint(-70, 70), n) for n in range(24)
    ]
    intervals.append((0, 60, 2**62, 99))
    points = [
        (group, x)
        for group in (0, 1, 2)
        for x in [*range(-75, 75), 2**62 - 1, 2**62, None]
    ]

    def find_min_covering_value(group, x):
        values = [
            v
            for g, start, stop, v in intervals
            if g == group and x is not None and start <= x < stop
        ]
        return min(values, default=None)

    result_df = with_lowest_covering(
        create_local_df(spark, points, "grp INT, x BIGINT"),
        create_local_df(
            spark, intervals, "grp INT, start BIGINT, stop BIGINT, value INT"
        ),
        ["grp"],
        "x",
        "value",
    )
    assert rows(result_df) == sort_rows(
        (*point, find_min_covering_value(*point)) for point in points
    )


def make_dense_job(num_stages):
    rng = random.Random(0)
    weights = [-rng.randint(1, 100) for _ in range(num_stages)]
    links = [
        (n, rng.randrange(max(0, n - 200), n), weights[n])
        for n in range(1, num_stages)
        for _ in range(3)
    ]
    return links, [(n, 0, weights[n]) for n in range(num_stages)]


def expected_shortest_paths(links, exits):
    edges = [(*link, False) for link in links] + [
        (*exit_edge, True) for exit_edge in exits
    ]
    distances_by_node = {}
    for node, target, distance, is_exit in sorted(edges):
        shortest = distances_by_node.setdefault(node, {})
        target_distances = {target: 0} if is_exit else distances_by_node.get(target, {})
        for destination, remaining_distance in target_distances.items():
            shortest[destination] = min(
                shortest.get(destination, math.inf), distance + remaining_distance
            )
    return sorted(
        (node, *path)
        for node, shortest in distances_by_node.items()
        for path in shortest.items()
    )


@pytest.mark.parametrize(
    ("links", "exits"),
    [
        pytest.param(
            [
                (n, n - offset, offset * offset - 2)
                for n in range(2, 5_000)
                for offset in (1, 2)
            ],
            [(0, 0, 0), (1, 1, 0)],
            id="a long ladder",
        ),
        pytest.param(
            [(n, n - 1, 1) for n in range(1, 20_001)], [(0, 0, 0)], id="a long chain"
        ),
        pytest.param(
            *make_dense_job(2_000), id="a job whose stages have three parents each"
        ),
        pytest.param(
            [(5_000 * n, 5_000 * (n - 1), 1) for n in range(-3, 8)] + [(0, -7, 1)],
            [(-20_000, -20_000, 0)],
            id="sparse ids and a missing target",
        ),
        pytest.param(
            [(100, n, 1) for n in range(100)]
            + [(n, n - 1, 1) for n in range(101, 110)],
            [(n, n, 0) for n in range(100)],
            id="a union of many sources",
        ),
    ],
)
def test_shortest_distances_match_reference_and_use_linear_space(
    spark, monkeypatch, links, exits
):
    tables = []
    monkeypatch.setattr(
        paths,
        "store",
        lambda *args, **kwargs: tables.append(store(*args, **kwargs)) or tables[-1],
    )
    schema = "app INT, node BIGINT, target BIGINT, distance BIGINT"
    input_dfs = (
        create_local_df(spark, [(1, *edge) for edge in edges], schema)
        for edges in (links, exits)
    )
    expected = expected_shortest_paths(links, exits)
    assert (
        rows(paths.compute_shortest_distances(*input_dfs, ["app"]).drop("app"))
        == expected
    )
    assert max(table.rows for table in tables) <= 4 * len(links) + len(expected)
    assert len(tables) < 60
