"""Tests for iterations that shuffle blocks instead of joining neighbor rows when minima exceed the broadcast limit."""

import pytest

from linkscope.jobs.resumable import ResumableRun
from linkscope.operators.graph import reducers
from linkscope.operators.graph.traces import trace_graphs, trace_iterations, trace_steps
from linkscope.operators.rows import create_local_df
from tests.support import (
    HIGHEST_ID,
    LOWEST_ID,
    edge_table,
    rows,
    reference_labels,
    reference_step_log,
    reference_trace,
)

EDGES = (
    [(50, leaf) for leaf in range(20, 80)]
    + [(20, 50)] * 3
    + [(LOWEST_ID, HIGHEST_ID), (3, 3)]
)


@pytest.fixture(autouse=True)
def no_join(large_data_plans, monkeypatch):
    monkeypatch.delattr(reducers, "emit_by_join")


def test_logs_all_six_steps_with_increasing_end_times(spark):
    log = trace_steps(edge_table(spark, EDGES)).log
    ordered_steps = rows(
        log.select("end_of_command", "loop_counter", "command", "accum", "length")
    )
    assert [row[1:] for row in ordered_steps] == list(reference_step_log(EDGES))
    assert len({row[0] for row in ordered_steps}) == len(ordered_steps)


def test_trace_graphs_tracks_counts_per_graph(spark):
    graphs = {"hub": EDGES, "pair": [(50, 21)]}
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges = create_local_df(spark, edge_rows, "name STRING, src BIGINT, dst BIGINT")
    counts = trace_graphs(edges, edges.select("name").distinct()).counts.filter(
        "loop_counter > 0"
    )
    assert rows(counts.select("name", "loop_counter", "accum", "length")) == [
        (name, iteration, *stats)
        for name in graphs
        for iteration, stats in enumerate(reference_trace(graphs[name]), 1)
    ]


def test_resumed_run_matches_reference_labels(spark, tmp_path):
    edge_table(spark, EDGES).write.parquet(f"{tmp_path}/edges")
    ResumableRun(spark, f"{tmp_path}/state").proceed(f"{tmp_path}/edges", until=1)
    resumed_run = ResumableRun(spark, f"{tmp_path}/state")
    resumed_run.proceed()
    assert dict(rows(resumed_run.labels())) == reference_labels(EDGES)


def test_logs_counts_for_every_iteration(spark):
    log = trace_iterations(edge_table(spark, [*EDGES, (None, 1)])).log
    assert [row[1:] for row in rows(log.select("loop_counter", "accum", "length"))] == [
        (0, 0),
        *reference_trace(EDGES),
    ]
