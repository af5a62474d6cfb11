import csv
from pathlib import Path

import pytest

from linkscope.jobs.resumable import ResumableRun, label_graph_resumably
from linkscope.jobs.run_log_import import import_run_logs
from linkscope.jobs.traces import log_edge_list_runs, log_graph_run
from linkscope.operators.graph.convergence import NotConvergedError
from linkscope.operators.graph.propagation import (
    REDUCERS,
    Propagation,
    count_new_pairs,
    propagate,
)
from linkscope.operators.graph.traces import trace_graphs, trace_iterations
from linkscope.operators.rows import create_local_df
from linkscope.sources.run_logs import STEPS
from linkscope.storage.versions import Versions
from tests.support import (
    make_edge_case_graph,
    edge_table,
    read_part_lines,
    rows,
    reference_labels,
    reference_propagation,
    reference_trace,
    write_files,
)

TWO_COMPONENTS = [(1, 2), (2, 3), (2, 4), (4, 5), (6, 7), (7, 8)]

KNOWN_TRACES = {
    "two components": (TWO_COMPONENTS, [(4, 10), (9, 8), (4, 6), (0, 6)]),
    "one edge": ([(1, 2)], [(0, 1)]),
    "reciprocal edges": ([(1, 2), (2, 1)], [(1, 2), (0, 1)]),
    "only a self-loop": ([(5, 5)], [(0, 0)]),
    "an attached self-loop": ([(1, 2), (2, 2)], [(2, 1), (0, 1)]),
    "negative ids": ([(-3, 0), (0, 7)], [(1, 3), (2, 2), (0, 2)]),
    "a hub with a high id": ([(9, 1), (9, 2), (9, 3)], [(2, 3), (0, 3)]),
    "no edges": ([], [(0, 0)]),
}


def counts(log_df):
    return [
        row[1:]
        for row in rows(
            log_df.filter("loop_counter > 0").select("loop_counter", "accum", "length")
        )
    ]


@pytest.fixture
def edges_path(spark, tmp_path):
    edge_table(spark, [*TWO_COMPONENTS, (9, 9), (None, 3)]).write.parquet(
        f"{tmp_path}/edges"
    )
    return f"{tmp_path}/edges"


@pytest.mark.parametrize("reducer", REDUCERS)
def test_reducer_output_matches_reference(spark, either_plan, reducer):
    edges = make_edge_case_graph()
    assert rows(propagate(edge_table(spark, edges), reducer=reducer)) == sorted(
        reference_propagation(edges)
    )


@pytest.mark.parametrize("edges", [make_edge_case_graph(), [(2, 1)], []])
def test_counts_new_pairs_without_propagating(spark, edges):
    flags = [is_new for *_, is_new in reference_propagation(edges)]
    assert rows(count_new_pairs(edge_table(spark, edges))) == [
        (flags.count(0), sum(flags), not any(flags))
    ]


@pytest.mark.parametrize("name", KNOWN_TRACES)
def test_known_traces(spark, name):
    edges, expected = KNOWN_TRACES[name]
    assert reference_trace(edges) == expected
    assert counts(trace_iterations(edge_table(spark, edges)).log) == expected


@pytest.mark.parametrize(
    "method", [Propagation("min", "distinct"), Propagation("sorted", "group")]
)
def test_large_data_plans_match_reference_trace(spark, large_data_plans, method):
    edges = [(60, leaf) for leaf in range(120)] + [(60, 0)] * 50 + [(200, 201), (5, 5)]
    assert counts(
        trace_iterations(edge_table(spark, edges), method).log
    ) == reference_trace(edges)


def test_batched_graphs_converge_independently(spark):
    graphs = {name: edges for name, (edges, _) in KNOWN_TRACES.items()}
    graphs["a path"] = [(node, node + 1) for node in range(1, 16)]
    tagged_edges = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    trace = trace_graphs(
        create_local_df(spark, tagged_edges, "name STRING, src BIGINT, dst BIGINT"),
        create_local_df(spark, [(name,) for name in graphs], "name STRING"),
        Propagation(dedup="group"),
    )
    assert rows(
        trace.counts.select("name", "loop_counter", "accum", "length")
    ) == sorted(
        (name, iteration, *step)
        for name, edges in graphs.items()
        for iteration, step in enumerate([(0, 0), *reference_trace(edges)])
    )
    assert rows(trace.pairs) == sorted(
        (name, node, root)
        for name, edges in graphs.items()
        for node, root in reference_labels(edges).items()
        if node != root
    )


def test_writes_ordered_step_log_and_final_pairs(spark, tmp_path):
    edge_table(spark, [(1, 2), (2, 1), (5, 5)]).write.parquet(f"{tmp_path}/edges")
    log_graph_run(spark, f"{tmp_path}/edges", f"{tmp_path}/out", steps=True)
    log_rows = list(csv.DictReader(read_part_lines(tmp_path / "out/run_log")))
    assert [row["command"] for row in log_rows] == ["start", *STEPS, *STEPS]
    assert [int(row["length"]) for row in log_rows] == [
        0,
        6,
        3,
        2,
        2,
        2,
        2,
        4,
        2,
        1,
        1,
        1,
        1,
    ]
    assert [int(row["accum"]) for row in log_rows] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert {(row["filename"], row["algo_type"]) for row in log_rows} == {
        (f"{tmp_path}/edges", "min")
    }
    timestamps = [row["end_of_command"] for row in log_rows]
    assert timestamps == sorted(set(timestamps))
    assert rows(spark.read.parquet(f"{tmp_path}/out/pairs")) == [(2, 1)]


def test_edge_list_directory_produces_single_log(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.txt": ["1 2", "2 1", "x"], "no edges.txt": []}
    )
    log_edge_list_runs(spark, input_dir, f"{tmp_path}/out")
    log_rows = list(csv.DictReader(read_part_lines(tmp_path / "out/run_log")))
    end_times = {
        row["loop_counter"]: row["end_of_command"]
        for row in log_rows
        if row["algo_type"] == "min"
    }
    assert all(
        row["end_of_command"] == end_times[row["loop_counter"]] != ""
        for row in log_rows
    )
    assert all(
        (row["algo_type"] == "min-shared") == (row["filename"] != "*")
        for row in log_rows
    )
    assert import_run_logs(
        spark, f"{tmp_path}/out/run_log", f"{tmp_path}/table"
    ).count() == len(log_rows)
    assert [
        (row["filename"], row["loop_counter"], row["accum"], row["length"])
        for row in log_rows
    ] == [
        ("*", "0", "0", "0"),
        ("*", "1", "1", "2"),
        ("*", "2", "0", "1"),
        ("a.txt", "0", "0", "0"),
        ("a.txt", "1", "1", "2"),
        ("a.txt", "2", "0", "1"),
        ("no edges.txt", "0", "0", "0"),
        ("no edges.txt", "1", "0", "0"),
    ]


def test_interrupted_run_resumes_from_committed_state(spark, tmp_path, edges_path):
    state_path = f"{tmp_path}/state"
    interrupted_run = ResumableRun(spark, state_path)
    interrupted_run.proceed(edges_path, until=2)
    with pytest.raises(NotConvergedError):
        interrupted_run.labels()
    committed_before = Versions(spark, state_path).committed()
    uncommitted_dir = Versions(spark, state_path).new_folder()
    edge_table(spark, [(8, 1)]).write.parquet(uncommitted_dir)

    labels_df = label_graph_resumably(spark, state_path, f"{tmp_path}/out")

    assert dict(rows(labels_df)) == reference_labels([*TWO_COMPONENTS, (9, 9)])
    assert Versions(spark, state_path).committed()[:3] == committed_before
    assert Path(uncommitted_dir).exists()
    log_rows = csv.DictReader(read_part_lines(tmp_path / "out/run_log"))
    assert [(int(row["accum"]), int(row["length"])) for row in log_rows] == [
        (0, 0),
        *reference_trace(TWO_COMPONENTS),
    ]


def test_resume_before_first_iteration_preserves_duplicate_edges(spark, tmp_path):
    edge_table(spark, [(1, 2), (2, 1)]).write.parquet(f"{tmp_path}/edges")
    ResumableRun(spark, f"{tmp_path}/state").proceed(f"{tmp_path}/edges", until=0)
    resumed_run = ResumableRun(spark, f"{tmp_path}/state")
    resumed_run.proceed()
    assert counts(resumed_run.log()) == [(1, 2), (0, 1)]


def test_new_run_requires_edges_path(spark, tmp_path):
    with pytest.raises(ValueError, match="name the edges"):
        label_graph_resumably(spark, f"{tmp_path}/state", f"{tmp_path}/out")
