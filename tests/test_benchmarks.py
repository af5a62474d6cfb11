from itertools import groupby, pairwise
from threading import Barrier

from linkscope.jobs import benchmarks
from linkscope.jobs.benchmarks import (
    INPUT_PROPERTY,
    PROPAGATION_VARIANTS,
    benchmark_reducers,
    profile_edge_lists,
)
from linkscope.jobs.run_log_import import import_run_steps
from linkscope.limits import TASK_ROWS
from linkscope.operators.graph.propagation import REDUCERS
from linkscope.operators.parallel import imap_concurrently
from linkscope.operators.runs.audit import audit_runs
from linkscope.operators.runs.models import grouping_costs
from linkscope.operators.runs.profiles import shuffle_cardinality, step_profile
from linkscope.sources.execution_tables import read_execution_tables
from linkscope.sources.run_logs import STEPS
from tests.support import (
    rows,
    reference_labels,
    reference_step_log,
    reference_trace,
    write_files,
)

GRAPHS = {
    "graph_3.txt": [(9, 1), (9, 2), (9, 3), (1, 9)],
    "crawl copy.txt": [(1, 2), (5, 5)],
    "empty.txt": [],
}


def write_graph_files(directory):
    return write_files(
        directory,
        {
            name: [f"{src} {dst}" for src, dst in edges]
            for name, edges in GRAPHS.items()
        },
    )


def test_logs_every_step_per_variant_and_file(spark, tmp_path):
    benchmark_reducers(
        spark, write_graph_files(tmp_path / "in"), f"{tmp_path}/out", steps=True
    )
    steps_df = import_run_steps(spark, f"{tmp_path}/out/run_log", f"{tmp_path}/table")
    assert rows(
        steps_df.select(
            "filename", "algo_type", "loop_counter", "command", "accum", "length"
        )
    ) == sorted(
        (name, variant, *step)
        for name, edges in GRAPHS.items()
        for variant in PROPAGATION_VARIANTS
        for step in reference_step_log(edges)
    )
    flags = rows(
        audit_runs(steps_df).select(
            "has_start", "converged", "backward_steps", "mixed_labels"
        )
    )
    assert flags == [(True, True, 0, False)] * len(PROPAGATION_VARIANTS) * len(GRAPHS)
    assert all(
        rows(analysis(steps_df))
        for analysis in (step_profile, shuffle_cardinality, grouping_costs)
    )


def test_shared_clock_logs_counts_per_file_and_timings_per_file_set(spark, tmp_path):
    log_df = benchmark_reducers(
        spark, write_graph_files(tmp_path / "in"), f"{tmp_path}/out", clock="shared"
    )
    assert rows(
        log_df.filter("is_shared").select(
            "filename", "algo_type", "loop_counter", "accum", "length"
        )
    ) == sorted(
        (name, variant, iteration, *counts)
        for name, edges in GRAPHS.items()
        for variant in PROPAGATION_VARIANTS
        for iteration, counts in enumerate([(0, 0), *reference_trace(edges)])
    )

    steps_df = import_run_steps(spark, f"{tmp_path}/out/run_log", f"{tmp_path}/table")
    assert rows(steps_df.select("filename").distinct()) == [("*",)]
    flags = rows(
        audit_runs(steps_df).select(
            "has_start", "converged", "backward_steps", "mixed_labels"
        )
    )
    assert flags == [(True, True, 0, False)] * len(PROPAGATION_VARIANTS)


def test_each_reducer_runs_six_timed_steps_and_reports_hub_rows(
    spark, tmp_path, configure
):
    configure({TASK_ROWS.key: 2})
    input_dir = write_graph_files(tmp_path / "in")
    log_df = benchmark_reducers(
        spark,
        input_dir,
        f"{tmp_path}/out",
        variants=REDUCERS,
        steps=True,
        clock="shared",
    )
    counts_df = log_df.filter("NOT whole_set").select(
        "filename", "algo_type", "loop_counter", "command", "accum", "length"
    )
    assert rows(counts_df) == sorted(
        (name, reducer, *step)
        for name, edges in GRAPHS.items()
        for reducer in REDUCERS
        for step in reference_step_log(edges)
    )
    first_iteration_df = (
        log_df.filter("whole_set AND loop_counter = 1")
        .select("algo_type", "hub_rows")
        .distinct()
    )
    assert rows(first_iteration_df) == [("min", 0), ("sorted", 3), ("zip", 3)]

    steps_df = import_run_steps(spark, f"{tmp_path}/out/run_log", f"{tmp_path}/table")
    for _, run_rows in groupby(
        rows(steps_df.select("run_id", "step_no", "end_of_command")), lambda row: row[0]
    ):
        assert all(earlier[2] < later[2] for earlier, later in pairwise(run_rows))
    assert step_profile(steps_df).count() == len(REDUCERS) * len(STEPS)
    assert (
        rows(
            shuffle_cardinality(steps_df)
            .filter("step_no = 2")
            .select("rows_in", "rows_out")
        )
        == [(12, 7)] * 3
    )
    assert rows(grouping_costs(steps_df))


def test_files_run_in_isolation_are_timed_separately(spark, tmp_path):
    log_df = benchmark_reducers(
        spark,
        write_graph_files(tmp_path / "in"),
        f"{tmp_path}/out",
        variants=["min"],
        clock="alone",
    )
    time_ordered_rows = rows(
        log_df.select("end_of_command", "filename", "accum", "length")
    )
    runs = [
        (name, [row[2:] for row in file_rows])
        for name, file_rows in groupby(time_ordered_rows, lambda row: row[1])
    ]
    assert sorted(runs) == sorted(
        (name, [(0, 0), *reference_trace(edges)]) for name, edges in GRAPHS.items()
    )


def test_imap_concurrently_limits_prefetch(spark):
    items = iter(range(1_000))
    assert next(imap_concurrently(spark, str, items, threads=2)) == "0"
    assert next(items) < 20


def test_profiled_run_is_exported_from_its_event_log(spark, tmp_path):
    counts = rows(
        profile_edge_lists(spark, write_graph_files(tmp_path / "in"), f"{tmp_path}/out")
    )

    assert [row[:2] for row in counts] == [
        (spark.sparkContext.applicationId, name) for name in sorted(GRAPHS)
    ]
    assert all(
        0 < jobs <= stages <= tasks < accumulables
        for *_, jobs, stages, tasks, _, accumulables in counts
    )
    assert spark.sparkContext.getLocalProperty(INPUT_PROPERTY) is None
    labels_df = spark.read.parquet(f"{tmp_path}/out/labels").select(
        "file_name", "node", "component"
    )
    assert rows(labels_df) == sorted(
        (name, *label)
        for name, edges in GRAPHS.items()
        for label in reference_labels(edges).items()
    )

    # The first stage of each run scans only that file's edges.
    metrics_df = read_execution_tables(spark, f"{tmp_path}/out/tables")["accumulables"]
    reads_by_stage = metrics_df.filter(
        "name = 'internal.metrics.input.recordsRead'"
    ).groupBy("filename", "stage_id")
    first_scan_counts = {
        name: total
        for name, _, total in reversed(rows(reads_by_stage.sum("update_number")))
    }
    assert first_scan_counts == {
        name: len(edges) for name, edges in GRAPHS.items() if edges
    }


def test_profiled_graph_needs_extra_jobs_only_above_task_row_limit(
    spark, tmp_path, configure
):
    configure({TASK_ROWS.key: 100})
    graphs = {
        f"path {length}.txt": [(node, node + 1) for node in range(length)]
        for length in (100, 300)
    }
    input_dir = write_files(
        tmp_path / "in",
        {
            name: [f"{src} {dst}" for src, dst in edges]
            for name, edges in graphs.items()
        },
    )
    (_, _, small_graph_jobs, *_), (_, _, large_graph_jobs, *_) = rows(
        profile_edge_lists(spark, input_dir, f"{tmp_path}/out")
    )
    assert small_graph_jobs == 1 < large_graph_jobs
    labels_df = spark.read.parquet(f"{tmp_path}/out/labels").select(
        "file_name", "node", "component"
    )
    assert rows(labels_df) == sorted(
        (name, *label)
        for name, edges in graphs.items()
        for label in reference_labels(edges).items()
    )


def test_independently_timed_variants_run_concurrently(spark, tmp_path, monkeypatch):
    barrier = Barrier(2, timeout=60)
    trace_files = benchmarks.trace_files

    def trace_after_barrier(*args, **kwargs):
        barrier.wait()
        return trace_files(*args, **kwargs)

    monkeypatch.setattr(benchmarks, "trace_files", trace_after_barrier)
    log_df = benchmark_reducers(
        spark,
        write_graph_files(tmp_path / "in"),
        f"{tmp_path}/out",
        variants=["min", "zip"],
    )
    assert rows(
        log_df.filter("loop_counter > 0").select(
            "filename", "algo_type", "accum", "length"
        )
    ) == sorted(
        (name, variant, *counts)
        for name in GRAPHS
        for variant in ("min", "zip")
        for counts in reference_trace(GRAPHS[name])
    )
