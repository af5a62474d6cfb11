import random
from itertools import groupby, pairwise

import pytest

from linkscope.jobs.costs import measure_edge_lists
from linkscope.jobs.run_log_import import import_run_steps
from linkscope.operators.graph.convergence import NotConvergedError
from linkscope.operators.graph.metered import meter_graphs
from linkscope.operators.graph.propagation import Propagation
from linkscope.operators.rows import create_local_df
from tests.support import (
    HIGHEST_ID,
    LOWEST_ID,
    read_json_records,
    rows,
    reference_labels,
    reference_step_log,
    reference_trace,
    write_files,
)

GRAPHS = {
    "hub": [(500, leaf) for leaf in range(440, 560)] + [(440, 500)] * 60,
    "far ids": [(LOWEST_ID, HIGHEST_ID), (3, 3)],
    "empty": [],
    **{f"pair {i}": [(1, i)] for i in range(4)},
}


def run_metering(spark, graphs, method):
    edges = [
        (name, *edge) for name, graph_edges in graphs.items() for edge in graph_edges
    ]
    names = create_local_df(spark, [(name,) for name in graphs], "name STRING")
    return meter_graphs(
        create_local_df(spark, edges, "name STRING, src BIGINT, dst BIGINT"),
        names,
        method,
        steps=True,
    )


@pytest.mark.parametrize("reducer", ["min", "sorted"])
def test_step_counts_match_reference_with_hubs_and_large_data_plans(
    spark, large_data_plans, configure, reducer
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    trace = run_metering(spark, GRAPHS, Propagation(reducer, "group"))
    log = rows(
        trace.log.select(
            "name", "end_of_command", "loop_counter", "command", "accum", "length"
        )
    )
    assert [(row[0], *row[2:]) for row in log] == [
        (name, *step)
        for name in sorted(GRAPHS)
        for step in reference_step_log(GRAPHS[name])
    ]
    for _, run in groupby(log, lambda row: row[0]):
        assert all(earlier[1] < later[1] for earlier, later in pairwise(run))
    assert rows(trace.pairs) == sorted(
        (name, node, label)
        for name in GRAPHS
        for node, label in reference_labels(GRAPHS[name]).items()
        if node != label
    )


def test_metering_handles_empty_input_and_raises_at_max_iterations(spark):
    assert [rows(table) for table in run_metering(spark, {}, Propagation())] == [[], []]
    with pytest.raises(NotConvergedError):
        run_metering(spark, GRAPHS, Propagation(max_iterations=1))


def test_measures_cost_per_file_in_multi_file_run(spark, tmp_path):
    rng = random.Random(0)
    graphs = {
        "big_9.txt": [(rng.randrange(1000), leaf) for leaf in range(1000, 301_000)],
        "none.txt": [],
        **{f"one {i}_1.txt": [(1, 2)] for i in range(3)},
        "twice_1.txt": [(1, 2), (2, 1)],
    }
    input_dir = write_files(
        tmp_path / "in",
        {name: [f"{a} {b}" for a, b in edges] for name, edges in graphs.items()},
    )
    file_costs = rows(measure_edge_lists(spark, input_dir, f"{tmp_path}/out"))

    for name, _, edges, rounds, pairs_in, seconds in file_costs:
        lengths = [
            len(graphs[name]),
            *(length for _, length in reference_trace(graphs[name])),
        ]
        assert (edges, rounds, pairs_in, seconds > 0) == (
            lengths[0],
            len(lengths) - 1,
            sum(lengths[:-1]),
            edges > 0,
        )
    big_duration, _, *small_durations = (row[-1] for row in file_costs)
    assert big_duration > 10 * sorted(small_durations)[1]
    ((slope, *_),) = rows(spark.read.parquet(f"{tmp_path}/out/density_line"))
    assert slope == pytest.approx((big_duration - sum(small_durations) / 4) / 8)
    assert spark.read.parquet(f"{tmp_path}/out/labels").count() == 301_008

    steps = import_run_steps(spark, f"{tmp_path}/out/run_log", f"{tmp_path}/table")
    assert rows(steps.select("filename", "edge_per_node").distinct()) == [
        row[:2] for row in file_costs
    ]
    assert not any(
        read_json_records(path) for path in tmp_path.glob("table/*/quarantine")
    )
