"""Tests that an individually timed graph is shuffled per iteration only while it is too large for a single task."""

import pytest

from linkscope.limits import TASK_ROWS
from linkscope.operators.graph import metered as module
from linkscope.operators.graph.convergence import NotConvergedError
from linkscope.operators.graph.propagation import Propagation
from tests.support import rows, reference_step_log, reference_trace
from tests.test_costs import run_metering

PATH_EDGES = [(node, node + 1) for node in range(40)]


def counts(trace):
    log = rows(
        trace.log.select(
            "name", "end_of_command", "loop_counter", "command", "accum", "length"
        )
    )
    return [(name, *step) for name, _, *step in log]


def test_small_graphs_run_all_iterations_in_single_pass(spark, monkeypatch):
    calls, store = [], module.store
    monkeypatch.setattr(
        module,
        "store",
        lambda *args, **kwargs: calls.append(kwargs) or store(*args, **kwargs),
    )
    assert counts(run_metering(spark, {"path": PATH_EDGES}, Propagation("zip"))) == [
        ("path", *step) for step in reference_step_log(PATH_EDGES)
    ]
    assert len(calls) <= 3


def test_graph_exceeding_task_limit_switches_to_partitioned_execution_and_back(
    spark, configure
):
    configure({TASK_ROWS.key: 2 * len(PATH_EDGES)})
    graphs = {"pair": [(1, 2)], "path": PATH_EDGES}
    num_iterations = len(reference_trace(PATH_EDGES))
    assert max(length for _, length in reference_trace(PATH_EDGES)) > 4 * len(
        PATH_EDGES
    )
    assert counts(
        run_metering(
            spark, graphs, Propagation("sorted", max_iterations=num_iterations)
        )
    ) == [
        (name, *step)
        for name, edges in graphs.items()
        for step in reference_step_log(edges)
    ]
    with pytest.raises(NotConvergedError):
        run_metering(spark, graphs, Propagation(max_iterations=num_iterations - 1))
