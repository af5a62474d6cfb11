"""Run logs of propagation runs: how many pairs each iteration or step left, and when."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.graph.propagation import Iteration, Propagation
from linkscope.operators.graph.steps import (
    Step,
    advance_by_steps,
    advance_with_metrics,
    get_final_step,
)
from linkscope.operators.joins import lookup_join
from linkscope.operators.rows import create_local_df
from linkscope.storage.scratch import Stored, store

TRACE_SCHEMA = "loop_counter INT, command STRING, end_of_command TIMESTAMP, accum BIGINT, length BIGINT"

# When many graphs run together, they are counted, and the converged ones set aside, this often.
_ITERATIONS_PER_COUNT = 4

_CONVERGED_CONDITION = "command = 'ded_reduce' AND accum = 0"


class Trace(NamedTuple):
    """A run's ``log`` and its final ``pairs``, which link each node to its component's smallest.

    In the log, ``accum`` counts an iteration's new pairs and ``length`` the rows after a step.
    """

    log: DataFrame
    pairs: DataFrame


class GraphSetTrace(NamedTuple):
    """A run of many graphs side by side: the timed ``log`` of the set, and each graph's ``counts`` and ``pairs``.

    The graphs share every job, so no graph has times of its own. The log's ``hub_rows`` tell how many
    rows of an iteration a list reducer had to leave to the join.
    """

    log: DataFrame
    counts: DataFrame
    pairs: DataFrame


class GraphNumbers(NamedTuple):
    """A ``table`` that numbers some graphs. A number in place of each name keeps the rows of all shuffles narrow."""

    table: Stored

    @classmethod
    def of(cls, graphs: DataFrame) -> "GraphNumbers":
        """Give each row of ``graphs`` a number called ``graph``."""
        name_bytes = f"coalesce(sum(octet_length(concat_ws('', {', '.join(graphs.columns)}))), 0)"
        return cls(
            store(
                graphs.withColumn("graph", F.monotonically_increasing_id()),
                bytes=name_bytes,
            )
        )

    def numbered(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the number of their graph in place of its name."""
        return self._translated(rows, self.table.frame.columns[:-1], ["graph"])

    def named(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the name of their graph in place of its number."""
        return self._translated(rows, ["graph"], self.table.frame.columns[:-1])

    def _translated(
        self, rows: DataFrame, known: list[str], wanted: list[str]
    ) -> DataFrame:
        table = self.table
        matched = lookup_join(
            rows,
            table.frame,
            known,
            table_rows=table.rows,
            table_bytes=table.totals["bytes"],
        )
        return matched.select(*wanted, *rows.drop(*known).columns)


def build_log_row(done: Iteration) -> tuple:
    """The row of ``TRACE_SCHEMA`` that closes an iteration, or opens the run for iteration 0."""
    if done.number == 0:
        return 0, "start", done.ended_at, 0, 0
    return done.number, "ded_reduce", done.ended_at, done.new_pairs, done.pairs.rows


def trace_iterations(edges: DataFrame, method: Propagation = Propagation()) -> Trace:
    """Run one graph to convergence, logging every iteration."""
    run = list(method.iterate(edges))
    log = create_local_df(
        edges.sparkSession, [build_log_row(done) for done in run], TRACE_SCHEMA
    )
    return Trace(log, run[-1].pairs.frame.drop("new_copies"))


def trace_steps(edges: DataFrame, method: Propagation = Propagation()) -> Trace:
    """Run one graph to convergence, timing and counting each of the six steps of every iteration."""
    done = method.start(edges)
    rows = [build_log_row(done)]
    while not done.converged:
        if method.needs_lanes(done):
            previous, (done, read) = done, advance_with_metrics(method, done)
            rows += [(done.number, *step) for step in read]
            previous.pairs.discard()
            continue
        previous, (done, steps) = done, advance_by_steps(method, done)
        rows += [
            (done.number, step.command, step.ended_at, step.accum, step.length)
            for step in steps
        ]
        for table in (previous.pairs, *(step.table for step in steps[:-1])):
            table.discard()
    return Trace(
        create_local_df(edges.sparkSession, rows, TRACE_SCHEMA),
        done.pairs.frame.drop("new_copies"),
    )


def trace_graphs(
    edges: DataFrame,
    graphs: DataFrame,
    method: Propagation = Propagation(),
    steps: bool = False,
) -> GraphSetTrace:
    """Run many graphs side by side, counting each until its own convergence, by iteration or by ``steps``.

    ``graphs`` has one row per graph, with the columns that tell them apart in ``edges``; it may list
    graphs without edges.
    """
    numbers = GraphNumbers.of(graphs)
    running = numbers.table.frame.select("graph")
    log, *per_graph = _trace_numbered(
        numbers.numbered(edges), running, replace(method, by=["graph"]), steps
    )
    return GraphSetTrace(log, *map(numbers.named, per_graph))


def _trace_numbered(
    edges: DataFrame, running: DataFrame, method: Propagation, by_steps: bool
) -> GraphSetTrace:
    done = method.start(edges)
    log = [(*build_log_row(done), 0)]
    counts = [_zero_count_rows(running, [(0, "start")])]
    final_pairs = []
    uncounted: dict[tuple[int, str], Step] = {}
    stretch_input, stopped = done.pairs, timedelta()
    while not done.converged:
        previous = done
        done, steps = (
            advance_by_steps(method, previous)
            if by_steps
            else _advance_full_iteration(method, previous)
        )
        hub_rows = method.hub_rows(previous)
        for step in steps:
            log.append(
                (
                    done.number,
                    step.command,
                    step.ended_at - stopped,
                    step.accum,
                    step.length,
                    hub_rows,
                )
            )
            uncounted[done.number, step.command] = step

        if done.converged or done.number % _ITERATIONS_PER_COUNT == 0:
            counted = store(
                _count_per_graph(uncounted, running),
                converged=f"count_if({_CONVERGED_CONDITION})",
            )
            counts.append(counted.frame)
            for table in [stretch_input, *(step.table for step in uncounted.values())][
                :-1
            ]:
                table.discard()
            if counted.totals["converged"] and not done.converged:
                converged = counted.frame.filter(_CONVERGED_CONDITION).select("graph")
                settled, remaining = (
                    lookup_join(
                        done.pairs.frame,
                        converged,
                        ["graph"],
                        how,
                        table_rows=counted.totals["converged"],
                    )
                    for how in ("left_semi", "left_anti")
                )
                final_pairs.append(settled)
                unfinished = f"command = 'ded_reduce' AND accum > 0 AND loop_counter = {done.number}"
                running = counted.frame.filter(unfinished).select("graph")
                done = replace(done, pairs=done.pairs.subset(remaining))
            stretch_input, uncounted = done.pairs, {}
        # The log's clock stands still during this bookkeeping, so that no step is charged for it.
        stopped += datetime.now(UTC) - done.ended_at

    return GraphSetTrace(
        create_local_df(edges.sparkSession, log, f"{TRACE_SCHEMA}, hub_rows BIGINT"),
        reduce(DataFrame.unionByName, counts),
        reduce(DataFrame.unionByName, final_pairs, done.pairs.frame).drop("new_copies"),
    )


def _advance_full_iteration(
    method: Propagation, previous: Iteration
) -> tuple[Iteration, list[Step]]:
    done = method.advance(previous)
    return done, [get_final_step(done)]


def _zero_count_rows(graphs: DataFrame, steps: Iterable[tuple[int, str]]) -> DataFrame:
    """A row without pairs for each graph and each iteration and command in ``steps``."""
    listed = ", ".join(
        f"struct({number} AS loop_counter, '{command}' AS command)"
        for number, command in steps
    )
    return graphs.selectExpr(
        "graph", f"inline(array({listed}))", "0L AS accum", "0L AS length"
    )


def _count_per_graph(
    steps: Mapping[tuple[int, str], Step], graphs: DataFrame
) -> DataFrame:
    """The counts of a few iterations. Once a graph has converged its pairs only repeat."""
    amounts = [
        step.table.frame.selectExpr("graph", str(number), f"'{command}'", *step.amounts)
        for (number, command), step in steps.items()
    ]
    return (
        reduce(DataFrame.union, amounts, _zero_count_rows(graphs, steps))
        .groupBy("graph", "loop_counter", "command")
        .agg(F.expr("sum(accum) AS accum"), F.expr("sum(length) AS length"))
        .selectExpr(
            "*",
            f"min(if({_CONVERGED_CONDITION}, loop_counter, NULL)) OVER (PARTITION BY graph) AS last",
        )
        .filter("last IS NULL OR loop_counter <= last")
        .drop("last")
    )
