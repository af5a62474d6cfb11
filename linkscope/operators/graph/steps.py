"""Run a propagation iteration as six separately materialized and timed steps.

A normal iteration fuses these steps. Running them separately is slower, but useful for profiling.
Each row stores its multiplicity in ``copies``, so duplicate edges are counted without being expanded.
"""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.graph import reducers
from linkscope.operators.graph.convergence import NotConvergedError
from linkscope.operators.graph.propagation import Iteration, Propagation
from linkscope.sources.run_logs import STEPS
from linkscope.storage.scratch import Stored, store


class Step(NamedTuple):
    """A step's output ``table``, metrics and end time.

    ``accum`` is the new pair count and ``length`` is the row count. They are the sums of the two SQL
    expressions in ``amounts``.
    """

    command: str
    table: Stored
    amounts: tuple[str, str]
    accum: int
    length: int
    ended_at: datetime


def get_final_step(iteration: Iteration) -> Step:
    """Return the last step of an iteration, whose table holds the deduplicated pairs."""
    return Step(
        "ded_reduce",
        iteration.pairs,
        ("new_copies", "1L"),
        iteration.new_pairs,
        iteration.pairs.rows,
        iteration.ended_at,
    )


def advance_by_steps(
    method: Propagation, previous: Iteration
) -> tuple[Iteration, list[Step]]:
    """Run the iteration after ``previous`` step by step, and return it with its steps."""
    by, steps = list(method.by), []

    def run_step(
        command: str, df: DataFrame, accum_sql: str, length_sql: str
    ) -> Stored:
        table = store(
            df,
            accum=f"coalesce(sum({accum_sql}), 0)",
            length=f"coalesce(sum({length_sql}), 0)",
        )
        steps.append(
            Step(
                command,
                table,
                (accum_sql, length_sql),
                ended_at=datetime.now(UTC),
                **table.totals,
            )
        )
        return table

    neighbors = run_step(
        "it_map",
        reducers.explode_neighbors_with_counts(previous.counted_pairs, by),
        "0L",
        "copies",
    )
    list_neighbors, join_neighbors = reducers.route_neighbors(
        neighbors.frame, by, method.reducer, neighbors.rows
    )
    grouped = run_step(
        "it_groupby",
        _group_neighbors(list_neighbors, join_neighbors, by, method.reducer),
        "0L",
        "1L",
    )
    emitted = run_step(
        "it_reduce",
        _reduce_neighbors(grouped, join_neighbors, by),
        "new_copies",
        "copies",
    )
    keyed_df = emitted.frame.selectExpr(
        *by, "struct(src, dst) AS pair", "copies", "new_copies"
    )
    keyed = run_step("ded_map", keyed_df, "new_copies", "copies")
    merged = run_step(
        "ded_groupby",
        method.merge_copies(previous, keyed.frame, ["pair"]),
        "new_copies",
        "1L",
    )
    current = method.close(previous, merged.frame.select(*by, "pair.*", "new_copies"))
    return current, [*steps, get_final_step(current)]


def advance_with_metrics(
    method: Propagation, previous: Iteration
) -> tuple[Iteration, list[tuple]]:
    """Run the next iteration and return it with each step's command, end time, new pair count and row count.

    Tasks record counts and timings as they run, which avoids five intermediate tables on large graphs.
    Steps overlap across tasks, so the iteration's wall time is split in proportion to each step's task time.
    """
    started_at = datetime.now(UTC)
    metric_exprs = {
        f"{metric}_{command}": f"coalesce(sum(if(reading.command = '{command}', reading.{metric}, 0)), 0)"
        for metric in ("length", "nanos")
        for command in STEPS
    }
    if previous.number >= method.max_iterations:
        raise NotConvergedError(method.max_iterations)
    table = store(method.in_lanes(previous), new_pairs="coalesce(sum(new_copies), 0)")
    metrics = (
        table.frame.filter("src IS NULL")
        .selectExpr(*(f"{sql} AS {name}" for name, sql in metric_exprs.items()))
        .first()
    )
    pairs = replace(
        table,
        frame=table.frame.filter("src IS NOT NULL").drop("reading"),
        rows=metrics["length_ded_reduce"],
    )
    current = Iteration(
        previous.number + 1, pairs, min(previous.most_emitters, pairs.rows)
    )
    cumulative_nanos = list(
        accumulate(1 + metrics[f"nanos_{command}"] for command in STEPS)
    )
    end_times = [
        started_at + (current.ended_at - started_at) * (nanos / cumulative_nanos[-1])
        for nanos in cumulative_nanos
    ]
    new_pairs = [
        0 if i < STEPS.index("it_reduce") else current.new_pairs
        for i in range(len(STEPS))
    ]
    return current, list(
        zip(
            STEPS,
            end_times,
            new_pairs,
            (metrics[f"length_{command}"] for command in STEPS),
        )
    )


def _group_neighbors(
    list_neighbors: DataFrame | None,
    join_neighbors: DataFrame | None,
    by: list[str],
    reducer: str,
) -> DataFrame:
    """Aggregate each node's ``min_neighbor``, plus its neighbor ``list`` unless it uses the join path."""
    parts = []
    if list_neighbors is not None:
        parts.append(
            reducers.collect_neighbors(list_neighbors, by, in_order=reducer == "sorted")
        )
    if join_neighbors is not None:
        parts.append(
            join_neighbors.groupBy(*by, "node").agg(
                F.expr("min(neighbor) AS min_neighbor")
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def _reduce_neighbors(
    grouped: Stored, join_neighbors: DataFrame | None, by: list[str]
) -> DataFrame:
    emitters = grouped.frame.filter("min_neighbor < node")
    parts = []
    if "list" in emitters.columns:
        parts.append(reducers.emit_pairs(emitters.selectExpr("*", "inline(list)"), by))
    if join_neighbors is not None:
        parts.append(
            reducers.emit_by_join(
                join_neighbors, by, emitters.drop("list"), grouped.rows
            )
        )
    return reduce(DataFrame.union, parts)
