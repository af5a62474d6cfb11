"""Run propagation on many graphs at once, with per-graph timing.

Graphs that run together share every Spark job, so job durations cannot be attributed to a single graph.
Instead, tasks run and time each step for one graph at a time. Shuffle time is shared overhead and is
not attributed to any graph.

Large graphs are bucketed across tasks, one iteration at a time. A small graph would only be shuffled
from one single task to another, so it iterates locally for as long as it remains small.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.limits import TASK_ROWS
from linkscope.operators.batches import columns_to_numpy, map_groups, iter_groups
from linkscope.operators.graph.convergence import NotConvergedError
from linkscope.operators.graph.lanes import (
    RESULT_SCHEMA,
    iterate_in_buckets,
    build_result_rows,
)
from linkscope.operators.graph.pair_arrays import (
    StepMetrics,
    symmetrize_pairs,
    dedup_pair_arrays,
    propagate_pairs,
)
from linkscope.operators.graph.propagation import Propagation
from linkscope.operators.graph.traces import GraphNumbers, Trace
from linkscope.operators.joins import lookup_join
from linkscope.sources.run_logs import STEPS
from linkscope.storage.scratch import Stored, save, store

# Local iteration stops once a graph's pair count exceeds this multiple of the small-graph threshold.
_MAX_GROWTH_FACTOR = 4


def meter_graphs(
    edges: DataFrame,
    graphs: DataFrame,
    method: Propagation = Propagation(),
    steps: bool = False,
) -> Trace:
    """Run all ``graphs`` to convergence, logging counts and ``seconds`` per iteration, or per step if ``steps`` is set.

    ``graphs`` has one row per graph, with the key columns that identify it in ``edges``. A graph's
    ``end_of_command`` is the run's start time plus that graph's own cumulative processing time.
    """
    graph_numbers = GraphNumbers.of(graphs)
    started_at = datetime.now(UTC)
    pairs = replace(method, by=["graph"]).start(graph_numbers.numbered(edges)).pairs
    most_pairs = TASK_ROWS.of(edges.sparkSession) // 2
    state_aggs = {
        "going": "count_if(accum > 0)",
        "small": f"count_if(accum > 0 AND count <= {most_pairs})",
        "in_lanes": f"sum(if(accum > 0 AND count > {most_pairs}, count, 0))",
        "needed": "coalesce(max(loop_counter + int(accum > 0)), 1)",
    }
    graph_sizes = graph_numbers.table.frame.join(
        pairs.frame.groupBy("graph").count(), "graph", "left"
    )
    state = store(
        graph_sizes.selectExpr(
            "graph", "0 AS loop_counter", "1L AS accum", "nvl(count, 0) AS count"
        ),
        **state_aggs,
    )
    metric_dfs, final_pairs = [], []
    while state.totals["needed"] <= method.max_iterations and (
        not metric_dfs or state.totals["going"]
    ):
        result = store(_advance_graphs(pairs, state, method, most_pairs))
        pairs.discard()
        metric_dfs.append(save(_totals(result.frame, state.frame.filter("accum > 0"))))
        pairs = replace(
            result,
            frame=result.frame.filter("src IS NOT NULL").selectExpr(
                "graph", "src", "dst", "1L copies"
            ),
        )
        state = store(metric_dfs[-1].filter("is_latest").drop("steps"), **state_aggs)
        if state.totals["going"] < state.rows or not state.rows:
            converged = state.frame.filter("accum = 0").select("graph")
            final_pairs.append(
                save(
                    lookup_join(
                        pairs.frame,
                        converged,
                        ["graph"],
                        "left_semi",
                        table_rows=state.rows,
                    )
                )
            )
    pairs.discard()
    if state.totals["needed"] > method.max_iterations:
        raise NotConvergedError(method.max_iterations)
    log = _metrics_to_log(reduce(DataFrame.union, metric_dfs), started_at, steps)
    return Trace(
        graph_numbers.named(save(log)),
        graph_numbers.named(reduce(DataFrame.union, final_pairs).drop("copies")),
    )


def _advance_graphs(
    pairs: Stored, state: Stored, method: Propagation, most_pairs: int
) -> DataFrame:
    """Advance the unconverged graphs by one or more iterations, returning their pairs and per-step metric rows."""

    def select_active_pairs(size_predicate: str) -> DataFrame:
        active_graphs = state.frame.filter(f"accum > 0 AND {size_predicate}").select(
            "graph"
        )
        return lookup_join(
            pairs.frame,
            active_graphs,
            ["graph"],
            "left_semi",
            table_rows=state.rows,
            key_counts=state.frame,
        )

    results = []
    how = {"reducer": method.reducer, "merge": method.dedup == "distinct"}
    if rows := state.totals["in_lanes"]:
        large_graph_pairs = Stored(
            select_active_pairs(f"count > {most_pairs}"), rows, {}
        )
        results.append(iterate_in_buckets(large_graph_pairs, ["graph"], **how))
    if state.totals["small"] or not results:
        iterate_fn = partial(
            _iterate_locally,
            most_pairs=_MAX_GROWTH_FACTOR * most_pairs,
            iterations=method.max_iterations,
            **how,
        )
        results.append(
            map_groups(
                select_active_pairs(f"count <= {most_pairs}"),
                ["graph"],
                iterate_fn,
                f"graph BIGINT, {RESULT_SCHEMA}",
            )
        )
    return reduce(DataFrame.union, results)


def _iterate_locally(
    batch: pa.RecordBatch, most_pairs: int, iterations: int, **how: str | bool
) -> Iterator[pa.RecordBatch]:
    """Iterate on each graph in ``batch`` until it converges, exceeds ``most_pairs`` or reaches ``iterations``."""
    results = []
    for graph_batch in iter_groups(batch, "graph"):
        (src, dst, copies), metric_records = (
            columns_to_numpy(graph_batch, "src", "dst", "copies"),
            [],
        )
        for iteration_offset in range(1, iterations + 1):
            symmetric_pairs = symmetrize_pairs(
                metrics := StepMetrics(iteration_offset), src, dst, copies
            )
            emitted = propagate_pairs(
                metrics, *symmetric_pairs, symmetric_pairs[1], **how
            )
            src, dst, new_copies = dedup_pair_arrays(metrics, *emitted)
            copies = np.ones_like(src)
            metric_records += metrics.readings
            if len(src) > most_pairs or not new_copies.any():
                break
        results += build_result_rows(
            graph_batch.select(["graph"]), (src, dst, new_copies), metric_records
        )
    yield pa.concat_batches(results)


def _totals(rows: DataFrame, graphs: DataFrame) -> DataFrame:
    """Aggregate metrics per graph and new iteration: new pairs, the ``count`` of remaining pairs, and ``steps``."""

    def step_sum_sql(metric: str, command: str) -> str:
        return f"sum(if(command <=> '{command}', {metric}, 0))"

    step_structs = (
        f"struct({step_sum_sql('length', step)} AS length, {step_sum_sql('nanos', step)} AS nanos)"
        for step in STEPS
    )
    return (
        rows.filter("src IS NULL")
        .select("graph", "reading.*")
        .unionByName(
            graphs.selectExpr("graph", "1 AS ahead", "loop_counter AS before"),
            allowMissingColumns=True,
        )
        .repartition("graph")
        .groupBy("graph", "ahead")
        .agg(
            F.expr("max(before) AS before"),
            F.expr(f"{step_sum_sql('accum', 'it_reduce')} AS accum"),
            F.expr(f"{step_sum_sql('length', 'ded_reduce')} AS count"),
            F.expr(f"array({', '.join(step_structs)}) AS steps"),
        )
        .withColumn(
            "loop_counter", F.expr("ahead + max(before) OVER (PARTITION BY graph)")
        )
        .withColumn("is_latest", F.expr("ahead = max(ahead) OVER (PARTITION BY graph)"))
        .drop("ahead", "before")
    )


def _metrics_to_log(
    metrics_df: DataFrame, started_at: datetime, by_step: bool
) -> DataFrame:
    if by_step:
        rows = metrics_df.selectExpr(
            "*", "posexplode(steps) AS (nth, step)"
        ).selectExpr(
            "graph",
            "loop_counter",
            "nth",
            f"if(nth < {STEPS.index('it_reduce')}, 0, accum) AS accum",
            "step.*",
        )
    else:
        total_nanos_sql = (
            "aggregate(steps.nanos, 0L, (total, each) -> total + each) AS nanos"
        )
        last_step_sql = f"{len(STEPS) - 1} AS nth"
        rows = metrics_df.selectExpr(
            "graph",
            "loop_counter",
            last_step_sql,
            "accum",
            "count AS length",
            total_nanos_sql,
        )
    start_rows = metrics_df.filter("loop_counter = 1").selectExpr(
        "graph", "0", "-1", "0", "0", "0"
    )
    # Logs have microsecond precision, so add one microsecond per row to keep a run's timestamps unique.
    elapsed_micros = F.expr(
        "sum(1 + nanos div 1000) OVER (PARTITION BY graph ORDER BY loop_counter, nth)"
    )
    return rows.union(start_rows).select(
        "graph",
        "loop_counter",
        F.expr(f"coalesce(get(array{STEPS}, nth), 'start') AS command"),
        F.timestamp_micros(F.unix_micros(F.lit(started_at)) + elapsed_micros).alias(
            "end_of_command"
        ),
        "accum",
        "length",
        F.expr("nanos / 1e9 AS seconds"),
    )
