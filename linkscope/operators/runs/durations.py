"""Derive step and run durations from the end times in run logs. Duplicate rows are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.text import base_name
from linkscope.functions.time import MICROS_PER_SECOND, micros_between
from linkscope.operators.joins import null_safe_join
from linkscope.operators.ordering import with_previous

# Columns that identify a run's configuration.
SETTING_KEY = ("study_id", "filename", "algo_type", "edge_per_node", "nb_cores")


def compute_step_deltas(
    steps: DataFrame, *columns: str, previous: Sequence[str] = ()
) -> DataFrame:
    """Return each step with ``columns`` and the ``micros`` elapsed since the previous step of its run.

    ``micros`` is null for a run's first row, so idle time between runs is excluded. A lagged value
    is also added for each column in ``previous``.
    """
    selected = steps.select("run_id", "step_no", "end_of_command", *columns)
    lagged = with_previous(
        selected, ["run_id"], ["step_no"], ["end_of_command", *previous]
    )
    return lagged.withColumn(
        "micros", micros_between("previous_end_of_command", "end_of_command")
    )


def get_elapsed_steps(steps: DataFrame, *columns: str) -> DataFrame:
    """Return the output of :func:`compute_step_deltas` without each run's first row."""
    return compute_step_deltas(steps, *columns).filter("micros IS NOT NULL")


def compute_step_durations(steps: DataFrame) -> DataFrame:
    """Compute each step's duration in ``seconds``, using 0 for a run's first row."""
    return compute_step_deltas(steps, "loop_counter", "command").selectExpr(
        "run_id",
        "step_no",
        "loop_counter",
        "command",
        f"coalesce(micros, 0) / {MICROS_PER_SECOND}d AS seconds",
    )


def build_run_summaries(steps: DataFrame, *extra_aggs: str) -> DataFrame:
    """Summarize each run with its latest values, duration in ``micros``, and start and convergence flags.

    ``extra_aggs`` are additional SQL aggregates over the run's rows. Also supports streaming input.
    """
    latest_cols = (*SETTING_KEY, "loop_counter", "command", "accum", "length")
    end_time_by_step = "unix_micros(end_of_command), step_no"
    aggregates = [
        *(
            f"max_by({name}, step_no) AS {name}"
            for name in latest_cols
            if name in steps.columns
        ),
        f"max_by({end_time_by_step}) - min_by({end_time_by_step}) AS micros",
        "min_by(command = 'start', step_no) AS has_start",
        "max_by(command = 'ded_reduce' AND accum <=> 0, step_no) AS converged",
        *extra_aggs,
    ]
    return steps.groupBy("run_id").agg(*map(F.expr, aggregates))


def with_graph_size(
    df: DataFrame, graph_sizes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Derive ``graph_name`` from ``filename`` and join its ``nodes`` and ``edges`` from ``graph_sizes``."""
    return null_safe_join(
        df.withColumn("graph_name", base_name("filename")),
        graph_sizes,
        ["graph_name"],
        how,
    )


def get_finished_runs(steps: DataFrame, graph_sizes: DataFrame) -> DataFrame:
    """Return runs logged from start to convergence on a graph in ``graph_sizes``, with their ``seconds``."""
    runs = build_run_summaries(steps, "any(command = 'it_map') AS logs_steps").filter(
        "has_start AND converged"
    )
    return with_graph_size(runs, graph_sizes).withColumn(
        "seconds", F.col("micros") / MICROS_PER_SECOND
    )
