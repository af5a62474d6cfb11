"""Data quality checks for individual run logs and consistency checks across runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.text import base_name
from linkscope.operators.joins import null_safe_join
from linkscope.operators.runs.durations import build_run_summaries, compute_step_deltas


def audit_runs(steps: DataFrame) -> DataFrame:
    """Report each run's convergence status, peak pair count and log quality issues."""
    step_deltas = compute_step_deltas(
        steps, "algo_type", "loop_counter", "command", "accum", "length"
    )
    completeness = {
        "steps": "count(*)",
        "repeated_rows": "sum(repeats)",
        "missing_steps": "bigint(max(step_no)) - min(step_no) + 1 - count(*)",
    }
    diagnostics = {
        "rounds": "max(loop_counter)",
        "peak_pairs": "max(if(command = 'ded_reduce', length, NULL))",
        "backward_steps": "count_if(micros < 0)",
        "broken_clock": "min(end_of_command) < TIMESTAMP_LTZ '1971-01-01 00:00:00Z'",
        "mixed_labels": "(min(algo_type) != max(algo_type)) IS TRUE",
    }
    checks = [f"{sql} AS {name}" for name, sql in (completeness | diagnostics).items()]
    return build_run_summaries(step_deltas, *checks).select(
        "run_id", *completeness, "has_start", "converged", *diagnostics
    )


def compute_trace_agreement(steps: DataFrame) -> DataFrame:
    """Find the most common pair count per graph and iteration, and report the runs that differ from it.

    Each run contributes only its first logged count. Ties resolve to the smallest count.
    """
    keys = ["graph_name", "loop_counter"]
    frequencies = (
        steps.filter("command = 'ded_reduce' AND length IS NOT NULL")
        .groupBy(base_name("filename").alias("graph_name"), "loop_counter", "run_id")
        .agg(F.expr("min_by(length, step_no) AS length"))
        .groupBy(*keys, "length")
        .agg(F.expr("count(*) AS votes"), F.expr("min(run_id) AS first_run"))
    )
    modes = frequencies.groupBy(*keys).agg(
        F.expr("min_by(length, (-votes, length)) AS usual_length")
    )
    return (
        null_safe_join(frequencies, modes, keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(votes) AS runs"),
            F.expr("count(*) AS lengths"),
            F.expr("min(usual_length) AS usual_length"),
            F.expr("sum(if(length != usual_length, votes, 0)) AS dissenting_runs"),
            F.expr(
                "min(if(length != usual_length, first_run, NULL)) AS first_dissenter"
            ),
        )
    )
