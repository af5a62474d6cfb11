"""Run time breakdowns by setting, iteration and step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.text import parse_density_from_name
from linkscope.functions.time import MICROS_PER_SECOND, sum_seconds
from linkscope.operators.joins import null_safe_join
from linkscope.operators.runs.durations import (
    SETTING_KEY,
    get_elapsed_steps,
    build_run_summaries,
    compute_step_deltas,
    with_graph_size,
)
from linkscope.sources.run_logs import step_order

# The iteration phase that a command belongs to: "it" (propagate) or "ded" (deduplicate).
PHASE = "substring_index(command, '_', 1)"
IS_GROUPING = "command IN ('it_groupby', 'ded_groupby')"


def get_graph_params(steps: DataFrame, graph_sizes: DataFrame) -> DataFrame:
    """Return each input file's run count, the density parsed from its name, and its graph size."""
    run_counts = steps.groupBy("filename").agg(F.expr("count(DISTINCT run_id) AS runs"))
    return (
        with_graph_size(run_counts, graph_sizes, "left")
        .withColumn("edges_per_node", parse_density_from_name("filename"))
        .selectExpr(
            *run_counts.columns,
            "graph_name",
            "edges_per_node",
            "2L * edges_per_node AS mean_degree",
            "nodes",
            "edges",
        )
    )


def compute_run_totals(steps: DataFrame, by: Sequence[str] = SETTING_KEY) -> DataFrame:
    """Compute run count, total and mean seconds per setting, taking each run's setting from its last row."""
    return (
        build_run_summaries(steps)
        .groupBy(*by)
        .agg(F.expr("count(*) AS runs"), sum_seconds("micros").alias("total_seconds"))
        .selectExpr("*", "total_seconds / runs AS mean_seconds")
    )


def compute_seconds_per_run(
    elapsed_steps: DataFrame, by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Aggregate each group of timed steps into ``runs``, ``total_seconds`` and mean ``seconds`` per run."""
    run_count = F.count_distinct("run_id")
    return elapsed_steps.groupBy(*by).agg(
        run_count.alias("runs"),
        sum_seconds("micros").alias("total_seconds"),
        sum_seconds("micros", per=run_count).alias("seconds"),
        *map(F.expr, extra_aggs),
    )


def profile_iterations(steps: DataFrame, by: Sequence[str] = SETTING_KEY) -> DataFrame:
    """Compute the duration and maximum number of output ``pairs`` per setting and iteration."""
    elapsed_steps = get_elapsed_steps(
        steps, *by, "loop_counter", "command", "length"
    ).filter("loop_counter > 0")
    max_pairs = "max(if(command = 'ded_reduce', length, NULL)) AS pairs"
    profile = compute_seconds_per_run(elapsed_steps, [*by, "loop_counter"], max_pairs)
    return profile.withColumnRenamed("seconds", "mean_seconds")


def step_profile(
    steps: DataFrame, by: Sequence[str] = ("study_id", "filename", "algo_type")
) -> DataFrame:
    """Compute total and mean seconds per command, with its ``step_order`` within an iteration."""
    return (
        get_elapsed_steps(steps, *by, "command")
        .filter("command != 'start'")
        .groupBy(*by, "command")
        .agg(
            step_order().alias("step_order"),
            F.expr("count(*) AS steps"),
            sum_seconds("micros").alias("total_seconds"),
        )
        .selectExpr("*", "total_seconds / steps AS mean_seconds")
    )


def average_replicates(steps: DataFrame, by: Sequence[str] = SETTING_KEY) -> DataFrame:
    """Compute ``mean_seconds`` per iteration and command across repeated runs."""
    keys = [*by, "loop_counter", "command"]
    sample_count = F.count("*")
    return (
        get_elapsed_steps(steps, *keys)
        .groupBy(*keys)
        .agg(
            sample_count.alias("samples"),
            sum_seconds("micros", per=sample_count).alias("mean_seconds"),
        )
    )


def compute_seconds_by_density(steps: DataFrame) -> DataFrame:
    """Sum mean step durations across iterations into ``seconds`` per study, density and command."""
    return (
        average_replicates(steps, ["study_id", "edge_per_node"])
        .filter("edge_per_node IS NOT NULL")
        .groupBy("study_id", "command", "edge_per_node")
        .agg(F.expr("sum(mean_seconds) AS seconds"))
    )


def pivot_densities(totals: DataFrame, densities: Sequence[int]) -> DataFrame:
    """Pivot :func:`compute_seconds_by_density` output into an ``edge_<n>`` column for each of ``densities``."""
    pivot_exprs = [
        F.expr(f"sum(if(edge_per_node = {n}, seconds, NULL)) AS edge_{n}")
        for n in densities
    ]
    filtered = totals.filter(F.col("edge_per_node").isin(*densities))
    return filtered.groupBy("study_id", "command").agg(*pivot_exprs)


def shuffle_cardinality(steps: DataFrame) -> DataFrame:
    """Return each grouping step's duration in ``seconds`` and its input and output row counts.

    The input row count is the ``length`` of the first map step of the same run, iteration and phase.
    """
    keys = ["run_id", "loop_counter", "phase"]
    input_counts = (
        steps.filter("command IN ('it_map', 'ded_map')")
        .selectExpr("*", f"{PHASE} AS phase")
        .groupBy(*keys)
        .agg(F.expr("min_by(length, step_no) AS rows_in"))
    )
    grouping_steps = compute_step_deltas(
        steps, "loop_counter", "command", "length"
    ).filter(IS_GROUPING)
    return null_safe_join(
        grouping_steps.selectExpr("*", f"{PHASE} AS phase"), input_counts, keys, "left"
    ).selectExpr(
        "run_id",
        "step_no",
        "loop_counter",
        "phase",
        f"micros / {MICROS_PER_SECOND}d AS seconds",
        "rows_in",
        "length AS rows_out",
    )
