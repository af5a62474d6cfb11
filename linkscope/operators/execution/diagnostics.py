"""Performance diagnostics for Spark applications: input costs, stragglers, idle cores and critical paths."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.time import MICROS_PER_SECOND, micros_between, sum_seconds
from linkscope.operators.joins import null_safe_join
from linkscope.operators.ordering import (
    with_preceding_max,
    with_running_totals,
    with_range_slices,
)
from linkscope.operators.paths import compute_shortest_distances
from linkscope.storage.scratch import save

_STAGE_KEY = ["app_id", "stage_id"]
_JOB_KEY = ["app_id", "job_id"]

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def get_task_durations(tasks: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated tasks with the given ``columns`` and their duration in ``micros``."""
    micros = micros_between("launch_time", "finish_time").alias("micros")
    return tasks.select("app_id", "task_id", *columns, micros).distinct()


def get_stage_details(
    jobs: DataFrame, stages: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return each stage attempt with its job's description and input, and its stage's task count."""
    attempts = stages.select(
        *_STAGE_KEY,
        "job_id",
        "attempt_id",
        "parent_ids",
        "details",
        "failure_reason",
        "submission_time",
        "completion_time",
    ).distinct()
    job_details = jobs.select(*_JOB_KEY, "description", "filename").distinct()
    task_counts = tasks.groupBy(*_STAGE_KEY).agg(
        F.expr("count(DISTINCT task_id) AS tasks")
    )
    return null_safe_join(
        null_safe_join(attempts, job_details, _JOB_KEY, "left"),
        task_counts,
        _STAGE_KEY,
        "left",
    ).fillna({"tasks": 0})


def compute_input_costs(
    jobs: DataFrame, stages: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Sum job time, task time and time spent on failed or killed tasks per input, across all applications."""
    micros = micros_between("submission_time", "completion_time").alias("micros")
    jobs = jobs.select(*_JOB_KEY, "filename", micros).distinct()
    job_costs = jobs.groupBy("filename").agg(
        F.expr("count(DISTINCT app_id) AS apps"),
        F.expr("count(*) AS jobs"),
        sum_seconds("micros").alias("job_seconds"),
    )
    stage_inputs = (
        null_safe_join(stages.select(*_JOB_KEY, "stage_id"), jobs, _JOB_KEY)
        .select(*_STAGE_KEY, "filename")
        .distinct()
    )
    task_costs = (
        null_safe_join(
            get_task_durations(tasks, "stage_id", "failed", "killed"),
            stage_inputs,
            _STAGE_KEY,
        )
        .groupBy("filename")
        .agg(
            F.expr("count(*) AS tasks"),
            sum_seconds("micros").alias("task_seconds"),
            sum_seconds(F.expr("if(failed OR killed, micros, 0)")).alias(
                "wasted_seconds"
            ),
        )
    )
    return null_safe_join(job_costs, task_costs, ["filename"], "left").fillna(0)


def compute_stage_skew(tasks: DataFrame) -> DataFrame:
    """Compute each stage's skew as the ratio of the maximum to the median successful task duration.

    The exact median is computed from a duration histogram to avoid collecting a stage into one partition.
    """
    histogram = with_range_slices(
        get_task_durations(tasks.filter("NOT (failed OR killed)"), "stage_id")
        .groupBy(*_STAGE_KEY, "micros")
        .agg(F.expr("count(*) AS equal"), F.expr("min(task_id) AS task_id")),
        _STAGE_KEY,
        ["micros"],
    )
    stage_stats = histogram.groupBy(*_STAGE_KEY).agg(
        F.expr("sum(equal) AS tasks"),
        F.expr(f"max(micros) / {MICROS_PER_SECOND}d AS max_seconds"),
        F.expr("max_by(task_id, micros) AS slowest_task"),
    )
    cumulative_counts = with_running_totals(
        histogram, _STAGE_KEY, ["micros"], up_to="equal"
    )
    median_bins = null_safe_join(cumulative_counts, stage_stats, _STAGE_KEY).filter(
        "2 * (up_to - equal) <= tasks AND tasks <= 2 * up_to"
    )
    return (
        median_bins.groupBy(*stage_stats.columns)
        .agg(F.expr(f"avg(micros) / {MICROS_PER_SECOND}d AS median_seconds"))
        .selectExpr(
            *_STAGE_KEY,
            "tasks",
            "median_seconds",
            "max_seconds",
            "slowest_task",
            "try_divide(max_seconds, median_seconds) AS skew",
        )
    )


def compute_peak_concurrency(tasks: DataFrame) -> DataFrame:
    """Compute each application's peak task concurrency, when it first occurred, and the mean while busy.

    A task runs over the half-open interval ``[launch_time, finish_time)``.
    """
    deltas = (
        tasks.filter("launch_time < finish_time")
        .select("app_id", "task_id", "launch_time", "finish_time")
        .distinct()
        .selectExpr(
            "app_id", "stack(2, launch_time, 1, finish_time, -1) AS (instant, change)"
        )
        .groupBy("app_id", "instant")
        .agg(F.expr("sum(change) AS change"))
    )
    sliced_deltas = with_range_slices(deltas, ["app_id"], ["instant"])
    concurrency = with_running_totals(
        sliced_deltas, ["app_id"], ["instant"], running="change"
    )

    timestamp_sql = "CAST(unix_micros(instant) AS DECIMAL(19, 0))"
    busy_micros_sql = f"double({_busy_time_sql(timestamp_sql)})"
    return concurrency.groupBy("app_id").agg(
        F.expr("max(running) AS peak_tasks"),
        F.expr("min_by(instant, (-running, instant)) AS peak_at"),
        F.expr(f"{busy_micros_sql} / {MICROS_PER_SECOND}d AS busy_seconds"),
        F.expr(
            f"double(-sum({timestamp_sql} * change)) / {busy_micros_sql} AS mean_tasks"
        ),
    )


def compute_job_wait_times(
    jobs: DataFrame, stages: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Compute each job's duration, busy time (at least one task running), idle time and preceding gap.

    Overlapping task time is counted once, and a shared stage counts toward each of its jobs. The gap is measured
    from the latest completion among the application's earlier jobs. Negative durations are clamped to 0.
    """
    job_intervals = jobs.selectExpr(
        *_JOB_KEY,
        "unix_micros(submission_time) AS opened",
        "unix_micros(completion_time) AS closed",
    )
    order_by = ["opened", "job_id"]
    job_intervals = with_range_slices(job_intervals.distinct(), ["app_id"], order_by)
    job_stages = null_safe_join(
        stages.select(*_JOB_KEY, "stage_id").distinct(), job_intervals, _JOB_KEY
    )
    deltas = (
        null_safe_join(
            tasks.select(*_STAGE_KEY, "launch_time", "finish_time"),
            job_stages,
            _STAGE_KEY,
        )
        .withColumn("start", F.expr("greatest(unix_micros(launch_time), opened)"))
        .withColumn("stop", F.expr("least(unix_micros(finish_time), closed)"))
        .filter("start < stop")
        .selectExpr(*_JOB_KEY, "stack(2, start, 1, stop, -1) AS (instant, change)")
        .groupBy(*_JOB_KEY, "instant")
        .agg(F.expr("sum(change) AS change"))
    )
    concurrency = with_running_totals(
        with_range_slices(deltas, _JOB_KEY, ["instant"]),
        _JOB_KEY,
        ["instant"],
        running="change",
    )
    busy_times = concurrency.groupBy(*_JOB_KEY).agg(
        F.expr(f"bigint({_busy_time_sql('instant')}) AS busy")
    )
    micros_exprs = {
        "seconds": "greatest(closed - opened, 0)",
        "busy_seconds": "coalesce(busy, 0)",
        "idle_seconds": "greatest(closed - opened, 0) - coalesce(busy, 0)",
        "gap_seconds": "if(opened < latest, 0, opened - latest)",
    }
    return (
        with_preceding_max(job_intervals, ["app_id"], order_by, "closed", "latest")
        .join(busy_times, _JOB_KEY, "left")
        .selectExpr(
            *_JOB_KEY,
            *(
                f"({sql}) / {MICROS_PER_SECOND}d AS {name}"
                for name, sql in micros_exprs.items()
            ),
        )
    )


def compute_job_totals(
    tables: Mapping[str, DataFrame], within: Sequence[str]
) -> DataFrame:
    """Return ``jobs`` with per-job totals from the ``stages``, ``tasks``, ``accumulables`` and ``rdds`` tables.

    The ``within`` columns scope the ids and are part of every join key. Each table is pre-aggregated
    before it is joined, so even a stage with many tasks contributes a single row.
    """
    stage_key = [*within, "stage_id"]
    task_key = [*within, "task_id"]
    accumulable_counts = (
        tables["accumulables"]
        .groupBy(*task_key)
        .agg(F.expr("count(*) AS accumulables"))
    )
    task_measures = {
        "tasks": F.expr("count(*)"),
        "failed_tasks": F.expr("count_if(failed)"),
        "task_seconds": sum_seconds(micros_between("launch_time", "finish_time")),
        "accumulables": F.expr("sum(accumulables)"),
    }
    rdd_measures = {
        "rdds": F.expr("count(*)"),
        "memory_rdds": F.expr("count_if(use_memory)"),
    }
    job_stages = (
        tables["stages"].groupBy(*stage_key, "job_id").agg(F.expr("count(*) AS stages"))
    )
    for df, measures in (
        (tables["tasks"].join(accumulable_counts, task_key, "left"), task_measures),
        (tables["rdds"], rdd_measures),
    ):
        stage_totals = df.groupBy(*stage_key).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
        job_stages = job_stages.join(stage_totals, stage_key, "left")
    measure_names = ["stages", *task_measures, *rdd_measures]
    job_totals = job_stages.groupBy(*within, "job_id").agg(
        *(F.sum(name).alias(name) for name in measure_names)
    )
    return (
        tables["jobs"]
        .join(job_totals, [*within, "job_id"], "left")
        .select(
            *_JOB_KEY,
            "filename",
            "submission_time",
            "duration",
            "stage_ids",
            "job_result",
            *measure_names,
        )
        .fillna(0, measure_names)
    )


def aggregate_job_metrics(
    stages: DataFrame, accumulables: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Return the ``name``, number of reporting ``tasks`` and ``total`` of updates per job and accumulable.

    A task is counted once for each job that includes its stage. Non-integer updates are excluded from the total,
    which is null if it overflows BIGINT. The ``within`` columns scope the ids and are part of the join key.
    """
    stage_key = [*within, "stage_id"]
    name_expr = F.expr("min(nullif(name, '')) AS name")
    stage_totals = (
        accumulables.dropna(subset=["stage_id", "task_id", "accumulable_id"])
        .groupBy(*stage_key, "accumulable_id", "task_id")
        .agg(name_expr, F.expr("CAST(max(update_number) AS DECIMAL(19, 0)) AS total"))
        .groupBy(*stage_key, "accumulable_id")
        .agg(name_expr, F.expr("count(*) AS tasks"), F.expr("sum(total) AS total"))
    )
    return (
        null_safe_join(
            stages.select(*stage_key, "job_id").dropna().distinct(),
            stage_totals,
            stage_key,
        )
        .groupBy(*within, "job_id", "accumulable_id")
        .agg(
            name_expr,
            F.expr("sum(tasks) AS tasks"),
            F.expr("try_cast(sum(total) AS BIGINT) AS total"),
        )
    )


def compute_critical_paths(stages: DataFrame) -> DataFrame:
    """Compute each job's total stage time and the duration of the critical path through its stage DAG.

    A stage's weight is the sum of its attempt durations, with null or negative durations treated as 0.
    """
    micros = F.greatest(micros_between("submission_time", "completion_time"), F.lit(0))
    weights = save(
        stages.select(*_JOB_KEY, "stage_id", "attempt_id", micros.alias("micros"))
        .distinct()
        .groupBy(*_JOB_KEY, F.expr("stage_id AS node"))
        .agg(F.expr("-sum(micros) AS distance"))
    )
    # Negating the weights turns the longest path into the shortest path. A path may end at any stage.
    parents = stages.selectExpr(
        *_JOB_KEY, "stage_id AS node", "explode(parent_ids) AS target"
    )
    edges = (
        parents.filter("target < node").distinct().join(weights, [*_JOB_KEY, "node"])
    )
    distances = compute_shortest_distances(
        edges, weights.selectExpr("*", "0L AS target"), _JOB_KEY
    )

    job_totals = weights.groupBy(*_JOB_KEY).agg(
        F.expr("count(*) AS stages"),
        sum_seconds(-F.col("distance")).alias("stage_seconds"),
    )
    critical_seconds = F.expr(
        f"-min(distance) / {MICROS_PER_SECOND}d AS critical_seconds"
    )
    return job_totals.join(distances.groupBy(*_JOB_KEY).agg(critical_seconds), _JOB_KEY)


def estimate_host_quantiles(tasks: DataFrame) -> DataFrame:
    """Estimate the ``p50``, ``p90`` and ``p99`` duration of successful tasks per host, in seconds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx_quantiles = F.percentile_approx(
        "micros", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        get_task_durations(tasks.filter("NOT (failed OR killed)"), "host")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS tasks"),
            *(
                (approx_quantiles[index] / MICROS_PER_SECOND).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def _busy_time_sql(timestamp_sql: str) -> str:
    """Build a SQL aggregate for the total time with ``running`` above 0, given its ``change`` at each timestamp.

    Each busy interval adds its end time and subtracts its start time, which avoids looking up the next row.
    """
    return f"sum(CAST({timestamp_sql} AS DECIMAL(19, 0)) * (int(running = 0) - int(running = change)))"
