"""Compare the algorithm variants that an application ran sequentially on each input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions.time import MICROS_PER_SECOND, micros_between, sum_seconds
from linkscope.operators.joins import null_safe_join
from linkscope.operators.ordering import with_row_numbers
from linkscope.operators.ratios import with_ratio
from linkscope.storage.scratch import save

JobRanges = Mapping[str, tuple[int, int]]

# Inclusive job range of each variant, as offsets from the first job on an input.
VARIANT_RANGES: JobRanges = {"sorted": (0, 5), "min": (6, 11), "zip": (12, 17)}
BASELINE = "sorted"

_INPUT_KEY = ["app_id", "filename"]
_VARIANT_KEY = [*_INPUT_KEY, "variant"]


def variant_for_job(job_number: Column, ranges: JobRanges = VARIANT_RANGES) -> Column:
    """Return the first variant whose range contains ``job_number``, or null if none does."""
    return F.coalesce(
        *(F.when(job_number.between(*bounds), name) for name, bounds in ranges.items())
    )


def label_jobs(jobs: DataFrame, ranges: JobRanges = VARIANT_RANGES) -> DataFrame:
    """Return the jobs that belong to a ``variant``, with their duration in ``micros``.

    Variants are assigned by job id rather than row position, so a missing job does not shift the labels.
    """
    jobs = jobs.filter("filename IS NOT NULL")
    first_jobs = jobs.groupBy(*_INPUT_KEY).agg(F.expr("min(job_id) AS first_job"))
    return (
        null_safe_join(jobs, first_jobs, _INPUT_KEY)
        .withColumn(
            "variant",
            variant_for_job(F.expr("try_subtract(job_id, first_job)"), ranges),
        )
        .filter("variant IS NOT NULL")
        .select(
            *_VARIANT_KEY,
            "job_id",
            micros_between("submission_time", "completion_time").alias("micros"),
        )
        .distinct()
    )


def label_stages(labelled_jobs: DataFrame, stages: DataFrame) -> DataFrame:
    """Return every stage attempt of a labelled job, with its duration in ``micros``."""
    micros = micros_between("submission_time", "completion_time").alias("micros")
    attempts = stages.select(
        "app_id", "job_id", "stage_id", "attempt_id", micros
    ).distinct()
    return null_safe_join(attempts, labelled_jobs.drop("micros"), ["app_id", "job_id"])


def label_tasks(labelled_stages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one row per task and stage label, with the task's duration in ``micros``."""
    micros = micros_between("launch_time", "finish_time").alias("micros")
    task_durations = tasks.select(
        "app_id", "stage_id", "task_id", "finish_time", micros
    ).distinct()
    return null_safe_join(
        task_durations, _stage_labels(labelled_stages), ["app_id", "stage_id"]
    )


def label_items(
    jobs: DataFrame,
    stages: DataFrame,
    tasks: DataFrame,
    ranges: JobRanges = VARIANT_RANGES,
) -> DataFrame:
    """Return the union of labelled jobs, stages and tasks, with the lowest ``job_id`` per item and label."""
    jobs = save(label_jobs(jobs, ranges))
    stages = save(label_stages(jobs, stages))

    def to_items(df: DataFrame, kind: str) -> DataFrame:
        return df.selectExpr(
            "app_id",
            f"'{kind}' AS item_kind",
            f"{kind}_id AS item_id",
            "filename",
            "variant",
            "job_id",
        )

    return (
        to_items(jobs, "job")
        .union(to_items(_stage_labels(stages), "stage"))
        .union(to_items(label_tasks(stages, tasks), "task"))
    )


def compute_variant_totals(
    jobs: DataFrame,
    stages: DataFrame,
    tasks: DataFrame,
    ranges: JobRanges = VARIANT_RANGES,
) -> DataFrame:
    """Compute the count and total seconds of each variant's jobs, stages and tasks, plus its ``job_ratio``."""
    jobs = save(label_jobs(jobs, ranges))
    stages = save(label_stages(jobs, stages))
    items_by_kind = {"job": jobs, "stage": stages, "task": label_tasks(stages, tasks)}
    job_totals, *other_totals = (
        df.groupBy(*_VARIANT_KEY).agg(
            F.count("*").alias(f"{kind}s"),
            sum_seconds("micros").alias(f"{kind}_seconds"),
        )
        for kind, df in items_by_kind.items()
    )
    totals = job_totals
    for kind_totals in other_totals:
        totals = totals.join(kind_totals, _VARIANT_KEY, "left")
    metric_cols = [f"{kind}s" for kind in items_by_kind] + [
        f"{kind}_seconds" for kind in items_by_kind
    ]
    totals = totals.select(*_VARIANT_KEY, *metric_cols).fillna(0, metric_cols)
    return with_ratio(
        totals, _INPUT_KEY, "variant", BASELINE, value="job_seconds", name="job_ratio"
    )


def compare_jobs_to_baseline(
    labelled_jobs: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Compute the duration ratio of each variant's n-th job to the baseline's. Job ranges bound the window size."""
    nth = F.row_number().over(Window.partitionBy(*_VARIANT_KEY).orderBy("job_id"))
    return _relative(labelled_jobs.withColumn("nth", nth), ["job_id"], baseline)


def compare_stages_to_baseline(
    labelled_stages: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Compute the duration ratio of each variant's n-th stage attempt to the baseline's."""
    id_cols = ["stage_id", "attempt_id", "job_id"]
    return _relative(
        with_row_numbers(labelled_stages, _VARIANT_KEY, id_cols, "nth"),
        id_cols,
        baseline,
    )


def compare_tasks_to_baseline(
    labelled_tasks: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Compute the duration ratio of each variant's n-th task to the baseline's, ordering tasks by finish time."""
    numbered = with_row_numbers(
        labelled_tasks, _VARIANT_KEY, ["finish_time", "task_id"], "nth"
    )
    return _relative(numbered, ["task_id"], baseline)


def compare_ui_records_to_baseline(
    jobs: DataFrame,
    stages: DataFrame,
    ranges: JobRanges = VARIANT_RANGES,
    baseline: str = BASELINE,
) -> DataFrame:
    """Compare Spark UI job and stage durations to the baseline, assuming one input per application."""

    def to_records(df: DataFrame, sheet: str, id_col: str) -> DataFrame:
        return df.selectExpr(
            "app_id", f"'{sheet}' AS sheet", f"{id_col} AS item_id", "job_id", "seconds"
        )

    labelled = (
        to_records(jobs, "jobs", "job_id")
        .union(to_records(stages, "stages", "stage_id"))
        .withColumn("variant", variant_for_job(F.col("job_id"), ranges))
        .filter("variant IS NOT NULL")
    )
    group_cols = ["app_id", "sheet", "variant"]
    numbered = with_row_numbers(labelled, group_cols, ["item_id"], "nth")
    numbered = numbered.selectExpr(*group_cols, "int(nth) AS nth", "item_id", "seconds")
    return with_ratio(numbered, ["app_id", "sheet", "nth"], "variant", baseline)


def _stage_labels(labelled_stages: DataFrame) -> DataFrame:
    return labelled_stages.groupBy(*_VARIANT_KEY, "stage_id").agg(
        F.expr("min(job_id) AS job_id")
    )


def _relative(numbered: DataFrame, id_cols: Sequence[str], baseline: str) -> DataFrame:
    durations = numbered.selectExpr(
        *_VARIANT_KEY,
        "int(nth) AS nth",
        *id_cols,
        f"micros / {MICROS_PER_SECOND}d AS seconds",
    )
    return with_ratio(durations, [*_INPUT_KEY, "nth"], "variant", baseline)
