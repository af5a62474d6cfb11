"""Attribute jobs to their input files and split the event log tables by input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.text import base_name
from linkscope.operators.events import tables
from linkscope.operators.intervals import with_lowest_covering
from linkscope.operators.joins import null_safe_join, size_aware_join
from linkscope.operators.ordering import with_previous
from linkscope.storage.scratch import save

# An RDD that reads a file is named after its path. This substring identifies those names.
INPUT_PATTERN = "dbfs"


def inputs_by_rdd_name(
    events: tables.Events, pattern: str = INPUT_PATTERN, default: str = ""
) -> DataFrame:
    """Return the ``first_stage`` and input ``filename`` of every finished job.

    Inputs are the RDD names that contain ``pattern``, ordered by first appearance. Each input covers
    the stage range from its own stage up to the next input's. A job is attributed to the first input
    whose range contains its lowest completed stage, so later reads of the same input are not detected.
    ``events`` is scanned multiple times.
    """
    attempts_df = tables.stage_attempts(events)
    inputs_df = save(
        attempts_df.selectExpr("app_id", "stage_id", "inline(rdds)")
        .filter(F.col("rdd_id").isNotNull() & F.col("name").contains(pattern))
        .groupBy("app_id", "name")
        .agg(F.expr("min(struct(rdd_id, stage_id, name)) AS input"))
        .select("app_id", "input.rdd_id", "input")
    )
    stage_ranges_df = with_previous(
        inputs_df, ["app_id"], ["rdd_id", "input"], ["input"]
    ).selectExpr(
        "app_id",
        "previous_input.stage_id AS start",
        "input.stage_id AS stop",
        "previous_input",
    )
    last_input_df = inputs_df.groupBy("app_id").agg(F.expr("max(input) AS last_input"))

    planned_stages_df = tables.finished_jobs(events).selectExpr(
        "app_id", "job_id", "explode_outer(planned_stages) AS stage_id"
    )
    completed_stages_df = attempts_df.selectExpr(
        "app_id", "stage_id", "stage_id AS completed"
    ).distinct()
    jobs_df = save(
        null_safe_join(
            planned_stages_df, completed_stages_df, ["app_id", "stage_id"], "left"
        )
        .groupBy("app_id", "job_id")
        .agg(F.expr("min(completed) AS first_stage"))
    )
    range_joined_df = with_lowest_covering(
        jobs_df, save(stage_ranges_df), ["app_id"], "first_stage", "previous_input"
    )
    input_name = F.expr(
        "coalesce(previous_input.name, if(first_stage >= last_input.stage_id, last_input.name, NULL))"
    )
    job_counts_df = jobs_df.groupBy("app_id").count()
    attributed_df = size_aware_join(
        range_joined_df,
        last_input_df,
        ["app_id"],
        "left",
        row_bytes="octet_length(last_input.name)",
        key_counts=job_counts_df,
    )
    return attributed_df.select(
        *jobs_df.columns,
        F.coalesce(base_name(input_name), F.lit(default)).alias("filename")
    )


def inputs_by_property(events: tables.Events, key: str) -> DataFrame:
    """Return the input ``filename`` of each finished job that sets it in the job property ``key``.

    DataFrame scans do not name their RDDs after files, so these jobs must be tagged at runtime.
    """
    filename = tables.job_property(key).alias("filename")
    return tables.finished_jobs(events).select("app_id", "job_id", filename).dropna()


def split_by_input(
    events: tables.Events, inputs_df: DataFrame, properties: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return the five event log tables, each with the ``filename`` that ``inputs_df`` assigns to the job.

    Tasks, RDDs and accumulables appear once for each file that their stage is attributed to.
    """
    job_key = ["app_id", "job_id"]
    stage_key = ["app_id", "stage_id"]
    inputs_df = save(inputs_df.select(*job_key, "filename"))
    stages_df = save(null_safe_join(tables.extract_stages(events), inputs_df, job_key))
    stage_files_df = stages_df.select(*stage_key, "filename").distinct()
    return {
        "jobs": tables.jobs(events, properties).join(inputs_df, job_key),
        "stages": stages_df,
        "tasks": null_safe_join(tables.tasks(events), stage_files_df, stage_key),
        "rdds": null_safe_join(
            tables.extract_stage_rdds(events), stage_files_df, stage_key
        ),
        "accumulables": null_safe_join(
            tables.extract_task_accumulables(events), stage_files_df, stage_key
        ),
    }
