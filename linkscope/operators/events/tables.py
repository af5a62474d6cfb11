"""Build job, stage, RDD, task and accumulable tables from parsed events."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.functions.text import parse_number
from linkscope.functions.time import from_epoch_millis, seconds_between
from linkscope.operators.events.parsing import (
    JOB_KINDS,
    STAGE_COMPLETED,
    TASK_END,
    filter_by_kind,
)
from linkscope.operators.joins import null_safe_join, size_aware_join
from linkscope.operators.ordering import first_per_key
from linkscope.operators.parallel import map_concurrently
from linkscope.storage.scratch import save

JOB_DESCRIPTION = "spark.job.description"

_JOB_COLUMNS = (
    "app_id",
    "job_id",
    "submission_time",
    "completion_time",
    "duration",
    "stage_ids",
    "job_result",
    "error_message",
    "description",
)


class EventTables(NamedTuple):
    """Deduplicated, materialized tables of a log's finished jobs, stage attempts and ended tasks."""

    jobs: DataFrame
    attempts: DataFrame
    tasks: DataFrame


# When building several tables, pass EventTables to avoid deduplicating the events again for each one.
Events = DataFrame | EventTables


def materialize_event_tables(events: DataFrame) -> EventTables:
    """Deduplicate ``events`` and materialize the job, stage attempt and task tables."""
    builders = (finished_jobs, stage_attempts, _ended_tasks)
    return EventTables(
        *map_concurrently(
            events.sparkSession, lambda build: save(build(events)), builders
        )
    )


def with_duration(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Convert two epoch millisecond columns to timestamps and add the ``duration`` in seconds."""
    with_timestamps = df.withColumns(
        {name: from_epoch_millis(F.col(name)) for name in (start_col, end_col)}
    )
    return with_timestamps.withColumn("duration", seconds_between(start_col, end_col))


def match_job_events(events: DataFrame) -> DataFrame:
    """Combine each job's first start and first end event into one row, using a single aggregation.

    ``job_start_at`` and ``job_end_at`` are the events' log positions, or null if the event is missing.
    """
    agg_exprs = []
    for kind in JOB_KINDS:
        position_sql = f"if(event = '{kind.name}', position, NULL)"
        agg_exprs.append(f"min({position_sql}) AS {kind.column}_at")
        agg_exprs += [
            f"min_by({kind.column}.{name}, {position_sql}) AS {name}"
            for name in kind.fields
            if name != "job_id"
        ]
    return (
        events.selectExpr("*", "coalesce(job_start.job_id, job_end.job_id) AS job_id")
        .filter("job_id IS NOT NULL")
        .groupBy("app_id", "job_id")
        .agg(*map(F.expr, agg_exprs))
    )


def finished_jobs(events: Events) -> DataFrame:
    """Return jobs that have both a start and an end event, whether or not they succeeded."""
    if isinstance(events, EventTables):
        return events.jobs
    return match_job_events(events).filter(
        "job_start_at IS NOT NULL AND job_end_at IS NOT NULL"
    )


def jobs(events: Events, property_keys: Sequence[str] = ()) -> DataFrame:
    """Return finished jobs with their timing, result and description, plus a column per property key."""
    jobs_with_duration = with_duration(
        finished_jobs(events), "submission_time", "completion_time"
    )
    return jobs_with_duration.withColumn(
        "description", job_property(JOB_DESCRIPTION)
    ).select(
        *_JOB_COLUMNS,
        *(
            job_property(key).alias(name)
            for key, name in _unique_column_names(property_keys).items()
        ),
    )


def job_property(key: str) -> Column:
    """Look up the job property ``key``, treating dots in the key as literal characters."""
    return F.try_element_at("properties", F.lit(key))


def extract_job_properties(events: DataFrame) -> DataFrame:
    """Return one row per finished job and ``property`` key in its application, with a null value if unset.

    Each application is partitioned by its output row count (jobs x keys), which input size does not reflect.
    """
    job_properties = save(
        finished_jobs(events).select("app_id", "job_id", "properties")
    )
    property_keys = job_properties.selectExpr(
        "app_id", "explode(map_keys(properties)) AS property"
    ).distinct()
    join_inputs = job_properties.selectExpr("app_id", "true AS is_job").union(
        property_keys.selectExpr("app_id", "false")
    )
    output_counts = join_inputs.groupBy("app_id").agg(
        F.expr("count_if(is_job) * count_if(NOT is_job) AS count")
    )
    return size_aware_join(
        job_properties,
        property_keys,
        ["app_id"],
        row_bytes="octet_length(property)",
        key_counts=output_counts,
    ).selectExpr(
        "app_id",
        "job_id",
        "property",
        "try_element_at(properties, property) AS property_value",
    )


def extract_planned_stages(events: Events) -> DataFrame:
    """Return the distinct stages planned by each finished job, including skipped stages."""
    stage_id_sql = "explode(array_distinct(array_compact(planned_stages))) AS stage_id"
    return finished_jobs(events).selectExpr("app_id", "job_id", stage_id_sql)


def extract_job_stages(events: DataFrame) -> DataFrame:
    """Return the planned stages of finished jobs, flagged as ``completed`` if they have a completion event."""
    completed_stages = filter_by_kind(events, STAGE_COMPLETED).selectExpr(
        "app_id", "stage_id", "true AS completed"
    )
    job_stages = null_safe_join(
        extract_planned_stages(events),
        completed_stages.distinct(),
        ["app_id", "stage_id"],
        "left",
    )
    return job_stages.fillna({"completed": False})


def stage_attempts(events: Events) -> DataFrame:
    """Return one row per completed stage attempt, with its ``rdds`` array."""
    if isinstance(events, EventTables):
        return events.attempts
    keys = ["app_id", "stage_id", "attempt_id"]
    return first_per_key(
        filter_by_kind(events, STAGE_COMPLETED).dropna(subset=keys), keys
    )


def extract_stages(events: Events) -> DataFrame:
    """Return one row per completed stage attempt and finished job that planned the stage."""
    attempts = with_duration(
        stage_attempts(events), "submission_time", "completion_time"
    ).drop("rdds")
    job_attempts = null_safe_join(
        extract_planned_stages(events), attempts, ["app_id", "stage_id"]
    )
    return job_attempts.select(*attempts.columns[:3], "job_id", *attempts.columns[3:])


def extract_stage_rdds(events: Events) -> DataFrame:
    """Return the RDDs of each completed stage attempt, with their lineage and storage details."""
    return _explode_unique_entries(
        stage_attempts(events), ["app_id", "stage_id", "attempt_id"], "rdds", "rdd_id"
    )


def tasks(events: Events) -> DataFrame:
    """Return ended tasks, including failed and killed ones, with their placement and duration."""
    return with_duration(_ended_tasks(events), "launch_time", "finish_time").drop(
        "accumulables"
    )


def extract_task_accumulables(events: Events) -> DataFrame:
    """Return one row per ended task and accumulable, with the task's stage id."""
    keys = ["app_id", "task_id", "stage_id"]
    return _explode_unique_entries(
        _ended_tasks(events), keys, "accumulables", "accumulable_id"
    ).select(
        *keys,
        "accumulable_id",
        "name",
        "update_text",
        "value_text",
        _parse_update_number(),
        "internal",
        "count_failed_values",
    )


def aggregate_stage_metrics(events: DataFrame) -> DataFrame:
    """Compute the count, sum and maximum of integer task updates per stage and metric.

    The total is null if it overflows BIGINT.
    """
    return (
        _ended_tasks(events.filter("task.stage_id IS NOT NULL"))
        .selectExpr("app_id", "stage_id", "inline(accumulables)")
        .select(
            "app_id", "stage_id", F.col("name").alias("metric"), _parse_update_number()
        )
        .filter("metric IS NOT NULL AND update_number IS NOT NULL")
        .groupBy("app_id", "stage_id", "metric")
        .agg(
            F.expr("count(*) AS updates"),
            F.expr(
                "try_cast(sum(CAST(update_number AS DECIMAL(19, 0))) AS BIGINT) AS total"
            ),
            F.expr("max(update_number) AS largest"),
        )
    )


def _unique_column_names(keys: Sequence[str]) -> dict[str, str]:
    """Map each property key to a unique column name.

    Column names are case-insensitive, so underscores are appended until the name no longer collides with
    an earlier key, a standard job column or either of the two columns added on export.
    """
    used_names = {*_JOB_COLUMNS, "filename", "input"}
    column_names = {key: key for key in keys}
    for key in column_names:
        while column_names[key].lower() in used_names:
            column_names[key] += "_"
        used_names.add(column_names[key].lower())
    return column_names


def _ended_tasks(events: Events) -> DataFrame:
    if isinstance(events, EventTables):
        return events.tasks
    return first_per_key(
        filter_by_kind(events, TASK_END).filter("task_id IS NOT NULL"),
        ["app_id", "task_id"],
    )


def _parse_update_number() -> Column:
    return parse_number(F.col("update_text"), pattern="-?[0-9]+").alias("update_number")


def _explode_unique_entries(
    df: DataFrame, keys: Sequence[str], array_col: str, id_field: str
) -> DataFrame:
    """Explode an array of structs, keeping the first entry per id and dropping entries with a null id."""
    sorted_ids_sql = f"sort_array(transform({array_col}.{id_field}, (id, place) -> struct(id, place))) AS by_id"
    unique_ids_sql = "filter(by_id, (each, nth) -> each.id IS NOT NULL AND NOT each.id <=> get(by_id, nth - 1).id)"
    return df.selectExpr(*keys, array_col, sorted_ids_sql).selectExpr(
        *keys, f"inline(transform({unique_ids_sql}, each -> {array_col}[each.place]))"
    )
