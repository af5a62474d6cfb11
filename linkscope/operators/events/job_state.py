"""Per-job state for incrementally ingested event logs.

Merging states is order-independent and idempotent. An end event without a start event is retained
so that it can be matched when the start event arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.time import seconds_between
from linkscope.operators.events.tables import match_job_events, with_duration

JOB_KEY = ("app_id", "job_id")

JOB_STATE_SCHEMA = (
    "app_id BIGINT, job_id BIGINT, "
    "start_line BIGINT, start_load BIGINT, submission_time TIMESTAMP, "
    "end_line BIGINT, end_load BIGINT, completion_time TIMESTAMP, job_result STRING"
)

_COLUMNS_BY_EVENT = {
    "start": ("submission_time",),
    "end": ("completion_time", "job_result"),
}


def build_job_states(events: DataFrame, load_id: int) -> DataFrame:
    """Build a state row for each job in ``events``, tagged with ``load_id``."""
    return with_duration(
        match_job_events(events), "submission_time", "completion_time"
    ).selectExpr(
        *JOB_KEY,
        *(
            column
            for event_type, event_columns in _COLUMNS_BY_EVENT.items()
            for column in (
                f"job_{event_type}_at AS {event_type}_line",
                f"if(job_{event_type}_at IS NULL, NULL, {load_id}L) AS {event_type}_load",
                *event_columns,
            )
        ),
    )


def merge_job_states(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge states into one row per job, keeping the earliest start and end and the first load of each."""
    earliest_exprs = [
        f"min_by({name}, if({event_type}_line IS NULL, NULL, ({event_type}_line, {event_type}_load))) AS {name}"
        for event_type, event_columns in _COLUMNS_BY_EVENT.items()
        for name in (f"{event_type}_line", f"{event_type}_load", *event_columns)
    ]
    return (
        existing.unionByName(incoming)
        .groupBy(*JOB_KEY)
        .agg(*map(F.expr, earliest_exprs))
    )


def get_started_jobs(states: DataFrame, load_id: int) -> DataFrame:
    """Return started jobs with a ``finished`` flag and the type of ``change`` made by load ``load_id``."""
    return states.filter("start_line IS NOT NULL").selectExpr(
        *JOB_KEY,
        "submission_time",
        "completion_time",
        "job_result",
        "end_line IS NOT NULL AS finished",
        f"""CASE WHEN start_load = {load_id} THEN 'inserted'
                 WHEN end_load = {load_id} THEN 'updated'
                 ELSE 'unchanged' END AS change""",
    )


def get_finished_jobs(states: DataFrame) -> DataFrame:
    """Return jobs that have both a start and an end event, with their ``duration``."""
    return states.filter("start_line IS NOT NULL AND end_line IS NOT NULL").select(
        *JOB_KEY,
        "submission_time",
        "completion_time",
        seconds_between("submission_time", "completion_time").alias("duration"),
        "job_result",
    )
