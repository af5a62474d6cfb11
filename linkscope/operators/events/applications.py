"""Summarize event logs into one row per application."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.time import micros_between, sum_seconds
from linkscope.operators.events import tables
from linkscope.operators.events.parsing import JOB_KINDS, EventKind, filter_by_kind
from linkscope.operators.ordering import first_per_key

LOG_START = EventKind(
    "SparkListenerLogStart",
    "log_start",
    {"Spark Version": "STRING"},
    {"spark_version": "raw.`Spark Version`"},
)
APPLICATION_START = EventKind(
    "SparkListenerApplicationStart",
    "application_start",
    {"App Name": "STRING", "Timestamp": "BIGINT"},
    {"app_name": "raw.`App Name`", "started_at": "raw.Timestamp"},
)
APPLICATION_END = EventKind(
    "SparkListenerApplicationEnd",
    "application_end",
    {"Timestamp": "BIGINT"},
    {"ended_at": "raw.Timestamp"},
)
EXECUTOR_ADDED = EventKind(
    "SparkListenerExecutorAdded",
    "executor",
    {"Executor ID": "STRING", "Executor Info": "STRUCT<`Total Cores`: BIGINT>"},
    {"executor_id": "raw.`Executor ID`", "cores": "raw.`Executor Info`.`Total Cores`"},
)

_SINGLETON_KINDS = (LOG_START, APPLICATION_START, APPLICATION_END)
HISTORY_KINDS = (*_SINGLETON_KINDS, EXECUTOR_ADDED, *JOB_KINDS)


def build_application_history(apps_df: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich each ``app_id`` in ``apps_df`` with its Spark version, name, duration, and executor and finished job totals.

    ``events`` must contain the parsed ``HISTORY_KINDS``. For duplicate events, the first is used.
    """
    metadata_df = events.groupBy("app_id").agg(
        *(
            F.expr(
                f"min_by({kind.column}.{name}, if(event = '{kind.name}', position, NULL)) AS {name}"
            )
            for kind in _SINGLETON_KINDS
            for name in kind.fields
        )
    )
    executor_stats_df = (
        first_per_key(
            filter_by_kind(events, EXECUTOR_ADDED).filter("executor_id IS NOT NULL"),
            ["app_id", "executor_id"],
        )
        .groupBy("app_id")
        .agg(F.expr("count(*) AS executors"), F.expr("try_sum(cores) AS cores"))
    )
    job_seconds = sum_seconds(
        micros_between("submission_time", "completion_time")
    ).alias("job_seconds")
    job_stats_df = (
        tables.jobs(events)
        .groupBy("app_id")
        .agg(F.expr("count(*) AS finished_jobs"), job_seconds)
    )
    app_details_df = tables.with_duration(
        metadata_df, "started_at", "ended_at"
    ).withColumnRenamed("duration", "seconds")
    for df in (app_details_df, executor_stats_df, job_stats_df):
        apps_df = apps_df.join(df, "app_id", "left")
    return apps_df.fillna(0, ["executors", "cores", "finished_jobs", "job_seconds"])


def summarize_recovery(
    files: DataFrame, events: DataFrame, jobs: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Report each application's log ``codec``, whether any file was ``truncated``, and recovered event, job and task totals."""
    source_dfs = [
        files.select("app_id", "codec"),
        events.select("app_id", "event", "cut_file"),
        jobs.select(
            "app_id",
            "job_id",
            micros_between("submission_time", "completion_time").alias("job_micros"),
        ),
        tasks.select(
            "app_id",
            "task_id",
            micros_between("launch_time", "finish_time").alias("task_micros"),
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .groupBy("app_id")
        .agg(
            F.expr(
                "nullif(array_join(sort_array(collect_set(codec)), ','), '') AS codec"
            ),
            F.expr("count(cut_file) > 0 AS truncated"),
            F.expr("count(event) AS events"),
            F.expr("count(job_id) AS finished_jobs"),
            F.expr("count(task_id) AS tasks"),
            *(
                F.zeroifnull(sum_seconds(f"{kind}_micros")).alias(f"{kind}_seconds")
                for kind in ("job", "task")
            ),
        )
    )
