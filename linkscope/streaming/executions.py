"""Monitor job status and per-host task metrics of running Spark applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.time import MICROS_PER_SECOND, micros_between, sum_seconds
from linkscope.jobs.event_logs import job_table, merge_job_events
from linkscope.operators.events.job_state import get_finished_jobs
from linkscope.operators.events.parsing import JOB_KINDS, parse_lines
from linkscope.sources.tables import SCHEMAS, with_position
from linkscope.storage.keyed_table import KeyedTable
from linkscope.storage.scratch import store
from linkscope.streaming.feeds import (
    Feed,
    foreach_batch,
    deduplicate_stream,
    upsert_stream,
)

WINDOW_TABLE_SCHEMA = (
    "window_start TIMESTAMP, host STRING, tasks BIGINT, failed_tasks BIGINT, killed_tasks BIGINT, "
    "task_seconds DOUBLE, max_seconds DOUBLE"
)


def bad_line_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table where :func:`stream_jobs` quarantines lines that are not JSON objects."""
    schema = SCHEMAS["event_log_lines"]
    return KeyedTable(spark, f"{output_path}/quarantine", schema, ["app_id", "line_no"])


def stream_jobs(spark: SparkSession, feed: Feed, output_path: str) -> DataFrame:
    """Maintain a job ``table`` from numbered log lines and return the finished jobs.

    Unmatched start and end events persist in the table across micro-batches and restarts until matched.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = store(
            parse_lines(with_position(batch_df), *JOB_KINDS)
            .filter("NOT is_object OR job_start IS NOT NULL OR job_end IS NOT NULL")
            .withColumn("line", F.expr("if(is_object, NULL, line)")),
            bad="count_if(NOT is_object)",
        )
        if parsed.totals["bad"]:
            malformed_df = parsed.frame.filter("NOT is_object").selectExpr(
                "app_id", "position AS line_no", "line"
            )
            bad_line_table(batch_df.sparkSession, output_path).upsert(
                malformed_df.distinct()
            )
        merge_job_events(
            job_table(batch_df.sparkSession, f"{output_path}/table"),
            parsed.frame,
            batch_id,
        )

    lines_df = feed.read(spark, "event_log_lines")
    feed.run(
        spark, f"{output_path}/checkpoint", jobs=foreach_batch(lines_df, merge_batch)
    )
    return get_finished_jobs(job_table(spark, f"{output_path}/table").read())


def stream_task_windows(
    spark: SparkSession, feed: Feed, output_path: str, *, window: str = "10 minutes"
) -> DataFrame:
    """Maintain a ``table`` of task throughput and failures per host and tumbling ``window`` of finish time."""
    table = KeyedTable(
        spark, f"{output_path}/table", WINDOW_TABLE_SCHEMA, ["window_start", "host"]
    )
    duration_micros = micros_between("launch_time", "finish_time").alias("micros")
    tasks_df = feed.read(spark, "log_tasks").select(
        "app_id", "task_id", "host", "failed", "killed", "finish_time", duration_micros
    )
    window_stats_df = (
        deduplicate_stream(tasks_df)
        .withColumn("window_start", F.window("finish_time", window).start)
        .groupBy("window_start", "host")
        .agg(
            F.expr("count(*) AS tasks"),
            F.expr("count_if(failed) AS failed_tasks"),
            F.expr("count_if(killed) AS killed_tasks"),
            sum_seconds("micros").alias("task_seconds"),
            F.expr(f"max(micros) / {MICROS_PER_SECOND}d AS max_seconds"),
        )
    )
    feed.run(
        spark,
        f"{output_path}/checkpoint",
        windows=upsert_stream(window_stats_df, table),
    )
    return table.read()
