"""Profile event logs and report data quality issues. Lines delivered more than once are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.events import tables
from linkscope.operators.events.parsing import (
    JOB_KINDS,
    STAGE_COMPLETED,
    prefilter_lines,
    filter_by_kind,
    parse_lines,
)
from linkscope.operators.joins import null_safe_join
from linkscope.storage.scratch import save

APPLICATION_END = "SparkListenerApplicationEnd"


def count_by_event_kind(parsed_df: DataFrame) -> DataFrame:
    """Count ``lines`` per application and ``event``. Lines without an event kind have a null ``event``."""
    lines_df = parsed_df.select("app_id", "position", "event").distinct()
    return lines_df.groupBy("app_id", "event").agg(F.expr("count(*) AS lines"))


def count_populated_fields(lines_df: DataFrame) -> DataFrame:
    """Return the non-null count (``filled``) and total ``events`` for each ``event`` kind and top-level ``field``."""
    non_null_fields_expr = "map_filter(from_json(line, 'MAP<STRING, STRING>'), (name, value) -> value IS NOT NULL)"
    field_counts_df = save(
        parse_lines(lines_df)
        .filter("event IS NOT NULL")
        .selectExpr(
            "app_id",
            "position",
            "event",
            f"array_distinct(map_keys({non_null_fields_expr})) AS fields",
        )
        .distinct()
        .selectExpr("event", "explode(fields) AS field")
        .groupBy("event", "field")
        .agg(F.expr("count(*) AS filled"))
    )
    event_totals_df = field_counts_df.filter("field = 'Event'").selectExpr(
        "event", "filled AS events"
    )
    return null_safe_join(field_counts_df, event_totals_df, ["event"])


def drop_empty_fields(lines_df: DataFrame, kind: str) -> DataFrame:
    """Return the events of the given ``kind``, keeping only each event's non-null top-level ``fields``."""
    events_df = parse_lines(prefilter_lines(lines_df, kind).distinct()).filter(
        F.col("event") == kind
    )
    fields = F.from_json("line", "MAP<STRING, VARIANT>")
    non_null_fields = F.map_filter(
        fields, lambda name, value: ~F.is_variant_null(value)
    )
    return events_df.select("app_id", non_null_fields.alias("fields"))


def audit_logs(lines_df: DataFrame) -> DataFrame:
    """Count each application's malformed lines and the jobs and stages that the event tables would omit."""
    parsed_df = save(
        parse_lines(lines_df, *JOB_KINDS, STAGE_COMPLETED)
        .drop("line")
        .withColumn("stage", F.expr("struct(stage.stage_id, stage.attempt_id)"))
    )
    line_stats_df = (
        count_by_event_kind(parsed_df)
        .groupBy("app_id")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("sum(if(event IS NULL, lines, 0)) AS bad_lines"),
            F.expr(f"any(event <=> '{APPLICATION_END}') AS ended"),
        )
    )
    job_stats_df = (
        tables.match_job_events(parsed_df)
        .groupBy("app_id")
        .agg(
            F.expr("count(job_start_at, job_end_at) AS finished_jobs"),
            F.expr("count_if(job_end_at IS NULL) AS unfinished_jobs"),
            F.expr("count_if(job_start_at IS NULL) AS orphan_ends"),
        )
    )
    stage_stats_df = (
        filter_by_kind(parsed_df, STAGE_COMPLETED)
        .filter("stage_id IS NOT NULL")
        .unionByName(tables.extract_planned_stages(parsed_df), allowMissingColumns=True)
        .groupBy("app_id", "stage_id")
        .agg(
            F.expr("count(position) = 0 AS skipped"),
            F.expr("min(attempt_id) < max(attempt_id) AS retried"),
        )
        .groupBy("app_id")
        .agg(
            F.expr("count_if(skipped) AS skipped_stages"),
            F.expr("count_if(retried) AS retried_stages"),
        )
    )
    report_df = line_stats_df.join(job_stats_df, "app_id", "left").join(
        stage_stats_df, "app_id", "left"
    )
    count_cols = [name for name in report_df.columns if name not in ("app_id", "ended")]
    return report_df.fillna(0, count_cols).select("app_id", *count_cols, "ended")
