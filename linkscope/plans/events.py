"""Queries over Spark event log lines."""

from pyspark.sql import DataFrame, SparkSession

from linkscope.jobs.event_logs import write_events_of_kind, write_wide_jobs
from linkscope.jobs.log_discovery import write_kind_tables, write_property_table
from linkscope.operators.events import attribution, audit, lineage, tables
from linkscope.operators.events.parsing import (
    JOB_END,
    JOB_KINDS,
    STAGE_COMPLETED,
    TASK_END,
    EventKind,
    select_events,
)
from linkscope.operators.parallel import repartition_to_cores, task_count
from linkscope.sources.tables import load_lines
from linkscope.storage.scratch import save, scratch_path

# Non-sensitive properties that identify a job's origin.
JOB_ORIGIN_KEYS = ("callSite.short", "spark.jobGroup.id", "spark.scheduler.pool")


def _load_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and repartition event log lines, since one small split of compressed JSON can take seconds to parse."""
    return repartition_to_cores(load_lines(spark, data_dir, "event_log_lines"))


def _load_distinct_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(spark, data_dir, "event_log_lines")
    return lines.repartition(task_count(spark), "app_id", "position").distinct()


def _load_events(spark: SparkSession, data_dir: str, *kinds: EventKind) -> DataFrame:
    return select_events(_load_event_lines(spark, data_dir), *kinds)


def event_kind_fields(
    spark: SparkSession, data_dir: str, kind: str = JOB_END.name
) -> DataFrame:
    """Report the populated fields of each event kind, and write out the events of ``kind``."""
    lines = _load_event_lines(spark, data_dir)
    write_events_of_kind(lines, kind, scratch_path(spark, "events"))
    return audit.count_populated_fields(lines)


def event_kind_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed table per event kind and list the discovered fields, including nested ones."""
    return write_kind_tables(
        _load_distinct_event_lines(spark, data_dir), scratch_path(spark, "kinds")
    )


def event_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match job start events with their end events."""
    return tables.jobs(_load_events(spark, data_dir, *JOB_KINDS)).drop("description")


def job_properties(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = JOB_ORIGIN_KEYS
) -> DataFrame:
    """Return each finished job with every property key in its application, and write a wide table of ``keys``."""
    events = save(_load_events(spark, data_dir, *JOB_KINDS))
    write_wide_jobs(events, keys, scratch_path(spark, "jobs"))
    return tables.extract_job_properties(events)


def job_property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a job table with one column per property and credentials masked, and summarize property usage."""
    return write_property_table(
        _load_event_lines(spark, data_dir), scratch_path(spark, "properties")
    )


def job_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned stages of each finished job, including skipped stages."""
    return tables.extract_job_stages(
        save(_load_events(spark, data_dir, *JOB_KINDS, STAGE_COMPLETED))
    )


def event_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed stage attempts with their owning job and duration."""
    return tables.extract_stages(
        save(_load_events(spark, data_dir, *JOB_KINDS, STAGE_COMPLETED))
    )


def stage_rdds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RDDs of each completed stage attempt."""
    return tables.extract_stage_rdds(_load_events(spark, data_dir, STAGE_COMPLETED))


def event_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished tasks with their stage, placement, outcome and duration."""
    return tables.tasks(_load_events(spark, data_dir, TASK_END))


def task_accumulables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accumulables reported by each finished task."""
    return tables.extract_task_accumulables(
        _load_events(spark, data_dir, TASK_END)
    ).drop("stage_id")


def stage_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum task metrics, such as shuffle bytes and spill, per stage."""
    return tables.aggregate_stage_metrics(_load_events(spark, data_dir, TASK_END))


def attribute_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the input file processed by each finished job."""
    events = save(_load_events(spark, data_dir, *JOB_KINDS, STAGE_COMPLETED))
    return attribution.inputs_by_rdd_name(events, pattern="dbfs", default="")


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each application's log and the resulting gaps in its job and stage tables."""
    return audit.audit_logs(_load_event_lines(spark, data_dir))


def rdd_lineage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each RDD's lineage back to its input sources."""
    return lineage.find_rdd_sources(_load_events(spark, data_dir, STAGE_COMPLETED))
