"""Convert Spark event logs to tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators.events import attribution, audit, job_state, sql_inputs, tables
from linkscope.operators.events.applications import (
    HISTORY_KINDS,
    build_application_history,
    summarize_recovery,
)
from linkscope.operators.events.parsing import (
    ALL_KINDS,
    JOB_KINDS,
    TASK_END,
    parse_lines,
    select_events,
)
from linkscope.operators.execution.diagnostics import (
    aggregate_job_metrics,
    compute_job_totals,
)
from linkscope.sources.event_logs import open_event_logs, read_event_log
from linkscope.sources.execution_tables import (
    count_rows_by_input,
    read_execution_tables,
    write_execution_tables,
    write_typed_tables,
)
from linkscope.sources.lines import Paths, partition_value, quarantine
from linkscope.sources.plain_exports import read_plain_export
from linkscope.sources.tables import read_table, with_position
from linkscope.storage.keyed_table import KeyedTable
from linkscope.storage.scratch import save


def export_event_logs(
    spark: SparkSession,
    log_paths: Paths,
    output_path: str,
    *,
    comment: str = "",
    default_filename: str = "",
    pattern: str = attribution.INPUT_PATTERN,
    input_property: str | None = None,
    from_plans: bool = False,
    properties: Sequence[str] = (),
    layout: str = "mixed",
) -> DataFrame:
    """Export job, stage, task, RDD and accumulable tables, with one directory per input file.

    A job's input is inferred from the RDD names that contain ``pattern``, falling back to
    ``default_filename``. With ``input_property`` it is read from that job property instead, and
    jobs without it are excluded. With ``from_plans``, the jobs of a DataFrame or SQL query are attributed to
    the files it scans. ``comment`` is added to the directory names, and the jobs table gets a column for each
    of ``properties``. Lines that are not JSON objects are quarantined.

    A later export to the same path replaces this one. Returns the row counts per input.
    """
    kinds = (*ALL_KINDS, *sql_inputs.PLAN_KINDS) if from_plans else ALL_KINDS
    is_selected_kind = F.col("event").isin([kind.name for kind in kinds])
    events = save(
        parse_lines(read_event_log(spark, log_paths, layout), *kinds)
        .filter(is_selected_kind | ~F.col("is_object"))
        .withColumn("line", F.expr("if(is_object, NULL, line)"))
    )
    event_tables = tables.materialize_event_tables(events)
    if input_property:
        inputs = attribution.inputs_by_property(event_tables, input_property)
    elif from_plans:
        inputs = sql_inputs.resolve_job_inputs(
            event_tables,
            sql_inputs.extract_execution_scans(events),
            pattern,
            default_filename,
        )
    else:
        inputs = attribution.inputs_by_rdd_name(event_tables, pattern, default_filename)
    output_tables = attribution.split_by_input(event_tables, inputs, properties)
    rejected = events.filter("NOT is_object").select("app_id", "line")
    write_execution_tables(
        spark,
        output_tables,
        output_path,
        by_input=True,
        comment=comment,
        rejected=rejected,
    )
    return count_rows_by_input(output_tables)


def list_applications(
    spark: SparkSession, log_paths: Paths, output_path: str, *, layout: str = "mixed"
) -> DataFrame:
    """Write a table of all logged applications, with their version, executors, run time and jobs."""
    logs = open_event_logs(spark, log_paths, layout)
    events = save(select_events(logs.lines, *HISTORY_KINDS))
    return save(build_application_history(logs.names, events), output_path)


def recover_event_logs(
    spark: SparkSession, log_paths: Paths, output_path: str, *, layout: str = "mixed"
) -> DataFrame:
    """Load compressed event logs, recovering all complete blocks from truncated files.

    Writes their ``jobs`` and ``tasks``, ``cut_files`` with the number of lines recovered from each truncated
    file, and a ``summary`` per application. Any corruption other than truncation fails the job.
    """
    logs = open_event_logs(spark, log_paths, layout)
    events = save(parse_lines(logs.rows, *JOB_KINDS, TASK_END).drop("line"))
    truncated_files = events.filter("cut_file IS NOT NULL").selectExpr(
        "app_id", "cut_file AS uri", "position.row AS lines_saved"
    )
    truncated_files.write.parquet(f"{output_path}/cut_files")
    jobs = save(tables.jobs(events), f"{output_path}/jobs")
    tasks = save(tables.tasks(events), f"{output_path}/tasks")
    return save(
        summarize_recovery(logs.files, events, jobs, tasks), f"{output_path}/summary"
    )


def import_plain_export(
    spark: SparkSession, export_path: str, output_path: str
) -> DataFrame:
    """Load the five ``log_<table>.csv`` files that an external tool exports per application and input.

    Writes them as typed Parquet tables for ``compare-variants`` to read, and returns totals per job.
    """
    write_typed_tables(spark, read_plain_export(spark, export_path), output_path)
    return compute_job_totals(
        read_execution_tables(spark, output_path), within=["folder"]
    )


def total_export_metrics(
    spark: SparkSession, export_path: str, output_path: str
) -> DataFrame:
    """Aggregate each job's task metrics, such as shuffle bytes and spill, from an external tool's exports.

    ``export_path`` is a directory of ``log_<table>.csv`` files, or contains many such directories with any names.
    Writes the typed ``accumulables`` with their stages, and the ``totals`` per directory, job and accumulable.
    """
    source_tables = read_plain_export(spark, export_path, "stages", "accumulables")
    stages, accumulables = (
        df.withColumn("folder", partition_value(F.col("folder")))
        for df in source_tables.values()
    )
    accumulables = save(accumulables, f"{output_path}/accumulables")
    return save(
        aggregate_job_metrics(stages, accumulables, within=["folder"]),
        f"{output_path}/totals",
    )


def count_events(
    spark: SparkSession, log_paths: Paths, output_path: str, *, layout: str = "mixed"
) -> DataFrame:
    """Write each application's ``counts`` by event kind, and ``quarantine`` lines without a kind."""
    parsed = parse_lines(read_event_log(spark, log_paths, layout))
    parsed = save(parsed.withColumn("line", F.expr("if(event IS NULL, line, NULL)")))
    quarantine(
        parsed.filter("event IS NULL").select("app_id", "line"),
        f"{output_path}/quarantine",
    )
    return save(audit.count_by_event_kind(parsed), f"{output_path}/counts")


def write_events_of_kind(lines: DataFrame, kind: str, output_path: str) -> None:
    """Write the events of one kind as JSON lines, omitting null fields."""
    audit.drop_empty_fields(lines, kind).write.json(output_path)


def write_wide_jobs(
    events: DataFrame, property_keys: Sequence[str], output_path: str
) -> None:
    """Write finished jobs with a column for each of ``property_keys``.

    Job properties can contain secrets, so only explicitly requested ones are written.
    """
    tables.jobs(events, property_keys).write.parquet(output_path)


def job_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the job state table maintained by batch loads and streaming jobs."""
    return KeyedTable(spark, table_path, job_state.JOB_STATE_SCHEMA, job_state.JOB_KEY)


def merge_job_events(table: KeyedTable, events: DataFrame, load: int) -> None:
    """Upsert parsed job start and end events into a job table, rewriting only the affected jobs."""
    updates = job_state.build_job_states(events, load)
    if table.exists():
        updates = save(updates)
        existing_states = table.read(only=updates.select(*job_state.JOB_KEY))
        updates = job_state.merge_job_states(existing_states, updates)
    table.upsert(updates)


def load_event_lines(
    spark: SparkSession, lines_path: str, table_path: str, load: int
) -> DataFrame:
    """Merge a Parquet table of numbered log lines into a job table, as load number ``load``.

    Previously loaded lines have no effect. Returns all stored jobs with the change this load made to each.
    """
    table = job_table(spark, table_path)
    lines = with_position(read_table(spark, lines_path, "event_log_lines"))
    merge_job_events(table, select_events(lines, *JOB_KINDS), load)
    return job_state.get_started_jobs(table.read(), load)
