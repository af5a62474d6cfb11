"""Discover the inputs, event kinds, fields and properties in event logs without a predefined schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.names import normalize_column_names
from linkscope.operators import json_tables
from linkscope.operators.events import properties, sql_inputs
from linkscope.operators.events.attribution import INPUT_PATTERN
from linkscope.operators.events.parsing import (
    JOB_KINDS,
    STAGE_COMPLETED,
    parse_lines,
    select_events,
)
from linkscope.operators.parallel import map_concurrently
from linkscope.session import clone_session
from linkscope.sources.event_logs import read_event_log
from linkscope.sources.lines import Paths, quarantine
from linkscope.storage.scratch import save, scratch_path

# Events are hash-partitioned by kind, so partition pruning skips most other kinds when building each table.
_MAX_KIND_PARTITIONS = 256


def attribute_query_inputs(
    spark: SparkSession,
    log_paths: Paths,
    output_path: str,
    *,
    pattern: str = INPUT_PATTERN,
    default_filename: str = "",
    layout: str = "mixed",
) -> DataFrame:
    """Resolve the input files and row counts of each DataFrame or SQL query without relying on job tags.

    Writes ``queries``, with one row per input, and all completed ``jobs`` with their execution and inputs.
    Jobs outside any query are attributed using the RDD names that contain ``pattern``.
    """
    lines = read_event_log(spark, log_paths, layout)
    events = save(
        select_events(lines, *JOB_KINDS, STAGE_COMPLETED, *sql_inputs.SQL_KINDS)
    )
    scans = save(sql_inputs.extract_execution_scans(events))
    sql_inputs.resolve_job_inputs(
        events, scans, pattern, default_filename
    ).write.parquet(f"{output_path}/jobs")
    return save(
        sql_inputs.resolve_query_inputs(events, scans), f"{output_path}/queries"
    )


def tabulate_event_kinds(
    spark: SparkSession,
    log_paths: Paths,
    output_path: str,
    *,
    kinds: Sequence[str] = (),
    max_kinds: int = json_tables.MAX_KINDS,
    max_fields: int = json_tables.MAX_FIELDS,
    layout: str = "mixed",
) -> DataFrame:
    """Write a table with an inferred schema for each event kind, optionally limited to ``kinds``.

    Writes one directory per kind under ``tables``, all their ``fields``, and a ``quarantine`` of lines without
    a kind. Fails if there are more than ``max_kinds`` kinds, or more than ``max_fields`` fields in one kind.
    """
    return write_kind_tables(
        read_event_log(spark, log_paths, layout),
        output_path,
        kinds,
        max_kinds,
        max_fields,
    )


def write_kind_tables(
    lines: DataFrame,
    output_path: str,
    kinds: Sequence[str] = (),
    max_kinds: int = json_tables.MAX_KINDS,
    max_fields: int = json_tables.MAX_FIELDS,
) -> DataFrame:
    """Write the outputs of :func:`tabulate_event_kinds` from ``lines``, and return the saved ``fields`` table."""
    spark = lines.sparkSession
    kind_col = F.col("kind")
    parsed = parse_lines(lines).selectExpr(
        "app_id", "position", "event AS kind", "line AS json"
    )
    filtered = (
        parsed.filter(kind_col.isNull() | kind_col.isin(*kinds)) if kinds else parsed
    )
    partitioned = filtered.withColumn(
        "folder", F.pmod(F.hash(kind_col), _MAX_KIND_PARTITIONS)
    )
    staging_path = scratch_path(spark, "events")
    partitioned.write.partitionBy("folder").parquet(staging_path)
    events = (
        clone_session(spark, json_tables.CASE_SENSITIVE_CONF)
        .read.schema(partitioned.schema)
        .parquet(staging_path)
    )

    schemas = json_tables.infer_schemas(
        events.filter(kind_col.isNotNull()), max_kinds, max_fields
    )
    quarantine(
        events.filter(kind_col.isNull()).selectExpr("app_id", "json AS line"),
        f"{output_path}/quarantine",
    )
    table_names = normalize_column_names(schemas)

    def write_table(kind: str) -> DataFrame:
        kind_events = events.filter(
            (F.col("folder") == F.pmod(F.hash(F.lit(kind)), _MAX_KIND_PARTITIONS))
            & (kind_col == kind)
        )
        path = f"{output_path}/tables/{table_names[kind]}"
        json_tables.parse_json_table(
            kind_events, schemas[kind], ["app_id", "position"]
        ).write.parquet(path)
        return spark.read.parquet(path)

    fields = json_tables.describe_fields(
        spark, dict(zip(schemas, map_concurrently(spark, write_table, schemas)))
    )
    return save(fields.withColumnRenamed("kind", "event"), f"{output_path}/fields")


def tabulate_job_properties(
    spark: SparkSession,
    log_paths: Paths,
    output_path: str,
    *,
    max_keys: int = properties.MAX_KEYS,
    masked: Sequence[str] = properties.CREDENTIAL_WORDS,
    layout: str = "mixed",
) -> DataFrame:
    """Write the completed jobs with one column per property found in the logs.

    Writes ``jobs`` and a ``properties`` summary of how each property is set. Values are redacted if their key
    contains any of the ``masked`` words. Fails if there are more than ``max_keys`` keys.
    """
    return write_property_table(
        read_event_log(spark, log_paths, layout), output_path, max_keys, masked
    )


def write_property_table(
    lines: DataFrame,
    output_path: str,
    max_keys: int = properties.MAX_KEYS,
    masked: Sequence[str] = properties.CREDENTIAL_WORDS,
) -> DataFrame:
    """Write the outputs of :func:`tabulate_job_properties` from ``lines``, and return the saved ``properties``."""
    properties.pivot_job_properties(
        select_events(lines, *JOB_KINDS), max_keys, masked
    ).write.parquet(f"{output_path}/jobs")
    jobs = lines.sparkSession.read.parquet(f"{output_path}/jobs")
    return save(properties.describe_properties(jobs), f"{output_path}/properties")
