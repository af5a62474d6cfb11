"""Read the five event log tables from CSV files exported by an external tool.

An export is a directory containing ``log_jobs.csv``, ``log_stages.csv``, ``log_tasks.csv``, ``log_rdds.csv`` and
``log_accumulables.csv``, optionally nested in a per-application directory. The files are semicolon-delimited and
use Spark event field names as headers, in any order and possibly with extra columns. Timestamps are UTC, and
booleans, lists and dicts are Python literals. IDs are only valid as join keys within one directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from linkscope.functions.text import base_name, parse_number
from linkscope.functions.time import parse_instant, seconds_between
from linkscope.operators.joins import lookup_join
from linkscope.operators.parallel import map_concurrently
from linkscope.operators.rows import with_columns_once
from linkscope.sources.csv_records import read_records
from linkscope.sources.execution_tables import EXECUTION_SCHEMAS, SEPARATOR
from linkscope.sources.lines import (
    FileLocation,
    find_common_root,
    partition_value,
    limit_listing_parallelism,
)
from linkscope.storage.scratch import save, store

# Output column to CSV header mapping for each table. A (header, field) tuple selects a nested field.
HEADERS: dict[str, dict[str, str | tuple[str, str]]] = {
    "jobs": {
        "job_id": "Job ID",
        "submission_time": "Submission Time",
        "completion_time": "Completion Time",
        "stage_ids": "Stage IDs",
        "job_result": ("Job Result", "Result"),
        "error_message": ("Job Result", "Exception.Message"),
        "description": "spark.job.description",
        "filename": "Filename",
    },
    "stages": {
        "stage_id": "Stage ID",
        "attempt_id": "Stage Attempt ID",
        "job_id": "Job ID",
        "stage_name": "Stage Name",
        "num_tasks": "Number of Tasks",
        "parent_ids": "Parent IDs",
        "details": "Details",
        "failure_reason": "Failure Reason",
        "submission_time": "Submission Time",
        "completion_time": "Completion Time",
    },
    "tasks": {
        "task_id": "Task ID",
        "stage_id": "Stage ID",
        "attempt": "Attempt",
        "executor_id": "Executor ID",
        "host": "Host",
        "locality": "Locality",
        "speculative": "Speculative",
        "failed": "Failed",
        "killed": "Killed",
        "getting_result_time": "Getting Result Time",
        "launch_time": "Launch Time",
        "finish_time": "Finish Time",
    },
    "rdds": {
        "rdd_id": "RDD ID",
        "stage_id": "Stage ID",
        "attempt_id": "Stage Attempt ID",
        "name": "Name",
        "callsite": "Callsite",
        "scope": "Scope",
        "parent_ids": "Parent IDs",
        "barrier": "Barrier",
        "num_partitions": "Number of Partitions",
        "cached_partitions": "Number of Cached Partitions",
        "memory_size": "Memory Size",
        "disk_size": "Disk Size",
        "use_disk": ("Storage Level", "Use Disk"),
        "use_memory": ("Storage Level", "Use Memory"),
        "deserialized": ("Storage Level", "Deserialized"),
        "replication": ("Storage Level", "Replication"),
    },
    "accumulables": {
        "task_id": "Task ID",
        "stage_id": "Stage ID",
        "accumulable_id": "Accumulable ID",
        "name": "Name",
        "update_text": "Update",
        "value_text": "Value",
        "update_number": "Update",
        "internal": "Internal",
        "count_failed_values": "Count Failed Values",
    },
}

# Alternative header names used by some exports.
_HEADER_ALIASES = {"Accumulable ID": "ID"}

# Required join keys for each table.
KEYS = {
    "jobs": ("job_id",),
    "stages": ("stage_id", "job_id"),
    "tasks": ("task_id", "stage_id"),
    "rdds": ("rdd_id", "stage_id"),
    "accumulables": ("accumulable_id", "task_id"),
}

_HEADER_PADDING = " \N{BYTE ORDER MARK}"


def read_plain_export(
    spark: SparkSession, path: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables (default: all five) under ``path``, with their declared columns plus ``folder``.

    ``app_id`` comes from the first directory below ``path``. ``filename`` comes from the directory's jobs,
    falling back to the directory name. An accumulable's missing stage ID is filled in from its task. A missing
    key column raises ValueError. Other missing columns and unparseable values become null.
    """
    names = names or tuple(HEADERS)
    required_tables = list(
        {"jobs", *names, *(["tasks"] if "accumulables" in names else [])}
    )
    with limit_listing_parallelism(spark):
        tables = dict(
            zip(
                required_tables,
                map_concurrently(
                    spark,
                    lambda name: save(_read_table(spark, path, name)),
                    required_tables,
                ),
            )
        )
    if "accumulables" in names:
        tables["accumulables"] = _fill_stage_ids(
            tables["accumulables"], tables["tasks"]
        )
    filename_lookup = store(
        tables["jobs"].groupBy("folder").agg(F.expr("max(filename) AS stated")),
        bytes="coalesce(sum(octet_length(concat_ws('', folder, stated))), 0)",
    )

    def enrich_table(name: str) -> DataFrame:
        joined_df = lookup_join(
            tables[name],
            filename_lookup.frame,
            ["folder"],
            "left",
            table_rows=filename_lookup.rows,
            table_bytes=filename_lookup.totals["bytes"],
        )
        derived_cols = {
            "app_id": partition_value(F.substring_index("folder", "/", 1)),
            "filename": F.coalesce("stated", partition_value(base_name("folder"))),
        }
        if timestamp_cols := [
            field.name
            for field in joined_df.schema
            if field.dataType == TimestampType()
        ]:
            derived_cols["duration"] = seconds_between(*timestamp_cols)
        return joined_df.withColumns(derived_cols).select(
            *StructType.fromDDL(EXECUTION_SCHEMAS[name]).names, "folder"
        )

    return {name: enrich_table(name) for name in names}


def _fill_stage_ids(accumulables_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
    task_stages_df = tasks_df.groupBy("folder", "task_id").agg(
        F.expr("min(stage_id) AS task_stage")
    )
    joined_df = accumulables_df.join(task_stages_df, ["folder", "task_id"], "left")
    return joined_df.withColumn("stage_id", F.coalesce("stage_id", "task_stage"))


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table, resolving columns from each file's header because schemas vary between files."""
    column_sources = {
        column: (source, None) if isinstance(source, str) else source
        for column, source in HEADERS[name].items()
    }
    records_df = read_records(spark, path, SEPARATOR, f"log_{name}.csv")
    first_records_df = (
        records_df.filter("may_be_first AND position.split = 0")
        .groupBy("uri")
        .agg(
            F.expr("min(position) AS header_at"),
            F.expr("min_by(cells, position) AS cells"),
        )
    )

    def find_column_index(header: str) -> Column:
        positions = (
            F.array_position("titles", candidate)
            for candidate in (header, _HEADER_ALIASES.get(header, header))
        )
        return (F.coalesce(*map(F.nullifzero, positions)) - 1).cast("int")

    header_names = F.transform(
        "cells", lambda header: F.btrim(header, F.lit(_HEADER_PADDING))
    )
    headers = store(
        with_columns_once(first_records_df, titles=header_names).select(
            "uri",
            "header_at",
            FileLocation(find_common_root(spark, path), F.col("uri")).folder_path.alias(
                "folder"
            ),
            *(
                find_column_index(header).alias(column)
                for column, (header, _) in column_sources.items()
            ),
        ),
        bytes="coalesce(sum(octet_length(uri || folder)), 0)",
        **{key: f"min(if({key} IS NULL, uri, NULL))" for key in KEYS[name]},
    )
    for key in KEYS[name]:
        if headers.totals[key]:
            raise ValueError(
                f"{headers.totals[key]} lacks the column {column_sources[key][0]!r}"
            )
    schema = StructType.fromDDL(EXECUTION_SCHEMAS[name])
    return (
        lookup_join(
            records_df,
            headers.frame,
            ["uri"],
            "left",
            table_rows=headers.rows,
            table_bytes=headers.totals["bytes"],
        )
        .filter(
            "position != coalesce(header_at, raise_error(uri || ' does not begin with a header'))"
        )
        .select(
            "folder",
            *(
                _parse_column(schema[column], nested_path).alias(column)
                for column, (_, nested_path) in column_sources.items()
            ),
        )
    )


def _parse_column(field: StructField, nested_path: str | None) -> Column:
    """Parse ``field`` from ``cells``, using the array index stored in the column of the same name."""
    text = F.nullif(F.get("cells", F.col(field.name)), F.lit(""))
    if field.name == "filename":
        return F.when(F.col(field.name) >= 0, F.coalesce(text, F.lit("")))
    if field.name == "update_number":
        return parse_number(text, pattern="-?[0-9]+")
    if nested_path:
        # get_json_object accepts single quotes, but not Python's True, False or None.
        quoted = F.regexp_replace(text, "': (True|False)(?=[,}])", "': '$1'")
        json_text = F.regexp_replace(quoted, "': None(?=[,}])", "': null")
        text = F.get_json_object(
            json_text, "$" + "".join(f"['{key}']" for key in nested_path.split("."))
        )
    if isinstance(field.dataType, ArrayType):
        return F.from_json(
            F.replace(text, F.lit("None"), F.lit("null")), field.dataType
        )
    if field.dataType == LongType():
        # Integer columns containing nulls are often exported as floats.
        return parse_number(F.regexp_replace(text, r"\.0\z", ""))
    return (
        parse_instant(text)
        if field.dataType == TimestampType()
        else text.try_cast(field.dataType)
    )
