"""Explicit schemas for Spark listener events, and functions that parse log lines with them."""

import os
import re
from functools import reduce
from operator import getitem, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from linkscope.functions.json import (
    json_integers_sql,
    json_string_sql,
    parse_strict_json_object,
)
from linkscope.operators.rows import with_columns_once

# Substring filters can be pushed down to the scan, but need one pass over the line per event name.
_MAX_SUBSTRING_SEARCHES = 4


class EventKind(NamedTuple):
    """An event type: its ``name``, its JSON ``schema``, and the ``fields`` to extract.

    Extracted fields are stored in a struct named ``column``. ``entries`` is the path to the event's
    array of objects, if it has one.
    """

    name: str
    column: str
    schema: dict[str, str]
    fields: dict[str, str]
    entries: tuple[str, ...] = ()


JOB_START = EventKind(
    "SparkListenerJobStart",
    "job_start",
    {
        "Job ID": "BIGINT",
        "Submission Time": "BIGINT",
        "Stage Infos": "ARRAY<STRUCT<`Stage ID`: BIGINT>>",
        "Stage IDs": "ARRAY<VARIANT>",
        "Properties": "MAP<STRING, STRING>",
    },
    {
        "job_id": "raw.`Job ID`",
        "submission_time": "raw.`Submission Time`",
        "planned_stages": "raw.`Stage Infos`.`Stage ID`",
        "stage_ids": json_integers_sql("raw.`Stage IDs`"),
        "properties": "raw.Properties",
    },
    entries=("Stage Infos",),
)

JOB_END = EventKind(
    "SparkListenerJobEnd",
    "job_end",
    {
        "Job ID": "BIGINT",
        "Completion Time": "BIGINT",
        "Job Result": "STRUCT<Result: STRING, Exception: STRUCT<Message: STRING>>",
    },
    {
        "job_id": "raw.`Job ID`",
        "completion_time": "raw.`Completion Time`",
        "job_result": "raw.`Job Result`.Result",
        "error_message": "raw.`Job Result`.Exception.Message",
    },
)

STAGE_COMPLETED = EventKind(
    "SparkListenerStageCompleted",
    "stage",
    {"Stage Info": """STRUCT<
            `Stage ID`: BIGINT, `Stage Attempt ID`: BIGINT, `Stage Name`: STRING,
            `Number of Tasks`: BIGINT, `Parent IDs`: ARRAY<VARIANT>, Details: STRING,
            `Failure Reason`: STRING, `Submission Time`: BIGINT, `Completion Time`: BIGINT,
            `RDD Info`: ARRAY<STRUCT<
                `RDD ID`: BIGINT, Name: STRING, Callsite: STRING, Scope: STRING,
                `Parent IDs`: ARRAY<VARIANT>, Barrier: BOOLEAN, `Number of Partitions`: BIGINT,
                `Number of Cached Partitions`: BIGINT, `Memory Size`: BIGINT, `Disk Size`: BIGINT,
                `Storage Level`: STRUCT<
                    `Use Disk`: BOOLEAN, `Use Memory`: BOOLEAN, Deserialized: BOOLEAN,
                    Replication: BIGINT>>>>"""},
    {
        "stage_id": "raw.`Stage Info`.`Stage ID`",
        "attempt_id": "raw.`Stage Info`.`Stage Attempt ID`",
        "stage_name": "raw.`Stage Info`.`Stage Name`",
        "num_tasks": "raw.`Stage Info`.`Number of Tasks`",
        "parent_ids": json_integers_sql("raw.`Stage Info`.`Parent IDs`"),
        "details": "raw.`Stage Info`.Details",
        "failure_reason": "raw.`Stage Info`.`Failure Reason`",
        "submission_time": "raw.`Stage Info`.`Submission Time`",
        "completion_time": "raw.`Stage Info`.`Completion Time`",
        "rdds": f"""transform(raw.`Stage Info`.`RDD Info`, rdd -> struct(
            rdd.`RDD ID` AS rdd_id,
            rdd.Name AS name,
            rdd.Callsite AS callsite,
            rdd.Scope AS scope,
            {json_integers_sql("rdd.`Parent IDs`")} AS parent_ids,
            rdd.Barrier AS barrier,
            rdd.`Number of Partitions` AS num_partitions,
            rdd.`Number of Cached Partitions` AS cached_partitions,
            rdd.`Memory Size` AS memory_size,
            rdd.`Disk Size` AS disk_size,
            rdd.`Storage Level`.`Use Disk` AS use_disk,
            rdd.`Storage Level`.`Use Memory` AS use_memory,
            rdd.`Storage Level`.Deserialized AS deserialized,
            rdd.`Storage Level`.Replication AS replication))""",
    },
    entries=("Stage Info", "RDD Info"),
)

TASK_END = EventKind(
    "SparkListenerTaskEnd",
    "task",
    {
        "Stage ID": "BIGINT",
        "Task Info": """STRUCT<
            `Task ID`: BIGINT, Attempt: BIGINT, `Executor ID`: STRING, Host: STRING,
            Locality: STRING, Speculative: BOOLEAN, Failed: BOOLEAN, Killed: BOOLEAN,
            `Getting Result Time`: BIGINT, `Launch Time`: BIGINT, `Finish Time`: BIGINT,
            Accumulables: ARRAY<STRUCT<
                ID: BIGINT, Name: STRING, Update: STRING, Value: STRING, Internal: BOOLEAN,
                `Count Failed Values`: BOOLEAN>>>""",
    },
    {
        "task_id": "raw.`Task Info`.`Task ID`",
        "stage_id": "raw.`Stage ID`",
        "attempt": "raw.`Task Info`.Attempt",
        "executor_id": "raw.`Task Info`.`Executor ID`",
        "host": "raw.`Task Info`.Host",
        "locality": "raw.`Task Info`.Locality",
        "speculative": "raw.`Task Info`.Speculative",
        "failed": "raw.`Task Info`.Failed",
        "killed": "raw.`Task Info`.Killed",
        "getting_result_time": "raw.`Task Info`.`Getting Result Time`",
        "launch_time": "raw.`Task Info`.`Launch Time`",
        "finish_time": "raw.`Task Info`.`Finish Time`",
        "accumulables": """CAST(raw.`Task Info`.Accumulables AS ARRAY<STRUCT<
            accumulable_id: BIGINT, name: STRING, update_text: STRING, value_text: STRING,
            internal: BOOLEAN, count_failed_values: BOOLEAN>>)""",
    },
    entries=("Task Info", "Accumulables"),
)

JOB_KINDS = (JOB_START, JOB_END)
ALL_KINDS = (JOB_START, JOB_END, STAGE_COMPLETED, TASK_END)


def parse_lines(lines: DataFrame, *kinds: EventKind) -> DataFrame:
    """Parse each ``line``, adding an ``is_object`` flag, the ``event`` name and a struct column per kind.

    ``event`` is null unless the line is a single complete JSON object with a string field ``Event``.
    Fields that are missing or have the wrong type are null.
    """
    parsed = lines.withColumn(
        "head", F.explode_outer(parse_strict_json_object(F.col("line"), "Event"))
    ).selectExpr(
        *lines.columns,
        "head IS NOT NULL AS is_object",
        f"{json_string_sql('head.Event')} AS event",
    )
    for kind in kinds:
        schema = ", ".join(
            f"`{name}` {type_name}" for name, type_name in kind.schema.items()
        )
        fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in kind.fields.items())
        raw = F.when(F.col("event") == kind.name, F.from_json("line", schema))
        event_struct = F.expr(f"if(event = '{kind.name}', struct({fields_sql}), NULL)")
        parsed = with_columns_once(parsed, raw=raw)
        if kind.entries:
            parsed = parsed.withColumn(
                "raw", _reparse_malformed_entries(kind, StructType.fromDDL(schema))
            )
        parsed = parsed.withColumn(kind.column, event_struct).drop("raw")
    return parsed


def _reparse_malformed_entries(kind: EventKind, schema: StructType) -> Column:
    """Return ``raw``, reparsing its array element by element if the array is null.

    A single element that is not an object makes the initial parse return null for the whole array.
    """
    array_type = reduce(
        lambda parent, name: parent[name].dataType, kind.entries, schema
    )
    entry_type, array_type.elementType = array_type.elementType, StringType()
    lenient_struct = F.from_json("line", schema)
    entries = F.transform(
        reduce(getitem, kind.entries, lenient_struct),
        lambda entry: F.from_json(entry, entry_type),
    )
    path = ".".join(f"`{name}`" for name in kind.entries)
    needs_reparse = (F.col("event") == kind.name) & F.col(f"raw.{path}").isNull()
    return F.when(needs_reparse, lenient_struct.withField(path, entries)).otherwise(
        F.col("raw")
    )


def prefilter_lines(lines: DataFrame, *event_names: str) -> DataFrame:
    """Keep lines that may match the given events, using a text search that is much cheaper than parsing."""
    line = F.col("line")
    if len(event_names) <= _MAX_SUBSTRING_SEARCHES:
        predicates = [line.contains(name) for name in event_names]
    else:
        # A literal prefix lets the regex skip ahead and check all names in a single pass.
        prefix = os.path.commonprefix(event_names)
        suffix_pattern = "|".join(
            re.escape(name.removeprefix(prefix)) for name in event_names
        )
        predicates = [line.rlike(f"{re.escape(prefix)}(?:{suffix_pattern})")]
    # JSON can encode any character of an event name as a Unicode escape.
    return lines.filter(reduce(or_, [*predicates, line.contains(r"\u")]))


def select_events(lines: DataFrame, *kinds: EventKind) -> DataFrame:
    """Parse log lines and return the events of the given kinds."""
    event_names = [kind.name for kind in kinds]
    events = parse_lines(prefilter_lines(lines, *event_names), *kinds)
    return events.filter(F.col("event").isin(event_names)).drop("line", "is_object")


def filter_by_kind(events: DataFrame, kind: EventKind) -> DataFrame:
    """Return the events of one kind, with their fields flattened into columns."""
    return events.filter(f"event = '{kind.name}'").select(
        "app_id", "position", f"{kind.column}.*"
    )
