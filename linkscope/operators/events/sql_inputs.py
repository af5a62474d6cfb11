"""Identify the input files of an application's DataFrame and SQL queries using only its event log.

The RDD names of these queries do not identify files. However, each query logs its physical plan at the start and
after every adaptive execution update. Scan nodes record their location and the id of their row count
accumulator, tasks report updates to that accumulator, and the query's jobs carry its execution id.
"""

import json
import re
from collections.abc import Iterator
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.text import base_name, parse_number
from linkscope.operators.batches import make_arrow_udf
from linkscope.operators.events import tables
from linkscope.operators.events.attribution import INPUT_PATTERN, inputs_by_rdd_name
from linkscope.operators.events.parsing import TASK_END, EventKind, filter_by_kind
from linkscope.operators.joins import null_safe_join, size_aware_join

EXECUTION_PROPERTY = "spark.sql.execution.id"

_OUTPUT_ROWS_METRIC = "number of output rows"

PLAN_KINDS = tuple(
    EventKind(
        f"org.apache.spark.sql.execution.ui.SparkListenerSQL{name}",
        column,
        {"executionId": "BIGINT", "sparkPlanInfo": "STRING"},
        {"execution_id": "raw.executionId", "plan": "raw.sparkPlanInfo"},
    )
    for name, column in (
        ("ExecutionStart", "first_plan"),
        ("AdaptiveExecutionUpdate", "later_plan"),
    )
)

TASK_OUTPUT = EventKind(
    TASK_END.name,
    "task_output",
    {
        "Stage ID": "BIGINT",
        "Task Info": """STRUCT<
            `Task ID`: BIGINT, `Partition ID`: BIGINT, Index: BIGINT, Failed: BOOLEAN, Killed: BOOLEAN,
            Accumulables: ARRAY<STRUCT<ID: BIGINT, Name: STRING, Update: STRING>>>""",
    },
    {
        "stage_id": "raw.`Stage ID`",
        "partition_id": "coalesce(raw.`Task Info`.`Partition ID`, raw.`Task Info`.Index, raw.`Task Info`.`Task ID`)",
        "succeeded": "(raw.`Task Info`.Failed OR raw.`Task Info`.Killed) IS NOT TRUE",
        "counters": f"""transform(
            filter(raw.`Task Info`.Accumulables, entry -> entry.Name = '{_OUTPUT_ROWS_METRIC}'),
            entry -> struct(entry.ID AS counter, try_cast(entry.Update AS BIGINT) AS rows))""",
    },
)

SQL_KINDS = (*PLAN_KINDS, TASK_OUTPUT)

_EXECUTION_KEY = ["app_id", "execution_id"]
_SCANS_SCHEMA = "ARRAY<STRUCT<location: STRING, counter: BIGINT, alone: BOOLEAN>>"

# Path formats of DataSource V1 and V2 scans, and the separator between paths.
_FILE_INDEX = re.compile(r"\w+ ?(?:\(\d+ paths\))?\[(.*?)]?", re.DOTALL)
_BATCH_SCAN = re.compile(r"BatchScan \w+ ([\w+.-]+:/.*)", re.DOTALL)
_PATH_SEPARATOR = re.compile(r", ?(?=[\w+.-]+:/|\.\.\.\Z)")


def parse_plan_scans(plan: str | None) -> Iterator[tuple[str, int | None, bool]]:
    """Yield each scan path in a plan, the scan's row count accumulator id, and whether it is the scan's only path.

    Spark truncates long path lists, so trailing paths may be missing.
    """
    stack = [json.loads(plan)] if plan and plan.startswith("{") else []
    while stack:
        node = stack.pop()
        stack += _get_json_field(node, "children", list)
        file_index_match = _FILE_INDEX.fullmatch(
            _get_json_field(_get_json_field(node, "metadata", dict), "Location", str)
        )
        if scan_match := file_index_match or _BATCH_SCAN.fullmatch(
            _get_json_field(node, "nodeName", str)
        ):
            row_metrics = (
                metric
                for metric in _get_json_field(node, "metrics", list)
                if _get_json_field(metric, "name", str) == _OUTPUT_ROWS_METRIC
            )
            accumulator_id = next(
                (
                    _get_json_field(metric, "accumulatorId", int)
                    for metric in row_metrics
                ),
                None,
            )
            paths = _PATH_SEPARATOR.split(scan_match[1])
            yield from (
                (path.rstrip("/"), accumulator_id, len(paths) == 1)
                for path in paths
                if path.strip(".")
            )


def extract_execution_scans(events: DataFrame) -> DataFrame:
    """Return the distinct scans of each execution, plus a row of nulls if any of its plans has no scans."""
    plans = reduce(
        DataFrame.union, (filter_by_kind(events, kind) for kind in PLAN_KINDS)
    ).filter("execution_id IS NOT NULL")
    parse_scans_udf = make_arrow_udf(
        lambda plan: list(parse_plan_scans(plan)), _SCANS_SCHEMA
    )
    return plans.select(
        *_EXECUTION_KEY, F.inline_outer(parse_scans_udf("plan"))
    ).distinct()


def resolve_query_inputs(events: DataFrame, scans: DataFrame) -> DataFrame:
    """Return ``rows_read`` per execution and input ``filename``, with the execution's count of finished ``jobs``.

    An execution without inputs gets one row with an empty filename. Rows from a multi-path scan cannot
    be attributed to a single path, so they are reported as ``rows_shared`` for each of its paths.
    """
    sql_jobs = _with_execution_id(tables.match_job_events(events)).filter(
        "execution_id IS NOT NULL"
    )
    input_totals = (
        null_safe_join(
            scans,
            _sum_output_rows(events, sql_jobs),
            [*_EXECUTION_KEY, "counter"],
            "left",
        )
        .filter("location IS NOT NULL")
        .groupBy(*_EXECUTION_KEY, base_name("location").alias("filename"))
        .agg(
            F.expr("sort_array(collect_set(location)) AS locations"),
            F.expr("sum(if(alone, rows, 0)) AS rows_read"),
            F.expr("sum(if(alone, 0, rows)) AS rows_shared"),
        )
    )
    executions = (
        scans.select(*_EXECUTION_KEY)
        .unionByName(
            sql_jobs.select(*_EXECUTION_KEY, "job_end_at"), allowMissingColumns=True
        )
        .groupBy(*_EXECUTION_KEY)
        .agg(F.expr("count(job_end_at) AS jobs"))
    )
    return input_totals.join(executions, _EXECUTION_KEY, "right").fillna(
        {"filename": "", "rows_read": 0, "rows_shared": 0}
    )


def resolve_job_inputs(
    events: tables.Events,
    scans: DataFrame,
    pattern: str = INPUT_PATTERN,
    default: str = "",
) -> DataFrame:
    """Return each finished job with its ``execution_id``, the names of its ``inputs``, and a ``filename``.

    ``filename`` is the input names joined with ``+``. Jobs outside a SQL execution fall back to RDD names.
    """
    execution_inputs = scans.groupBy(*_EXECUTION_KEY).agg(
        F.sort_array(F.collect_set(base_name("location"))).alias("inputs")
    )
    jobs = _with_execution_id(tables.finished_jobs(events)).select(
        *_EXECUTION_KEY, "job_id"
    )
    jobs_with_inputs = size_aware_join(
        jobs,
        execution_inputs,
        _EXECUTION_KEY,
        "left",
        row_bytes="octet_length(string(inputs))",
    )
    is_sql_job = F.col("execution_id").isNotNull()
    rdd_inputs = F.when(
        ~is_sql_job & (F.col("filename") != default), F.array("filename")
    )
    inputs = F.coalesce("inputs", rdd_inputs, F.array())
    return jobs_with_inputs.join(
        inputs_by_rdd_name(events, pattern, default), ["app_id", "job_id"]
    ).select(
        "app_id",
        "job_id",
        "execution_id",
        inputs.alias("inputs"),
        F.when(F.size(inputs) > 0, F.array_join(inputs, "+"))
        .otherwise(default)
        .alias("filename"),
    )


def _with_execution_id(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn(
        "execution_id", parse_number(tables.job_property(EXECUTION_PROPERTY))
    )


def _sum_output_rows(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Sum the output ``rows`` of each execution's own tasks per accumulator (``counter``).

    Each partition is counted once, regardless of retries. A stage is attributed to the first job that planned
    it, so a query that reads a cached table does not count the scan that populated the cache.
    """
    stage_key = ["app_id", "stage_id"]
    stage_totals = (
        filter_by_kind(events, TASK_OUTPUT)
        .filter("succeeded")
        .selectExpr(*stage_key, "partition_id", "inline(counters)")
        .filter("stage_id IS NOT NULL AND counter IS NOT NULL")
        .groupBy(*stage_key, "counter", "partition_id")
        .agg(F.expr("max(rows) AS rows"))
        .groupBy(*stage_key, "counter")
        .agg(F.expr("try_sum(rows) AS rows"))
    )
    stage_executions = (
        jobs.selectExpr(
            *_EXECUTION_KEY, "job_id", "explode(planned_stages) AS stage_id"
        )
        .groupBy(*stage_key)
        .agg(F.expr("min_by(execution_id, job_id) AS execution_id"))
    )
    return (
        stage_totals.join(stage_executions, stage_key)
        .groupBy(*_EXECUTION_KEY, "counter")
        .agg(F.expr("try_sum(rows) AS rows"))
    )


def _get_json_field(obj: Any, name: str, expected_type: type) -> Any:
    """Return field ``name`` of a JSON object, or ``expected_type()`` if it is missing or has the wrong type."""
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, expected_type) else expected_type()
