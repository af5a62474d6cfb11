"""Builders for synthetic Spark event log lines."""

import json

from tests.support import NOON, table


def millis(seconds):
    return int((NOON.timestamp() + seconds) * 1000)


def event(event_type, fields):
    return json.dumps({"Event": f"SparkListener{event_type}", **fields})


def job_start(job, stage_ids=(), second=0, properties=None):
    stage_infos = [{"Stage ID": stage_id} for stage_id in stage_ids]
    fields = {
        "Job ID": job,
        "Submission Time": millis(second),
        "Stage Infos": stage_infos,
        "Stage IDs": stage_ids,
    }
    return event(
        "JobStart", fields | ({"Properties": properties} if properties else {})
    )


def job_end(job, second=1, error=None):
    result = (
        {"Result": "JobFailed", "Exception": {"Message": error}}
        if error
        else {"Result": "JobSucceeded"}
    )
    return event(
        "JobEnd",
        {"Job ID": job, "Completion Time": millis(second), "Job Result": result},
    )


def rdd(rdd_id, name=None, parent_ids=()):
    return {"RDD ID": rdd_id, "Name": name, "Parent IDs": parent_ids}


def stage_completed(stage_id, *rdds, attempt=0, name="map"):
    info = {
        "Stage ID": stage_id,
        "Stage Attempt ID": attempt,
        "Stage Name": name,
        "RDD Info": rdds,
    }
    return event(
        "StageCompleted", {"Stage Info": info | {"Completion Time": millis(1)}}
    )


def task_end(task_id, stage_id, *accumulables, killed=False):
    info = {
        "Task ID": task_id,
        "Launch Time": millis(2),
        "Finish Time": millis(1),
        "Killed": killed,
    }
    entries = [dict(zip(("ID", "Name", "Update"), entry)) for entry in accumulables]
    return event(
        "TaskEnd", {"Stage ID": stage_id, "Task Info": info | {"Accumulables": entries}}
    )


def line_records(lines, app_id=1, first=1):
    return [
        {"app_id": app_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first)
    ]


def make_log_lines_df(spark, *logs):
    """Build a DataFrame of log lines with app IDs starting at 1. Rows are reversed and duplicated."""
    records = [
        record
        for app_id, lines in enumerate(logs, 1)
        for record in line_records(lines, app_id)
    ]
    return table(spark, "event_log_lines", 2 * records[::-1]).withColumnRenamed(
        "line_no", "position"
    )


TWO_INPUT_LOG = [
    job_start(0, [0]),
    stage_completed(0, rdd(0, "ParallelCollectionRDD")),
    job_end(0),
    job_start(
        1,
        [1, 2],
        properties={"team": "a;b", "Team": "", "spark.job.description": "first\nrun"},
    ),
    stage_completed(1, rdd(2, "mapped", [1]), rdd(1, "dbfs:/x/a.txt")),
    task_end(10, 1, (1, "bytes", 5), (2, "new pairs", "7")),
    stage_completed(2),
    stage_completed(2, attempt=1),
    task_end(11, 2),
    job_end(1),
    job_start(2, [2, 3, 4]),
    stage_completed(4),
    job_end(2),
    job_end(3, second=2.5, error="stopped"),
    job_start(3, [5]),
    stage_completed(5, rdd(7, "dbfs:/x/b.txt")),
    task_end(12, 5, (1, "bytes", 1), killed=True),
    job_start(4, [6]),
    stage_completed(6),
    task_end(13, 6),
    job_end(9),
    "log rolled over",
    '{"Rollover Number": 1}',
    job_end(4)[:-1],
]
