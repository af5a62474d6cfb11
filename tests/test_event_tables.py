import json
import random

from linkscope.jobs.event_logs import write_events_of_kind
from linkscope.operators.events import attribution, audit, lineage, tables
from linkscope.operators.events.parsing import ALL_KINDS, parse_lines, select_events
from linkscope.storage.scratch import save
from tests.event_lines import (
    TWO_INPUT_LOG,
    event,
    job_end,
    job_start,
    make_log_lines_df,
    rdd,
    stage_completed,
    task_end,
)
from tests.support import HIGHEST_ID, after_noon, read_json_records, rows


def make_events_df(spark, *logs):
    return save(select_events(make_log_lines_df(spark, *logs), *ALL_KINDS))


def parse_strict_json(line):
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return False, None
    event_type = value.get("Event") if isinstance(value, dict) else None
    return isinstance(value, dict), event_type if isinstance(event_type, str) else None


def test_parser_accepts_only_well_formed_json_objects(spark):
    # Synthetic malformed lines, including events truncated at every offset and single-character corruptions.
    rng = random.Random(0)
    lines = [
        "{}",
        "null",
        "5",
        "[]",
        '[{"Event":"a"}]',
        '{"Event":5}',
        "{'Event':'a'}",
        ' {"Event":"a"} ',
    ]
    lines += [
        '{"Event":"a"} x',
        '{"Event":"a"}]',
        '{"Event":"a"},{}',
        '{"Event":"a"}{}',
        '{"Event":"a","b":NaN}',
    ]
    lines += [
        '{"Note":{"Event":"a"}}',
        '{"event":"a"}',
        r'{"Event":"\u0061"}',
        '{"Event":"a"},null] x',
    ]
    for valid_line in (TWO_INPUT_LOG[3], TWO_INPUT_LOG[4], TWO_INPUT_LOG[5]):
        lines += [valid_line[:length] for length in range(len(valid_line) + 1)]
        lines += [
            valid_line[:i] + rng.choice('{}[]",:\\x ') + valid_line[i + 1 :]
            for i in range(len(valid_line))
        ]
    parsed = parse_lines(make_log_lines_df(spark, lines), *ALL_KINDS).select(
        "position", "line", "is_object", "event"
    )
    assert [row[1:] for row in rows(parsed.distinct())] == [
        (line, *parse_strict_json(line)) for line in lines
    ]


def test_jobs_join_first_start_event_to_first_end_event(spark):
    log = [
        job_end(1, second=-1, error="no\nluck"),
        job_start(1, [2, "x", 1]).replace("JobStart", r"Job\u0053tart"),
        job_start(1, [9], second=5),
        job_end(1),
        event("JobStart", {"Job ID": 2, "Submission Time": "soon"}),
        event("JobEnd", {"Job ID": 2, "Completion Time": HIGHEST_ID}),
        job_start("3"),
        job_end(3),
        job_start(4),
    ]
    assert rows(tables.jobs(make_events_df(spark, log, [job_end(4)]))) == [
        (
            1,
            1,
            after_noon(0),
            after_noon(-1),
            -1.0,
            [2, None, 1],
            "JobFailed",
            "no\nluck",
            None,
        ),
        (1, 2, None, None, None, None, None, None, None),
    ]


def test_properties_are_case_sensitive_and_null_when_missing(spark):
    completed = [
        job_start(0, properties={"a.b": "1", "A.b": ""}),
        job_end(0),
        job_start(1),
        job_end(1),
    ]
    unfinished = [job_start(2, properties={"unused": "x"})]
    events = make_events_df(spark, completed + unfinished, [job_start(0), job_end(0)])
    assert rows(tables.extract_job_properties(events)) == [
        (1, 0, "A.b", ""),
        (1, 0, "a.b", "1"),
        (1, 1, "A.b", None),
        (1, 1, "a.b", None),
    ]
    wide_df = tables.jobs(events, ["a.b", "A.b", "duration"])
    assert wide_df.columns[-3:] == ["a.b", "A.b_", "duration_"]
    assert rows(wide_df)[0][-3:] == ("1", "", None)


def test_handles_skipped_retried_shared_and_orphaned_stages(spark):
    events = make_events_df(
        spark, [*TWO_INPUT_LOG, stage_completed(2, name="reported again")]
    )
    assert [row[1:] for row in rows(tables.extract_job_stages(events))] == [
        (0, 0, True),
        (1, 1, True),
        (1, 2, True),
        (2, 2, True),
        (2, 3, False),
        (2, 4, True),
        (3, 5, True),
    ]
    stages = tables.extract_stages(events)
    assert rows(
        stages.select("stage_id", "attempt_id", "job_id").filter(
            "stage_id IN (2, 3, 6)"
        )
    ) == [
        (2, 0, 1),
        (2, 0, 2),
        (2, 1, 1),
        (2, 1, 2),
    ]
    assert rows(
        stages.select("stage_name", "submission_time", "duration").distinct()
    ) == [("map", None, None)]


def test_rdd_deduplication_keeps_first_entry(spark):
    log = [
        stage_completed(1, rdd(5, "first", [4]), None, rdd(None), rdd(5, "second")),
        stage_completed(None, rdd(6)),
    ]
    assert rows(
        tables.extract_stage_rdds(make_events_df(spark, log)).select(
            "rdd_id", "name", "parent_ids"
        )
    ) == [(5, "first", [4])]


def test_accumulables_preserve_raw_text_and_aggregate_only_integers(spark):
    entries = [
        (1, "a", 5),
        (1, "a", "-7"),
        (2, "a", "+1"),
        (3, "a", 1.5),
        (4, None, [1, {"x": "y"}]),
        (None, "a", 9),
    ]
    log = [task_end(1, 0, *entries), task_end(1, 0, (8, "again", 1))]
    log += [task_end(task, 0, (1, "huge", HIGHEST_ID)) for task in (2, 3)]
    events = make_events_df(spark, log)
    first_task = tables.extract_task_accumulables(events).filter("task_id = 1")
    assert rows(
        first_task.select("accumulable_id", "update_text", "update_number")
    ) == [
        (1, "5", 5),
        (2, "+1", None),
        (3, "1.5", None),
        (4, '[1,{"x":"y"}]', None),
    ]
    assert rows(tables.aggregate_stage_metrics(events)) == [
        (1, 0, "a", 3, 7, 9),
        (1, 0, "huge", 2, None, HIGHEST_ID),
    ]
    assert rows(tables.tasks(events).select("task_id", "duration")) == [
        (1, -1.0),
        (2, -1.0),
        (3, -1.0),
    ]


def test_job_is_attributed_to_first_input_with_matching_stage_range(spark):
    starts = [10, 20, 3, 5, 5, 1, 2, 15]
    log = [stage_completed(stage, attempt=1) for stage in range(25)]
    log += [
        stage_completed(stage, rdd(n, f"s3:/in/{n}.txt"), attempt=2 + n)
        for n, stage in enumerate(starts)
    ]
    log += [stage_completed(22, rdd(50, "s3:/in/0.txt"), rdd(51, "S3:/other"))]
    log += [
        line for job in range(26) for line in (job_start(job, [99, job]), job_end(job))
    ]

    def get_expected_input(stage):
        ends = [*starts[1:], 100]
        return next(
            (f"{n}.txt" for n, start in enumerate(starts) if start <= stage < ends[n]),
            "none",
        )

    job_inputs = attribution.inputs_by_rdd_name(
        make_events_df(spark, log), pattern="s3:", default="none"
    )
    assert rows(job_inputs) == [
        (1, job, job, get_expected_input(job)) for job in range(25)
    ] + [(1, 25, None, "none")]


def test_audit_counts_records_excluded_from_tables(spark):
    lines = make_log_lines_df(spark, TWO_INPUT_LOG, [event("ApplicationEnd", {})])
    assert rows(audit.audit_logs(lines)) == [
        (1, len(TWO_INPUT_LOG), 3, 4, 1, 1, 1, 1, False),
        (2, 1, 0, 0, 0, 0, 0, 0, True),
    ]


def test_only_populated_fields_are_counted_and_written(spark, tmp_path):
    log = [
        '{"Event":"a","x":null,"y":"","Y":[]}',
        '{"Event":"a","y":1,"y":1}',
        '{"Event":"b","x":{}}',
        '{"x":1}',
    ]
    lines = make_log_lines_df(spark, log)
    assert rows(audit.count_populated_fields(lines)) == [
        ("a", "Event", 2, 2),
        ("a", "Y", 1, 2),
        ("a", "y", 2, 2),
        ("b", "Event", 1, 1),
        ("b", "x", 1, 1),
    ]
    write_events_of_kind(lines, "a", f"{tmp_path}/a")
    written = sorted(
        (record["fields"] for record in read_json_records(tmp_path / "a")), key=len
    )
    assert written == [{"Event": "a", "y": 1}, {"Event": "a", "y": "", "Y": []}]


def test_lineage_uses_shortest_paths_and_ignores_invalid_parents(spark):
    log = [
        stage_completed(
            0,
            rdd(1, "a"),
            rdd(2, None, [0, 2, 9]),
            rdd(3, "x", [1]),
            rdd(4, "y", [3, 1, 1, 2]),
        ),
        stage_completed(1, rdd(9, "z", [4]), rdd(1, "renamed", [0])),
    ]
    assert [
        row[1:] for row in rows(lineage.find_rdd_sources(make_events_df(spark, log)))
    ] == [
        (1, 1, "a", 0),
        (2, 2, None, 0),
        (3, 1, "a", 1),
        (4, 1, "a", 1),
        (4, 2, None, 1),
        (9, 1, "a", 2),
        (9, 2, None, 2),
    ]


def test_non_object_array_entries_are_skipped_without_dropping_valid_entries(spark):
    task_event = event(
        "TaskEnd", {"Task Info": {"Accumulables": [[], {"ID": 4}], "Task ID": 3}}
    )
    job_event = event("JobStart", {"Stage Infos": [7, {"Stage ID": 2}], "Job ID": 0})
    events = make_events_df(
        spark, [job_event, job_end(0), stage_completed(2, "x", rdd(5)), task_event]
    )
    assert rows(tables.extract_job_stages(events)) == [(1, 0, 2, True)]
    assert rows(tables.extract_stage_rdds(events).select("stage_id", "rdd_id")) == [
        (2, 5)
    ]
    assert rows(
        tables.extract_task_accumulables(events).select("task_id", "accumulable_id")
    ) == [(3, 4)]
