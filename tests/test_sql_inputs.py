import json

from linkscope.jobs.event_logs import export_event_logs
from linkscope.jobs.log_discovery import attribute_query_inputs
from linkscope.operators.events.sql_inputs import (
    EXECUTION_PROPERTY,
    PLAN_KINDS,
    parse_plan_scans,
)
from linkscope.sources.event_logs import recorded_events
from tests.event_lines import event, job_end, job_start, rdd, stage_completed
from tests.support import rows, write_files


def make_scan_node(location, accumulator_id):
    metrics = [
        {"name": "scan time", "accumulatorId": 0},
        {"name": "number of output rows", "accumulatorId": accumulator_id},
    ]
    return {
        "nodeName": "Scan parquet",
        "metadata": {"Location": f"InMemoryFileIndex{location}"},
        "metrics": metrics,
    }


def wrap_in_parent_nodes(*children, levels=1):
    node = {"nodeName": "Union", "children": children, "metadata": {}}
    return node if levels == 1 else wrap_in_parent_nodes(node, levels=levels - 1)


def make_plan_event(execution_id, plan, kind=0):
    return json.dumps(
        {
            "Event": PLAN_KINDS[kind].name,
            "executionId": execution_id,
            "sparkPlanInfo": plan,
        }
    )


def make_job_events(job_id, execution_id, *stage_ids):
    return [
        job_start(
            job_id, stage_ids, properties={EXECUTION_PROPERTY: str(execution_id)}
        ),
        job_end(job_id),
    ]


def make_task_end_event(stage_id, partition, accumulator_id, output_rows, failed=False):
    accumulable = {
        "ID": accumulator_id,
        "Name": "number of output rows",
        "Update": str(output_rows),
    }
    task_info = {"Index": partition, "Failed": failed, "Accumulables": [accumulable]}
    return event("TaskEnd", {"Stage ID": stage_id, "Task Info": task_info})


def test_parses_scans_at_any_depth_and_in_all_location_formats():
    batch_scan = {"nodeName": "BatchScan csv s3a://lake/c,s3a://lake/d/"}
    plan = wrap_in_parent_nodes(
        make_scan_node("[dbfs:/a, b [1]]", 1),
        make_scan_node("(9 paths)[hdfs://n/e, ...]", 2),
        batch_scan,
        None,
        {"children": 5},
    )
    assert sorted(
        parse_plan_scans(json.dumps(wrap_in_parent_nodes(plan, levels=300)))
    ) == [
        ("dbfs:/a, b [1]", 1, True),
        ("hdfs://n/e", 2, False),
        ("s3a://lake/c", None, False),
        ("s3a://lake/d", None, False),
    ]
    assert [
        list(parse_plan_scans(text))
        for text in (None, "text", json.dumps(make_scan_node("(0 paths)[]", 1)))
    ] == [[]] * 3


def test_attributes_inputs_when_untagged_run_rereads_input(spark, tmp_path):
    for name, count in (("a", 30), ("b c", 7)):
        spark.range(count).write.parquet(f"{tmp_path}/{name}")
    a_df, b_df = (
        spark.read.schema("id BIGINT").parquet(f"{tmp_path}/{name}")
        for name in ("a", "b c")
    )
    with recorded_events(spark, f"{tmp_path}/log"):
        for query_df in (a_df, b_df, a_df, a_df.join(b_df, "id"), spark.range(3)):
            query_df.distinct().count()

    queries_df = attribute_query_inputs(spark, f"{tmp_path}/log", f"{tmp_path}/out")
    actual = rows(
        queries_df.selectExpr("execution_id", "filename", "rows_read", "jobs > 0")
    )
    expected = [
        (0, "a", 30),
        (1, "b c", 7),
        (2, "a", 30),
        (3, "a", 30),
        (3, "b c", 7),
        (4, "", 0),
    ]
    assert [(execution_id - actual[0][0], *rest) for execution_id, *rest in actual] == [
        (*row, True) for row in expected
    ]

    job_counts_df = (
        spark.read.parquet(f"{tmp_path}/out/jobs").groupBy("filename").count()
    )
    exported_df = export_event_logs(
        spark, f"{tmp_path}/log", f"{tmp_path}/export", from_plans=True
    )
    assert rows(exported_df.select("filename", "jobs")) == rows(job_counts_df)
    assert [name for name, _ in rows(job_counts_df)] == ["", "a", "a+b c", "b c"]


def test_retries_replans_caches_and_other_apps_do_not_inflate_row_counts(
    spark, tmp_path
):
    # Synthetic event logs.
    scan_a = make_scan_node("(1 paths)[file:/in/a]", 5)
    scan_ab = make_scan_node("(2 paths)[file:/in/a, file:/in/b]", 6)
    app1_events = [
        make_plan_event(0, wrap_in_parent_nodes(scan_a, levels=40)),
        make_plan_event(0, wrap_in_parent_nodes(scan_a, scan_a), kind=1),
        *make_job_events(0, 0, 1),
        *make_job_events(1, 0, 1, 2),
    ]
    app1_events += [
        make_task_end_event(1, 0, 5, 10),
        make_task_end_event(1, 0, 5, 10),
        make_task_end_event(1, 1, 5, 3, failed=True),
        make_task_end_event(1, 1, 5, 4),
    ]
    app1_events += [
        make_plan_event(1, wrap_in_parent_nodes(scan_a, scan_ab)),
        *make_job_events(2, 1, 1, 3),
        make_task_end_event(3, 0, 6, 100),
        make_plan_event(2, wrap_in_parent_nodes())[:-1],
    ]
    app1_events += [
        job_start(3, [4]),
        stage_completed(4, rdd(9, "dbfs:/old/g.txt")),
        job_end(3),
    ]
    app2_events = [
        make_plan_event(0, make_scan_node("[file:/z]", 5)),
        *make_job_events(0, 0, 1),
        make_task_end_event(1, 0, 5, 1),
        *make_job_events(1, 7),
    ]
    log_dir = write_files(
        tmp_path / "logs", {"1/log": app1_events, "2/log": app2_events}
    )

    queries_df = attribute_query_inputs(spark, log_dir, f"{tmp_path}/out")
    assert rows(queries_df.drop("locations")) == [
        ("1", 0, "a", 14, 0, 2),
        ("1", 1, "a", 0, 100, 1),
        ("1", 1, "b", 0, 100, 1),
        ("2", 0, "z", 1, 0, 1),
        ("2", 7, "", 0, 0, 1),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/jobs")) == [
        ("1", 0, 0, ["a"], "a"),
        ("1", 1, 0, ["a"], "a"),
        ("1", 2, 1, ["a", "b"], "a+b"),
        ("1", 3, None, ["g.txt"], "g.txt"),
        ("2", 0, 0, ["z"], "z"),
        ("2", 1, 7, [], ""),
    ]
