import os
import time
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from linkscope.storage.keyed_table import KeyedTable
from linkscope.streaming import edges, executions, runs
from linkscope.streaming.feeds import Feed
from tests.event_lines import job_end, job_start, line_records
from tests.support import after_noon, read_json_records, rows, table


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Provide a runner that processes one batch, crashes on the second, and returns the rows after a restart.

    The crash occurs after the table is written but before Spark commits the batch, so the
    restarted job replays that batch.
    """
    feed = Feed(f"{tmp_path}/feed", files_per_batch=1)
    output_path = f"{tmp_path}/out"
    original_upsert = KeyedTable.upsert

    def write_batch(table_name, records, days_old=0):
        batch_dir = tmp_path / "feed" / uuid4().hex
        table(spark, table_name, records).coalesce(1).write.parquet(str(batch_dir))
        for file_path in batch_dir.iterdir():
            os.utime(file_path, (time.time(), time.time() - 86_400 * days_old))

    def upsert_and_crash(self, changes):
        original_upsert(self, changes)
        raise RuntimeError("a crash made up for the test")

    def run_with_restart(job, table_name, first_batch, second_batch):
        write_batch(table_name, first_batch)
        job(spark, feed, output_path)
        write_batch(table_name, second_batch, days_old=30)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_and_crash)
            job(spark, feed, output_path)
        return rows(job(spark, feed, output_path))

    return run_with_restart


def make_arrival(arrival_id, src, dst, offset_seconds=0):
    return {
        "arrival_id": arrival_id,
        "src": src,
        "dst": dst,
        "seen_at": after_noon(offset_seconds),
    }


def test_new_edge_relabels_nodes_from_earlier_batches(follow):
    first_batch = [make_arrival(1, 5, 6), make_arrival(2, 7, 8), make_arrival(3, 9, 9)]
    second_batch = [
        make_arrival(2, 7, 8),
        make_arrival(4, 6, 8),
        make_arrival(5, 7, 1),
        make_arrival(6, None, 0),
    ]
    labels = follow(edges.stream_components, "edge_arrivals", first_batch, second_batch)
    assert labels == [(1, 1), (5, 1), (6, 1), (7, 1), (8, 1), (9, 9)]


def test_arrivals_are_deduplicated_and_late_arrivals_update_first_seen(
    follow, tmp_path
):
    first_batch = [
        make_arrival(1, 2, 1, 50),
        make_arrival(2, 3, 3),
        make_arrival(8, 4, None),
    ]
    second_batch = [
        make_arrival(1, 2, 1, 50),
        make_arrival(3, 1, 2, -(10**7)),
        make_arrival(9, None, None),
    ]
    assert follow(
        edges.stream_distinct_edges, "edge_arrivals", first_batch, second_batch
    ) == [
        (1, 2, 2, after_noon(-(10**7)), after_noon(50)),
        (3, 3, 1, after_noon(0), after_noon(0)),
    ]
    assert {
        record["arrival_id"]
        for record in read_json_records(tmp_path / "out/quarantine")
    } == {8, 9}


def test_job_events_are_joined_across_batches_and_deduplicated_by_lowest_line_number(
    spark, follow, tmp_path
):
    earlier_lines = [job_start(0), job_end(1, second=3), "cut"]
    later_lines = [job_end(0), job_start(1), job_end(1), job_start(2)]
    jobs = follow(
        executions.stream_jobs,
        "event_log_lines",
        line_records(later_lines, first=4),
        line_records(earlier_lines),
    )
    assert jobs == [
        (1, 0, after_noon(0), after_noon(1), 1, "JobSucceeded"),
        (1, 1, after_noon(0), after_noon(3), 3, "JobSucceeded"),
    ]
    assert rows(executions.bad_line_table(spark, f"{tmp_path}/out").read()) == [
        (1, 3, "cut")
    ]


def test_windows_are_start_inclusive_and_accept_late_tasks(follow):
    def make_task(task_id, finish_seconds, host=None, failed=False):
        timestamps = {
            "launch_time": after_noon(finish_seconds - task_id),
            "finish_time": after_noon(finish_seconds),
        }
        return {
            "app_id": 1,
            "task_id": task_id,
            "host": host,
            "failed": failed,
            "killed": False,
        } | timestamps

    first_batch = [make_task(1, 0), make_task(2, 600), make_task(4, 10**6, "a")]
    second_batch = [make_task(1, 0), make_task(3, 599.999999, failed=True)]
    assert follow(
        executions.stream_task_windows, "log_tasks", first_batch, second_batch
    ) == [
        (after_noon(0), None, 2, 1, 0, 4, 3),
        (after_noon(600), None, 1, 0, 0, 2, 2),
        (after_noon(999_600), "a", 1, 0, 0, 4, 4),
    ]


def test_out_of_order_step_does_not_overwrite_latest_status(follow):
    def make_step(run_id, step_no, command, accum=None):
        base_fields = {
            "run_id": run_id,
            "step_no": step_no,
            "loop_counter": step_no,
            "end_of_command": after_noon(step_no),
        }
        return base_fields | {"command": command, "accum": accum}

    first_batch = [make_step(1, 5, "ded_reduce", 0), make_step(2, 1, "ded_reduce", 0)]
    second_batch = [
        make_step(1, 0, "start", 7),
        make_step(1, 5, "ded_reduce", 0),
        make_step(2, 2, "ded_reduce"),
    ]
    assert follow(runs.stream_run_progress, "run_steps", first_batch, second_batch) == [
        (1, 2, 5, "ded_reduce", 0, None, 5, True),
        (2, 2, 2, "ded_reduce", None, None, 1, False),
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    status_table = KeyedTable(
        spark, f"{tmp_path}/out/table", runs.STATUS_TABLE_SCHEMA, ["run_id"]
    )
    feed = Feed(f"{tmp_path}/feed", interval="100 milliseconds", state_partitions=2)
    original_conf = spark.conf.getAll
    (tmp_path / "feed").mkdir()

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            runs.stream_run_progress, spark, feed, f"{tmp_path}/out"
        )
        try:
            for run_id in (1, 2):
                step = {
                    "run_id": run_id,
                    "step_no": 0,
                    "command": "start",
                    "end_of_command": after_noon(0),
                }
                table(spark, "run_steps", [step]).write.parquet(f"{feed.path}/{run_id}")
                deadline = time.monotonic() + 120
                while status_table.read().count() < run_id:
                    assert not stream_future.done() and time.monotonic() < deadline
        finally:
            for query in spark.streams.active:
                query.stop()

    assert rows(stream_future.result().select("run_id", "steps")) == [(1, 1), (2, 1)]
    assert sorted(
        path.name for path in (tmp_path / "out/checkpoint/status/state/0").glob("[0-9]")
    ) == ["0", "1"]
    assert spark.conf.getAll == original_conf
