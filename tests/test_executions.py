import math
import random
import statistics

import pytest

from linkscope.jobs.variant_studies import compare_ui_variants
from linkscope.operators.execution import diagnostics, variants
from linkscope.sources.ui_exports import JOBS_SHEET, read_ui_sheet
from tests.support import after_noon, read_json_records, rows, table, write_files


def job(job_id, seconds, filename="g.txt"):
    times = {"submission_time": after_noon(0), "completion_time": after_noon(seconds)}
    return {"app_id": 1, "job_id": job_id, "filename": filename} | times


def stage(stage_id, job_id, seconds=1, parents=(), attempt=0):
    return {
        "app_id": 1,
        "stage_id": stage_id,
        "job_id": job_id,
        "attempt_id": attempt,
        "parent_ids": parents,
        "submission_time": None if seconds is None else after_noon(-seconds),
        "completion_time": after_noon(0),
    }


def task(task_id, launch, finish, stage_id=0, **overrides):
    times = {"launch_time": after_noon(launch), "finish_time": after_noon(finish)}
    return (
        {
            "app_id": 1,
            "task_id": task_id,
            "stage_id": stage_id,
            "failed": False,
            "killed": False,
        }
        | times
        | overrides
    )


def make_duplicated_table(spark, name, records):
    return table(spark, f"log_{name}", records * 2)


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_variants_are_assigned_by_job_id_and_shared_stage_gets_both_labels(spark):
    labelled_df = variants.label_items(
        make_duplicated_table(
            spark,
            "jobs",
            [job(10, 1), job(12, 1), job(13, 1), job(14, 1), job(0, 1, None)],
        ),
        make_duplicated_table(
            spark,
            "stages",
            [stage(5, 10), stage(5, 12), stage(5, 13), stage(5, 13, attempt=1)],
        ),
        make_duplicated_table(
            spark, "tasks", [task(7, 0, 1, stage_id=5), task(8, 0, 1, stage_id=6)]
        ),
        ranges={"old": (0, 1), "new": (2, 3)},
    )
    assert rows(labelled_df.drop("app_id", "filename")) == [
        ("job", 10, "old", 10),
        ("job", 12, "new", 12),
        ("job", 13, "new", 13),
        ("stage", 5, "new", 12),
        ("stage", 5, "old", 10),
        ("task", 7, "new", 12),
        ("task", 7, "old", 10),
    ]


def test_ratio_is_null_for_missing_or_zero_baseline(spark):
    jobs = make_duplicated_table(
        spark, "jobs", [job(0, 2), job(3, 0), job(6, 3), job(7, 1), job(11, 1)]
    )
    assert rows(
        variants.compare_jobs_to_baseline(variants.label_jobs(jobs)).select(
            "job_id", "nth", "ratio"
        )
    ) == [
        (0, 1, 1.0),
        (3, 2, None),
        (6, 1, 1.5),
        (7, 2, None),
        (11, 3, None),
    ]


def test_variant_totals_are_zero_for_missing_stages_or_null_durations(spark):
    totals = variants.compute_variant_totals(
        make_duplicated_table(spark, "jobs", [job(0, 2), job(6, 3)]),
        make_duplicated_table(spark, "stages", [stage(0, 0, seconds=None)]),
        make_duplicated_table(spark, "tasks", []),
    )
    assert [row[2:] for row in rows(totals)] == [
        ("min", 1, 0, 0, 3, 0, 0, 1.5),
        ("sorted", 1, 1, 0, 2, 0, 0, 1),
    ]


def test_input_costs_count_each_task_once_per_input(spark):
    costs = diagnostics.compute_input_costs(
        make_duplicated_table(
            spark,
            "jobs",
            [job(0, 1), job(1, 2), job(2, 4, None), job(3, 8, "idle.txt")],
        ),
        make_duplicated_table(
            spark,
            "stages",
            [stage(0, 0), stage(0, 1), stage(0, 1, attempt=1), stage(0, 2)],
        ),
        make_duplicated_table(
            spark, "tasks", [task(0, 0, 1), task(1, 0, 2, killed=True)]
        ),
    )
    assert rows(costs) == [
        ("g.txt", 1, 2, 3, 2, 3, 2),
        ("idle.txt", 1, 1, 8, 0, 0, 0),
        (None, 1, 1, 4, 2, 3, 2),
    ]


def test_medians_are_exact_for_stages_spanning_partitions(spark, many_slices):
    rng = random.Random(1)
    durations = {
        0: [rng.randint(1, 300) for _ in range(400)],
        1: [1, 9, 9],
        2: [2, 2, 5, 5],
        3: [0, 0, 4],
        4: [3],
    }
    tasks = [
        task(1000 * s + n, 0, duration, s)
        for s, values in durations.items()
        for n, duration in enumerate(values)
    ]
    skew = diagnostics.compute_stage_skew(
        make_duplicated_table(spark, "tasks", [*tasks, task(-1, 0, 999, failed=True)])
    )
    expected = []
    for stage_id, values in durations.items():
        median = statistics.median(values)
        longest = max(values)
        slowest_id = 1000 * stage_id + values.index(longest)
        expected.append(
            (
                1,
                stage_id,
                len(values),
                median,
                longest,
                slowest_id,
                longest / median if median else None,
            )
        )
    assert rows(skew) == expected


def test_peak_concurrency_matches_per_second_counts(spark, many_slices):
    rng = random.Random(2)
    intervals = [
        (start := rng.randint(0, 500), start + rng.randint(-1, 6)) for _ in range(250)
    ]
    counts = [
        sum(launch <= second < finish for launch, finish in intervals)
        for second in range(510)
    ]
    busy_seconds = sum(count > 0 for count in counts)
    tasks = make_duplicated_table(
        spark, "tasks", [task(n, *interval) for n, interval in enumerate(intervals)]
    )
    assert rows(diagnostics.compute_peak_concurrency(tasks)) == [
        (
            1,
            max(counts),
            after_noon(counts.index(max(counts))),
            busy_seconds,
            pytest.approx(sum(counts) / busy_seconds),
        )
    ]


def test_stages_and_tasks_are_compared_to_baseline_by_rank(spark):
    jobs = variants.label_jobs(
        make_duplicated_table(spark, "jobs", [job(0, 1), job(6, 1), job(7, 1, None)])
    )
    baseline_stages = [stage(1, 0, 4), stage(2, 0, 0), stage(3, 0, None)]
    other_stages = [
        stage(10, 6, 2),
        stage(10, 6, 3, attempt=1),
        stage(11, 6, 5),
        stage(12, 6, 6),
        stage(13, 7, 9),
    ]
    stages = variants.label_stages(
        jobs, make_duplicated_table(spark, "stages", baseline_stages + other_stages)
    )
    assert rows(
        variants.compare_stages_to_baseline(stages).select(
            "variant", "nth", "stage_id", "seconds", "ratio"
        )
    ) == [
        ("min", 1, 10, 2, 0.5),
        ("min", 2, 10, 3, None),
        ("min", 3, 11, 5, None),
        ("min", 4, 12, 6, None),
        ("sorted", 1, 1, 4, 1),
        ("sorted", 2, 2, 0, None),
        ("sorted", 3, 3, None, None),
    ]
    tasks = [
        task(1, 9, 9, 1),
        task(2, 0, 2, 2),
        task(4, 4, 5, 10),
        task(3, 2, 5, 11),
        task(5, 0, 7, 10),
    ]
    labelled_df = variants.label_tasks(
        stages, make_duplicated_table(spark, "tasks", tasks)
    )
    assert rows(
        variants.compare_tasks_to_baseline(labelled_df).select(
            "variant", "nth", "task_id", "seconds", "ratio"
        )
    ) == [
        ("min", 1, 3, 3, 1.5),
        ("min", 2, 4, 1, None),
        ("min", 3, 5, 7, None),
        ("sorted", 1, 2, 2, 1),
        ("sorted", 2, 1, 0, None),
    ]


def test_job_is_idle_when_none_of_its_tasks_are_running(spark, many_slices):
    intervals = [(0, 20), (5, 8), (23, 22), (30, 31)]
    jobs = [
        job(job_id, end) | {"submission_time": after_noon(start)}
        for job_id, (start, end) in enumerate(intervals)
    ]
    stages = [stage(0, 0), stage(1, 0), stage(1, 0, attempt=1), stage(1, 1)]
    tasks = [
        task(0, -3, 2),
        task(1, 1, 4),
        task(2, 4, 6, 1),
        task(3, 12, 10, 1),
        task(4, 19, 25),
    ]
    tables = (
        make_duplicated_table(spark, *args)
        for args in (("jobs", jobs), ("stages", stages), ("tasks", tasks))
    )
    assert rows(diagnostics.compute_job_wait_times(*tables).drop("app_id")) == [
        (0, 20, 7, 13, None),
        (1, 3, 1, 2, 0),
        (2, 0, 0, 0, 3),
        (3, 1, 0, 1, 8),
    ]


def test_critical_path_ignores_invalid_parents(spark):
    stages = [
        stage(1, 0, 5),
        stage(2, 0, 1, parents=[3, 2, None]),
        stage(3, 0, None, parents=[1]),
        stage(4, 0, 2, parents=[2, 0]),
        stage(4, 0, 3, parents=[3], attempt=1),
        stage(4, 0, -9, parents=None, attempt=2),
        stage(5000, 0, 1, parents=[4, 4000]),
        stage(0, 1, 100),
    ]
    assert rows(
        diagnostics.compute_critical_paths(
            make_duplicated_table(spark, "stages", stages)
        )
    ) == [
        (1, 0, 5, 12, 11),
        (1, 1, 1, 100, 100),
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(3)
    durations = {"busy": sorted(rng.sample(range(10**6), 30_000)), None: [4, 6]}
    tasks = [
        task(n, 0, s, host=host)
        for host, values in durations.items()
        for n, s in enumerate(values)
    ]
    estimates = rows(
        diagnostics.estimate_host_quantiles(
            make_duplicated_table(spark, "tasks", tasks)
        )
    )
    assert [row[:2] for row in estimates] == [("busy", 30_000), (None, 2)]
    for host, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(1, math.floor((probability - 0.005) * count))
            high = math.ceil((probability + 0.005) * count)
            assert durations[host][low - 1] <= estimate <= durations[host][high - 1]


# Synthetic job list with the kinds of corruption typical of spreadsheet exports.
JOB_LIST = [
    "\N{BYTE ORDER MARK}Job ID;Description ;Submitted ;Duration;Stages;Tasks;Version",
    '6;"say ""hi""; twice ";;1.5;03-Mar; 2/2 ;min',
    "0;C:\\in\\;today;3;;;sorted",
    "0;again;today;9;;;sorted",
    "1;slow;today;2 min;;;sorted",
    "\N{BYTE ORDER MARK}Job ID ;Description;Submitted;Duration;Stages;Tasks;Version",
    ";;;;;;",
    '2;"cut; in; the; middle; of; it',
    "3;one;cell;too;many;;;",
    "",
]


def test_read_ui_sheet_skips_headers_and_quarantines_malformed_rows(spark, tmp_path):
    input_dir = write_files(tmp_path / "jobs", {"app-1.csv": JOB_LIST})
    assert rows(
        read_ui_sheet(spark, input_dir, JOBS_SHEET, quarantine_path=f"{tmp_path}/bad")
    ) == [
        ("app-1", 0, "C:\\in\\", "today", 3.0, None, None, "sorted"),
        ("app-1", 1, "slow", "today", None, None, None, "sorted"),
        ("app-1", 6, 'say "hi"; twice ', None, 1.5, "03-Mar", " 2/2 ", "min"),
    ]
    assert [
        record["line"] for record in read_json_records(tmp_path / "bad")
    ] == JOB_LIST[-4:]


def test_ui_variants_are_compared_in_id_order_not_line_order(spark, tmp_path):
    stage_list = ["9;12;;;;8;;;;;;", "2;0;;;;4;;;;;;", "30;18;;;;1;;;;;;"]
    write_files(tmp_path, {"jobs/a.csv": JOB_LIST, "stages/a.csv": stage_list})
    assert rows(
        compare_ui_variants(
            spark, f"{tmp_path}/jobs", f"{tmp_path}/stages", f"{tmp_path}/out"
        )
    ) == [
        ("a", "jobs", "min", 1, 6, 1.5, 0.5),
        ("a", "jobs", "sorted", 1, 0, 3.0, 1.0),
        ("a", "jobs", "sorted", 2, 1, None, None),
        ("a", "stages", "sorted", 1, 2, 4.0, 1.0),
        ("a", "stages", "zip", 1, 9, 8.0, 2.0),
    ]
