from collections import defaultdict
from datetime import timedelta
from functools import cache

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from linkscope.functions.alignment import align_sequences
from linkscope.jobs.variant_studies import compare_runs
from linkscope.plans.executions import run_alignment_study
from tests.support import after_noon, sort_rows, rows, table

SEQUENCES = st.lists(
    st.tuples(st.sampled_from(["map", "group", "count", None]), st.integers(-1, 3)),
    max_size=12,
)


def expected_matches(sequence, baseline):
    """Compute the reference alignment by dynamic programming over all pairs of suffixes."""

    @cache
    def align_suffixes(i, j):
        if i == len(sequence) or j == len(baseline):
            return 0, 0, ()
        candidates = [align_suffixes(i + 1, j), align_suffixes(i, j + 1)]
        if sequence[i][0] == baseline[j][0]:
            neg_matches, difference, pairs = align_suffixes(i + 1, j + 1)
            candidates.append(
                (
                    neg_matches - 1,
                    difference + abs(sequence[i][1] - baseline[j][1]),
                    ((i, j), *pairs),
                )
            )
        return min(candidates)

    return list(map(dict(align_suffixes(0, 0)[2]).get, range(len(sequence))))


def expected_alignment(jobs, stages):
    attempts = defaultdict(set)
    runs = defaultdict(list)
    for stage in stages:
        start = stage["submission_time"]
        end = stage["completion_time"]
        micros = (end - start) // timedelta(microseconds=1) if start and end else None
        ids = stage["job_id"], stage["stage_id"], stage["attempt_id"]
        attempts[stage["app_id"], stage["job_id"]].add(
            (*ids, stage["stage_name"], micros)
        )
    distinct_jobs = {
        (job["app_id"], job["filename"], job["job_id"], len(job["stage_ids"] or ()))
        for job in jobs
    }
    previous_stage_count = 0
    for *input_key, job_id, stage_count in sorted(
        job for job in distinct_jobs if job[1] is not None and job[3]
    ):
        input_runs = runs[tuple(input_key)]
        if not input_runs or stage_count <= previous_stage_count:
            input_runs.append([])
        input_runs[-1] += sorted(attempts[input_key[0], job_id])
        previous_stage_count = stage_count
    for input_key, (baseline, *other_runs) in runs.items():
        for run_no, run in enumerate([baseline, *other_runs], 1):
            matches = expected_matches(
                *(
                    [(name, micros or 0) for *_, name, micros in seq]
                    for seq in (run, baseline)
                )
            )
            for position, ((*ids, _, micros), match_idx) in enumerate(
                zip(run, matches), 1
            ):
                baseline_micros = None if match_idx is None else baseline[match_idx][-1]
                seconds, ratio = (
                    micros / divisor if micros is not None and divisor else None
                    for divisor in (1e6, baseline_micros)
                )
                yield *input_key, run_no, position, *ids, seconds, (
                    None if match_idx is None else match_idx + 1
                ), ratio


@settings(max_examples=1000, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_matches_full_dp_reference(sequence, baseline):
    assert align_sequences(sequence, baseline) == expected_matches(sequence, baseline)


def test_banded_alignment_handles_long_similar_runs():
    baseline = [(f"step {index % 3}", index) for index in range(50_000)]
    run_with_retry = [*baseline[:7], ("retry", 0), *baseline[7:-2]]
    assert align_sequences(run_with_retry, baseline) == [
        *range(7),
        None,
        *range(7, 49_998),
    ]


def test_aligns_runs_with_different_iteration_counts_and_stage_retry(spark, tmp_path):
    jobs = [{"app_id": 1, "job_id": 99, "filename": "g", "stage_ids": []}]
    stages = []
    iterations = [
        (run, iteration)
        for run, count in enumerate((6, 5, 7), 1)
        for iteration in range(count)
    ]
    for job_id, (run, iteration) in enumerate(iterations):
        jobs.append(
            {
                "app_id": 1,
                "job_id": job_id,
                "filename": "g",
                "stage_ids": list(range(2 * iteration + 2)),
            }
        )
        for step, attempt in (
            [(0, 0), (1, 0), (1, 1)] if job_id == 8 else [(0, 0), (1, 0)]
        ):
            ids = {
                "app_id": 1,
                "job_id": job_id,
                "stage_id": 2 * job_id + step,
                "attempt_id": attempt,
            }
            times = {
                "submission_time": after_noon(0) if job_id != 12 else None,
                "completion_time": after_noon(10 * iteration + run),
            }
            stages.append({**ids, **times, "stage_name": ("group", "distinct")[step]})
    for name, records in (("log_jobs", jobs), ("log_stages", stages)):
        table(spark, name, records * 2).write.parquet(f"{tmp_path}/{name}")

    aligned_df = compare_runs(
        spark, f"{tmp_path}/log_jobs", f"{tmp_path}/log_stages", f"{tmp_path}/out"
    )
    assert rows(aligned_df) == sort_rows(expected_alignment(jobs, stages))
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/runs").drop("app_id", "filename")
    ) == [
        (1, 0, 5, 12, 312, 0, 0),
        (2, 6, 10, 11, 242, 0, 1),
        (3, 11, 17, 14, 436, 2, 0),
    ]


def test_alignment_study_matches_reference_on_input_tables(spark, data_dir):
    jobs, stages = (
        pq.read_table(f"{data_dir}/log_{name}.parquet").to_pylist()
        for name in ("jobs", "stages")
    )
    assert rows(run_alignment_study(spark, data_dir)) == sort_rows(
        expected_alignment(jobs, stages)
    )
