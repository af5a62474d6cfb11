"""Split an application's jobs into runs for each input and compare the runs stage by stage.

Runs may differ in iteration count or stage retries, so they cannot be split by fixed job ranges or matched
by stage position. Each job in a run plans all stages of the previous job plus additional ones, so a job
that plans no more stages than its predecessor starts a new run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.alignment import align_sequences
from linkscope.functions.time import MICROS_PER_SECOND, micros_between
from linkscope.operators.batches import make_arrow_udf
from linkscope.operators.joins import null_safe_join, size_aware_join
from linkscope.operators.ordering import SLICE_BITS, with_previous, with_running_totals
from linkscope.storage.scratch import save

_INPUT_KEY = ["app_id", "filename"]
_RUN_KEY = [*_INPUT_KEY, "run_no"]

_BASELINE_BYTES = "aggregate(baseline, 0L, (bytes, step) -> bytes + 32 + coalesce(octet_length(step.name), 0))"


def assign_run_numbers(jobs: DataFrame) -> DataFrame:
    """Assign a ``run_no``, starting at 1 per input, to each job with an input and at least one planned stage."""
    eligible_jobs = jobs.filter("filename IS NOT NULL AND size(stage_ids) > 0")
    stage_counts = eligible_jobs.selectExpr(
        *_INPUT_KEY, "job_id", "size(stage_ids) AS planned"
    )
    lagged = save(with_previous(stage_counts, _INPUT_KEY, ["job_id"], ["planned"]))
    sliced = lagged.withColumn("slice", F.shiftright("job_id", SLICE_BITS))
    run_start_flag = "int((planned > previous_planned) IS NOT TRUE)"
    numbered = with_running_totals(
        sliced, _INPUT_KEY, ["job_id"], run_no=run_start_flag
    )
    return numbered.selectExpr(*_INPUT_KEY, "int(run_no) AS run_no", "job_id")


def align_runs(numbered_jobs: DataFrame, stages: DataFrame) -> DataFrame:
    """Match each run's ``nth`` stage attempt to ``baseline_nth`` in run 1 and compute their duration ``ratio``.

    An input may have any number of runs. Each run's attempts are collected into a single row, whose size is
    comparable to the list of stages planned by the run's last job.
    """
    micros = micros_between("submission_time", "completion_time").alias("micros")
    attempts = stages.select(
        "app_id", "job_id", "stage_id", "attempt_id", "stage_name", micros
    ).distinct()
    attempts_sql = "sort_array(collect_list(struct(job_id, stage_id, attempt_id, stage_name, micros))) AS attempts"
    steps_sql = (
        "transform(attempts, each -> struct(each.stage_name AS name, each.micros))"
    )
    runs = save(
        null_safe_join(attempts, numbered_jobs, ["app_id", "job_id"])
        .groupBy(*_RUN_KEY)
        .agg(F.expr(attempts_sql))
    )
    baselines = runs.filter("run_no = 1").selectExpr(
        *_INPUT_KEY, f"{steps_sql} AS baseline"
    )
    attempt_counts = runs.groupBy(*_INPUT_KEY).agg(
        F.expr("sum(size(attempts)) AS count")
    )
    return (
        size_aware_join(
            runs,
            baselines,
            _INPUT_KEY,
            "left",
            row_bytes=_BASELINE_BYTES,
            key_counts=attempt_counts,
        )
        .withColumn(
            "partners",
            make_arrow_udf(_match_stages, "ARRAY<INT>")(F.expr(steps_sql), "baseline"),
        )
        .withColumn(
            "divisors",
            F.expr("transform(partners, place -> get(baseline, place).micros)"),
        )
        .selectExpr(
            *_RUN_KEY,
            "posexplode(arrays_zip(attempts, partners, divisors)) AS (place, pair)",
        )
        .selectExpr(
            *_RUN_KEY, "place", "pair.attempts.*", "pair.partners", "pair.divisors"
        )
        .selectExpr(
            *_RUN_KEY,
            "place + 1 AS nth",
            "job_id",
            "stage_id",
            "attempt_id",
            f"micros / {MICROS_PER_SECOND}d AS seconds",
            "partners + 1 AS baseline_nth",
            "try_divide(micros, divisors) AS ratio",
        )
    )


def summarize_runs(numbered_jobs: DataFrame, aligned: DataFrame) -> DataFrame:
    """Return each run's job range, stage count, total ``seconds`` and unmatched stage counts on both sides."""
    ranges = numbered_jobs.groupBy(*_RUN_KEY).agg(
        F.expr("min(job_id) AS first_job"), F.expr("max(job_id) AS last_job")
    )
    totals = aligned.groupBy(*_RUN_KEY).agg(
        F.expr("count(*) AS stages"),
        F.expr("sum(seconds) AS seconds"),
        F.expr("count(baseline_nth) AS paired"),
    )
    baselines = totals.filter("run_no = 1").selectExpr(
        *_INPUT_KEY, "stages AS baseline_stages"
    )
    return (
        size_aware_join(
            ranges.join(totals, _RUN_KEY, "left"), baselines, _INPUT_KEY, "left"
        )
        .fillna(0, ["stages", "seconds", "paired", "baseline_stages"])
        .selectExpr(
            *ranges.columns,
            "stages",
            "seconds",
            "stages - paired AS unpaired",
            "baseline_stages - paired AS baseline_unpaired",
        )
    )


def _match_stages(ours: list[dict], theirs: list[dict] | None) -> list[int | None]:
    return align_sequences(
        *(
            [(step["name"], step["micros"] or 0) for step in steps or []]
            for steps in (ours, theirs)
        )
    )
