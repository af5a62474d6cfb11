"""DuckDB reference SQL defining the expected results of the queries in ``executions``."""

DURATION_CTES = """
jobs AS (
    SELECT DISTINCT *, (epoch_us(completion_time) - epoch_us(submission_time)) / 1e6 AS seconds
    FROM log_jobs),
stages AS (
    SELECT DISTINCT *, (epoch_us(completion_time) - epoch_us(submission_time)) / 1e6 AS seconds
    FROM log_stages),
tasks AS (
    SELECT DISTINCT *, (epoch_us(finish_time) - epoch_us(launch_time)) / 1e6 AS seconds
    FROM log_tasks)"""

VARIANT_CTES = f"""{DURATION_CTES},
variant_jobs AS (
    SELECT app_id, filename, job_id, seconds,
           ['sorted', 'min', 'zip'][(job_id - min(job_id) OVER (PARTITION BY app_id, filename)) // 6 + 1]
               AS variant
    FROM jobs WHERE filename IS NOT NULL QUALIFY variant IS NOT NULL),
variant_stages AS (
    SELECT app_id, filename, variant, stage_id, attempt_id, job_id, stages.seconds
    FROM stages JOIN variant_jobs USING (app_id, job_id)),
variant_tasks AS (
    SELECT app_id, filename, variant, task_id, finish_time, tasks.seconds, min(job_id) AS job_id
    FROM tasks JOIN variant_stages USING (app_id, stage_id) GROUP BY ALL)"""


def _relative(table: str, order_by: str, id_columns: str) -> str:
    return f"""
WITH {VARIANT_CTES},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY app_id, filename, variant ORDER BY {order_by}))::INT AS nth
    FROM {table}),
baseline AS (SELECT app_id, filename, nth, seconds AS divisor FROM numbered WHERE variant = 'sorted')
SELECT app_id, filename, variant, nth, {id_columns}, seconds, seconds / nullif(divisor, 0) AS ratio
FROM numbered LEFT JOIN baseline USING (app_id, filename, nth)"""


RELATIVE_JOBS = _relative("variant_jobs", "job_id", "job_id")
RELATIVE_STAGES = _relative(
    "variant_stages", "stage_id, attempt_id, job_id", "stage_id, attempt_id, job_id"
)
RELATIVE_TASKS = _relative("variant_tasks", "finish_time, task_id", "task_id")

STAGE_DETAILS = f"""
WITH {DURATION_CTES},
counts AS (SELECT app_id, stage_id, count(*) AS tasks FROM tasks GROUP BY ALL)
SELECT app_id, stage_id, job_id, attempt_id, parent_ids, nullif(details, '') AS details,
       nullif(failure_reason, '') AS failure_reason, stages.submission_time, stages.completion_time,
       nullif(description, '') AS description, nullif(filename, '') AS filename,
       coalesce(counts.tasks, 0) AS tasks
FROM stages LEFT JOIN jobs USING (app_id, job_id) LEFT JOIN counts USING (app_id, stage_id)"""

VARIANT_LABELS = f"""
WITH {VARIANT_CTES}
SELECT app_id, 'job' AS item_kind, job_id AS item_id, filename, variant, job_id FROM variant_jobs
UNION ALL SELECT app_id, 'stage', stage_id, filename, variant, min(job_id) FROM variant_stages GROUP BY ALL
UNION ALL SELECT app_id, 'task', task_id, filename, variant, job_id FROM variant_tasks"""

INPUT_COSTS = f"""
WITH {DURATION_CTES},
owned AS (
    SELECT DISTINCT filename, app_id, task_id, tasks.seconds AS task_seconds, failed OR killed AS wasted
    FROM jobs JOIN stages USING (app_id, job_id) JOIN tasks USING (app_id, stage_id))
SELECT filename, count(DISTINCT app_id) AS apps, count(job_id) AS jobs, sum(seconds) AS job_seconds,
       count(task_id) AS tasks, coalesce(sum(task_seconds), 0) AS task_seconds,
       coalesce(sum(task_seconds) FILTER (wasted), 0) AS wasted_seconds
FROM (FROM jobs UNION ALL BY NAME FROM owned) GROUP BY filename"""

STAGE_SKEW = f"""
WITH {DURATION_CTES}
SELECT app_id, stage_id, count(*) AS tasks, median(seconds) AS median_seconds,
       max(seconds) AS max_seconds, first(task_id ORDER BY seconds DESC, task_id) AS slowest_task,
       max_seconds / nullif(median_seconds, 0) AS skew
FROM tasks WHERE NOT failed AND NOT killed GROUP BY app_id, stage_id"""

PEAK_CONCURRENCY = f"""
WITH {DURATION_CTES},
changes AS (
    SELECT app_id, unnest([launch_time, finish_time]) AS instant, unnest([1, -1]) AS change
    FROM tasks WHERE seconds > 0),
levels AS (
    SELECT app_id, instant, (sum(sum(change)) OVER in_time)::BIGINT AS running,
           (epoch_us(lead(instant) OVER in_time) - epoch_us(instant)) / 1e6 AS lasts
    FROM changes GROUP BY app_id, instant WINDOW in_time AS (PARTITION BY app_id ORDER BY instant))
SELECT app_id, max(running) AS peak_tasks, first(instant ORDER BY running DESC, instant) AS peak_at,
       sum(lasts) AS busy_seconds, sum(lasts * running) / sum(lasts) AS mean_tasks
FROM levels WHERE running > 0 GROUP BY app_id"""

CRITICAL_PATHS = f"""
WITH RECURSIVE {DURATION_CTES},
weights AS MATERIALIZED (
    SELECT app_id, job_id, stage_id, sum(greatest(coalesce(seconds, 0), 0)) AS weight,
           flatten(list(parent_ids)) AS parents
    FROM stages GROUP BY ALL),
chains(app_id, job_id, last_stage, total) AS (
    SELECT app_id, job_id, stage_id, weight FROM weights
    UNION
    SELECT app_id, job_id, stage_id, max(total + weight) FROM chains JOIN weights USING (app_id, job_id)
    WHERE last_stage < stage_id AND list_contains(parents, last_stage) GROUP BY ALL)
FROM (SELECT app_id, job_id, count(*) AS stages, sum(weight) AS stage_seconds FROM weights GROUP BY ALL)
JOIN (SELECT app_id, job_id, max(total) AS critical_seconds FROM chains GROUP BY ALL)
USING (app_id, job_id)"""

JOB_WAITS = f"""
WITH {DURATION_CTES},
clipped AS (
    SELECT DISTINCT app_id, job_id, epoch_us(greatest(launch_time, jobs.submission_time)) AS start,
           epoch_us(least(finish_time, jobs.completion_time)) AS stop
    FROM jobs JOIN stages USING (app_id, job_id) JOIN tasks USING (app_id, stage_id) WHERE start < stop),
uncovered AS (
    SELECT app_id, job_id, greatest(0, stop - greatest(start, max(stop) OVER earlier)) AS micros FROM clipped
    WINDOW earlier AS (
        PARTITION BY app_id, job_id ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
busy AS (SELECT app_id, job_id, sum(micros) / 1e6 AS busy FROM uncovered GROUP BY ALL),
paused AS (
    SELECT *, (epoch_us(submission_time) - epoch_us(max(completion_time) OVER earlier)) / 1e6 AS pause FROM jobs
    WINDOW earlier AS (
        PARTITION BY app_id ORDER BY submission_time, job_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT app_id, job_id, greatest(seconds, 0) AS seconds, coalesce(busy, 0) AS busy_seconds,
       greatest(seconds, 0) - coalesce(busy, 0) AS idle_seconds, if(pause < 0, 0, pause) AS gap_seconds
FROM paused LEFT JOIN busy USING (app_id, job_id)"""
