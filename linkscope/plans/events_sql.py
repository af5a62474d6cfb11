"""DuckDB reference SQL defining the expected results of the queries in ``events``."""


def _json_extract(json_col: str, *keys: str) -> str:
    return "json_extract({}, '$.{}')".format(
        json_col, ".".join(f'"{key}"' for key in keys)
    )


def _json_string(json_col: str, *keys: str) -> str:
    return f"json_extract_string({_json_extract(json_col, *keys)}, '$')"


def _json_bigint(json_col: str, *keys: str) -> str:
    value = _json_extract(json_col, *keys)
    return f"if(json_type({value}) IN ('BIGINT', 'UBIGINT'), try_cast({value} AS BIGINT), NULL)"


def _json_boolean(json_col: str, *keys: str) -> str:
    value = _json_extract(json_col, *keys)
    return f"if(json_type({value}) = 'BOOLEAN', try_cast({value} AS BOOLEAN), NULL)"


def _json_timestamp(json_col: str, *keys: str) -> str:
    return f"epoch_ms({_json_bigint(json_col, *keys)})"


def _json_bigint_array(json_col: str, *keys: str) -> str:
    return f"try_cast({_json_extract(json_col, *keys)} AS BIGINT[])"


def _unnest_json_array(json_col: str, *keys: str) -> str:
    array_expr = f"try_cast({_json_extract(json_col, *keys)} AS JSON[])"
    return (
        f"unnest({array_expr}) AS entry, generate_subscripts({array_expr}, 1) AS place"
    )


EVENTS_CTES = """
documents AS (
    SELECT DISTINCT app_id, line_no, if(json_valid(line), line, 'null')::JSON AS doc
    FROM event_log_lines),
log_events AS MATERIALIZED (
    SELECT *, if(json_type(doc, '$.Event') = 'VARCHAR', doc ->> '$.Event', NULL) AS event
    FROM documents)"""

JOBS_CTES = f"""{EVENTS_CTES},
starts AS (
    SELECT app_id, {_json_bigint("doc", "Job ID")} AS job_id, line_no AS start_line, doc AS start_doc,
           {_json_timestamp("doc", "Submission Time")} AS submission_time
    FROM log_events WHERE event = 'SparkListenerJobStart' AND job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, job_id ORDER BY line_no) = 1),
ends AS (
    SELECT app_id, {_json_bigint("doc", "Job ID")} AS job_id, line_no AS end_line,
           {_json_timestamp("doc", "Completion Time")} AS completion_time,
           {_json_string("doc", "Job Result", "Result")} AS job_result,
           {_json_string("doc", "Job Result", "Exception", "Message")} AS error_message
    FROM log_events WHERE event = 'SparkListenerJobEnd' AND job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, job_id ORDER BY line_no) = 1),
finished AS (FROM starts JOIN ends USING (app_id, job_id))"""

_STAGES_CTES = f"""{JOBS_CTES},
planned AS (
    SELECT DISTINCT app_id, job_id, {_json_bigint("entry", "Stage ID")} AS stage_id
    FROM (SELECT app_id, job_id, {_unnest_json_array("start_doc", "Stage Infos")} FROM finished)
    WHERE stage_id IS NOT NULL),
reports AS (
    SELECT app_id, line_no, {_json_extract("doc", "Stage Info")} AS info,
           {_json_bigint("info", "Stage ID")} AS stage_id,
           {_json_bigint("info", "Stage Attempt ID")} AS attempt_id
    FROM log_events WHERE event = 'SparkListenerStageCompleted'),
attempts AS (
    FROM reports WHERE stage_id IS NOT NULL AND attempt_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, stage_id, attempt_id ORDER BY line_no) = 1)"""

_TASKS_CTES = f"""{EVENTS_CTES},
task_ends AS (
    SELECT app_id, line_no, {_json_extract("doc", "Task Info")} AS info,
           {_json_bigint("info", "Task ID")} AS task_id, {_json_bigint("doc", "Stage ID")} AS stage_id
    FROM log_events WHERE event = 'SparkListenerTaskEnd' AND task_id IS NOT NULL),
tasks AS (
    FROM task_ends QUALIFY row_number() OVER (PARTITION BY app_id, task_id ORDER BY line_no) = 1)"""

_UPDATE_STRING = _json_string("entry", "Update")
_UPDATE_NUMBER = f"if(regexp_full_match({_UPDATE_STRING}, '-?[0-9]+'), try_cast({_UPDATE_STRING} AS BIGINT), NULL)"

POPULATED_FIELDS = f"""
WITH {EVENTS_CTES},
known AS (SELECT *, count(*) OVER (PARTITION BY event) AS events FROM log_events WHERE event NOT NULL)
SELECT event, member.key AS field, count(DISTINCT (app_id, line_no)) AS filled, events
FROM known, json_each(doc) AS member WHERE member.type != 'NULL' GROUP BY ALL"""

FINISHED_JOBS = f"""
WITH {JOBS_CTES}
SELECT app_id, job_id, submission_time, completion_time,
       (epoch_ms(completion_time) - epoch_ms(submission_time)) / 1000 AS duration,
       {_json_bigint_array("start_doc", "Stage IDs")} AS stage_ids, job_result, error_message
FROM finished"""

JOB_PROPERTIES = f"""
WITH {JOBS_CTES},
given AS (
    SELECT app_id, job_id, member.key AS property, member.value ->> '$' AS property_value
    FROM finished, json_each({_json_extract("start_doc", "Properties")}) AS member WHERE member.key NOT NULL)
SELECT app_id, job_id, property, property_value
FROM finished JOIN (SELECT DISTINCT app_id, property FROM given) USING (app_id)
LEFT JOIN given USING (app_id, job_id, property)"""

PROPERTY_SETTINGS = f"""
WITH settings AS (
    SELECT property, regexp_matches(translate(property, 'ACDEIKLNOPRSTW', 'acdeiklnoprstw'),
                                    'secret|password|token|credential') AS masked,
           if(masked AND property_value IS NOT NULL, '***', property_value) AS shown, count(property_value) AS filled
    FROM ({JOB_PROPERTIES}) GROUP BY ALL)
SELECT property, masked, (SELECT count(*) FROM ({FINISHED_JOBS})) AS jobs, sum(settings.filled)::BIGINT AS filled,
       count(shown) AS distinct_values, first(shown ORDER BY settings.filled DESC, shown) AS top_value
FROM settings GROUP BY property, masked"""

PLANNED_STAGES = f"""
WITH {_STAGES_CTES}
SELECT *, EXISTS (
    FROM reports WHERE reports.app_id = planned.app_id AND reports.stage_id = planned.stage_id
) AS completed
FROM planned"""

STAGE_ATTEMPTS = f"""
WITH {_STAGES_CTES}
SELECT app_id, stage_id, attempt_id, job_id, {_json_string("info", "Stage Name")} AS stage_name,
       {_json_bigint("info", "Number of Tasks")} AS num_tasks, {_json_bigint_array("info", "Parent IDs")} AS parent_ids,
       {_json_string("info", "Details")} AS details, {_json_string("info", "Failure Reason")} AS failure_reason,
       {_json_timestamp("info", "Submission Time")} AS submission_time,
       {_json_timestamp("info", "Completion Time")} AS completion_time,
       (epoch_ms(completion_time) - epoch_ms(submission_time)) / 1000 AS duration
FROM attempts JOIN planned USING (app_id, stage_id)"""

STAGE_RDDS = f"""
WITH {_STAGES_CTES}
SELECT app_id, stage_id, attempt_id, {_json_bigint("entry", "RDD ID")} AS rdd_id,
       {_json_string("entry", "Name")} AS name, {_json_string("entry", "Callsite")} AS callsite,
       {_json_string("entry", "Scope")} AS scope, {_json_bigint_array("entry", "Parent IDs")} AS parent_ids,
       {_json_boolean("entry", "Barrier")} AS barrier,
       {_json_bigint("entry", "Number of Partitions")} AS num_partitions,
       {_json_bigint("entry", "Number of Cached Partitions")} AS cached_partitions,
       {_json_bigint("entry", "Memory Size")} AS memory_size,
       {_json_bigint("entry", "Disk Size")} AS disk_size,
       {_json_boolean("entry", "Storage Level", "Use Disk")} AS use_disk,
       {_json_boolean("entry", "Storage Level", "Use Memory")} AS use_memory,
       {_json_boolean("entry", "Storage Level", "Deserialized")} AS deserialized,
       {_json_bigint("entry", "Storage Level", "Replication")} AS replication
FROM (SELECT app_id, stage_id, attempt_id, {_unnest_json_array("info", "RDD Info")} FROM attempts)
WHERE rdd_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id, stage_id, attempt_id, rdd_id ORDER BY place) = 1"""

ENDED_TASKS = f"""
WITH {_TASKS_CTES}
SELECT app_id, task_id, stage_id, {_json_bigint("info", "Attempt")} AS attempt,
       {_json_string("info", "Executor ID")} AS executor_id, {_json_string("info", "Host")} AS host,
       {_json_string("info", "Locality")} AS locality, {_json_boolean("info", "Speculative")} AS speculative,
       {_json_boolean("info", "Failed")} AS failed, {_json_boolean("info", "Killed")} AS killed,
       {_json_bigint("info", "Getting Result Time")} AS getting_result_time,
       {_json_timestamp("info", "Launch Time")} AS launch_time,
       {_json_timestamp("info", "Finish Time")} AS finish_time,
       (epoch_ms(finish_time) - epoch_ms(launch_time)) / 1000 AS duration
FROM tasks"""

TASK_ACCUMULABLES = f"""
WITH {_TASKS_CTES}
SELECT app_id, task_id, {_json_bigint("entry", "ID")} AS accumulable_id, {_json_string("entry", "Name")} AS name,
       {_UPDATE_STRING} AS update_text, {_json_string("entry", "Value")} AS value_text,
       {_UPDATE_NUMBER} AS update_number, {_json_boolean("entry", "Internal")} AS internal,
       {_json_boolean("entry", "Count Failed Values")} AS count_failed_values
FROM (SELECT app_id, task_id, {_unnest_json_array("info", "Accumulables")} FROM tasks)
WHERE accumulable_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id, task_id, accumulable_id ORDER BY place) = 1"""

STAGE_METRIC_TOTALS = f"""
WITH {_TASKS_CTES},
staged AS (
    FROM task_ends WHERE stage_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, task_id ORDER BY line_no) = 1),
numbers AS (
    SELECT app_id, stage_id, {_json_string("entry", "Name")} AS metric, {_UPDATE_NUMBER} AS amount
    FROM (SELECT app_id, stage_id, {_unnest_json_array("info", "Accumulables")} FROM staged))
SELECT app_id, stage_id, metric, count(*) AS updates, try_cast(sum(amount) AS BIGINT) AS total,
       max(amount) AS largest
FROM numbers WHERE metric IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""

JOB_INPUTS = f"""
WITH {_STAGES_CTES},
inputs AS (
    SELECT app_id, stage_id, {_json_bigint("entry", "RDD ID")} AS rdd_id, {_json_string("entry", "Name")} AS name
    FROM (SELECT app_id, stage_id, {_unnest_json_array("info", "RDD Info")} FROM attempts)
    WHERE rdd_id IS NOT NULL AND contains(name, 'dbfs')
    QUALIFY row_number() OVER (PARTITION BY app_id, name ORDER BY rdd_id, stage_id) = 1),
intervals AS (
    SELECT *, row_number() OVER in_order AS place, lead(stage_id) OVER in_order AS next_stage
    FROM inputs WINDOW in_order AS (PARTITION BY app_id ORDER BY rdd_id, stage_id, name)),
jobs AS (
    SELECT app_id, job_id, min(attempts.stage_id) AS first_stage
    FROM finished LEFT JOIN planned USING (app_id, job_id) LEFT JOIN attempts USING (app_id, stage_id)
    GROUP BY ALL)
SELECT jobs.app_id, job_id, first_stage,
       coalesce(string_split(arg_min(name, place), '/')[-1], '') AS filename
FROM jobs LEFT JOIN intervals
  ON jobs.app_id = intervals.app_id AND stage_id <= first_stage
 AND coalesce(first_stage < next_stage, true)
GROUP BY ALL"""

EVENT_LOG_AUDIT = f"""
WITH {_STAGES_CTES},
facts AS (
    SELECT app_id, CASE WHEN end_line IS NULL THEN 'unfinished' WHEN start_line IS NULL THEN 'orphan'
                        ELSE 'finished' END AS fact
    FROM starts FULL JOIN ends USING (app_id, job_id)
    UNION ALL SELECT app_id, 'skipped'
    FROM (SELECT app_id, stage_id FROM planned EXCEPT SELECT app_id, stage_id FROM reports)
    UNION ALL SELECT app_id, 'retried' FROM attempts GROUP BY app_id, stage_id HAVING count(*) > 1
    UNION ALL SELECT app_id, 'line' FROM log_events
    UNION ALL SELECT app_id, 'bad' FROM log_events WHERE event IS NULL
    UNION ALL SELECT app_id, 'end' FROM log_events WHERE event = 'SparkListenerApplicationEnd')
SELECT app_id, count(*) FILTER (fact = 'line') AS lines, count(*) FILTER (fact = 'bad') AS bad_lines,
       count(*) FILTER (fact = 'finished') AS finished_jobs,
       count(*) FILTER (fact = 'unfinished') AS unfinished_jobs,
       count(*) FILTER (fact = 'orphan') AS orphan_ends,
       count(*) FILTER (fact = 'skipped') AS skipped_stages,
       count(*) FILTER (fact = 'retried') AS retried_stages, bool_or(fact = 'end') AS ended
FROM facts GROUP BY app_id"""

RDD_SOURCES = f"""
WITH RECURSIVE {_STAGES_CTES},
rdds AS (
    SELECT app_id, {_json_bigint("entry", "RDD ID")} AS rdd_id, {_json_string("entry", "Name")} AS name,
           {_json_bigint_array("entry", "Parent IDs")} AS parent_ids
    FROM (SELECT app_id, line_no, {_unnest_json_array("info", "RDD Info")} FROM reports)
    WHERE rdd_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, rdd_id ORDER BY line_no, place) = 1),
links AS MATERIALIZED (
    FROM (SELECT app_id, rdd_id AS child, unnest(parent_ids) AS rdd_id FROM rdds)
    SEMI JOIN rdds USING (app_id, rdd_id) WHERE rdd_id < child),
reached(app_id, rdd_id, source_id, source_name, hops) AS (
    SELECT app_id, rdd_id, rdd_id, name, 0
    FROM rdds ANTI JOIN links ON links.app_id = rdds.app_id AND child = rdds.rdd_id
    UNION
    SELECT app_id, child, source_id, source_name, hops + 1
    FROM reached JOIN links USING (app_id, rdd_id))
SELECT app_id, rdd_id, source_id, source_name, min(hops) AS hops FROM reached GROUP BY ALL"""
