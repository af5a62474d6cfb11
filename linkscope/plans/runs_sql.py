"""DuckDB reference SQL defining the expected results of the queries in ``runs``."""

_CONFIG_COLUMNS = "study_id, filename, algo_type, edge_per_node, nb_cores"

STEPS_CTES = """
steps AS (
    SELECT *, (epoch_us(end_of_command) - epoch_us(lag(end_of_command) OVER in_run)) / 1e6 AS seconds,
           string_split(filename, '/')[-1] AS graph_name,
           split_part(string_split(filename, '_')[-1], '.', 1) AS ending,
           if(contains(filename, '_') AND regexp_full_match(ending, '[0-9]{1,9}'),
              try_cast(ending AS INT), NULL) AS density,
           lag(command) OVER in_run AS previous_command,
           lag(loop_counter) OVER in_run AS previous_loop, lag(length) OVER in_run AS previous_length,
           first(command) OVER in_run AS first_command,
           (epoch_us(end_of_command) - epoch_us(first(end_of_command) OVER in_run)) / 1e6 AS so_far,
           lead(step_no) OVER in_run IS NULL AS is_last
    FROM (SELECT DISTINCT * FROM run_steps) WINDOW in_run AS (PARTITION BY run_id ORDER BY step_no)),
elapsed AS (FROM steps WHERE seconds IS NOT NULL)"""

_DENSITY_TOTALS_CTES = f"""{STEPS_CTES},
step_times AS (
    SELECT study_id, edge_per_node, loop_counter, command, avg(seconds) AS seconds
    FROM elapsed WHERE edge_per_node IS NOT NULL GROUP BY ALL),
totals AS (
    SELECT study_id, command, edge_per_node, sum(seconds) AS seconds
    FROM step_times WHERE command != 'start' GROUP BY ALL)"""


def _linear_regression_sql(y: str, x: str, over_clause: str = "") -> str:
    return ", ".join(
        f"if(min({x}) {over_clause} < max({x}) {over_clause}, regr_{coef}({y}, {x}) {over_clause}, NULL) AS {coef}"
        for coef in ("slope", "intercept")
    )


WRITTEN_RUN_LOG = """
SELECT * REPLACE (
    nullif(filename, '') AS filename, nullif(algo_type, '') AS algo_type, nullif(command, '') AS command)
FROM run_steps"""

STEP_DURATIONS = f"""
WITH {STEPS_CTES}
SELECT run_id, step_no, loop_counter, command, coalesce(seconds, 0) AS seconds FROM steps"""

GRAPH_PARAMS = f"""
WITH {STEPS_CTES}
SELECT filename, count(DISTINCT run_id) AS runs, graph_name, density AS edges_per_node,
       2 * density::BIGINT AS mean_degree, nodes, edges
FROM steps LEFT JOIN graph_sizes USING (graph_name) GROUP BY ALL"""

RUN_TOTALS = f"""
WITH {STEPS_CTES}
SELECT {_CONFIG_COLUMNS}, count(*) AS runs, sum(so_far) AS total_seconds, avg(so_far) AS mean_seconds
FROM steps WHERE is_last GROUP BY ALL"""

ITERATION_PROFILE = f"""
WITH {STEPS_CTES}
SELECT {_CONFIG_COLUMNS}, loop_counter, count(DISTINCT run_id) AS runs, sum(seconds) AS total_seconds,
       total_seconds / runs AS mean_seconds, max(length) FILTER (command = 'ded_reduce') AS pairs
FROM elapsed WHERE loop_counter > 0 GROUP BY {_CONFIG_COLUMNS}, loop_counter"""

STEP_PROFILE = f"""
WITH {STEPS_CTES}
SELECT study_id, filename, algo_type, command,
       CASE command WHEN 'it_map' THEN 1 WHEN 'it_groupby' THEN 2 WHEN 'it_reduce' THEN 3
                    WHEN 'ded_map' THEN 4 WHEN 'ded_groupby' THEN 5 WHEN 'ded_reduce' THEN 6
                    ELSE 0 END AS step_order,
       count(*) AS steps, sum(seconds) AS total_seconds, avg(seconds) AS mean_seconds
FROM elapsed WHERE command != 'start' GROUP BY ALL"""

REPLICATE_MEANS = f"""
WITH {STEPS_CTES}
SELECT {_CONFIG_COLUMNS}, loop_counter, command, count(*) AS samples, avg(seconds) AS mean_seconds
FROM elapsed GROUP BY ALL"""

DENSITY_RATIOS = f"""
WITH {_DENSITY_TOTALS_CTES}
SELECT study_id, command, a.edge_per_node, b.edge_per_node AS other_edge_per_node, a.seconds,
       b.seconds AS other_seconds, a.seconds / nullif(b.seconds, 0) AS ratio
FROM totals AS a JOIN totals AS b USING (study_id, command) WHERE a.edge_per_node != b.edge_per_node"""

DENSITY_PIVOT = f"""
WITH {_DENSITY_TOTALS_CTES}
SELECT study_id, command, sum(seconds) FILTER (edge_per_node = 3) AS edge_3,
       sum(seconds) FILTER (edge_per_node = 7) AS edge_7,
       sum(seconds) FILTER (edge_per_node = 11) AS edge_11
FROM totals WHERE edge_per_node IN (3, 7, 11) GROUP BY ALL"""

SHUFFLE_CARDINALITY = f"""
WITH {STEPS_CTES},
maps AS (
    SELECT run_id, loop_counter, replace(command, '_map', '_groupby') AS command,
           first(length ORDER BY step_no) AS rows_in
    FROM steps WHERE command IN ('it_map', 'ded_map') GROUP BY ALL)
SELECT run_id, step_no, loop_counter, replace(command, '_groupby', '') AS phase, seconds, rows_in,
       length AS rows_out
FROM steps LEFT JOIN maps USING (run_id, loop_counter, command)
WHERE command IN ('it_groupby', 'ded_groupby')"""

RUN_AUDIT = f"""
WITH {STEPS_CTES},
copies AS (SELECT run_id, count(*) AS all_rows FROM run_steps GROUP BY run_id)
SELECT run_id, count(*) AS steps, all_rows - count(*) AS repeated_rows,
       max(step_no)::BIGINT - min(step_no) + 1 - count(*) AS missing_steps,
       bool_or(first_command = 'start') AS has_start,
       count(*) FILTER (is_last AND command = 'ded_reduce' AND accum = 0) > 0 AS converged,
       max(loop_counter) AS rounds, max(length) FILTER (command = 'ded_reduce') AS peak_pairs,
       count(*) FILTER (seconds < 0) AS backward_steps,
       bool_or(epoch(end_of_command) < 365 * 86400) AS broken_clock,
       count(DISTINCT algo_type) > 1 AS mixed_labels
FROM steps JOIN copies USING (run_id) GROUP BY run_id, all_rows"""

TRACE_AGREEMENT = f"""
WITH {STEPS_CTES},
votes AS (
    SELECT graph_name, loop_counter, run_id, arg_min(length, step_no) AS length
    FROM steps WHERE command = 'ded_reduce' AND length IS NOT NULL GROUP BY ALL),
usual AS (
    SELECT graph_name, loop_counter, length AS usual_length FROM votes
    GROUP BY graph_name, loop_counter, length
    QUALIFY row_number() OVER (PARTITION BY graph_name, loop_counter ORDER BY count(*) DESC, length) = 1)
SELECT graph_name, loop_counter, count(*) AS runs, count(DISTINCT length) AS lengths, usual_length,
       count(*) FILTER (length != usual_length) AS dissenting_runs,
       min(run_id) FILTER (length != usual_length) AS first_dissenter
FROM votes JOIN usual USING (graph_name, loop_counter) GROUP BY ALL"""

RUN_SLOWDOWNS = f"""
WITH {STEPS_CTES},
rated AS (
    SELECT run_id, algo_type, edges, so_far, {_linear_regression_sql("so_far", "edges", "OVER peers")}
    FROM steps JOIN graph_sizes USING (graph_name)
    WHERE is_last AND first_command = 'start' AND command = 'ded_reduce' AND accum = 0
      AND edges IS NOT NULL
    WINDOW peers AS (PARTITION BY algo_type))
SELECT run_id, algo_type, edges, so_far AS seconds, intercept + slope * edges AS fitted,
       if(fitted > 0, so_far / fitted, NULL) AS slowdown
FROM rated"""

GROUPING_COSTS = f"""
WITH {STEPS_CTES},
samples AS (
    SELECT replace(command, '_groupby', '') AS phase, seconds AS y, previous_length / 1e6 AS a,
           length / 1e6 AS b
    FROM elapsed
    WHERE command IN ('it_groupby', 'ded_groupby') AND previous_command = phase || '_map'
      AND previous_loop = loop_counter AND a IS NOT NULL AND b IS NOT NULL),
residuals AS (
    SELECT *, a - regr_slope(a, b) OVER peers * b AS a_alone, b - regr_slope(b, a) OVER peers * a AS b_alone
    FROM samples WINDOW peers AS (PARTITION BY phase)
    QUALIFY var_pop(a) OVER peers > 0 AND var_pop(b) OVER peers > 0
        AND abs(corr(a, b) OVER peers) < 1 - 1e-12),
fits AS (
    SELECT phase, regr_slope(y, a_alone) AS per_million_in, regr_slope(y, b_alone) AS per_million_out
    FROM residuals GROUP BY phase)
SELECT phase, count(*) AS samples, avg(y - per_million_in * a - per_million_out * b) AS intercept,
       per_million_in, per_million_out
FROM samples LEFT JOIN fits USING (phase) GROUP BY ALL"""

REDUCER_COMPARISON = f"""
WITH {STEPS_CTES},
step_times AS (
    SELECT study_id, filename, algo_type, loop_counter, command, avg(seconds) AS mean
    FROM elapsed WHERE algo_type IN ('sorted', 'min', 'zip') AND loop_counter > 0 GROUP BY ALL),
baseline AS (
    SELECT study_id, filename, loop_counter, command, mean AS divisor
    FROM step_times WHERE algo_type = 'sorted')
SELECT study_id, filename, algo_type, loop_counter, sum(mean) AS seconds,
       sum(mean / nullif(divisor, 0)) AS ratio_sum,
       sum(sum(mean)) OVER (PARTITION BY study_id, filename, algo_type) AS total_seconds
FROM step_times LEFT JOIN baseline USING (study_id, filename, loop_counter, command)
GROUP BY study_id, filename, algo_type, loop_counter"""

DENSITY_LINES = f"""
WITH {_DENSITY_TOTALS_CTES},
points AS (
    SELECT study_id, 2 * edge_per_node::BIGINT AS mean_degree, sum(seconds) AS seconds
    FROM step_times GROUP BY ALL)
SELECT *, {_linear_regression_sql("seconds", "mean_degree", "OVER study")}, intercept + slope * mean_degree AS fitted
FROM points WINDOW study AS (PARTITION BY study_id)"""

DEDUP_COMPARISON = f"""
WITH {STEPS_CTES},
iterations AS (
    SELECT study_id, algo_type, density, loop_counter, sum(seconds) / count(DISTINCT run_id) AS seconds
    FROM elapsed WHERE density IS NOT NULL AND algo_type IN ('distinct', 'min') AND loop_counter > 0
    GROUP BY ALL),
baseline AS (
    SELECT study_id, density, loop_counter, seconds AS divisor FROM iterations WHERE algo_type = 'min'),
totals AS (
    SELECT *, {_linear_regression_sql("total_seconds", "density", "OVER series")}
    FROM (SELECT study_id, algo_type, density, sum(seconds) AS total_seconds FROM iterations GROUP BY ALL)
    WINDOW series AS (PARTITION BY study_id, algo_type))
SELECT iterations.*, seconds / nullif(divisor, 0) AS ratio, total_seconds, slope, intercept
FROM iterations JOIN totals USING (study_id, algo_type, density)
LEFT JOIN baseline USING (study_id, density, loop_counter)"""

SCALING_LINES = f"""
WITH {STEPS_CTES},
means AS (
    SELECT study_id, algo_type, graph_name, sum(seconds) / count(DISTINCT run_id) AS y
    FROM elapsed WHERE algo_type IS NOT NULL GROUP BY ALL),
points AS (
    SELECT study_id, algo_type, y, unnest(['nodes', 'edges']) AS measure, unnest([nodes, edges]) AS x
    FROM means JOIN graph_sizes USING (graph_name))
SELECT study_id, algo_type, measure, count(*) AS points, {_linear_regression_sql("y", "x")},
       CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 1 ELSE corr(x, y) ** 2 END AS r2
FROM points WHERE x IS NOT NULL GROUP BY ALL"""

CORE_SPEEDUPS = f"""
WITH {STEPS_CTES},
iterations AS (
    SELECT study_id, filename, nb_cores, loop_counter, count(DISTINCT run_id) AS runs,
           sum(seconds) / count(DISTINCT run_id) AS seconds
    FROM elapsed WHERE nb_cores IS NOT NULL AND loop_counter > 0 GROUP BY ALL),
totals AS (
    SELECT *, sum(seconds) OVER (PARTITION BY study_id, filename, nb_cores) AS total_seconds
    FROM iterations)
SELECT *, first(total_seconds) OVER (PARTITION BY study_id, filename ORDER BY nb_cores)
          / nullif(total_seconds, 0) AS speedup
FROM totals"""
