"""Studies that compare runs from a typed run log and write the results as Parquet.

The log is aggregated once into a small materialized table, from which the rest of a study is derived.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.regression import fitted_value, fit_line
from linkscope.functions.text import base_name, parse_density_from_name
from linkscope.functions.time import sum_seconds
from linkscope.jobs.run_log_import import import_run_steps, read_run_steps
from linkscope.operators.joins import null_safe_join
from linkscope.operators.ratios import (
    compute_pairwise_ratios,
    with_linear_fit,
    with_ratio,
)
from linkscope.operators.runs import models, profiles
from linkscope.operators.runs.durations import get_elapsed_steps, build_run_summaries
from linkscope.sources.lines import Paths
from linkscope.sources.tables import read_table
from linkscope.storage.scratch import save


def study_reducers(
    spark: SparkSession, run_log_path: str, output_path: str
) -> DataFrame:
    """Compare the sorted, min and zip reducers on each input, with sorted as the baseline.

    Writes ``steps`` with their ratios to the baseline, ``totals`` and ``iterations``. Returns ``iterations``.
    """
    variant_keys = ["study_id", "filename", "algo_type"]
    means = profiles.average_replicates(
        read_run_steps(spark, run_log_path), variant_keys
    )
    means = means.filter("algo_type IN ('sorted', 'min', 'zip') AND loop_counter > 0")
    step_keys = ["study_id", "filename", "loop_counter", "command"]
    steps = save(
        with_ratio(means, step_keys, "algo_type", "sorted", value="mean_seconds"),
        f"{output_path}/steps",
    )
    totals = steps.groupBy(*variant_keys).agg(
        F.expr("sum(mean_seconds) AS total_seconds")
    )
    totals = save(totals, f"{output_path}/totals")
    iterations = steps.groupBy(*variant_keys, "loop_counter").agg(
        F.expr("sum(mean_seconds) AS seconds"), F.expr("sum(ratio) AS ratio_sum")
    )
    return save(
        null_safe_join(iterations, totals, variant_keys), f"{output_path}/iterations"
    )


def study_densities(
    spark: SparkSession, run_log_path: str, output_path: str
) -> DataFrame:
    """Fit a linear regression of run time on mean graph degree for each study.

    Writes ``steps`` with the duration in seconds per density, the pairwise ``ratios`` between densities,
    and ``totals`` with the linear fit. Returns ``totals``.
    """
    log = read_run_steps(spark, run_log_path)
    steps = save(profiles.compute_seconds_by_density(log), f"{output_path}/steps")
    ratios = compute_pairwise_ratios(
        steps.filter("command != 'start'"), ["study_id", "command"], "edge_per_node"
    )
    ratios.write.parquet(f"{output_path}/ratios")
    points = steps.groupBy("study_id", F.expr("2L * edge_per_node AS mean_degree")).agg(
        F.expr("sum(seconds) AS seconds")
    )
    totals = with_linear_fit(points, ["study_id"], "seconds", "mean_degree").drop("r2")
    return save(totals, f"{output_path}/totals")


def study_dedup_methods(
    spark: SparkSession, run_log_path: str, output_path: str
) -> DataFrame:
    """Compare deduplicating pairs with ``distinct`` against grouping by pair, which is logged as ``min``.

    Writes ``iterations`` with their ratios, and ``totals`` with linear fits against density.
    Returns the join of the two tables.
    """
    log = read_run_steps(spark, run_log_path).withColumn(
        "density", parse_density_from_name("filename")
    )
    config_keys = ["study_id", "algo_type", "density"]
    elapsed = get_elapsed_steps(log, *config_keys, "loop_counter").filter(
        "density IS NOT NULL AND algo_type IN ('distinct', 'min') AND loop_counter > 0"
    )
    means = profiles.compute_seconds_per_run(
        elapsed, [*config_keys, "loop_counter"]
    ).drop("runs", "total_seconds")
    iterations = save(
        with_ratio(means, ["study_id", "density", "loop_counter"], "algo_type", "min"),
        f"{output_path}/iterations",
    )
    points = iterations.groupBy(*config_keys).agg(
        F.expr("sum(seconds) AS total_seconds")
    )
    totals = with_linear_fit(
        points, ["study_id", "algo_type"], "total_seconds", "density"
    )
    totals = save(totals, f"{output_path}/totals")
    return null_safe_join(iterations, totals.drop("r2", "fitted"), config_keys)


def study_scaling(
    spark: SparkSession, run_log_path: str, sizes_path: str, output_path: str
) -> DataFrame:
    """Fit separate linear regressions of run time on node count and edge count for each implementation.

    Writes ``points`` with their fitted values, and the regression ``lines``. Returns ``lines``.
    """
    log = read_run_steps(spark, run_log_path).withColumn(
        "graph_name", base_name("filename")
    )
    graph_keys = ["study_id", "algo_type", "graph_name"]
    means = profiles.compute_seconds_per_run(
        get_elapsed_steps(log, *graph_keys).filter("algo_type IS NOT NULL"), graph_keys
    )
    points = save(
        null_safe_join(
            means, read_table(spark, sizes_path, "graph_sizes"), ["graph_name"]
        )
        .selectExpr(
            *graph_keys,
            "seconds",
            "stack(2, 'nodes', nodes, 'edges', edges) AS (measure, size)",
        )
        .filter("size IS NOT NULL")
    )
    series_keys = ["study_id", "algo_type", "measure"]
    fits = points.groupBy(*series_keys).agg(
        F.expr("count(*) AS points"), *fit_line("seconds", "size")
    )
    fits = save(fits, f"{output_path}/lines")
    fitted = null_safe_join(points, fits, series_keys).select(
        *points.columns, fitted_value("size").alias("fitted")
    )
    fitted.write.parquet(f"{output_path}/points")
    return fits


def study_core_counts(
    spark: SparkSession, run_log_path: str, output_path: str
) -> DataFrame:
    """Compare runs on the same graph by core count.

    Writes ``iterations``, and ``totals`` with the speedup relative to the lowest core count. Returns
    the join of the two tables.
    """
    graph_keys = ["study_id", "filename"]
    config_keys = [*graph_keys, "nb_cores"]
    elapsed = get_elapsed_steps(
        read_run_steps(spark, run_log_path), *config_keys, "loop_counter"
    )
    means = profiles.compute_seconds_per_run(
        elapsed.filter("nb_cores IS NOT NULL AND loop_counter > 0"),
        [*config_keys, "loop_counter"],
    )
    iterations = save(means.drop("total_seconds"), f"{output_path}/iterations")
    totals = iterations.groupBy(*config_keys).agg(
        F.expr("sum(seconds) AS total_seconds")
    )
    baseline = totals.groupBy(*graph_keys).agg(
        F.expr("min_by(total_seconds, nb_cores) AS on_fewest")
    )
    speedups = null_safe_join(totals, baseline, graph_keys).selectExpr(
        *totals.columns, "try_divide(on_fewest, total_seconds) AS speedup"
    )
    return null_safe_join(
        iterations, save(speedups, f"{output_path}/totals"), config_keys
    )


def study_log_files(
    spark: SparkSession,
    log_paths: Paths,
    sizes_path: str,
    output_path: str,
    *,
    study: str | None = None,
) -> DataFrame:
    """Evaluate studies that span multiple run-log files, using only converged runs.

    Writes the imported ``steps``, the mean ``times`` per configuration and graph with the speedup relative
    to the lowest core count, and each configuration's regression ``lines`` against node and edge counts.
    Returns ``times`` joined with ``lines``.
    """
    steps = import_run_steps(spark, log_paths, f"{output_path}/steps", study=study)
    runs = build_run_summaries(
        steps, "min(study) AS study", "min(log_file) AS log_file"
    ).filter("has_start AND converged")
    config_keys = ["study", "algo_type", "edge_per_node", "nb_cores"]
    means = save(
        runs.groupBy(*config_keys, base_name("filename").alias("graph_name")).agg(
            F.expr("count(*) AS runs"),
            F.expr("count(DISTINCT log_file) AS files"),
            sum_seconds("micros", per=F.count("*")).alias("seconds"),
        )
    )
    baseline_keys = ["study", "algo_type", "edge_per_node", "graph_name"]
    baseline = means.groupBy(*baseline_keys).agg(
        F.expr("min_by(seconds, nb_cores) AS on_fewest")
    )
    speedup_expr = (
        "if(nb_cores IS NULL, NULL, try_divide(on_fewest, seconds)) AS speedup"
    )
    times = save(
        null_safe_join(means, baseline, baseline_keys).selectExpr(
            *means.columns, speedup_expr
        ),
        f"{output_path}/times",
    )

    fit_exprs = [
        coefficient.alias(f"{measure}_{name}")
        for measure in ("node", "edge")
        for name, coefficient in zip(
            ("slope", "intercept"), fit_line("seconds", f"{measure}s")
        )
    ]
    points = null_safe_join(
        means, read_table(spark, sizes_path, "graph_sizes"), ["graph_name"], "left"
    )
    fits = save(points.groupBy(*config_keys).agg(*fit_exprs), f"{output_path}/lines")
    return null_safe_join(times, fits, config_keys).select(
        *means.columns, *fits.drop(*config_keys).columns, "speedup"
    )


def model_run_times(
    spark: SparkSession, run_log_path: str, sizes_path: str, output_path: str
) -> DataFrame:
    """Train a model to predict run time, using 80% of past runs.

    Writes ``predictions`` and an ``evaluation`` that compares the holdout error with a baseline
    that always predicts the training median. Returns ``predictions``.
    """
    log = read_run_steps(spark, run_log_path)
    predictions = models.predict_run_times(
        log, read_table(spark, sizes_path, "graph_sizes")
    )
    predictions = save(predictions, f"{output_path}/predictions")
    models.compute_holdout_errors(predictions).write.parquet(
        f"{output_path}/evaluation"
    )
    return predictions
