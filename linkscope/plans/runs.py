"""Queries on typed run logs."""

from pyspark.sql import DataFrame, SparkSession

from linkscope.jobs import run_studies
from linkscope.operators import ratios
from linkscope.operators.runs import audit, durations, models, profiles
from linkscope.sources.delimited import read_delimited, write_delimited
from linkscope.sources.tables import SCHEMAS, load_table, table_path
from linkscope.storage.scratch import save, scratch_path

# Edges-per-node values used in the density studies.
STUDIED_DENSITIES = (3, 7, 11)


def write_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run log as CSV and read it back."""
    output_path = scratch_path(spark, "run-log")
    write_delimited(load_table(spark, data_dir, "run_steps"), output_path)
    return read_delimited(spark, output_path, SCHEMAS["run_steps"], empty_as_null=True)


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each step."""
    return durations.compute_step_durations(load_table(spark, data_dir, "run_steps"))


def graph_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density and size of each input graph."""
    return profiles.get_graph_params(
        load_table(spark, data_dir, "run_steps"),
        load_table(spark, data_dir, "graph_sizes"),
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run time by study, input and configuration."""
    return profiles.compute_run_totals(load_table(spark, data_dir, "run_steps"))


def iteration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize durations and pair counts by iteration."""
    return profiles.profile_iterations(load_table(spark, data_dir, "run_steps"))


def step_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and mean duration of each step type."""
    return profiles.step_profile(load_table(spark, data_dir, "run_steps"))


def average_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each step's duration across runs with the same configuration."""
    return profiles.average_replicates(load_table(spark, data_dir, "run_steps"))


def pairwise_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step duration ratios for each pair of densities within a study."""
    totals = save(_step_seconds_by_density(spark, data_dir))
    return ratios.compute_pairwise_ratios(
        totals, ["study_id", "command"], "edge_per_node"
    )


def pivot_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot step durations to one row per step and one column per density."""
    return profiles.pivot_densities(
        _step_seconds_by_density(spark, data_dir), STUDIED_DENSITIES
    )


def shuffle_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group-by step's duration with its input and output row counts."""
    return profiles.shuffle_cardinality(load_table(spark, data_dir, "run_steps"))


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for convergence and log integrity."""
    return audit.audit_runs(load_table(spark, data_dir, "run_steps"))


def trace_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all runs on a graph log the same pair count in each iteration."""
    return audit.compute_trace_agreement(load_table(spark, data_dir, "run_steps"))


def scaling_fit_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each completed run's duration with the prediction of its implementation's linear scaling fit."""
    return models.compute_run_slowdowns(
        load_table(spark, data_dir, "run_steps"),
        load_table(spark, data_dir, "graph_sizes"),
    )


def groupby_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of a group-by step in seconds per million input and output rows."""
    return models.grouping_costs(load_table(spark, data_dir, "run_steps"))


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on 80% of the runs and return predicted and actual run times."""
    log_path = table_path(data_dir, "run_steps")
    sizes_path = table_path(data_dir, "graph_sizes")
    return run_studies.model_run_times(
        spark, log_path, sizes_path, scratch_path(spark, "model")
    )


def reducer_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three reducers by input and iteration."""
    log_path = table_path(data_dir, "run_steps")
    return run_studies.study_reducers(spark, log_path, scratch_path(spark, "study"))


def density_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit run time against graph density."""
    log_path = table_path(data_dir, "run_steps")
    return run_studies.study_densities(spark, log_path, scratch_path(spark, "study"))


def dedup_method_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two pair deduplication methods by iteration and density."""
    log_path = table_path(data_dir, "run_steps")
    return run_studies.study_dedup_methods(
        spark, log_path, scratch_path(spark, "study")
    )


def api_scaling_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each implementation's run time against input size."""
    log_path = table_path(data_dir, "run_steps")
    sizes_path = table_path(data_dir, "graph_sizes")
    return run_studies.study_scaling(
        spark, log_path, sizes_path, scratch_path(spark, "study")
    )


def core_count_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs on the same graph across core counts."""
    log_path = table_path(data_dir, "run_steps")
    return run_studies.study_core_counts(spark, log_path, scratch_path(spark, "study"))


def _step_seconds_by_density(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = profiles.compute_seconds_by_density(
        load_table(spark, data_dir, "run_steps")
    )
    return totals.filter("command != 'start'")
