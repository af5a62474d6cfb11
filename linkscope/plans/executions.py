"""Queries on job, stage and task tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.jobs.variant_studies import compare_runs
from linkscope.operators.execution import diagnostics, variants
from linkscope.sources.execution_tables import (
    read_execution_tables,
    write_execution_tables,
)
from linkscope.sources.tables import load_table, table_path
from linkscope.storage.scratch import scratch_path


def load_execution_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the ``jobs``, ``stages`` and ``tasks`` tables from a data directory."""
    return {
        name: load_table(spark, data_dir, f"log_{name}")
        for name in ("jobs", "stages", "tasks")
    }


def read_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the execution tables as text, read them back and return stage details."""
    export_path = scratch_path(spark, "export")
    write_execution_tables(spark, load_execution_tables(spark, data_dir), export_path)
    exported_tables = read_execution_tables(spark, export_path, empty_as_null=True)
    return diagnostics.get_stage_details(**exported_tables).withColumn(
        "app_id", F.expr("bigint(app_id)")
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each job, stage and task with its algorithm variant."""
    return variants.label_items(**load_execution_tables(spark, data_dir))


def relative_job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration ratio of each variant's n-th job to the baseline's n-th job."""
    return variants.compare_jobs_to_baseline(
        variants.label_jobs(load_table(spark, data_dir, "log_jobs"))
    )


def relative_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration ratio of each variant's n-th stage to the baseline's n-th stage."""
    return variants.compare_stages_to_baseline(_load_labelled_stages(spark, data_dir))


def relative_task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration ratio of each variant's n-th task to the baseline's n-th task."""
    tasks = load_table(spark, data_dir, "log_tasks")
    return variants.compare_tasks_to_baseline(
        variants.label_tasks(_load_labelled_stages(spark, data_dir), tasks)
    )


def run_alignment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each run's stages with the first run on the same input, even if the runs differ in length."""
    jobs_path = table_path(data_dir, "log_jobs")
    stages_path = table_path(data_dir, "log_stages")
    return compare_runs(spark, jobs_path, stages_path, scratch_path(spark, "runs"))


def input_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum job time, task time and time spent on failed or killed tasks per input file."""
    return diagnostics.compute_input_costs(**load_execution_tables(spark, data_dir))


def stage_task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's skew as the ratio of maximum to median task duration."""
    return diagnostics.compute_stage_skew(load_table(spark, data_dir, "log_tasks"))


def peak_task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent tasks per application."""
    return diagnostics.compute_peak_concurrency(
        load_table(spark, data_dir, "log_tasks")
    )


def job_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's idle time (none of its tasks running) and the gap before its submission."""
    return diagnostics.compute_job_wait_times(**load_execution_tables(spark, data_dir))


def job_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's critical path duration, which more stage parallelism cannot reduce."""
    return diagnostics.compute_critical_paths(load_table(spark, data_dir, "log_stages"))


def approx_task_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of task duration per host."""
    return diagnostics.estimate_host_quantiles(load_table(spark, data_dir, "log_tasks"))


def _load_labelled_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = variants.label_jobs(load_table(spark, data_dir, "log_jobs"))
    return variants.label_stages(jobs, load_table(spark, data_dir, "log_stages"))
