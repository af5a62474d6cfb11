"""Compare algorithm variants from exported execution tables."""

from pyspark.sql import DataFrame, SparkSession

from linkscope.operators.execution.run_alignment import (
    align_runs,
    assign_run_numbers,
    summarize_runs,
)
from linkscope.operators.execution.variants import (
    compare_ui_records_to_baseline,
    compute_variant_totals,
)
from linkscope.sources.execution_tables import read_execution_tables
from linkscope.sources.plain_exports import read_plain_export
from linkscope.sources.ui_exports import JOBS_SHEET, STAGES_SHEET, read_ui_sheet
from linkscope.storage.scratch import save
from linkscope.storage.versions import Versions


def compare_variants(
    spark: SparkSession, export_path: str, output_path: str
) -> DataFrame:
    """Write the total job, stage and task time per variant and input in an export.

    Accepts either this library's export format or a directory of ``log_<table>.csv`` files from another tool.
    """
    read_export = (
        read_execution_tables
        if Versions(spark, export_path).count()
        else read_plain_export
    )
    return save(
        compute_variant_totals(
            **read_export(spark, export_path, "jobs", "stages", "tasks")
        ),
        output_path,
    )


def compare_runs(
    spark: SparkSession, jobs_path: str, stages_path: str, output_path: str
) -> DataFrame:
    """Identify the runs on each input in Parquet job and stage tables, and align each with the first run.

    Use this for runs that differ in their iterations or retries. Writes the aligned ``stages`` with their
    ratios, and a ``runs`` summary of jobs, duration in seconds and unmatched stages.
    """
    numbered_jobs = save(assign_run_numbers(spark.read.parquet(jobs_path)))
    aligned_stages = save(
        align_runs(numbered_jobs, spark.read.parquet(stages_path)),
        f"{output_path}/stages",
    )
    summarize_runs(numbered_jobs, aligned_stages).write.parquet(f"{output_path}/runs")
    return aligned_stages


def compare_ui_variants(
    spark: SparkSession, jobs_path: str, stages_path: str, output_path: str
) -> DataFrame:
    """Compare variants per job and per stage, using tables copied from the Spark UI.

    Writes the ``comparison`` and a ``quarantine`` of lines that are not valid records.
    """
    jobs = read_ui_sheet(
        spark, jobs_path, JOBS_SHEET, quarantine_path=f"{output_path}/quarantine/jobs"
    )
    stages = read_ui_sheet(
        spark,
        stages_path,
        STAGES_SHEET,
        quarantine_path=f"{output_path}/quarantine/stages",
    )
    return save(
        compare_ui_records_to_baseline(jobs, stages), f"{output_path}/comparison"
    )
