"""Schemas and readers for the Parquet tables used by the built-in queries and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "graph_edges": "src BIGINT, dst BIGINT",
    "edge_arrivals": (
        "arrival_id BIGINT, src BIGINT, dst BIGINT, seen_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "edge_file_lines": "file_name STRING, line_no BIGINT, line STRING",
    "graph_requests": "request_id BIGINT, size_text STRING, edges_per_node INT",
    "graph_sizes": "graph_name STRING, nodes BIGINT, edges BIGINT",
    "run_steps": (
        "run_id BIGINT, step_no INT, study_id BIGINT, filename STRING, algo_type STRING, "
        "edge_per_node INT, nb_cores INT, loop_counter INT, command STRING, "
        "end_of_command TIMESTAMP, accum BIGINT, length BIGINT"
    ),
    "run_log_lines": "log_file STRING, line_no BIGINT, line STRING",
    "event_log_lines": "app_id BIGINT, line_no BIGINT, line STRING",
    "log_jobs": (
        "app_id BIGINT, job_id BIGINT, submission_time TIMESTAMP, completion_time TIMESTAMP, "
        "stage_ids ARRAY<BIGINT>, job_result STRING, description STRING, filename STRING"
    ),
    "log_stages": (
        "app_id BIGINT, stage_id BIGINT, job_id BIGINT, attempt_id BIGINT, stage_name STRING, "
        "num_tasks BIGINT, parent_ids ARRAY<BIGINT>, details STRING, submission_time TIMESTAMP, "
        "completion_time TIMESTAMP, failure_reason STRING"
    ),
    "log_tasks": (
        "app_id BIGINT, task_id BIGINT, stage_id BIGINT, attempt BIGINT, launch_time TIMESTAMP, "
        "finish_time TIMESTAMP, executor_id STRING, host STRING, locality STRING, "
        "speculative BOOLEAN, failed BOOLEAN, killed BOOLEAN"
    ),
    "ui_export_lines": "app_id BIGINT, sheet STRING, line_no BIGINT, line STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_quantity DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at ``path`` with the declared schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), name)


def with_position(lines_df: DataFrame) -> DataFrame:
    """Rename ``line_no`` to ``position``, the sort key that operators use to order lines."""
    return lines_df.withColumnRenamed("line_no", "position")


def load_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of numbered text lines from ``data_dir``."""
    return with_position(load_table(spark, data_dir, name))
