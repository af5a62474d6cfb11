"""Export job, stage, task, RDD and accumulable tables as semicolon-separated text.

An export directory contains numbered versions, and readers use the latest committed one, so a new export
replaces all tables atomically. Within a version, each table has its own directory, optionally
partitioned by input file as ``input=<file>``.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkscope.operators.parallel import repartition_for_write, map_concurrently
from linkscope.sources.delimited import read_delimited, write_delimited
from linkscope.sources.lines import quarantine
from linkscope.storage.versions import Versions

SEPARATOR = ";"

# File systems limit names to 255 bytes, and escaping expands each special character to three.
_MAX_FOLDER_NAME_LENGTH = 240

EXECUTION_SCHEMAS = {
    "jobs": (
        "app_id STRING, job_id BIGINT, submission_time TIMESTAMP, completion_time TIMESTAMP, "
        "duration DOUBLE, stage_ids ARRAY<BIGINT>, job_result STRING, error_message STRING, "
        "description STRING, filename STRING"
    ),
    "stages": (
        "app_id STRING, stage_id BIGINT, attempt_id BIGINT, job_id BIGINT, stage_name STRING, "
        "num_tasks BIGINT, parent_ids ARRAY<BIGINT>, details STRING, failure_reason STRING, "
        "submission_time TIMESTAMP, completion_time TIMESTAMP, duration DOUBLE, filename STRING"
    ),
    "tasks": (
        "app_id STRING, task_id BIGINT, stage_id BIGINT, attempt BIGINT, executor_id STRING, "
        "host STRING, locality STRING, speculative BOOLEAN, failed BOOLEAN, killed BOOLEAN, "
        "getting_result_time BIGINT, launch_time TIMESTAMP, finish_time TIMESTAMP, "
        "duration DOUBLE, filename STRING"
    ),
    "rdds": (
        "app_id STRING, stage_id BIGINT, attempt_id BIGINT, rdd_id BIGINT, name STRING, "
        "callsite STRING, scope STRING, parent_ids ARRAY<BIGINT>, barrier BOOLEAN, "
        "num_partitions BIGINT, cached_partitions BIGINT, memory_size BIGINT, disk_size BIGINT, "
        "use_disk BOOLEAN, use_memory BOOLEAN, deserialized BOOLEAN, replication BIGINT, "
        "filename STRING"
    ),
    "accumulables": (
        "app_id STRING, task_id BIGINT, stage_id BIGINT, accumulable_id BIGINT, name STRING, "
        "update_text STRING, value_text STRING, update_number BIGINT, internal BOOLEAN, "
        "count_failed_values BOOLEAN, filename STRING"
    ),
}


def _schema(name: str, extra_columns: list[str]) -> StructType:
    extra_fields = [StructField(column, StringType()) for column in extra_columns]
    return StructType([*StructType.fromDDL(EXECUTION_SCHEMAS[name]), *extra_fields])


def _shorten_folder_name(name: Column) -> Column:
    """Truncate ``name`` and append a hash if it is too long. The rows still contain the full name."""
    escaped_bytes = F.octet_length(name) + 2 * F.regexp_count(name, F.lit(r"[^\w.-]"))
    shortened = F.concat_ws("-", F.substring(name, 1, 48), F.md5(name))
    return F.when(escaped_bytes <= _MAX_FOLDER_NAME_LENGTH, name).otherwise(shortened)


def write_execution_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    path: str,
    *,
    by_input: bool = False,
    comment: str = "",
    rejected: DataFrame | None = None,
) -> None:
    """Publish ``tables``, and any ``rejected`` input, as the next version of an export.

    Schema columns missing from a table are written as null, and extra columns as strings. With
    ``by_input``, rows are partitioned by ``filename`` with ``comment`` appended.
    """
    versions = Versions(spark, path)
    version_dir = versions.new_folder()

    def write_table(name: str) -> list[str]:
        schema_columns = _schema(name, []).names
        extra_columns = [
            column for column in tables[name].columns if column not in schema_columns
        ]
        df = tables[name].to(_schema(name, extra_columns))
        if by_input:
            df = df.withColumn(
                "input", _shorten_folder_name(F.concat("filename", F.lit(comment)))
            )
            df = repartition_for_write(df, "input", *schema_columns[:2])
        write_delimited(
            df, f"{version_dir}/{name}", SEPARATOR, ["input"] if by_input else []
        )
        return extra_columns

    extra_columns = dict(zip(tables, map_concurrently(spark, write_table, tables)))
    if rejected is not None:
        quarantine(rejected, f"{version_dir}/quarantine")
    versions.commit(version_dir, extra_columns=extra_columns)


def write_typed_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> None:
    """Publish ``tables`` as the next version of an export, in Parquet instead of text."""
    versions = Versions(spark, path)
    version_dir = versions.new_folder()
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{version_dir}/{name}"), tables
    )
    versions.commit(version_dir, typed=list(tables))


def read_execution_tables(
    spark: SparkSession, path: str, *names: str, empty_as_null: bool = False
) -> dict[str, DataFrame]:
    """Read the named tables (all by default) from the latest export under ``path``, applying their schemas."""
    versions = Versions(spark, path)
    if not (version_dir := versions.newest()):
        raise FileNotFoundError(f"there is no complete export under {path}")
    metadata = versions.facts(version_dir)

    def read_table(name: str) -> DataFrame:
        if "typed" in metadata:
            return spark.read.parquet(f"{version_dir}/{name}")
        schema = _schema(name, metadata["extra_columns"][name])
        return read_delimited(
            spark,
            f"{version_dir}/{name}",
            schema,
            SEPARATOR,
            empty_as_null=empty_as_null,
        )

    names = names or tuple(metadata.get("typed") or metadata["extra_columns"])
    return dict(zip(names, map_concurrently(spark, read_table, names)))


def count_rows_by_input(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table per application and input file."""
    tagged_dfs = [
        df.selectExpr("app_id", "filename", f"'{name}' AS source")
        for name, df in tables.items()
    ]
    count_exprs = [F.expr(f"count_if(source = '{name}') AS {name}") for name in tables]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("app_id", "filename")
        .agg(*count_exprs)
    )
