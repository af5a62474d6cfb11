"""Import run-log CSV files into typed tables.

A table's root is the source directory of its first import. Files under the root are identified by relative
path and all others by absolute path, so a file's name does not depend on how the input paths are specified.
Re-importing a file replaces only that file's rows. Each import creates a version that contains its
``rows``, the list of imported ``files`` and a ``quarantine`` of malformed lines.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkscope.operators.joins import null_safe_join
from linkscope.sources.lines import Paths, find_common_root, open_text_files, quarantine
from linkscope.sources.run_logs import (
    IS_STEP,
    as_run_steps,
    parse_run_log_lines,
    parse_run_log_headers,
    split_into_runs,
)
from linkscope.sources.tables import SCHEMAS, read_table
from linkscope.storage.scratch import save, store
from linkscope.storage.versions import Versions, parse_version_number


def import_run_logs(
    spark: SparkSession, input_paths: Paths, table_path: str
) -> DataFrame:
    """Import the lines of run-log files of any layout into a table, and return the full table."""
    return _import_files(spark, input_paths, table_path, "lines", lambda df, _: df)


def import_run_steps(
    spark: SparkSession,
    input_paths: Paths,
    table_path: str,
    *,
    study: str | None = None,
) -> DataFrame:
    """Import run-log files into a steps table that the studies can read directly, and return the full table.

    Files are assigned to ``study``, which defaults to the file name prefix before the first
    digit. Rows without a file name or a command are quarantined under ``set_aside``.
    """

    def convert_to_steps(df: DataFrame, version_dir: str) -> DataFrame:
        df = save(df)
        quarantine(df.filter(f"NOT ({IS_STEP})"), f"{version_dir}/set_aside")
        return as_run_steps(df, study)

    return _import_files(spark, input_paths, table_path, "steps", convert_to_steps)


def build_run_steps(
    spark: SparkSession, table_path: str, output_path: str, *, study: str | None = None
) -> DataFrame:
    """Write imported lines as a plain Parquet steps table, assigning studies as ``import-run-steps`` does."""
    return save(as_run_steps(read_imported(spark, table_path), study), output_path)


def read_imported(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the rows from the latest import of each file."""
    version_dirs = Versions(spark, table_path).committed()
    if not version_dirs:
        raise FileNotFoundError(f"nothing has been imported into {table_path}")
    df = spark.read.parquet(*(f"{version_dir}/rows" for version_dir in version_dirs))
    if len(version_dirs) > 1:
        files = spark.read.parquet(
            *(f"{version_dir}/files" for version_dir in version_dirs)
        )
        latest_imports = files.groupBy(F.expr("file_name AS log_file")).agg(
            F.expr("max(import_no) AS import_no")
        )
        df = null_safe_join(df, latest_imports, ["log_file", "import_no"], "left_semi")
    return df.drop("import_no")


def read_run_steps(spark: SparkSession, path: str) -> DataFrame:
    """Read the steps at ``path``, from either plain Parquet or a table written by :func:`import_run_steps`."""
    if not Versions(spark, path).count():
        return read_table(spark, path, "run_steps")
    return read_imported(spark, path).select(
        *StructType.fromDDL(SCHEMAS["run_steps"]).names
    )


def _import_files(
    spark: SparkSession,
    paths: Paths,
    table_path: str,
    kind: str,
    transform: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    versions = Versions(spark, table_path)
    latest_dir = versions.newest()
    metadata = (
        versions.facts(latest_dir)
        if latest_dir
        else {"root": find_common_root(spark, paths), "kind": kind}
    )
    if metadata["kind"] != kind:
        raise ValueError(f"{table_path} holds {metadata['kind']}, not {kind}")

    version_dir = versions.new_folder()
    files = open_text_files(spark, paths, metadata["root"])
    import_no = F.lit(parse_version_number(version_dir))
    # The lines are used twice, and materializing them is cheaper than reopening small files.
    lines = save(files.lines)
    manifest = files.names.join(parse_run_log_headers(lines), "file_name", "left")
    headers = store(
        manifest.withColumn("import_no", import_no),
        f"{version_dir}/files",
        bytes="sum(octet_length(file_name))",
    )
    parsed = save(parse_run_log_lines(lines, headers))
    malformed_lines = parsed.filter("NOT good").selectExpr(
        "file_name AS log_file", "bad_line AS line"
    )
    quarantine(malformed_lines, f"{version_dir}/quarantine")
    transform(split_into_runs(parsed), version_dir).withColumn(
        "import_no", import_no
    ).write.parquet(f"{version_dir}/rows")
    versions.commit(version_dir, root=metadata["root"], kind=kind)
    return read_imported(spark, table_path)
