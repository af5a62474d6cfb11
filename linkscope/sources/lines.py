"""Read text files as DataFrames of lines with their source file and position.

A logical *file* is either a single file or a directory of numbered part files, as Spark writes for text
output and rolling event logs. Its name is its path relative to a root, which defaults to the input directory.
A ``key=value`` partition directory of part files is named after its partition value.
"""

import os
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.text import base_name, percent_decode
from linkscope.operators.parallel import task_count
from linkscope.session import clone_session, temporary_settings
from linkscope.storage import files

Paths = str | Sequence[str]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Spark's default open cost of 4 MiB limits a task to this many files, however small they are.
_FILES_PER_TASK = 32
_SMALL_FILE_OPEN_COST = 2**17

_PACKED_TASK_BYTES = 2**24

# Spark's text reader copies the Hadoop configuration for every file, which costs more than reading this many bytes.
_SMALL_FILE_BYTES = 2**20

# File names for which the text reader uses no compression codec.
_UNCOMPRESSED_NAME_PATTERN = r"\A[^.]*\z|\.(csv|jsonl?|log|tsv|txt)\z"

# Offset the ``row`` IDs of small files so they cannot collide with those of large files.
_SMALL_FILE_ROW_OFFSET = 2**62

_GLOB_CHARACTERS = frozenset("*?[]{}\\")
_LINE_EXPR = r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"

_PART_NUMBER_PATTERN = r"\A(?:part-|events_)([0-9]{1,18})(?:[-_]|\z)"
_PARTITION_PATTERN = r"\A\w+=[^/]*\z"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TextFiles(NamedTuple):
    """A file listing (``names``, one row per file, including empty files) and the ``lines`` of those files."""

    names: DataFrame
    lines: DataFrame


class FileLocation(NamedTuple):
    """Path expressions for the physical file at ``uri``, relative to the directory URI ``root``."""

    root: str
    uri: Column

    @property
    def leaf(self) -> Column:
        """The URI-encoded base name of the file."""
        return base_name(self.uri)

    @property
    def path(self) -> Column:
        """The path relative to the root, or the full path if the file is outside the root."""
        return percent_decode(self._relative)

    @property
    def is_nested(self) -> Column:
        """Whether the file's parent directory differs from the root."""
        return self._relative.contains("/")

    @property
    def folder_path(self) -> Column:
        """The parent directory relative to the root, or the root's name for a top-level file."""
        relative_dir = F.regexp_extract(self._relative, r"\A(.*)/", 1)
        return percent_decode(
            F.when(self.is_nested, relative_dir).otherwise(self.root.rpartition("/")[2])
        )

    @property
    def _relative(self) -> Column:
        return F.replace(self.uri, F.lit(f"{self.root}/"))


def partition_value(folder: Column) -> Column:
    """Extract the value from a ``key=value`` partition directory name. Other names are returned unchanged."""
    value = F.substring_index(folder, "=", -1)
    decoded = F.when(value == _HIVE_DEFAULT_PARTITION, "").otherwise(
        percent_decode(value)
    )
    return F.when(folder.rlike(_PARTITION_PATTERN), decoded).otherwise(folder)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read all lines under ``paths`` into the columns ``file_name``, ``position`` and ``line``.

    ``position`` is the sort key within a file. It is a struct of the part number, the byte offset of
    the split and a row ID, so a large file can still be read in parallel.
    """
    return open_text_files(spark, paths).lines


def open_text_files(
    spark: SparkSession, paths: Paths, root: str | None = None
) -> TextFiles:
    """Return the ``file_name`` of each logical file under ``paths``, along with the output of :func:`read_lines`."""
    location = FileLocation(root or find_common_root(spark, paths), F.col("uri"))

    def with_file_metadata(df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {
                "part": F.regexp_extract(location.leaf, _PART_NUMBER_PATTERN, 1),
                "folder": location.folder_path,
            }
        )
        file_name = F.when(F.col("part") == "", location.path).otherwise(
            partition_value(F.col("folder"))
        )
        return df.withColumns(
            {"file_name": file_name, "part": F.expr("bigint('0' || part)")}
        )

    physical_files = scan_text_files(spark, paths, described=with_file_metadata)
    return TextFiles(
        with_file_metadata(physical_files.names).select("file_name").distinct(),
        physical_files.lines.selectExpr(
            "file_name", "struct(part, split, row) AS position", "line"
        ),
    )


def scan_text_files(
    spark: SparkSession,
    paths: Paths,
    file_filter: Column | str = "true",
    described: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> TextFiles:
    """Return the ``uri`` of each physical file, and the ``uri``, ``split``, ``row`` and ``line`` of each line.

    Only files whose ``_metadata`` matches ``file_filter`` are opened. The ``described`` transform adds columns
    derived from ``uri`` to the lines. If there are many files, small ones are read whole and transformed once per file.
    """

    def select_lines(scan_df: DataFrame) -> DataFrame:
        location_exprs = (
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split",
        )
        return described(
            scan_df.filter(file_filter).selectExpr(
                *location_exprs, "monotonically_increasing_id() AS row", _LINE_EXPR
            )
        )

    if (scan_df := _scan_if_many_files(spark, paths, {})) is None:
        scan_df = _scan(spark, paths, "text", lineSep="\n")
        lines_df = select_lines(scan_df)
    else:
        is_small = (F.col("_metadata.file_size") <= _SMALL_FILE_BYTES) & F.col(
            "_metadata.file_name"
        ).rlike(_UNCOMPRESSED_NAME_PATTERN)
        filtered_df = scan_df.filter(file_filter)
        lines_df = _split_into_lines(
            described(
                filtered_df.filter(is_small).selectExpr(
                    "_metadata.file_path AS uri", "content"
                )
            )
        )
        if remaining_paths := _prune_paths(filtered_df.filter(~is_small), paths):
            lines_df = lines_df.unionByName(
                select_lines(
                    _scan(
                        scan_df.sparkSession, remaining_paths, "text", lineSep="\n"
                    ).filter(~is_small)
                )
            )
    # Listed URIs include an empty authority, whereas ``_metadata.file_path`` omits it.
    return TextFiles(
        files.list_input_files(scan_df).selectExpr(
            "replace(value, ':///', ':/') AS uri"
        ),
        lines_df,
    )


def scan_whole_files(
    spark: SparkSession, paths: Paths, file_filter: Column
) -> DataFrame:
    """Read the ``uri`` and ``content`` of each physical file whose ``_metadata`` matches ``file_filter``.

    Spark packs the largest files into the same partition. Compressed files expand to many times their size,
    so scans of many files default to a smaller partition size than is used for plain text.
    """
    settings = {
        _MAX_PARTITION_BYTES_KEY: spark.conf.get(_MAX_PARTITION_BYTES_KEY, None)
        or _PACKED_TASK_BYTES
    }
    if (scan_df := _scan_if_many_files(spark, paths, settings)) is None:
        scan_df = _scan(spark, paths, "binaryFile")
    return scan_df.filter(file_filter).selectExpr(
        "_metadata.file_path AS uri", "content"
    )


def small_file_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings that let each task list and read many small files, preserving any configured open cost."""
    return {
        _LISTING_PARALLELISM_KEY: task_count(spark),
        _OPEN_COST_KEY: spark.conf.get(_OPEN_COST_KEY, None) or _SMALL_FILE_OPEN_COST,
    }


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap listing parallelism, since launching a task per subdirectory costs far more than listing it."""
    return temporary_settings(spark, {_LISTING_PARALLELISM_KEY: task_count(spark)})


def find_common_root(spark: SparkSession, paths: Paths) -> str:
    """Return the URI of the deepest existing directory containing all ``paths``, which may be glob patterns."""
    segments = [files.qualify_path(spark, path).split("/") for path in _as_list(paths)]
    folder = "/".join(os.path.commonprefix(segments))
    while "/" in folder and not files.is_folder(spark, f"{folder}/"):
        folder = folder.rpartition("/")[0]
    return files.to_uri(spark, f"{folder}/").replace(":///", ":/", 1).rstrip("/")


def quarantine(rejected_df: DataFrame, path: str | None) -> None:
    """Write rejected records as JSON Lines for manual review, if ``path`` is set."""
    if path:
        rejected_df.write.json(path)


def _scan(
    spark: SparkSession, paths: Paths, file_format: str, **options: str
) -> DataFrame:
    with limit_listing_parallelism(spark):
        return spark.read.load(
            _as_list(paths), file_format, recursiveFileLookup=True, **options
        )


def _scan_if_many_files(
    spark: SparkSession, paths: Paths, settings: dict[str, object]
) -> DataFrame | None:
    """Return a ``binaryFile`` scan if the file count exceeds the threshold, otherwise None.

    Scans are planned lazily, so a cloned session keeps the settings in effect until execution.
    """
    scan_df = _scan(
        clone_session(spark, small_file_settings(spark) | settings), paths, "binaryFile"
    )
    return (
        scan_df
        if files.count_input_files(scan_df) > _file_count_threshold(spark)
        else None
    )


def _file_count_threshold(spark: SparkSession) -> int:
    return _FILES_PER_TASK * spark.sparkContext.defaultParallelism


def _prune_paths(selected_df: DataFrame, paths: Paths) -> Paths:
    """Narrow ``paths`` to the selected files if they are few and free of glob characters, to avoid another full listing."""
    max_files = _file_count_threshold(selected_df.sparkSession)
    file_paths = [
        row.path
        for row in selected_df.select("path").repartition(1).take(max_files + 1)
    ]
    return (
        file_paths
        if len(file_paths) <= max_files
        and all(map(_GLOB_CHARACTERS.isdisjoint, file_paths))
        else paths
    )


def _split_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into lines, matching Spark's text reader byte for byte."""
    metadata_cols = files_df.drop("content").columns
    strip_bom_expr = (
        "if(startswith(content, X'EFBBBF'), substring(content, 4), content)"
    )
    strip_newline_expr = "if(endswith(content, X'0A'), substring(content, 1, length(content) - 1), nullif(content, X''))"
    # Splitting would replace invalid UTF-8 bytes. Decoding as Latin-1 preserves them.
    decode_expr = "if(is_utf8, string(content), decode(content, 'ISO-8859-1'))"
    return (
        files_df.withColumn("content", F.expr(strip_bom_expr))
        .withColumn("content", F.expr(strip_newline_expr))
        .withColumn("is_utf8", F.expr("is_valid_utf8(string(content))"))
        .selectExpr(
            *metadata_cols, "is_utf8", rf"explode(split({decode_expr}, '\n')) AS value"
        )
        .withColumn(
            "value", F.expr("if(is_utf8, value, string(encode(value, 'ISO-8859-1')))")
        )
        .selectExpr(
            *metadata_cols,
            "0L AS split",
            f"monotonically_increasing_id() + {_SMALL_FILE_ROW_OFFSET} AS row",
            _LINE_EXPR,
        )
    )


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
