"""Read Spark event logs, and record one for the running session."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.sources.codecs import DECODERS, decompress_blocks
from linkscope.sources.lines import (
    Paths,
    FileLocation,
    find_common_root,
    partition_value,
    scan_text_files,
    scan_whole_files,
)
from linkscope.storage import files

LAYOUTS = ("mixed", "folders", "files")

# Prefixes and suffixes that Spark adds to the application ID in a log name.
_CODEC_SUFFIX_PATTERN = rf"\.({'|'.join(DECODERS)})(\.compact)?(\.inprogress)?\z"
_LOG_NAME_AFFIX_PATTERN = (
    rf"(?<![^/])eventlog_v2_|{_CODEC_SUFFIX_PATTERN}|(\.gz)?(\.inprogress)?\z"
)

# File name patterns for rolling log parts, and for common naming schemes of multi-file logs.
_ROLLING_PART_PATTERN = r"\A(events_[0-9]|appstatus_|part-[0-9])"
_LOG_PART_PATTERN = r"\A(eventlog|events|appstatus|log|part)([-_.]|\z)"

# Magic bytes for LZ4, LZF (uncompressed and compressed), Snappy, Zstandard and gzip.
_COMPRESSION_MAGIC_HEX = (
    "4C5A34426C6F636B",
    "5A5600",
    "5A5601",
    "82534E41505059",
    "28B52FFD",
    "1F8B",
)

# Completed Zstandard files above this size are streamed by Spark's text reader instead of loaded into memory.
_MAX_IN_MEMORY_FILE_BYTES = 2**30

_BYTES_PER_BATCH = 2**22


class EventLogs(NamedTuple):
    """Event log ``files`` (``app_id``, ``uri`` and ``codec``) and the ``rows`` read from them.

    Each row has ``app_id``, ``position`` and either a ``line`` or, in ``cut_file``, the URI of a file truncated there.
    """

    files: DataFrame
    rows: DataFrame

    @property
    def names(self) -> DataFrame:
        """The distinct ``app_id`` values, including applications with empty logs."""
        return self.files.select("app_id").distinct()

    @property
    def lines(self) -> DataFrame:
        """The log lines, excluding truncation markers."""
        return self.rows.filter("cut_file IS NULL").drop("cut_file")


def read_event_log(
    spark: SparkSession, paths: Paths, layout: str = "mixed"
) -> DataFrame:
    """Read all logs under ``paths`` as ``app_id``, ``position`` and ``line``."""
    return open_event_logs(spark, paths, layout).lines


def open_event_logs(
    spark: SparkSession, paths: Paths, layout: str = "mixed"
) -> EventLogs:
    """Open the logs under ``paths``: plain, gzipped, or compressed by Spark with LZ4, LZF, Snappy or Zstandard.

    Each directory is treated as one application, regardless of its file names. Files are ordered by the
    numbers in their names, with unnumbered files last. In the ``mixed`` layout, a file directly under
    the input directory is a separate application unless its name matches a log part. With ``folders``,
    all files are grouped by directory. With ``files``, only rolling log parts are grouped.

    If a file compressed with a Spark codec is truncated, the lines in its complete blocks are recovered. Any other
    corruption raises an error. Each Spark-compressed file is decoded by one task and must be under 2 GB on disk.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"the layout must be one of {LAYOUTS}")
    location = FileLocation(find_common_root(spark, paths), F.col("uri"))
    group_by_folder = {
        "mixed": location.is_nested | location.leaf.rlike(_LOG_PART_PATTERN),
        "folders": F.lit(True),
        "files": location.leaf.rlike(_ROLLING_PART_PATTERN),
    }[layout]
    log_name = F.when(group_by_folder, partition_value(location.folder_path)).otherwise(
        location.path
    )
    app_id = F.regexp_replace(log_name, _LOG_NAME_AFFIX_PATTERN, "").alias("app_id")
    codec = F.nullif(
        F.regexp_extract("uri", _CODEC_SUFFIX_PATTERN, 1), F.lit("")
    ).alias("codec")

    is_streamed = F.expr(
        f"endswith(_metadata.file_name, '.zstd') AND _metadata.file_size > {_MAX_IN_MEMORY_FILE_BYTES}"
    )
    decode_in_memory = (
        F.col("_metadata.file_name").rlike(_CODEC_SUFFIX_PATTERN) & ~is_streamed
    )
    sort_key = _natural_sort_key(location.leaf).alias("part")
    text_files = scan_text_files(
        spark, paths, ~decode_in_memory, lambda df: df.select("*", app_id, sort_key)
    )
    is_compressed = " OR ".join(
        f"startswith(line, string(X'{magic}'))" for magic in _COMPRESSION_MAGIC_HEX
    )
    validated_line = F.expr(
        f"if({is_compressed}, raise_error('cannot decode the event log ' || uri), line)"
    )
    rows = text_files.lines.withColumns(
        {"line": validated_line, "cut_file": F.expr("string(NULL)")}
    )
    if not text_files.names.filter(codec.isNotNull()).isEmpty():
        compressed_files = scan_whole_files(spark, paths, decode_in_memory).select(
            "*", codec
        )
        decoded_rows = compressed_files.mapInArrow(
            _decompress_files, "uri STRING, row BIGINT, line STRING"
        ).select("*", app_id, sort_key)
        rows = rows.unionByName(
            decoded_rows.selectExpr(
                "*", "0L AS split", "if(line IS NULL, uri, NULL) AS cut_file"
            )
        )
    position = F.struct("part", "split", "row").alias("position")
    return EventLogs(
        text_files.names.select(app_id, "uri", codec),
        rows.select("app_id", position, "line", "cut_file"),
    )


def _decompress_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, content, codec in zip(*batch.columns):
            row_offset = 0
            try:
                for lines in _iter_line_batches(
                    decompress_blocks(content.as_py(), codec.as_py())
                ):
                    row_numbers, row_offset = pa.arange(
                        row_offset, row_offset + len(lines)
                    ), row_offset + len(lines)
                    columns = [
                        pa.repeat(uri, len(lines)),
                        row_numbers,
                        pa.array(lines, pa.string()),
                    ]
                    yield pa.record_batch(columns, ["uri", "row", "line"])
            except ValueError as error:
                raise ValueError(
                    f"cannot decode the event log {uri}: {error}"
                ) from error


def _iter_line_batches(blocks: Iterable[bytes]) -> Iterator[list[str | None]]:
    """Yield batches of lines from ``blocks``. If the input is truncated, None replaces the incomplete line.

    Spark writes only valid UTF-8, so invalid bytes indicate corruption that a format without checksums missed.
    """
    buffer = bytearray()

    def pop_complete_lines() -> list[str]:
        end = buffer.rfind(b"\n") + 1
        text = buffer[:end].decode()
        del buffer[:end]
        return text.replace("\r\n", "\n").split("\n")[:-1]

    try:
        for block in blocks:
            buffer += block
            if len(buffer) >= _BYTES_PER_BATCH and b"\n" in block:
                yield pop_complete_lines()
    except EOFError:
        yield [*pop_complete_lines(), None]
    else:
        if buffer and not buffer.endswith(b"\n"):
            buffer += b"\n"
        yield pop_complete_lines()


def _natural_sort_key(file_name: Column) -> Column:
    """Build a sort key that orders ``log-2`` before ``log-10``, and both before ``log``."""
    numbers = F.regexp_extract_all(
        F.regexp_replace(file_name, r"\A(part-\d+|events_\d+).*", "$1"),
        F.lit(r"\d{1,18}"),
        0,
    )
    is_latest = (F.size(numbers) == 0).alias("is_latest")
    return F.struct(
        is_latest,
        numbers.cast("array<bigint>").alias("numbers"),
        F.hash(file_name).alias("tie"),
    )


@contextmanager
def recorded_events(
    spark: SparkSession, folder: str, codec: str | None = None
) -> Iterator[None]:
    """Record events emitted within the context to an event log in ``folder``, compressed with ``codec`` if given.

    ``spark.eventLog.enabled`` can only be set before a session starts, and its log stays open
    until the session ends. Instead, this attaches Spark's ``EventLoggingListener`` temporarily.
    """
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    fs, log_dir = files.resolve(spark, folder)
    fs.mkdirs(log_dir)
    conf = spark_context.getConf().set(
        "spark.eventLog.compress", str(bool(codec)).lower()
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        spark_context.applicationId(),
        spark_context.applicationAttemptId(),
        fs.makeQualified(log_dir).toUri(),
        conf.set("spark.eventLog.compression.codec", codec) if codec else conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    # Drain the listener bus first, since events from earlier jobs may still be queued.
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.listenerBus().addToEventLogQueue(listener)
    try:
        yield
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
