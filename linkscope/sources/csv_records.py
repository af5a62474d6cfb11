"""A splittable CSV reader that supports multiline quoted cells.

Spark's built-in reader uses one task per multiline file, since it cannot tell whether a split starts inside
quotes. This reader makes two passes. The first computes each split's final quote state for both possible
initial states, and a prefix scan over those few rows resolves each split's actual initial state. The second
assembles lines into records within each partition, shuffling only records that cross a batch boundary.
Files too small to be split skip the first pass, so they are opened only once.

Parsing follows Python's ``csv`` module: a quote opens a quoted cell only at the start of the cell, and a
doubled quote inside one is an escaped quote. Lines end in LF or CRLF, and empty lines are not records.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators.batches import columns_to_numpy, iter_groups
from linkscope.operators.joins import is_broadcastable
from linkscope.operators.ordering import with_running_totals
from linkscope.session import clone_session
from linkscope.sources.lines import small_file_settings
from linkscope.storage.scratch import Stored, store

# Matches the content of a quoted cell, up to its closing quote or the end of the line.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'

_BLANK_LINES = (b"", b"\r")

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# The smaller of these two settings is a lower bound on the split size.
_SPLIT_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)

_FRAGMENT_SCHEMA = "uri STRING, split BIGINT, row BIGINT, text STRING, may_be_first BOOLEAN, begins BOOLEAN, ends BOOLEAN"


def read_records(
    spark: SparkSession, path: str, separator: str = ",", file_pattern: str = "*"
) -> DataFrame:
    """Read the ``uri``, ``position`` and ``cells`` of each record in the matching files under ``path``.

    ``may_be_first`` flags a small set of candidates that includes each file's first record. Raises ``ValueError``
    if a file ends inside a quoted cell.
    """
    # Split boundaries depend on the core count, so pin the partition count to keep them stable across both passes.
    partition_settings = {
        _MIN_PARTITIONS_KEY: spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    }
    session = clone_session(spark, small_file_settings(spark) | partition_settings)
    raw_lines = session.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=file_pattern
    )
    is_small_file = F.col("_metadata.file_size") <= _get_min_split_bytes(session)
    small_file_lines = _lines(raw_lines.filter(is_small_file), separator).withColumn(
        "begins_inside", F.expr("boolean(NULL)")
    )
    large_file_lines = _with_initial_quote_state(
        _lines(raw_lines.filter(~is_small_file), separator)
    )
    records = _merge_fragments(
        _build_record_fragments(large_file_lines).union(
            _build_record_fragments(small_file_lines)
        )
    )
    text = F.expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    non_empty_records = records.withColumn("text", text).filter("text != ''")
    position = F.expr("struct(split, row) AS position")
    return non_empty_records.select(
        "uri", position, _parse_cells(separator).alias("cells"), "may_be_first"
    )


def _get_min_split_bytes(spark: SparkSession) -> int:
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    return min(parse_byte_size(spark.conf.get(key)) for key in _SPLIT_SIZE_KEYS)


def _cell_pattern(separator: str) -> str:
    return f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{re.escape(separator)}]*+'


def _lines(raw_lines: DataFrame, separator: str) -> DataFrame:
    """Flag whether each line ends inside quotes if it starts outside them (``opens``) or inside them (``stays``)."""
    unclosed_quote_pattern = rf'\A(?:{_cell_pattern(separator)}{re.escape(separator)})*+"{_QUOTED_CONTENT_PATTERN}\z'
    text = F.col("value")
    return raw_lines.select(
        F.expr("_metadata.file_path AS uri"),
        F.expr("_metadata.file_block_start AS split"),
        F.expr("xxhash64(_metadata.file_path, _metadata.file_block_start) AS split_id"),
        F.monotonically_increasing_id().alias("row"),
        text.alias("text"),
        (text.contains('"') & text.rlike(unclosed_quote_pattern)).alias("opens"),
        (
            ~text.contains('"')
            | F.concat(F.lit('"'), text).rlike(unclosed_quote_pattern)
        ).alias("stays"),
    )


def _ends_in_quotes(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each of the consecutive ``lines`` ends inside a quoted cell.

    A line preserves, toggles or sets the quote state, so the result is the last state set XOR the toggle parity since.
    """
    opens, stays = (
        np.append(starts_in_quotes, flags)
        for flags in columns_to_numpy(lines, "opens", "stays")
    )
    parity = np.logical_xor.accumulate(opens & ~stays)
    last_set_idx = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    return (opens[last_set_idx] ^ parity[last_set_idx] ^ parity)[1:]


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    chunks = (chunk for batch in batches for chunk in iter_groups(batch, "split_id"))
    return (
        split_chunks
        for _, split_chunks in groupby(chunks, lambda chunk: chunk["split_id"][0])
    )


def _split_states(lines: DataFrame) -> Stored:
    """Compute ``begins_inside`` by applying the prefix scan of :func:`_ends_in_quotes` to splits instead of lines."""

    def summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _group_by_split(batches):
            opens, stays = False, True
            for chunk in chunks:
                opens, stays = (
                    _ends_in_quotes(chunk, state)[-1] for state in (opens, stays)
                )
            yield pa.record_batch(
                [*chunk[:1].columns[:-2], [opens], [stays]], chunk.schema.names
            )

    flags = lines.select("uri", "split", "split_id", "opens", "stays")
    file_window = "OVER (PARTITION BY uri ORDER BY split)"
    return store(
        flags.mapInArrow(summarize_splits, flags.schema)
        .selectExpr("*", f"count_if(opens AND NOT stays) {file_window} AS flips")
        .selectExpr(
            "*",
            f"last(if(opens = stays, flips + int(opens), NULL), true) {file_window} AS last_set",
        )
        .selectExpr("*", "(flips + coalesce(last_set, 0)) % 2 = 1 AS ends_inside")
        .selectExpr(
            "split_id",
            f"lag(ends_inside, 1, false) {file_window} AS begins_inside",
            f"if(ends_inside AND lead(split) {file_window} IS NULL, uri, NULL) AS unclosed",
        ),
        inside="count_if(begins_inside)",
        unclosed="min(unclosed)",
    )


def _with_initial_quote_state(lines: DataFrame) -> DataFrame:
    """Add each split's ``begins_inside`` flag to its lines, keeping them contiguous and in order."""
    splits = _split_states(lines)
    if splits.totals["unclosed"]:
        raise ValueError(f"{splits.totals['unclosed']} ends inside a quoted cell")
    splits_in_quotes = splits.frame.filter("begins_inside").drop("unclosed")
    if is_broadcastable(lines.sparkSession, splits.totals["inside"]):
        return lines.join(F.broadcast(splits_in_quotes), "split_id", "left")
    return (
        lines.join(splits_in_quotes, "split_id", "left")
        .repartition("split_id")
        .sortWithinPartitions("split_id", "row")
    )


def _build_record_fragments(lines: DataFrame) -> DataFrame:
    """Group each batch's lines into record fragments, flagging whether each ``begins`` and ``ends`` its record."""

    def assemble_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _group_by_split(batches):
            ends_in_quotes = None
            for chunk in chunks:
                starts_in_quotes = (
                    chunk["begins_inside"][0].is_valid
                    if ends_in_quotes is None
                    else ends_in_quotes[-1]
                )
                ends_in_quotes = _ends_in_quotes(chunk, starts_in_quotes)
                offsets = np.flatnonzero(
                    np.concatenate([[True], ~ends_in_quotes[:-1], [True]])
                )
                grouped_lines = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), chunk["text"].cast(pa.string())
                )
                texts = pc.binary_join(grouped_lines, "\n")
                first_non_blank_idx = next(
                    (
                        i
                        for i, text in enumerate(texts)
                        if bytes(text.as_buffer()) not in _BLANK_LINES
                    ),
                    -1,
                )
                yield (
                    chunk.select(["uri", "split", "row"])
                    .take(offsets[:-1])
                    .append_column("text", texts)
                    .append_column(
                        "may_be_first",
                        pa.array(np.arange(len(texts)) == first_non_blank_idx),
                    )
                    .append_column(
                        "begins",
                        pa.array(
                            ~np.append(starts_in_quotes, ends_in_quotes)[offsets[:-1]]
                        ),
                    )
                    .append_column("ends", pa.array(~ends_in_quotes[offsets[1:] - 1]))
                )

    return lines.mapInArrow(assemble_fragments, _FRAGMENT_SCHEMA)


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    stored_fragments = store(fragments, pieces="count_if(NOT (begins AND ends))")
    complete_records = stored_fragments.frame.filter("begins AND ends").drop(
        "begins", "ends"
    )
    if not stored_fragments.totals["pieces"]:
        return complete_records
    partial_records = stored_fragments.frame.filter("NOT (begins AND ends)").withColumn(
        "slice", F.col("split")
    )
    merged_records = store(
        with_running_totals(partial_records, ["uri"], ["row"], record="int(begins)")
        .groupBy("uri", "record")
        .agg(
            F.expr("sort_array(collect_list(struct(split, row, text))) AS parts"),
            F.expr("any(ends) AS ends"),
        )
        .selectExpr(
            "uri",
            "parts[0].split split",
            "parts[0].row row",
            r"array_join(parts.text, '\n') text",
            "ends",
        ),
        unclosed="min(if(ends, NULL, uri))",
    )
    if merged_records.totals["unclosed"]:
        raise ValueError(
            f"{merged_records.totals['unclosed']} ends inside a quoted cell"
        )
    return complete_records.unionByName(
        merged_records.frame.drop("ends").withColumn("may_be_first", F.lit(True))
    )


def _parse_cells(separator: str) -> Column:
    def unquote(cell: Column) -> Column:
        content, suffix = (
            F.regexp_extract(cell, f'(?s)"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            cell.startswith('"'),
            F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
        ).otherwise(cell)

    text, sep = F.col("text"), re.escape(separator)
    cells = F.regexp_extract_all(
        F.concat(text, F.lit(separator)), F.lit(f"({_cell_pattern(separator)}){sep}"), 1
    )
    return F.when(text.contains('"'), F.transform(cells, unquote)).otherwise(
        F.split(text, sep)
    )
