"""Paginate conversations of any length into pages of turns.

The input has ``conv_id``, ``turn``, ``role`` and ``text`` columns. Rows are sorted by turn (nulls first),
then role, then text. A null role or text is treated as empty, and duplicate rows count as separate turns.
Rows with a null ``conv_id`` form one conversation. Other columns are ignored, regardless of their names.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.documents import text_or_empty
from linkscope.operators.joins import lookup_join
from linkscope.operators.ordering import with_running_totals, with_range_slices
from linkscope.storage.scratch import store

# Text prefix length used to range-partition long conversations. Capped because the bounds go through the driver.
_SLICED_CHARS = 64


class TurnPages(NamedTuple):
    """Paginated conversations, with the maximum page count of any conversation in ``most_parts``.

    ``frame`` has the columns ``conv``, ``part`` (zero-based), ``n_parts`` and ``turns`` (sorted).
    ``conv`` wraps ``conv_id`` in a struct to make it a null-safe join key.
    """

    frame: DataFrame
    most_parts: int


def conversation_key(id_col: str = "conv_id") -> Column:
    """Build the null-safe ``conv`` join key from ``id_col``."""
    return F.struct(F.col(id_col).cast("long").alias("conv_id"))


def paginate_turns(turns_df: DataFrame, page_size: int) -> TurnPages:
    """Split conversations into pages of at most ``page_size`` turns. Single-page conversations need one shuffle."""
    entry = F.struct(
        F.col("turn").cast("long").alias("turn"), text_or_empty("role"), text_or_empty()
    )
    entries_df = turns_df.select(conversation_key().alias("conv"), entry.alias("entry"))
    long_convs = store(
        entries_df.groupBy("conv")
        .count()
        .selectExpr("*", f"ceil(count / {page_size}) AS n_parts")
        .filter("n_parts > 1"),
        most_parts="coalesce(max(n_parts), 1)",
    )

    def join_long_convs(how: str) -> DataFrame:
        return lookup_join(
            entries_df,
            long_convs.frame.drop("count"),
            ["conv"],
            how,
            table_rows=long_convs.rows,
            key_counts=long_convs.frame,
        )

    sorted_turns = F.expr("sort_array(collect_list(entry)) AS turns")
    short_convs_df = (
        (join_long_convs("left_anti") if long_convs.rows else entries_df)
        .repartition("conv")
        .groupBy("conv")
        .agg(sorted_turns)
    )
    pages_df = short_convs_df.selectExpr("conv", "0L AS part", "1L AS n_parts", "turns")
    if long_convs.rows:
        range_key = F.expr(
            f"struct(entry.turn, entry.role, left(entry.text, {_SLICED_CHARS}) AS text)"
        )
        sliced_df = with_range_slices(
            join_long_convs("inner").withColumn("rough", range_key), ["conv"], ["rough"]
        )
        numbered_df = with_running_totals(
            sliced_df.drop("rough"), ["conv"], ["entry"], nth="1"
        )
        page_index = F.expr(f"(nth - 1) div {page_size} AS part")
        pages_df = pages_df.union(
            numbered_df.groupBy("conv", page_index, "n_parts").agg(sorted_turns)
        )
    return TurnPages(pages_df, long_convs.totals["most_parts"])


def turn_digest(role: Column, text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a turn's role and text."""
    return F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))


def hash_concatenated_parts(parts_df: DataFrame, key: str, separator: str) -> DataFrame:
    """Compute the ``sha256`` of each ``key``'s ``piece`` values, joined with ``separator`` in ``part`` order.

    SHA-256 cannot be parallelized, so each key's pieces are streamed sequentially through a single task.
    """

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch[key], batch["piece"]))
        for key_value, group in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, (_, piece) in enumerate(group):
                hasher.update(separator.encode() if index else b"")
                hasher.update(piece.as_buffer())
            yield pa.record_batch(
                {key: pa.repeat(key_value, 1), "sha256": [hasher.hexdigest()]}
            )

    sorted_df = (
        parts_df.select(key, "part", "piece")
        .repartition(key)
        .sortWithinPartitions(key, "part")
    )
    return sorted_df.mapInArrow(
        hash_partition, parts_df.selectExpr(key, "piece AS sha256").schema
    )
