"""Format conversations for training: validate role order and build the loss mask.

The input has one row per turn, with columns ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
sorted by ``turn`` (nulls last), then by role and text. A null role or text is treated as empty, and
rows with a null id form a single conversation. Duplicate rows count as separate turns. Conversations
with an invalid role order are flagged but still formatted. Texts are never truncated, empty input
produces empty output, and extra columns are ignored regardless of their names.
"""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.chat_template import CHAT_ML, ChatTemplate
from linkscope.llm.documents import text_or_empty
from linkscope.operators.joins import lookup_join
from linkscope.operators.ordering import with_running_totals, with_range_slices
from linkscope.operators.rows import with_columns_once
from linkscope.storage.scratch import save, store

PART_BYTES = 2**22

# Estimated per-turn overhead, excluding the role and text.
_TURN_BYTES = 64

_SORTED_TURNS_SQL = "sort_array(collect_list(turn)) AS turns"


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHAT_ML, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return one row per conversation with its formatted ``text``, also split into ``segments`` with loss flags.

    ``misplaced`` lists the zero-based indices of turns with an invalid role transition, and
    ``complete`` indicates whether the state machine ended in a final state.

    No task collects more than ``part_bytes`` plus one turn of a conversation. Longer conversations are
    split into ``n_parts`` rows, numbered by ``part``, each containing ``n_turns`` whole turns.
    """
    parts_df = _split_into_parts(turns_df, part_bytes)
    roles = F.col("turns.role")
    states = F.concat(F.array("state"), roles)
    allowed = F.zip_with(F.slice(states, 1, F.size(roles)), roles, template.allows)
    segments = F.flatten(
        F.transform(
            "turns", lambda turn: template.emit(turn.role, template.escape(turn.text))
        )
    )
    return with_columns_once(parts_df, segments=segments).select(
        "conversation.conv_id",
        "part",
        "n_parts",
        F.size("turns").cast("long").alias("n_turns"),
        F.concat_ws("", "segments.text").alias("text"),
        "segments",
        F.array_compact(
            F.transform(allowed, lambda ok, i: F.when(~ok, F.col("before") + i))
        ).alias("misplaced"),
        F.col("last_role").isin(*template.final).alias("complete"),
    )


def audit_formatted(
    formatted_df: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Parse formatted conversations and compute checksums for round-trip validation against the source.

    ``turns_sha256`` covers the role and text of the ``n_turns`` parsed turns, each followed by a line
    feed. ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the loss. A
    conversation is ``valid`` if all of its role transitions are allowed.
    """
    loss_texts = F.filter("segments", lambda segment: segment.loss).text
    parsed_df = with_columns_once(
        formatted_df,
        turns=template.parse(F.col("text")),
        loss=F.concat_ws("", F.transform(loss_texts, template.unescape)),
    ).select(
        "conv_id",
        "part",
        "n_parts",
        F.size("turns").cast("long").alias("n_turns"),
        F.concat_ws("", F.transform("turns", _serialize_turn)).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.col("loss").alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        (F.size("misplaced") == 0).alias("valid"),
        "complete",
    )
    single_part_df = parsed_df.filter("n_parts = 1").drop("part", "n_parts")
    single_part_df = single_part_df.withColumns(
        {name: F.sha2(name, 256) for name in ("turns_sha256", "loss_sha256")}
    )
    multi_part_df = (
        parsed_df.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.union(
        multi_part_df.mapInArrow(_digest_parts, single_part_df.schema)
    )


def _serialize_turn(turn: Column) -> Column:
    return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))


def _digest_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash multi-part conversations incrementally, since a digest cannot be computed in parallel."""
    for batch in batches:
        schema = batch.drop_columns(["part", "n_parts"]).schema
        for row_idx in range(len(batch)):
            (row,) = batch.slice(row_idx, 1).to_pylist()
            if row["part"] == 0:
                hashers = {
                    name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")
                }
                totals, valid = (
                    dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0),
                    True,
                )
            for name, hasher in hashers.items():
                hasher.update(row[name].encode())
            totals, valid = {
                name: total + row[name] for name, total in totals.items()
            }, valid and row["valid"]
            if row["part"] == row["n_parts"] - 1:
                digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
                yield pa.RecordBatch.from_pylist(
                    [{**row, **totals, **digests, "valid": valid}], schema
                )


def _split_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Return each part's sorted ``turns``, count of preceding turns (``before``) and initial ``state``."""
    role = text_or_empty("role")
    text = text_or_empty()
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
            "turn"
        ),
        (F.octet_length(text).cast("long") + F.octet_length(role) + _TURN_BYTES).alias(
            "bytes"
        ),
    )
    oversized = store(
        keyed_df.groupBy("conversation")
        .agg(F.expr("count(*) AS count"), F.expr("sum(bytes) AS bytes"))
        .filter(f"bytes > {part_bytes}")
    )
    if not oversized.rows:
        return _group_short_conversations(keyed_df)
    short_df, long_df = (
        lookup_join(
            keyed_df,
            oversized.frame.drop("bytes"),
            ["conversation"],
            how,
            table_rows=oversized.rows,
            key_counts=oversized.frame,
        )
        for how in ("left_anti", "left_semi")
    )
    return _group_short_conversations(short_df).unionByName(
        _split_long_conversations(long_df, part_bytes)
    )


def _group_short_conversations(turns_df: DataFrame) -> DataFrame:
    return (
        turns_df.select("conversation", "turn")
        .repartition("conversation")
        .groupBy("conversation")
        .agg(F.expr(_SORTED_TURNS_SQL))
        .selectExpr(
            "*",
            "0L AS part",
            "1L AS n_parts",
            "0L AS before",
            "string(NULL) AS state",
            "element_at(turns, -1).role AS last_role",
        )
    )


def _split_long_conversations(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    # Break ties by input partition id so that duplicate rows can be spread across slices.
    group_cols = ["conversation"]
    order_cols = ["turn", "origin"]
    sliced_df = with_range_slices(
        turns_df.withColumn("origin", F.spark_partition_id()), group_cols, order_cols
    )
    pages_df = save(
        with_running_totals(sliced_df, group_cols, order_cols, end="bytes")
        .groupBy(*group_cols, F.expr(f"(end - 1) div {part_bytes} AS page"))
        .agg(F.expr(_SORTED_TURNS_SQL))
        .selectExpr(
            "*", "size(turns) AS size", "element_at(turns, -1).role AS closing_role"
        )
    )
    running_window = "PARTITION BY conversation ORDER BY page"
    full_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    metadata_df = pages_df.selectExpr(
        *group_cols,
        "page",
        f"row_number() OVER ({running_window}) - 1L AS part",
        f"count(*) OVER ({full_window}) AS n_parts",
        f"sum(size) OVER ({running_window}) - size AS before",
        f"lag(closing_role) OVER ({running_window}) AS state",
        f"last(closing_role) OVER ({full_window}) AS last_role",
    )
    return (
        pages_df.select(*group_cols, "page", "turns")
        .join(metadata_df, [*group_cols, "page"])
        .drop("page")
    )
