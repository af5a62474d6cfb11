"""Pack tokenized documents into as few fixed-length training sequences as possible.

Spark computes a histogram of piece lengths. :mod:`linkscope.llm.packing_plan` plans every sequence
from that histogram alone, so packing is global and no pieces are collected to the driver. The
n-th piece of each length is then assigned to the n-th planned slot of that length.

A null or empty text yields only the end token. Duplicate rows are packed separately, null ids pass
through, and ties between equal lengths are broken by a hash of the id, which also mixes the corpus.
Texts of any length are split into pieces, and empty input produces empty output. Other document
columns are ignored, regardless of their names.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.batches import (
    to_list_array,
    map_texts,
    group_offsets,
    positions_in_groups,
)
from linkscope.llm.documents import text_or_empty
from linkscope.llm.packing_plan import SequenceRun, plan_sequences
from linkscope.llm.tokens import default_tokenizer_path, build_encoder
from linkscope.operators.ordering import with_row_numbers
from linkscope.operators.rows import create_local_df
from linkscope.storage.files import read_text
from linkscope.storage.scratch import save

# Larger slices give the encoder a higher proportion of repeated words.
_SLICE_BYTES = 2**23

_PLACEMENT_SCHEMA = "length BIGINT, first_nth BIGINT, last_nth BIGINT, first_sequence BIGINT, each BIGINT, first_offset BIGINT"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold ``capacity`` tokens, and each document ends with the token ``end_id``.

    Pieces up to ``small_share`` of the capacity count as small. Longer ones are rounded up in ``groups`` groups.
    ``escape_special`` prevents literal special-token text from being encoded as that token.
    """

    capacity: int = 1024
    end_id: int = 2
    groups: int = 128
    small_share: float = 0.25
    escape_special: bool = False


def tokenize_into_pieces(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents into one row per ``piece``, with its ``start`` offset, ``length`` and token ``ids``.

    A document is only split if it exceeds the capacity, and every piece after the first fills a sequence.
    ``ids`` is binary: little-endian unsigned 32-bit integers. The tokenizer file is broadcast.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        read_text(spark, tokenizer_path or default_tokenizer_path())
    )

    def build_piece_encoder() -> Callable[[pa.Array], list[pa.Array]]:
        encode = build_encoder(tokenizer_broadcast.value, config.escape_special)
        return lambda texts: [_split_into_pieces(encode(texts), config)]

    return (
        map_texts(
            docs.select("doc_id", text_or_empty()),
            build_piece_encoder,
            "pieces ARRAY<BINARY>",
            _SLICE_BYTES,
        )
        .selectExpr("doc_id", "pieces", "length(pieces[0]) div 4 AS first_length")
        .selectExpr("doc_id", "first_length", "posexplode(pieces) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"if(piece = 0, 0, first_length + (piece - 1L) * {config.capacity}) AS start",
            "length(ids) div 4 AS length",
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to the capacity. Other columns
    are preserved, except that any existing ``sequence_id`` and ``offset`` are replaced.
    """
    staged_df = save(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("serial"),
            F.col("length").cast("long"),
            F.xxhash64("doc_id", "piece").alias("lot"),
            F.struct("*").alias("row"),
        )
    )
    is_valid_length = F.col("length").between(1, config.capacity)
    histogram = dict(
        staged_df.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {config.capacity}"
        )
    runs = plan_sequences(
        histogram,
        config.capacity,
        config.groups,
        int(config.small_share * config.capacity),
    )
    placements_df = create_local_df(
        pieces.sparkSession, list(_iter_placements(runs)), _PLACEMENT_SCHEMA
    )
    assignments_df = (
        with_row_numbers(staged_df.drop("row"), ["length"], ["lot", "serial"], "nth")
        .join(F.broadcast(placements_df), "length")
        .filter("nth BETWEEN first_nth AND last_nth")
        .selectExpr(
            "serial",
            "first_sequence + (nth - first_nth) div each AS sequence_id",
            "first_offset + (nth - first_nth) % each * length AS offset",
        )
    )
    return staged_df.join(assignments_df.hint("shuffle_hash"), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ordered ``doc_ids`` and ``lengths`` of its pieces."""
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _split_into_pieces(
    encoded_texts: pa.ListArray, config: PackingConfig
) -> pa.ListArray:
    """Append the end token to each text's token ids and split them into pieces."""
    text_offsets = encoded_texts.offsets.to_numpy()
    ids = np.insert(
        encoded_texts.values.to_numpy(), text_offsets[1:], config.end_id
    ).astype("<u4", copy=False)
    full_pieces, remainders = np.divmod(np.diff(text_offsets), config.capacity)
    counts = full_pieces + 1
    lengths = np.where(
        positions_in_groups(counts) == 0,
        np.repeat(remainders + 1, counts),
        config.capacity,
    )
    byte_offsets = pa.py_buffer(group_offsets(ids.itemsize * lengths).astype(np.int32))
    return to_list_array(
        pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, byte_offsets, pa.py_buffer(ids)]
        ),
        counts,
    )


def _iter_placements(runs: Sequence[SequenceRun]) -> Iterator[tuple[int, ...]]:
    """Yield rows that map ranges of equal-length pieces to sequences and offsets, ``each`` pieces per sequence."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for run in runs:
        offset = 0
        for length, group in groupby(run.lengths):
            per_sequence = len(list(group))
            previous_count = assigned_counts[length]
            assigned_counts[length] += per_sequence * run.sequences
            yield length, previous_count + 1, assigned_counts[
                length
            ], first_sequence, per_sequence, offset
            offset += per_sequence * length
        first_sequence += run.sequences
