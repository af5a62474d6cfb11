"""Detect benchmark contamination in documents using word-level fuzzy matching.

An item that allows k word edits is split into k + 1 pieces. By the pigeonhole principle, every
occurrence contains at least one piece unchanged. Each task looks up the pieces among the n-grams of
its documents and computes the edit distance only around the hits. Every occurrence within the edit
budget is found, and the documents are never shuffled.

Words are compared by 64-bit hash, ignoring case and punctuation. In scripts without spaces, each
character counts as a word. Null text is treated as empty and matches nothing. Null ids are reported
as null. Duplicate documents and items are reported once. Texts are never truncated, an empty table
on either side produces no matches, and extra columns are ignored regardless of their names.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.batches import (
    to_list_array,
    hash_ngrams,
    map_texts,
    group_offsets,
    positions_in_groups,
    slice_text_batches,
    hash_words,
)
from linkscope.llm.documents import key_documents, text_or_empty, exclude_documents
from linkscope.llm.edit_distance import best_match
from linkscope.operators.joins import lookup_join
from linkscope.operators.ordering import with_running_totals, with_range_slices
from linkscope.storage.scratch import save, scratch_path, store

_PUNCTUATION = r"[^\pL\pN\pM\s]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_MATCHES_SCHEMA = "key STRUCT<doc_id: BIGINT, text_hash: BIGINT>, item BIGINT, distance BIGINT, end_word BIGINT"


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings. An item may have ``error_percent`` edits per 100 words, rounded down.

    Very short items therefore require an exact match, and only items without words are skipped. The
    benchmark is broadcast in blocks of ``block_words`` words plus at most one item, and the documents
    are scanned once per block.
    """

    error_percent: int = 20
    block_words: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100:
            raise ValueError("at least one word of an item must match")


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching (document, item) pair. ``benchmark_df`` must have ``item_id`` and ``text``.

    The output has ``doc_id``, ``item_id``, ``item_words``, the minimum edit ``distance``, and the
    ``end_word`` of the first occurrence at that distance. Documents without a match are omitted. Very
    short items can match by chance, so check ``item_words`` before acting on a match.
    """
    return _find_matches(docs_df, benchmark_df, config).select(
        "key.doc_id", "item_id", "item_words", "distance", "end_word"
    )


def drop_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the rest unchanged."""
    return exclude_documents(docs_df, _find_matches(docs_df, benchmark_df, config))


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    spark = docs_df.sparkSession
    tokenized_df = map_texts(
        benchmark_df.select("item_id", text_or_empty()),
        lambda: lambda texts: [
            to_list_array(*_to_signed_hashes(*_hash_normalized_words(texts)))
        ],
        "words ARRAY<BIGINT>",
    )
    items = store(
        tokenized_df.selectExpr(
            "*", "xxhash64(words) AS item", "bigint(size(words)) AS item_words"
        )
        .where("item_words > 0")
        .distinct(),
        id_bytes="coalesce(sum(octet_length(string(item_id))), 0)",
    )
    distinct_df = with_range_slices(
        items.frame.drop("item_id").distinct().withColumn("suite", F.lit(0)),
        ["suite"],
        ["item"],
    )
    blocks = store(
        with_running_totals(
            distinct_df, ["suite"], ["item"], total="item_words"
        ).selectExpr(
            "item", "words", f"(total - item_words) div {config.block_words} AS block"
        ),
        blocks="collect_set(block)",
    )
    texts_df = key_documents(docs_df).select("key", "text")
    output_dir = scratch_path(spark, "leaks")
    for block in blocks.totals["blocks"] or [0]:
        _scan(
            texts_df,
            blocks.frame.where(f"block = {block}").toArrow(),
            config,
            f"{output_dir}/{block}",
        )
    matches_df = (
        spark.read.schema(_MATCHES_SCHEMA).parquet(f"{output_dir}/*").distinct()
    )
    item_ids_df = items.frame.drop("words")
    return lookup_join(
        matches_df,
        item_ids_df,
        ["item"],
        table_rows=items.rows,
        table_bytes=items.totals["id_bytes"],
    )


def _scan(texts_df: DataFrame, block: pa.Table, config: MatchConfig, path: str) -> None:
    """Scan the documents for one block of items and write the matches to ``path``."""
    broadcast_block = texts_df.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _PieceIndex(broadcast_block.value, config.error_percent)
        for batch in slice_text_batches(batches):
            if matches := list(index.matches(*_hash_normalized_words(batch["text"]))):
                rows, items, distances, ends = np.array(matches, np.int64).T
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "item": items,
                        "distance": distances,
                        "end_word": ends,
                    }
                )

    save(
        texts_df.where(F.lit(block.num_rows > 0)).mapInArrow(
            search_partition, _MATCHES_SCHEMA
        ),
        path,
    )
    broadcast_block.destroy()


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, " ")
    return hash_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    )


def _to_signed_hashes(
    word_hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes.view(np.int64), counts


class _PieceIndex:
    """An inverted index from piece hash to item and offset, for one block of items."""

    def __init__(self, block: pa.Table, error_percent: int):
        self.items = block["item"].to_numpy()
        self.words = pc.list_flatten(block["words"]).to_numpy().view(np.uint64)
        sizes = pc.list_value_length(block["words"]).to_numpy().astype(np.int64)
        self.bounds = group_offsets(sizes)
        self.budgets = sizes * error_percent // 100

        n_pieces = self.budgets + 1
        item_indices = np.repeat(np.arange(len(sizes)), n_pieces)
        piece_indices = positions_in_groups(n_pieces)
        offsets, ends = (
            sizes[item_indices] * i // n_pieces[item_indices]
            for i in (piece_indices, piece_indices + 1)
        )
        self.lengths = set((ends - offsets).tolist())
        hashes = np.empty(len(item_indices), np.uint64)
        for length, ngram_hashes in self._grams(self.words):
            length_mask = ends - offsets == length
            hashes[length_mask] = ngram_hashes[
                (self.bounds[item_indices] + offsets)[length_mask]
            ]

        order = np.argsort(hashes)
        unique_hashes, hash_counts = np.unique(hashes, return_counts=True)
        self.slots = pd.Index(unique_hashes)
        self.slot_bounds = group_offsets(hash_counts)
        self.owners = item_indices[order]
        self.offsets = offsets[order]

    def matches(
        self, word_hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item, distance, end) for the best match of each item in each text."""
        text_offsets = group_offsets(counts)
        for item_idx, hits in self._hits(word_hashes).items():
            pattern = self.words[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ].tolist()
            max_edits = self.budgets[item_idx]
            best_by_row: dict[int, tuple[int, int]] = {}
            for row, start, end in _find_candidate_spans(
                hits, len(pattern), max_edits, text_offsets
            ):
                distance, match_end = best_match(
                    pattern, word_hashes[start:end].tolist()
                )
                if distance < best_by_row.get(row, (max_edits + 1,))[0]:
                    best_by_row[row] = distance, start + match_end - text_offsets[row]
            yield from (
                (row, self.items[item_idx], *match)
                for row, match in best_by_row.items()
            )

    def _grams(self, word_hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        return (
            entry
            for entry in enumerate(hash_ngrams(word_hashes, max(self.lengths)), 1)
            if entry[0] in self.lengths
        )

    def _hits(self, word_hashes: np.ndarray) -> dict[int, list[tuple[np.ndarray, int]]]:
        """Map each item index to the positions where its pieces occur, with each piece's offset in the item."""
        hits = defaultdict(list)
        for _, ngram_hashes in self._grams(word_hashes):
            slots = self.slots.get_indexer(ngram_hashes)
            hit_positions = np.flatnonzero(slots >= 0)
            hit_positions = hit_positions[np.argsort(slots[hit_positions])]
            unique_slots, slot_starts = np.unique(
                slots[hit_positions], return_index=True
            )
            for slot, positions in zip(
                unique_slots, np.split(hit_positions, slot_starts[1:])
            ):
                for piece_idx in range(
                    self.slot_bounds[slot], self.slot_bounds[slot + 1]
                ):
                    hits[self.owners[piece_idx]].append(
                        (positions, self.offsets[piece_idx])
                    )
        return hits


def _find_candidate_spans(
    hits: list[tuple[np.ndarray, int]],
    item_size: int,
    max_edits: int,
    text_offsets: np.ndarray,
) -> Iterator[tuple[int, int, int]]:
    """Return (row, start, end) for each span that could contain the item, merging overlapping spans."""
    rows, starts, ends = np.empty((3, 0), np.int64)
    for positions, offset in hits:
        hit_rows = np.searchsorted(text_offsets, positions, "right") - 1
        rows = np.concatenate([rows, hit_rows])
        starts = np.concatenate(
            [starts, np.maximum(positions - offset - max_edits, text_offsets[hit_rows])]
        )
        ends = np.concatenate(
            [
                ends,
                np.minimum(
                    positions - offset + item_size + max_edits,
                    text_offsets[hit_rows + 1],
                ),
            ]
        )
        order = np.argsort(starts)
        rows = rows[order]
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        is_new_span = np.concatenate([[True], starts[1:] >= ends[:-1]])
        rows = rows[is_new_span]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
    return zip(rows.tolist(), starts.tolist(), ends.tolist())
