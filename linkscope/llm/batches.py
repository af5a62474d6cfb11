"""NumPy views of Arrow text batches, sliced to bound per-task memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_SLICE_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of ``batch`` whose ``sizes`` sum to at most ``limit`` plus one row."""
    cumulative_sizes = np.cumsum(sizes.to_numpy(), dtype=np.int64)
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(cumulative_sizes // limit)) + 1, len(batch)]
    ):
        if start < end:
            yield batch.slice(start, end - start)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        yield from slice_by_size(batch, pc.binary_length(batch["text"]), slice_bytes)


def map_texts(
    df: DataFrame,
    make_mapper: Callable[[], Callable[[pa.Array], Sequence]],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns in ``schema``.

    Each task calls ``make_mapper`` once to build the function that computes those columns from an array of texts.
    """
    passthrough = df.drop("text").schema
    output_schema = StructType([*passthrough, *StructType.fromDDL(schema)])

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in slice_text_batches(batches, slice_bytes):
            mapper = mapper or make_mapper()
            yield pa.record_batch(
                [*batch.select(passthrough.names).columns, *mapper(batch["text"])],
                names=output_schema.names,
            )

    return df.mapInArrow(map_partition, output_schema)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sum of each consecutive group of ``values`` as a float."""
    return np.bincount(np.repeat(np.arange(len(counts)), counts), values, len(counts))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per consecutive group of ``values``."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(counts), pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets, including the final end offset."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an unsigned 64-bit hash of each ASCII-lowercased word, and the word count of each text."""
    # Padding separates adjacent texts and makes an 8-byte read safe from any position in a word.
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()), " " * 8, ""
        )
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        bytes_left = (word_ends - chunk_starts).view(np.uint64)
        content = windows[chunk_starts] << (64 - (np.minimum(bytes_left, 8) << 3))
        return mix64(content + bytes_left * _GOLDEN_RATIO_64)

    # A word's hash is the sum of its 8-byte chunk hashes. Most words fit in one chunk.
    hashes = hash_chunks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    tail_starts = starts[long_words] + 8
    tail_ends = ends[long_words]
    n_chunks = (tail_ends - tail_starts + 7) >> 3
    tail_hashes = hash_chunks(
        np.repeat(tail_starts, n_chunks) + 8 * positions_in_groups(n_chunks),
        np.repeat(tail_ends, n_chunks),
    )
    hashes[long_words] += np.diff(
        np.cumsum(tail_hashes)[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def hash_ngrams(word_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams, indexed by start position, for each n from 1 to ``max_n``."""
    ngram_hashes = word_hashes
    yield ngram_hashes
    for offset in range(1, max_n):
        ngram_hashes = ngram_hashes[:-1] * _GOLDEN_RATIO_64 + word_hashes[offset:]
        yield ngram_hashes
