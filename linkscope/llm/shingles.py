"""Compute the set of word shingles for each text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkscope.llm.batches import (
    to_list_array,
    hash_ngrams,
    map_texts,
    mix64,
    group_offsets,
    positions_in_groups,
    hash_words,
)


def with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``shingles``: the sorted, distinct 64-bit hashes of its ``width``-word n-grams.

    A text shorter than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    return map_texts(
        df,
        lambda: lambda texts: [compute_shingle_sets(texts, width)],
        "shingles ARRAY<BIGINT>",
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Compute the ``shingles`` described in :func:`with_shingles` for an Arrow array of texts."""
    word_hashes, word_counts = hash_words(texts)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    positions = positions_in_groups(shingle_counts)
    offsets = group_offsets(shingle_counts)
    starts = np.repeat(group_offsets(word_counts)[:-1], shingle_counts) + positions
    lengths = np.repeat(np.minimum(word_counts, width), shingle_counts)
    shingles = np.empty(len(starts), np.int64)
    for length, ngram_hashes in enumerate(hash_ngrams(word_hashes, width), 1):
        length_mask = lengths == length
        shingles[length_mask] = mix64(ngram_hashes[starts[length_mask]]).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = (positions == 0) | (shingles != np.roll(shingles, 1))
    return to_list_array(
        shingles[is_first_occurrence],
        np.diff(group_offsets(is_first_occurrence)[offsets]),
    )
