"""Task-local similarity join of two pages of sets: search an R-tree of count vectors, then verify candidates.

A set's count vector holds the number of its shingles in each hash bucket. The overlap of two sets in a
bucket is at most the smaller count, so the sum of element-wise minima is an upper bound on their overlap.
Each tree node stores the maximum counts in its subtree, which bounds all of its sets at once (Zhang
et al., "An efficient framework for exact set similarity search using tree structure indexes", 2017).
"""

from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Number = TypeVar("Number")

LINKS_SCHEMA = "point BIGINT, root BIGINT, links BIGINT"

_FANOUT = 8
_WORDS_PER_BATCH = 2**20


def is_similar(overlap: Number, total_size: Number, threshold_pct: int) -> Number:
    """Return whether two sets meet the Jaccard threshold, given their ``overlap`` and the sum of their sizes."""
    return 100 * overlap >= threshold_pct * (total_size - overlap)


class CountTree:
    """A bulk-loaded R-tree. Each node stores the maximum counts and minimum set size in its subtree."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = _bulk_load_order(counts, np.arange(len(counts)))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > _FANOUT:
            max_counts, min_sizes = self.levels[-1]
            starts = np.arange(0, len(min_sizes), _FANOUT)
            self.levels.append(
                (
                    np.maximum.reduceat(max_counts, starts),
                    np.minimum.reduceat(min_sizes, starts),
                )
            )

    def search(
        self, counts: np.ndarray, sizes: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, indexed set) pairs that pass the overlap bound, for all queries at once."""
        queries = np.arange(len(sizes))
        nodes = np.zeros(len(sizes), np.int64)
        for max_counts, min_sizes in reversed(self.levels):
            children = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            exists = children < len(min_sizes)
            queries = np.repeat(queries, _FANOUT)[exists]
            nodes = children[exists]
            max_overlap = np.minimum(counts[queries], max_counts[nodes]).sum(axis=1)
            is_candidate = is_similar(
                max_overlap, sizes[queries] + min_sizes[nodes], threshold_pct
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
        return queries, self.order[nodes]


def link_pages(pages: pa.Table, threshold_pct: int) -> pa.Table:
    """Link the ``indexed`` sets to similar non-indexed sets, or self-join them if all sets are indexed.

    Pairs are aggregated within the task. The result has one row per linked ``point``, with the ``root``
    of its connected component and the total ``weight`` of its neighbors as ``links``. Pairs that share
    an ``earlier`` block are handled by that block, and pairs in the same ``cluster`` are already counted.
    """
    is_indexed = pages["indexed"].to_numpy()
    sizes = pages["size"].to_numpy()
    counts = pc.list_flatten(pages["counts"]).to_numpy().reshape(len(pages), -1)
    entries = np.flatnonzero(is_indexed)
    probes = entries if is_indexed.all() else np.flatnonzero(~is_indexed)
    candidates = CountTree(counts[entries], sizes[entries]).search(
        counts[probes], sizes[probes], threshold_pct
    )
    pairs = np.stack([probes[candidates[0]], entries[candidates[1]]])
    if is_indexed.all():
        pairs = pairs[:, pairs[0] < pairs[1]]
    clusters = pages["cluster"].fill_null(-1).to_numpy()[pairs]
    pairs = pairs[:, (clusters[0] != clusters[1]) | (clusters[0] < 0)]
    pairs = pairs[:, _intersection_sizes(pages["earlier"], pairs) == 0]
    pairs = pairs[
        :,
        is_similar(
            _intersection_sizes(pages["shared"], pairs),
            sizes[pairs].sum(axis=0),
            threshold_pct,
        ),
    ]

    links = np.zeros(len(pages), np.int64)
    np.add.at(links, pairs.ravel(), pages["weight"].to_numpy()[pairs[::-1].ravel()])
    points = pages["point"].to_numpy()
    is_linked = links > 0
    roots = points[_find_roots(len(pages), pairs)]
    return pa.table(
        {
            "point": points[is_linked],
            "root": roots[is_linked],
            "links": links[is_linked],
        }
    )


def _bulk_load_order(counts: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Recursively split along the widest dimension into full subtrees to keep bounding boxes tight."""
    if len(indices) <= _FANOUT:
        return indices
    capacity = _FANOUT
    while capacity * _FANOUT < len(indices):
        capacity *= _FANOUT
    vectors = counts[indices]
    subtrees = np.split(
        indices[np.argsort(vectors[:, np.ptp(vectors, axis=0).argmax()])],
        range(capacity, len(indices), capacity),
    )
    return np.concatenate([_bulk_load_order(counts, subtree) for subtree in subtrees])


def _intersection_sizes(sets: pa.ChunkedArray, pairs: np.ndarray) -> np.ndarray:
    """Compute the exact intersection size of each pair of sets using bitmaps."""
    overlaps = np.zeros(pairs.shape[1], np.int64)
    elements = pc.list_flatten(sets)
    if not len(overlaps) or not len(elements):
        return overlaps
    codes = (
        elements.combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    words_per_set = codes.max() // 64 + 1
    bitmaps = np.zeros((len(sets), words_per_set), np.uint64)
    word_indices = pc.list_parent_indices(sets).to_numpy() * words_per_set + codes // 64
    np.add.at(
        bitmaps.ravel(), word_indices, np.uint64(1) << (codes % 64).view(np.uint64)
    )
    batch_size = max(1, _WORDS_PER_BATCH // words_per_set)
    for start in range(0, len(overlaps), batch_size):
        left, right = pairs[:, start : start + batch_size]
        overlaps[start : start + batch_size] = np.bitwise_count(
            bitmaps[left] & bitmaps[right]
        ).sum(axis=1)
    return overlaps


def _find_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
