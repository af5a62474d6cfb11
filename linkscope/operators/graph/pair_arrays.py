"""In-memory implementation of the six steps of a propagation iteration, on one task's bounded part of a graph."""

from time import perf_counter_ns

import numpy as np
import pyarrow.compute as pc

from linkscope.operators.batches import find_group_boundaries

# Equal-length column arrays: the two endpoints of each pair, followed by copy counts or other values.
Pairs = tuple[np.ndarray, ...]

MAX_NODE_ID = np.iinfo(np.int64).max


class StepMetrics:
    """Collects counts and timings of consecutive steps on one graph. ``ahead`` is the relative iteration number."""

    def __init__(self, ahead: int = 1) -> None:
        self.readings: list[tuple[int, str, int, int, int]] = []
        self._ahead = ahead
        self._since = perf_counter_ns()

    def lap(self, command: str, num_rows: int, new_pair_count: int = 0) -> None:
        """Record a step that output ``num_rows`` rows, including ``new_pair_count`` new pairs, and reset the timer."""
        self.readings.append(
            (
                self._ahead,
                command,
                int(new_pair_count),
                int(num_rows),
                perf_counter_ns() - self._since,
            )
        )
        self._since = perf_counter_ns()


def symmetrize_pairs(
    metrics: StepMetrics, src: np.ndarray, dst: np.ndarray, copies: np.ndarray
) -> Pairs:
    """Return (node, neighbor, copies) arrays containing each pair in both directions."""
    pairs = (
        np.concatenate([src, dst]),
        np.concatenate([dst, src]),
        np.concatenate([copies, copies]),
    )
    metrics.lap("it_map", pairs[2].sum())
    return pairs


def propagate_pairs(
    metrics: StepMetrics, *columns: np.ndarray, reducer: str, merge: bool
) -> Pairs:
    """Return the pairs emitted by each node, with their counts of new copies.

    ``columns`` are the nodes, neighbors, copies and candidate minima. A row's candidate is the node's
    precomputed minimum neighbor if the node is a hub, and the row's own neighbor otherwise.
    """
    nodes, neighbors, copies, min_candidates = columns
    if reducer == "min":
        group_ids = pc.dictionary_encode(nodes).indices.to_numpy()
    else:
        order = (
            argsort_by_keys(nodes, neighbors)
            if reducer == "sorted"
            else argsort_by_keys(nodes)
        )
        nodes, neighbors, copies, min_candidates = (column[order] for column in columns)
        bounds = find_group_boundaries(nodes)
        group_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Count a hub only in the bucket that contains its minimum neighbor.
    metrics.lap(
        "it_groupby",
        np.count_nonzero(np.bincount(group_ids[neighbors == min_candidates])),
    )

    if reducer == "min":
        group_minima = np.full(group_ids.max() + 1, MAX_NODE_ID)
        np.minimum.at(group_minima, group_ids, min_candidates)
    else:
        group_minima = (
            min_candidates[bounds[:-1]]
            if reducer == "sorted"
            else np.minimum.reduceat(min_candidates, bounds[:-1])
        )
    min_neighbors = group_minima[group_ids]
    is_min_neighbor = neighbors == min_neighbors
    emits = min_neighbors < nodes
    min_indices, new_indices = (
        np.flatnonzero(emits & mask)
        for mask in (is_min_neighbor, copies > is_min_neighbor)
    )
    pairs = (
        np.concatenate([nodes[min_indices], neighbors[new_indices]]),
        np.concatenate([min_neighbors[min_indices], min_neighbors[new_indices]]),
        np.concatenate(
            [
                np.zeros_like(min_indices),
                copies[new_indices] - is_min_neighbor[new_indices],
            ]
        ),
    )
    new_pair_count = pairs[2].sum()
    metrics.lap("it_reduce", len(min_indices) + new_pair_count, new_pair_count)

    if merge:
        pairs = _merge_duplicates(*_sort_and_group_pairs(*pairs))
    metrics.lap("ded_map", len(min_indices) + pairs[2].sum())
    return pairs


def dedup_pair_arrays(metrics: StepMetrics, *pairs: np.ndarray) -> Pairs:
    """Sort and deduplicate pairs, summing the new copies of each."""
    sorted_pairs, group_starts = _sort_and_group_pairs(*pairs)
    metrics.lap("ded_groupby", len(group_starts))
    distinct_pairs = _merge_duplicates(sorted_pairs, group_starts)
    metrics.lap("ded_reduce", len(distinct_pairs[0]))
    return distinct_pairs


def argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by 64-bit ``keys``, with the first key as the primary one.

    NumPy's sort is much faster than its argsort, so this runs a radix sort that packs each chunk of a
    key's bits above the row index and sorts the packed values.
    """
    num_rows = len(keys[0])
    if num_rows < 256:
        return np.lexsort(keys[::-1])
    index_bits = num_rows.bit_length()
    indices = np.arange(num_rows, dtype=np.uint64)
    order = None
    for key in reversed(keys):
        key_offsets = (key - key.min()).view(np.uint64)
        for shift in range(
            0, max(int(key_offsets.max()).bit_length(), 1), 64 - index_bits
        ):
            packed = (
                key_offsets if order is None else key_offsets[order]
            ) >> shift << index_bits | indices
            packed.sort()
            permutation = packed.view(np.int64) & (2**index_bits - 1)
            order = permutation if order is None else order[permutation]
    return order


def _sort_and_group_pairs(
    src: np.ndarray, dst: np.ndarray, copies: np.ndarray
) -> tuple[Pairs, np.ndarray]:
    order = argsort_by_keys(src, dst)
    sorted_pairs = src[order], dst[order], copies[order]
    return sorted_pairs, find_group_boundaries(*sorted_pairs[:2])[:-1]


def _merge_duplicates(sorted_pairs: Pairs, group_starts: np.ndarray) -> Pairs:
    src, dst, copies = sorted_pairs
    return src[group_starts], dst[group_starts], np.add.reduceat(copies, group_starts)
