"""MinHash sketches of texts, and per-task generation and verification of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkscope.llm.batches import (
    to_list_array,
    map_texts,
    mix64,
    group_offsets,
    positions_in_groups,
    get_utf8_buffers,
)
from linkscope.llm.shingles import compute_shingle_sets
from linkscope.operators.batches import columns_to_numpy, find_group_boundaries

# Maximum probability that a pair at the threshold shares no region, or fails the signature filter, respectively.
_TREE_FALSE_NEGATIVE_RATE = 1e-5
_FILTER_FALSE_NEGATIVE_RATE = 1e-8

_MAX_REGION_DEPTH = 8
_BYTES_PER_BATCH = 2**22


@dataclass(frozen=True)
class LSHForestConfig:
    """Settings for matching sets of ``words``-word shingles with a Jaccard similarity of at least ``percent``.

    Each of the ``trees`` sorts the sets by a different slice of their signatures. A branch extends up to
    ``extra_depth`` levels below its region, until it holds at most ``leaf_sets`` sets. A task compares
    two pages of about ``page_sets`` sets each. These last three settings affect only performance.
    """

    words: int = 5
    percent: int = 80
    trees: int = 32
    extra_depth: int = 16
    leaf_sets: int = 8
    page_sets: int = 512

    def __post_init__(self) -> None:
        if (
            min(
                self.words,
                self.trees,
                self.extra_depth,
                self.leaf_sets - 1,
                self.page_sets,
            )
            < 1
        ):
            raise ValueError(
                "a leaf must hold two sets, and the other sizes must be positive"
            )
        if (
            not 0 < self.percent <= 100
            or self.miss_chance(1) > _TREE_FALSE_NEGATIVE_RATE
        ):
            raise ValueError(
                f"{self.trees} trees cannot find the pairs with a similarity of {self.percent}%"
            )

    def miss_chance(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of length ``depth`` in any tree."""
        return (1 - (self.percent / 100) ** depth) ** self.trees

    @property
    def region_depth(self) -> int:
        """The longest prefix length that stays within the target false negative rate."""
        return max(
            depth
            for depth in range(1, _MAX_REGION_DEPTH + 1)
            if self.miss_chance(depth) <= _TREE_FALSE_NEGATIVE_RATE
        )

    @property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.trees * self.region_depth

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions, given the filter's target false negative rate."""
        threshold = self.percent / 100
        length = self.hashes
        probs = (
            math.comb(length, k) * threshold**k * (1 - threshold) ** (length - k)
            for k in range(length)
        )
        return sum(cdf <= _FILTER_FALSE_NEGATIVE_RATE for cdf in accumulate(probs))


def with_sketches(df: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Replace ``text`` with the ``size``, 128-bit ``digest`` and sketches of its shingle set.

    ``signature`` holds one byte per MinHash value. ``regions`` holds a hash of each tree's MinHash
    prefix. ``parity`` holds one parity bit per hash bucket, with at least ``2 * size`` buckets.
    """
    schema = "size BIGINT, digest STRUCT<tag: BIGINT, rest: BIGINT>, regions ARRAY<BIGINT>, signature BINARY, parity BINARY"
    return map_texts(
        df,
        lambda: lambda texts: _compute_sketches(
            compute_shingle_sets(texts, forest.words), forest
        ),
        schema,
    )


def leaf_pairs(
    regions: np.ndarray, labels: np.ndarray, max_leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of prefix neighbors. The input must be sorted by region and label.

    A set's leaf is the shallowest branch of its region that contains it and has at most ``max_leaf_size`` sets.
    Its neighbors are the other sets in that leaf and the two adjacent sets in the region.
    """
    prefix_lengths = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
        axis=1
    )
    # lcp[gap][i] is the longest common prefix length of labels i and i + gap, or -1 if their regions differ.
    lcp = {1: np.where(regions[1:] == regions[:-1], prefix_lengths, -1)}
    for gap in range(1, max_leaf_size):
        lcp[gap + 1] = np.minimum(lcp[gap][:-1], lcp[1][gap:])
    overflow_depths = lcp.pop(max_leaf_size)
    leaf_depths = np.zeros(len(regions), np.int64)
    for gap in range(max_leaf_size + 1):
        window = leaf_depths[gap : gap + len(overflow_depths)]
        np.maximum(window, overflow_depths + 1, out=window)
    left_by_gap = {
        gap: np.flatnonzero(lengths >= (leaf_depths[: len(lengths)] if gap > 1 else 0))
        for gap, lengths in lcp.items()
    }
    return np.concatenate(list(left_by_gap.values())), np.concatenate(
        [left + gap for gap, left in left_by_gap.items()]
    )


def prefix_neighbors(
    batch: pa.RecordBatch, forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the :func:`leaf_pairs` that could match as ``src``, ``dst`` (the smaller id) and signature ``agreement``."""
    nodes, regions, sizes = columns_to_numpy(batch, "node", "region", "size")
    pairs = leaf_pairs(regions, _to_byte_matrix(batch["label"]), forest.leaf_sets)
    left, right, agreement = _filter_candidate_pairs(
        *pairs, sizes, _to_byte_matrix(batch["signature"]), forest
    )
    endpoints = nodes[left], nodes[right]
    yield pa.record_batch(
        {
            "src": np.maximum(*endpoints),
            "dst": np.minimum(*endpoints),
            "agreement": agreement,
        }
    )


def crossing_sets(
    tiles: pa.RecordBatch, forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct ``node`` ids in ``tiles`` that have a candidate match in another component."""
    is_candidate = np.zeros(len(tiles), bool)
    for left, right in _cross_component_pairs(tiles, forest):
        is_candidate[left] = is_candidate[right] = True
    yield pa.record_batch({"node": tiles["node"].filter(is_candidate).unique()})


def crossing_links(
    tiles: pa.RecordBatch, forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Use union-find to yield a minimal set of (``src``, ``dst``) edges connecting components whose ``shingles`` match."""
    components, sizes = columns_to_numpy(tiles, "component", "size")
    shingles = tiles["shingles"].flatten().to_numpy()
    offsets = group_offsets(sizes)
    parents = {}

    def find_root(component: int) -> int:
        while component in parents:
            parents[component] = component = parents.get(
                parents[component], parents[component]
            )
        return component

    for left, right in _cross_component_pairs(tiles, forest):
        for *indices, left_component, right_component in np.stack(
            [left, right, components[left], components[right]], axis=1
        ).tolist():
            if (left_component := find_root(left_component)) != (
                right_component := find_root(right_component)
            ):
                left_set, right_set = (
                    shingles[offsets[i] : offsets[i + 1]] for i in indices
                )
                overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
                if 100 * overlap >= forest.percent * (
                    len(left_set) + len(right_set) - overlap
                ):
                    parents[max(left_component, right_component)] = min(
                        left_component, right_component
                    )
    yield pa.record_batch(
        {
            "src": pa.array(parents.keys(), pa.int64()),
            "dst": pa.array(parents.values(), pa.int64()),
        }
    )


def _cross_component_pairs(
    tiles: pa.RecordBatch, forest: LSHForestConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of the sets whose sketches allow a link between two components, a bounded number at a time.

    A tile holds the pages ``low`` and ``high`` of a ``region``, one after the other, or one page alone.
    """
    regions, low_pages, high_pages, pages = columns_to_numpy(
        tiles, "region", "low", "high", "page"
    )
    components, sizes = columns_to_numpy(tiles, "component", "size")
    signatures = _to_byte_matrix(tiles["signature"])
    tile_ends, page_ends = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            find_group_boundaries(regions, low_pages, high_pages),
            find_group_boundaries(regions, low_pages, high_pages, pages),
        )
    )
    right_starts = np.where(
        low_pages == high_pages, np.arange(len(tiles)) + 1, page_ends
    )
    pair_counts = tile_ends - right_starts
    for start, end in pairwise(
        find_group_boundaries(
            np.cumsum(pair_counts) * forest.hashes // _BYTES_PER_BATCH
        )
    ):
        left = np.repeat(np.arange(start, end), pair_counts[start:end])
        right = right_starts[left] + positions_in_groups(pair_counts[start:end])
        is_cross_component = components[left] != components[right]
        left, right, _ = _filter_candidate_pairs(
            left[is_cross_component],
            right[is_cross_component],
            sizes,
            signatures,
            forest,
        )
        min_diffs = _symmetric_difference_lower_bounds(
            left, right, tiles["parity"], _parity_words(sizes)
        )
        is_candidate = min_diffs * (100 + forest.percent) <= (
            sizes[left] + sizes[right]
        ) * (100 - forest.percent)
        yield left[is_candidate], right[is_candidate]


def _compute_sketches(sets: pa.ListArray, forest: LSHForestConfig) -> list:
    shingles = sets.values.to_numpy().view(np.uint64)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = group_offsets(sizes)
    digest_parts = [
        np.diff(group_offsets(values.view(np.int64))[offsets])
        for values in (shingles, mix64(~shingles))
    ]
    minhashes = _compute_minhashes(shingles, sizes, forest.hashes)
    regions = mix64(np.arange(1, forest.trees + 1, dtype=np.uint64))
    for level in range(forest.region_depth):
        regions = mix64(regions + minhashes[:, level :: forest.region_depth])
    num_bits = 64 * _parity_words(sizes)
    buckets = np.repeat(group_offsets(num_bits)[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(num_bits - 1, sizes)
    )
    parities = np.packbits(
        np.bincount(buckets, minlength=num_bits.sum()).astype(np.uint8) & 1
    )
    return [
        sizes,
        pa.StructArray.from_arrays(digest_parts, ["tag", "rest"]),
        to_list_array(
            regions.ravel().view(np.int64), np.full(len(sizes), forest.trees)
        ),
        _to_binary_array(
            mix64(minhashes).astype(np.uint8).ravel(),
            np.full(len(sizes), forest.hashes),
        ),
        _to_binary_array(parities, num_bits // 8),
    ]


def _compute_minhashes(
    shingles: np.ndarray, sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a row of MinHash values per set. Both halves of a shingle hash are random, so mixing them gives new hashes."""
    low = shingles.astype(np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    nonempty = np.flatnonzero(sizes)
    starts = group_offsets(sizes)[nonempty]
    values = np.empty_like(low)
    minhashes = np.zeros((len(sizes), num_hashes), np.uint64)
    for i, multiplier in enumerate(
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32)
    ):
        np.add(np.multiply(low, multiplier, out=values), high, out=values)
        minhashes[nonempty, i] = np.minimum.reduceat(values, starts)
    return minhashes


def _parity_words(sizes: np.ndarray) -> np.ndarray:
    """Return parity sketch lengths in 64-bit words, as powers of two so longer sketches XOR-fold to shorter ones."""
    return 1 << np.ceil(np.log2(np.maximum(sizes / 32, 1))).astype(np.int64)


def _filter_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    sizes: np.ndarray,
    signatures: np.ndarray,
    forest: LSHForestConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that pass the size and signature filters, with their counts of matching signature positions."""
    pair_sizes = sizes[left], sizes[right]
    size_mask = 100 * np.minimum(*pair_sizes) >= forest.percent * np.maximum(
        *pair_sizes
    )
    left, right = left[size_mask], right[size_mask]
    agreement = (signatures.take(left, axis=0) == signatures.take(right, axis=0)).sum(
        axis=1, dtype=np.int32
    )
    signature_mask = agreement >= forest.least_agreement
    return left[signature_mask], right[signature_mask], agreement[signature_mask]


def _symmetric_difference_lower_bounds(
    left: np.ndarray, right: np.ndarray, parities: pa.Array, num_words: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each pair's symmetric difference size. Each differing parity bit implies an unshared shingle."""
    lower_bounds = np.zeros(len(left), np.int64)
    widths = np.minimum(num_words[left], num_words[right])
    for width in np.unique(widths):
        pair_indices = np.flatnonzero(widths == width)
        for batch in np.array_split(
            pair_indices,
            min(
                len(pair_indices), 1 + 8 * width * len(pair_indices) // _BYTES_PER_BATCH
            ),
        ):
            set_indices, (left_rows, right_rows) = np.unique(
                [left[batch], right[batch]], return_inverse=True
            )
            sketches = (
                np.frombuffer(parities[i].as_py(), np.uint64) for i in set_indices
            )
            folded = np.stack(
                [
                    np.bitwise_xor.reduce(sketch.reshape(-1, width))
                    for sketch in sketches
                ]
            )
            lower_bounds[batch] = np.bitwise_count(
                folded[left_rows] ^ folded[right_rows]
            ).sum(axis=1)
    return lower_bounds


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = group_offsets(lengths).astype(np.int32), data
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return get_utf8_buffers(values.cast(pa.binary()).view(pa.string()))[0].reshape(
        len(values), -1
    )
