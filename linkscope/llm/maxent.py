"""Per-task scoring and training of a hashed maximum-entropy language model on token batches.

Tokens are predicted with a hierarchical softmax. The ranked vocabulary is recursively split into 16
classes of roughly equal frequency until only single words remain. The tree therefore grows with the
vocabulary, and frequent words have short paths. Each level is a softmax whose logits are the log
unigram probability plus one weight row per context feature. Each (context, class) pair is hashed
into a table of these rows, as in Mikolov et al., "Strategies for training large scale neural network
language models" (2011). The model is normalized over any vocabulary and reduces to the unigram
model when all weights are zero.

A class is a range of ranks, and its split is derived from the count histogram. The tree is never materialized.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np

from linkscope.llm.batches import mix64, group_offsets
from linkscope.operators.batches import find_group_boundaries

# Branching factor: the number of children per class.
WIDTH = 16

# Quantization step and maximum magnitude of the 8-bit weights. Softmax cannot overflow in this range.
WEIGHT_UNIT = 1 / 8
_MAX_WEIGHT_UNITS = 64

_CACHE_LINE_BYTES = 64

# Large enough to amortize the overhead of roughly fifty NumPy calls per tree level.
_TOKENS_PER_BATCH = 8192

# Number of token blocks whose outcomes are sorted together. Bounds memory usage.
_BLOCKS_PER_SORT = 64

# Number of table rows updated at a time, small enough to stay in the CPU cache.
_ROWS_PER_BATCH = 2048

# Number of ranks with precomputed counts. A direct lookup is faster than searching the histogram.
_LOOKUP_TABLE_RANKS = 2**16

# Minimum number of rows a class hashes its contexts into. Rare classes share rows with their neighbors.
_MIN_ROWS = 2048


# A feature is defined by the distances of its context words before the target token.
Feature = tuple[int, ...]

# Ascending indices into the flattened weight table, and the observed count for each.
Outcomes = tuple[np.ndarray, np.ndarray]

# Bigram, trigram, skip-1 bigram and skip-2 bigram contexts.
FEATURES = ((1,), (1, 2), (2,), (3,))


class TreeDecisions(NamedTuple):
    """Decisions at one tree level for the tokens at indices ``places``, with their weight ``rows`` per feature.

    ``targets`` holds each token's child index. ``classes`` indexes rows of ``priors``; a single entry is broadcast.
    """

    places: np.ndarray
    rows: np.ndarray
    targets: np.ndarray
    classes: np.ndarray
    priors: np.ndarray


def build_context_windows(
    ranks: np.ndarray, text_lengths: np.ndarray, context_size: int
) -> np.ndarray:
    """Return a matrix with the tokens' frequency ``ranks`` in row 0 and the ranks ``d`` tokens earlier in row ``d``.

    Each training word has a unique rank. The next rank means out-of-vocabulary, and -1 pads the start of a text.
    """
    windows = np.empty((context_size + 1, len(ranks)), ranks.dtype)
    text_starts = group_offsets(text_lengths)[:-1][text_lengths > 0]
    windows[0] = ranks
    for prev_row, row in zip(windows, windows[1:]):
        row[1:] = prev_row[:-1]
        row[text_starts] = -1
    return windows


def argsort_high_bits(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort unsigned 64-bit ``keys`` by their high bits.

    NumPy's sort is much faster than argsort, so the indices are packed into the low bits.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & index_mask).view(np.int64)


class Unigrams:
    """Add-one smoothed counts by rank, built from distinct descending ``counts`` and the number of ``words`` with each."""

    def __init__(self, counts: np.ndarray, words: np.ndarray):
        words = np.append(words, 1)
        self._masses = np.append(counts, 0) + 1
        self._starts = group_offsets(words)
        self._totals = group_offsets(self._masses * words)
        self.unknown, self.mass = int(self._starts[-2]), int(self._totals[-1])

    def masses(self, ranks: np.ndarray) -> np.ndarray:
        """Return the smoothed count for each rank."""
        masses = self._listed_masses.take(ranks, mode="clip")
        rare = np.flatnonzero(ranks >= _LOOKUP_TABLE_RANKS)
        masses[rare] = self._masses[self._groups(ranks[rare])]
        return masses

    def count_above(self, threshold: float) -> int:
        """Count the ranks whose smoothed count exceeds ``threshold``. These are always the leading ranks."""
        return int(self._starts[np.count_nonzero(self._masses > threshold)])

    def mass_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of the smoothed counts at each rank."""
        return np.interp(ranks, self._starts, self._totals)

    def split(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split rank ranges and return the child boundaries and each child's share of its parent's mass.

        Children are nonempty, except for the trailing ones when a range has fewer than ``WIDTH`` words.
        """
        # In most ranges all words have the same count, so the split depends only on the range size.
        sizes = ends - starts
        is_uniform = ends <= self._starts[self._groups(starts) + 1]
        unique_sizes, size_indices = np.unique(
            np.where(is_uniform, sizes, 1), return_inverse=True
        )
        offsets = np.minimum(
            np.maximum(unique_sizes, WIDTH)[:, None] * np.arange(WIDTH + 1) // WIDTH,
            unique_sizes[:, None],
        )
        bounds = offsets.take(size_indices, axis=0) + starts[:, None]
        shares = (
            (np.diff(offsets) / unique_sizes[:, None])
            .astype(np.float32)
            .take(size_indices, axis=0)
        )
        nonuniform = np.flatnonzero(~is_uniform)
        bounds[nonuniform], shares[nonuniform] = self._split_by_mass(
            starts[nonuniform], ends[nonuniform]
        )
        return bounds, shares

    @cached_property
    def _listed_masses(self) -> np.ndarray:
        return self._masses[
            self._groups(np.arange(min(_LOOKUP_TABLE_RANKS, self.unknown + 1)))
        ]

    def _groups(self, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, ranks, "right") - 1

    def _split_by_mass(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        split_indices = np.arange(WIDTH + 1)
        low = self.mass_before(starts)[:, None]
        high = self.mass_before(ends)[:, None]
        quantiles = np.rint(
            np.interp(
                low + (high - low) * (split_indices / WIDTH), self._totals, self._starts
            )
        ).astype(np.int64)
        bounds = np.minimum(
            np.maximum.accumulate(quantiles - split_indices, axis=1) + split_indices,
            ends[:, None],
        )
        return bounds, (np.diff(self.mass_before(bounds)) / (high - low)).astype(
            np.float32
        )


class HierarchicalSoftmax:
    """Hierarchical softmax over the vocabulary, defined by unigram counts and a weight table.

    Weights are quantized to 8 bits, so the table stays in the CPU cache and exponentials can be precomputed.
    """

    def __init__(
        self, unigrams: Unigrams, weights: np.ndarray, features: tuple[Feature, ...]
    ):
        self.unigrams = unigrams
        self.weights = weights
        self.features = features
        self._most = _MAX_WEIGHT_UNITS * len(features)
        self._exponentials = _build_exp_pair_table(self._most)

    def gains(self, windows: np.ndarray) -> np.ndarray:
        """Return each token's log10 likelihood ratio over the unigram model, given :func:`build_context_windows` output."""
        order = argsort_high_bits(windows[0].astype(np.uint64) << np.uint64(32))
        gains = np.empty(windows.shape[1])
        gains[order] = self.gains_of(
            self.choices(windows.take(order, axis=1)), len(order)
        )
        return gains

    def gains_of(
        self, decisions: Iterable[TreeDecisions], num_tokens: int
    ) -> np.ndarray:
        """Compute :meth:`gains` from the output of :meth:`choices` for ``num_tokens`` tokens."""
        ratios = np.ones(num_tokens)
        for positions, rows, targets, classes, priors in decisions:
            factors, normalizers = self._factors(
                rows, priors.take(classes, axis=0, mode="wrap")
            )
            target_factors = factors.take(
                np.arange(0, factors.size, WIDTH) + targets, mode="wrap"
            )
            np.multiply.at(
                ratios, positions, (target_factors / normalizers).astype(ratios.dtype)
            )
        return np.log10(ratios)

    def add_gradient(
        self,
        windows: np.ndarray,
        sample_counts: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate each weight's ``observed`` and ``expected`` outcome counts in place.

        Both are float32 tables. Their difference is the gradient of the log-likelihood weighted by ``sample_counts``.
        """
        order = np.argsort(windows[0])
        for cells, counts in self.add_expected(
            self.choices(windows.take(order, axis=1)), sample_counts[order], expected
        ):
            np.add.at(observed.reshape(-1), cells, counts)

    def add_expected(
        self,
        decisions: Iterable[TreeDecisions],
        sample_counts: np.ndarray,
        expected: np.ndarray,
    ) -> list[Outcomes]:
        """Like :meth:`add_gradient`, but take the output of :meth:`choices` and return sparse observed counts."""
        blocks = self._outcomes(decisions, sample_counts.astype(np.float32), expected)
        return [
            outcomes
            for batch in batched(blocks, _BLOCKS_PER_SORT)
            for outcomes in _sort_outcomes_by_cell(batch)
        ]

    def choices(self, windows: np.ndarray) -> Iterator[TreeDecisions]:
        """Yield the tree decisions for :func:`build_context_windows` output, level by level. Independent of the weights.

        ``windows`` must be sorted by rank, so that the tokens of a class are contiguous and it is split only once.
        """
        positions = np.arange(windows.shape[1], dtype=np.int32)
        contexts = self._contexts(windows)
        run_bounds = find_group_boundaries(windows[0])
        words, run_lengths = windows[0, run_bounds[:-1]], np.diff(run_bounds)
        starts, ends = np.zeros(len(words), np.int64), np.full(
            len(words), self.unigrams.unknown + 1
        )
        while (is_internal := ends - starts > 1).any():
            if not is_internal.all():
                active = np.flatnonzero(np.repeat(is_internal, run_lengths))
                positions = positions.take(active)
                contexts = contexts.take(active, axis=1, mode="wrap")
                words, run_lengths, starts, ends = (
                    values[is_internal] for values in (words, run_lengths, starts, ends)
                )
            is_class_start = np.diff(starts, prepend=-1) > 0
            classes = np.cumsum(is_class_start) - 1
            ranges = starts[is_class_start], ends[is_class_start]
            (bounds, priors), regions = self.unigrams.split(*ranges), self._regions(
                *ranges
            )
            targets = (
                np.searchsorted(bounds.ravel(), words, "right")
                - 1
                - classes * (WIDTH + 1)
            )
            starts, ends = bounds[classes, targets], bounds[classes, targets + 1]
            classes = classes.astype(np.int32).repeat(run_lengths)
            targets = targets.astype(np.uint8).repeat(run_lengths)
            for start in range(0, len(positions), _TOKENS_PER_BATCH):
                batch = slice(start, start + _TOKENS_PER_BATCH)
                batch_classes = classes[batch]
                # Near the root a whole batch falls in one class, so its region and priors can be broadcast.
                batch_classes = (
                    batch_classes[:1]
                    if batch_classes[0] == batch_classes[-1]
                    else batch_classes
                )
                rows = self._rows(
                    contexts[:, batch],
                    *regions.take(batch_classes, axis=1, mode="wrap"),
                )
                yield TreeDecisions(
                    positions[batch], rows, targets[batch], batch_classes, priors
                )

    def _outcomes(
        self,
        decisions: Iterable[TreeDecisions],
        sample_counts: np.ndarray,
        expected: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Accumulate ``expected`` block by block, yielding the observed cells per feature and the count per token."""
        # Viewing the floats as complex numbers adds two adjacent columns in one operation.
        column_pairs = list(expected.view(np.complex64).T)
        index_dtype = np.min_scalar_type(expected.size)
        for positions, rows, targets, classes, class_priors in decisions:
            priors = class_priors.take(classes, axis=0, mode="wrap")
            rows_int64 = rows.astype(np.int64)
            (probs, normalizers), counts = self._factors(
                rows_int64, priors
            ), sample_counts.take(positions, mode="wrap")
            probs *= priors
            probs *= (counts / normalizers)[:, None]
            batches = [
                slice(start, start + _ROWS_PER_BATCH)
                for start in range(0, len(counts), _ROWS_PER_BATCH)
            ]
            columns = [
                list(probs[batch].view(np.complex64).T.copy()) for batch in batches
            ]
            for feature_rows in rows_int64:
                for batch, batch_columns in zip(batches, columns):
                    batch_rows = feature_rows[batch]
                    for column_pair, values in zip(column_pairs, batch_columns):
                        np.add.at(column_pair, batch_rows, values)
            yield rows.astype(index_dtype, copy=False) * WIDTH + targets, counts

    def _contexts(self, windows: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the context words for each feature and token."""
        contexts = []
        for feature_id, distances in enumerate(self.features, 1):
            context = mix64(np.array([feature_id], np.uint64))
            for distance in distances:
                context = mix64(context + windows[distance].astype(np.uint64))
            contexts.append(context)
        return np.stack(contexts)

    def _regions(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each class's odd hash salt and the row offset and size of its region in the weight table.

        Regions are proportional to class mass. This balances the load across rows and gives good
        cache locality when tokens are processed in rank order.
        """
        num_rows = len(self.weights)
        low, high = (
            self.unigrams.mass_before(ranks) * (num_rows / self.unigrams.mass)
            for ranks in (starts, ends)
        )
        salts = mix64((starts << 32 | ends).view(np.uint64)) | np.uint64(1)
        return np.stack(
            [
                salts,
                low.astype(np.uint64),
                np.maximum(high - low, _MIN_ROWS).astype(np.uint64),
            ]
        )

    def _rows(
        self,
        contexts: np.ndarray,
        salts: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Hash each context to a row in its class's region. Salting keeps collisions from repeating across classes."""
        shift = np.uint64(32)
        rows = contexts * salts
        rows >>= shift
        rows *= sizes
        rows >>= shift
        rows += offsets
        return rows.astype(np.uint32) & np.uint32(len(self.weights) - 1)

    def _factors(
        self, rows: np.ndarray, priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exponentiated weight sums that scale the priors, and each token's softmax normalizer."""
        # Indices are always in range; "wrap" is just NumPy's cheapest bounds-handling mode.
        logits = self.weights.take(rows, axis=0, mode="wrap").sum(
            axis=0, dtype=np.int16, initial=self._most
        )
        # Combine two adjacent logits into one index to fetch both exponentials in a single lookup.
        pair_indices = logits.view("<u4")
        pair_indices -= (pair_indices >> 16) * (2**16 - len(self._exponentials))
        factors = self._exponentials.take(pair_indices, mode="wrap").view(np.float32)
        return factors, np.einsum("nk,nk->n", factors, priors)


class Trainer:
    """Gradient optimizer that scales each weight's update by its accumulated curvature."""

    def __init__(
        self, model: HierarchicalSoftmax, learning_rate: float, damping: float
    ):
        # A step's curvature is the mean of the observed and expected counts. A token's features are updated together,
        # so the current step counts it once per feature. Curvature is stored in units that make this a plain sum.
        self.softmaxes = model
        curvature_unit = len(model.features) / 2
        self._scale = learning_rate / curvature_unit / WEIGHT_UNIT
        self._lasting = 1 / len(model.features)
        self._curvature, self._expected = (
            _aligned_zeros(len(model.weights)) for _ in range(2)
        )
        self._curvature.fill(damping / curvature_unit)

    def step(self, windows: np.ndarray, sample_counts: np.ndarray) -> None:
        """Take one quantized gradient step on :func:`build_context_windows` output, weighted by ``sample_counts``."""
        order = np.argsort(windows[0])
        self.follow(
            self.softmaxes.choices(windows.take(order, axis=1)), sample_counts[order]
        )

    def follow(
        self, decisions: Iterable[TreeDecisions], sample_counts: np.ndarray
    ) -> None:
        """Like :meth:`step`, but take the output of :meth:`HierarchicalSoftmax.choices`."""
        outcomes = self.softmaxes.add_expected(decisions, sample_counts, self._expected)
        block_shape = min(len(self._curvature), _ROWS_PER_BATCH), WIDTH
        tables = [
            table.reshape(-1, *block_shape)
            for table in (self.softmaxes.weights, self._curvature, self._expected)
        ]
        # Updates are bounded by the scale, so at typical learning rates even the unclipped sum fits in a byte.
        upper = np.full(
            block_shape,
            _MAX_WEIGHT_UNITS,
            np.min_scalar_type(-_MAX_WEIGHT_UNITS - int(abs(self._scale)) - 2),
        )
        lower, delta = -upper, _aligned_zeros(len(upper))
        for weights, curvature, expected, observed in zip(
            *tables, _count_outcomes(outcomes, len(tables[0]), len(upper))
        ):
            np.subtract(observed, expected, out=delta)
            observed += expected
            delta /= np.add(curvature, observed, out=expected)
            expected.view(np.uint8).fill(0)
            observed *= self._lasting
            curvature += observed
            delta *= self._scale
            updated = np.rint(delta, out=delta).astype(upper.dtype)
            updated += weights
            np.maximum(np.minimum(updated, upper, out=updated), lower, out=weights)


def _sort_outcomes_by_cell(
    blocks: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[Outcomes, Outcomes]:
    """Return sorted outcomes separately for each token's first occurrence and for its repeats.

    Most tokens occur once, so their cells can be sorted without an accompanying count array.
    """
    sorted_cells = np.concatenate([cells.ravel() for cells, _ in blocks])
    sorted_cells.sort()
    repeat_cells = np.concatenate(
        [cells.compress(counts != 1, axis=1) for cells, counts in blocks], axis=1
    )
    extra_counts = np.concatenate([counts[counts != 1] - 1 for _, counts in blocks])
    order = repeat_cells.argsort(axis=None)
    return (sorted_cells, np.broadcast_to(np.float32(1), len(sorted_cells))), (
        repeat_cells.take(order),
        extra_counts.take(order, mode="wrap"),
    )


def _count_outcomes(
    outcomes: list[Outcomes], num_blocks: int, block_rows: int
) -> Iterator[np.ndarray]:
    """Yield dense observed counts in blocks of ``block_rows`` rows. Each block overwrites the same buffer."""
    table = _aligned_zeros(block_rows)
    offsets = np.arange(num_blocks + 1) * block_rows * WIDTH
    bounds = [
        cells.searchsorted(offsets.astype(cells.dtype)).tolist()
        for cells, _ in outcomes
    ]
    for block in range(num_blocks):
        table.view(np.uint8).fill(0)
        for (cells, counts), starts in zip(outcomes, bounds):
            block_slice = slice(starts[block], starts[block + 1])
            np.add.at(
                table.reshape(-1),
                np.subtract(cells[block_slice], offsets[block], dtype=np.int64),
                counts[block_slice],
            )
        yield table


@cache
def _build_exp_pair_table(most: int) -> np.ndarray:
    """Build a table of packed exponential pairs for quantized logits in ``[-most, most]``, indexed by (second, first)."""
    exponentials = np.exp(WEIGHT_UNIT * np.arange(-most, most + 1)).astype(np.float32)
    return np.stack(np.meshgrid(exponentials, exponentials), axis=-1).view(np.uint64)[
        ..., 0
    ]


def _aligned_zeros(num_rows: int) -> np.ndarray:
    """Allocate a zeroed float32 table with cache-line-aligned rows."""
    buffer = np.zeros(num_rows * WIDTH + _CACHE_LINE_BYTES, np.float32)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    return buffer[offset : offset + num_rows * WIDTH].reshape(num_rows, WIDTH)
