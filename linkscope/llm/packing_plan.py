"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981). The input has one entry
per length and the output one entry per distinct configuration, so neither grows with the corpus.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once the sequence count is within this relative tolerance of the optimum.
_TOLERANCE = 1e-4
_PIVOTS_PER_SIZE = 40


class SequenceRun(NamedTuple):
    """A run of ``sequences`` sequences that share the same ordered piece ``lengths``."""

    sequences: int
    lengths: tuple[int, ...]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small: int
) -> list[SequenceRun]:
    """Return sequence runs that hold exactly the pieces in ``histogram``, a mapping of length to count.

    Pieces longer than ``small`` are rounded up within ``groups`` groups of equal cardinality. The
    configuration LP is solved for those few sizes, actual pieces replace the rounded ones, and all
    remaining pieces are packed using best-fit decreasing.
    """
    remaining = Counter(histogram)
    runs = (
        [SequenceRun(remaining.pop(capacity), (capacity,))]
        if remaining[capacity]
        else []
    )
    large_counts = Counter(
        {
            length: count
            for length, count in remaining.items()
            if length > small and count
        }
    )
    remaining -= large_counts
    if large_counts:
        for configuration in solve_configuration_lp(
            round_up_lengths(large_counts, groups), capacity
        ):
            runs += _fill_configuration(configuration, large_counts, capacity)
    return _pack_best_fit(runs, remaining + large_counts, capacity)


def round_up_lengths(histogram: Mapping[int, int], groups: int) -> Counter[int]:
    """Return the histogram with each piece rounded up to the maximum length in its group."""
    lengths = sorted(histogram, reverse=True)
    cumulative_counts = np.cumsum([histogram[length] for length in lengths]).tolist()
    group_size = -(-cumulative_counts[-1] // groups)
    rounded: Counter[int] = Counter()
    for start in range(0, cumulative_counts[-1], group_size):
        rounded[lengths[bisect_right(cumulative_counts, start)]] += min(
            group_size, cumulative_counts[-1] - start
        )
    return rounded


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[SequenceRun]:
    """Solve the configuration linear program and round the solution down to whole sequences.

    The simplex method starts with one configuration per size. Each iteration solves a knapsack problem
    at the current dual prices to generate the entering column (Gilmore and Gomory, 1961).
    """
    sizes = np.array(sorted(demand, reverse=True))
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    solution = inverse @ [demand[size] for size in sizes]
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        best_value, entering = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        if best_value <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        ratios = np.divide(
            solution, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-9
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        solution -= ratios[leaving] * direction
        basis[leaving], inverse[leaving], solution[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    runs = (
        SequenceRun(int(count + 1e-6), tuple(np.repeat(sizes, row).tolist()))
        for count, row in zip(solution, basis)
    )
    return sorted(
        (run for run in runs if run.sequences > 0),
        key=lambda run: run.lengths,
        reverse=True,
    )


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack for one sequence, returning the maximum value and the piece count per size."""
    best_values = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    # Capacities that differ by less than the smallest size are independent, so compute them together.
    for start in range(sizes[-1], capacity + 1, sizes[-1]):
        capacities = np.arange(start, min(start + sizes[-1], capacity + 1))
        residuals = capacities[:, None] - sizes
        candidates = np.where(residuals >= 0, best_values[residuals] + prices, 0)
        best_values[capacities], last_item[capacities] = candidates.max(
            axis=1, initial=0
        ), candidates.argmax(axis=1)
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_values[free_space] > 0:
        counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return best_values[capacity], counts


def _fill_configuration(
    configuration: SequenceRun, remaining: Counter[int], capacity: int
) -> Iterator[SequenceRun]:
    """Fill a configuration's slots with pieces, subtracting them from ``remaining`` in place.

    Each slot gets the longest piece that fits in the slot plus the slack left by rounding so far.
    This consolidates many unusable fragments into a few gaps that small pieces can fill.
    """
    unfilled = configuration.sequences
    while unfilled:
        available_lengths = sorted(
            length for length, count in remaining.items() if count
        )
        selected: Counter[int] = Counter()
        free_space = capacity - sum(configuration.lengths)
        for slot_size in configuration.lengths:
            free_space += slot_size
            if num_fitting := bisect_right(available_lengths, free_space):
                length = available_lengths[num_fitting - 1]
                free_space -= length
                selected[length] += 1
                if selected[length] == remaining[length]:
                    del available_lengths[num_fitting - 1]
        if not selected:
            return
        num_sequences = min(
            unfilled,
            *(remaining[length] // count for length, count in selected.items()),
        )
        remaining.subtract(
            {length: count * num_sequences for length, count in selected.items()}
        )
        unfilled -= num_sequences
        yield SequenceRun(num_sequences, tuple(selected.elements()))


def _pack_best_fit(
    runs: list[SequenceRun], remaining: Counter[int], capacity: int
) -> list[SequenceRun]:
    """Pack the remaining pieces using best-fit decreasing, one run of sequences at a time."""

    def get_free_space(run: SequenceRun) -> int:
        return capacity - sum(run.lengths)

    runs = sorted(runs, key=get_free_space)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(runs, length, key=get_free_space)
            fits_existing = best_fit_index < len(runs)
            run = runs.pop(best_fit_index) if fits_existing else SequenceRun(count, ())
            per_sequence = min(get_free_space(run) // length, count)
            num_sequences = min(run.sequences, count // per_sequence)
            count -= per_sequence * num_sequences
            insort(
                runs,
                SequenceRun(num_sequences, run.lengths + (length,) * per_sequence),
                key=get_free_space,
            )
            if fits_existing and num_sequences < run.sequences:
                insort(
                    runs,
                    SequenceRun(run.sequences - num_sequences, run.lengths),
                    key=get_free_space,
                )
    return runs
