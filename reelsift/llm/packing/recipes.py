"""Plan which piece lengths to pack together, and how often, using only a length histogram.

Implements the non-negative least squares packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Its cost depends on the window size, not the number of pieces.
"""

from collections import Counter, defaultdict

import numpy as np

from reelsift.functions.arrays import concat_ranges
from reelsift.functions.hashing import seeded_generator
from reelsift.schema import SEED

# Maps a combination of piece lengths to the number of sequences that use it.
Recipes = Counter[tuple[int, ...]]

_SOLVER_SWEEPS = 60
_STEPS_PER_SWEEP = 100
# Convergence tolerance, in pieces. Smaller gains are lost to rounding.
_MIN_GAIN = 0.05


def plan_recipes(histogram: np.ndarray, depth: int) -> Recipes:
    """Return recipes that use every piece exactly once. ``histogram[n]`` counts length-n pieces, up to the window."""
    combinations = find_exact_combinations(histogram, depth)
    repeats = solve_repeats(combinations, histogram)
    recipes, remaining = Recipes(), histogram.tolist()
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        lengths = tuple(length for length in combinations[i].tolist() if length)
        # Cap the rounded count so it never uses more pieces than remain.
        recipes[lengths] = min(
            round(repeats[i]), *(remaining[n] // lengths.count(n) for n in lengths)
        )
        for length in lengths:
            remaining[length] -= recipes[lengths]
    return recipes + pack_greedily(remaining)


def find_exact_combinations(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return all combinations of up to ``depth`` observed lengths that exactly fill the window.

    Each combination is sorted in descending order and zero-padded.
    """
    window = len(histogram) - 1
    lengths = np.union1d([0], np.flatnonzero(histogram))
    combinations = np.empty((1, 0), np.int64)
    max_lengths = np.array([window])
    for remaining_depth in range(depth, 0, -1):
        capacity = window - combinations.sum(axis=1)
        # The next length must fit, and leave no more capacity than the shorter lengths after it can fill.
        start_idx = np.searchsorted(lengths, capacity / remaining_depth)
        counts = np.maximum(
            np.searchsorted(lengths, np.minimum(capacity, max_lengths), "right")
            - start_idx,
            0,
        )
        max_lengths = lengths[concat_ranges(start_idx, counts)]
        combinations = np.column_stack(
            [np.repeat(combinations, counts, axis=0), max_lengths]
        )
    return combinations


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """The non-negative repeat counts whose pieces come closest to the histogram in squared error.

    Each sweep admits some combinations that would lower the error, takes accelerated projected gradient
    steps on the admitted ones, and lets go of those at zero. That keeps the solution sparse, so little is
    lost in rounding. Whatever error remains only leaves more pieces to the greedy step.
    """
    repeats = np.zeros(len(combinations))
    rng = seeded_generator(SEED, "packing")
    length_matrix = np.ascontiguousarray(combinations.T)
    for _ in range(_SOLVER_SWEEPS):
        gains = _negative_gradient(length_matrix, repeats, histogram)
        if np.where(repeats > 0, np.abs(gains), gains).max(initial=0) < _MIN_GAIN:
            break
        # Randomize the selection, since the highest-gain combinations all share the same few lengths.
        priorities = np.where(repeats > 0, 0, gains * rng.random(len(gains)) ** 8)
        candidates = np.argsort(-priorities)[: len(histogram) // 2]
        active = np.union1d(
            np.flatnonzero(repeats), candidates[priorities[candidates] > 0]
        )
        repeats[active] = _run_gradient_descent(
            np.ascontiguousarray(length_matrix[:, active]), repeats[active], histogram
        )
    return repeats


def pack_greedily(histogram: list[int]) -> Recipes:
    """Pack pieces with best-fit decreasing bin packing, updating identical bins (sequences) in bulk."""
    window = len(histogram) - 1
    bins_by_capacity: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(window, 0, -1):
        count = histogram[length]
        while count:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if bins_by_capacity[capacity]
                ),
                window,
            )
            lengths, num_bins = (
                bins_by_capacity[capacity].pop() if capacity < window else ((), count)
            )
            per_bin = min(capacity // length, count)
            num_filled = min(num_bins, count // per_bin)
            if lengths and num_filled < num_bins:
                bins_by_capacity[capacity].append((lengths, num_bins - num_filled))
            bins_by_capacity[capacity - per_bin * length].append(
                (lengths + (length,) * per_bin, num_filled)
            )
            count -= per_bin * num_filled
    recipes = Recipes()
    for bin_groups in bins_by_capacity.values():
        for lengths, num_bins in bin_groups:
            recipes[lengths] += num_bins
    return recipes


def _count_used_pieces(
    length_matrix: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    used = sum(np.bincount(lengths, repeats, size) for lengths in length_matrix)
    used[0] = 0
    return used


def _negative_gradient(
    length_matrix: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the negative gradient: for each combination, the unused piece counts summed over its lengths."""
    return (histogram - _count_used_pieces(length_matrix, repeats, len(histogram)))[
        length_matrix
    ].sum(axis=0)


def _run_gradient_descent(
    length_matrix: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    # The row sums of the Gram matrix bound the curvature, giving a safe step size for each combination.
    curvature = _count_used_pieces(
        length_matrix, np.ones(len(repeats)), len(histogram)
    )[length_matrix].sum(axis=0)
    lookahead = repeats
    for step in range(_STEPS_PER_SWEEP):
        updated = np.maximum(
            lookahead
            + _negative_gradient(length_matrix, lookahead, histogram) / curvature,
            0,
        )
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats
