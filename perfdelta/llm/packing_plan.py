"""Plan sequence packing from the chunk length histogram alone.

This is histogram packing by non-negative least squares (Krell et al., 2021). A *pattern* is one, two
or three lengths that fill a sequence exactly. Pattern repeat counts are fitted to the histogram and
rounded, and the remaining chunks are packed with best-fit decreasing. Time and memory depend on the
sequence length and not on the corpus size.
"""

from bisect import bisect_left, insort

import numpy as np

PackingPlan = list[tuple[dict[int, int], int]]
"""Pairs of a sequence layout (chunk length to chunk count) and the number of sequences that use it."""

PATTERN_DEPTH = 3

_PRICING_PASSES = 30
_DESCENT_STEPS = 100
_MIN_GAIN = 0.05


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Build a plan that places every chunk exactly once.

    ``histogram[n]`` is the number of chunks of length n, up to the sequence length.
    """
    patterns, repeats = fit_patterns(histogram)
    remaining, plan = histogram.tolist(), []
    for index in np.argsort(-repeats, kind="stable"):
        lengths = patterns[index].tolist()
        layout = {length: lengths.count(length) for length in lengths if length}
        n_sequences = min(
            round(repeats[index]),
            *(remaining[length] // copies for length, copies in layout.items())
        )
        if n_sequences:
            plan.append((layout, n_sequences))
            for length, copies in layout.items():
                remaining[length] -= copies * n_sequences
    return plan + best_fit_decreasing(remaining)


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded patterns and positive repeat counts that best fit the histogram.

    A sequence length of 2,048 has 350,000 patterns, of which the solution uses a few thousand, so this uses
    column generation. Each pass scans all patterns, adds the steepest-descent pattern for each length to
    the working set, solves the least-squares problem on that set, and drops patterns with a zero count.
    """
    target = histogram.astype(float)
    patterns = np.empty((0, PATTERN_DEPTH), np.int64)
    repeats = np.empty(0)
    for _ in range(_PRICING_PASSES):
        new_patterns = _find_steepest_patterns(
            _compute_residual(target, patterns, repeats)
        )
        if len(new_patterns) == 0:
            break
        patterns, inverse = np.unique(
            np.vstack([patterns, new_patterns]), axis=0, return_inverse=True
        )
        repeats = _projected_gradient_descent(
            target,
            patterns,
            np.bincount(inverse[: len(repeats)], repeats, len(patterns)),
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def best_fit_decreasing(histogram: list[int]) -> PackingPlan:
    """Pack with best-fit decreasing, processing identical sequences and equal-length chunks in bulk."""
    capacity = len(histogram) - 1
    bin_groups = [(capacity, {}, sum(histogram))]

    def get_free_space(bin_group: tuple) -> int:
        return bin_group[0]

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, layout, n_sequences = bin_groups.pop(
                bisect_left(bin_groups, length, key=get_free_space)
            )
            copies = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // copies)
            insort(
                bin_groups,
                (free_space - copies * length, layout | {length: copies}, n_filled),
                key=get_free_space,
            )
            if n_filled < n_sequences:
                insort(
                    bin_groups,
                    (free_space, layout, n_sequences - n_filled),
                    key=get_free_space,
                )
            remaining -= n_filled * copies
    return [(layout, n_sequences) for _, layout, n_sequences in bin_groups if layout]


def _compute_residual(
    target: np.ndarray, patterns: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """Return the number of unplaced chunks per length, negative where the patterns need more than exist."""
    residual = target - np.bincount(
        patterns.ravel(), np.repeat(repeats, PATTERN_DEPTH), len(target)
    )
    residual[0] = 0
    return residual


def _find_steepest_patterns(residual: np.ndarray) -> np.ndarray:
    """For each length with unplaced chunks, find the pattern containing it with the largest total residual."""
    capacity, patterns = len(residual) - 1, []
    for length in np.flatnonzero(residual > 0).tolist():
        free_space = capacity - length
        gains = (
            residual[: free_space // 2 + 1]
            + residual[free_space::-1][: free_space // 2 + 1]
        )
        second_length = int(gains.argmax())
        if residual[length] + gains[second_length] > _MIN_GAIN:
            patterns.append(
                sorted(
                    (length, second_length, free_space - second_length), reverse=True
                )
            )
    return np.array(patterns, np.int64).reshape(-1, PATTERN_DEPTH)


def _projected_gradient_descent(
    target: np.ndarray, patterns: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, bounding each pattern's step size by its Gram matrix row."""
    length_counts = np.bincount(patterns.ravel(), minlength=len(target))
    length_counts[0] = 0
    columns = np.ascontiguousarray(patterns.T)
    step_sizes = 1 / length_counts[columns].sum(axis=0)
    lookahead = repeats
    for iteration in range(_DESCENT_STEPS):
        updated = np.maximum(
            lookahead
            + step_sizes
            * _compute_residual(target, patterns, lookahead)[columns].sum(axis=0),
            0,
        )
        lookahead = updated + iteration / (iteration + 3) * (updated - repeats)
        repeats = updated
    return repeats
