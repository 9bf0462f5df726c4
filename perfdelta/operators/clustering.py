"""K-means for low-dimensional, heavy-tailed data, with results that do not depend on partitioning.

A single random initialization often misses the rare outliers that dominate the cost. Multiple initializations
are therefore run on a histogram of the points, and the best one is refined on the full dataset.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STARTS = 20
MAX_PASSES = 1000
CONVERGENCE_TOLERANCE = 0.002
"""Refinement stops when at most this fraction of the points would change cluster."""

# Bins are log-scaled by distance from zero and clamped to this index on either side, so
# the histogram size is bounded regardless of the number of points.
_MAX_BIN = 40
_FINEST_SCALE = 0.01


class ConvergenceError(RuntimeError):
    """Raised when the centroids do not converge."""


class _LabelStats(NamedTuple):
    """Point statistics, with one row of ``labels``, ``counts`` and ``means`` per label combination."""

    labels: np.ndarray
    counts: np.ndarray
    means: np.ndarray


def with_clusters(
    points: DataFrame, feature_cols: Sequence[str], k: int, output_col: str
) -> DataFrame:
    """Add a column with each point's cluster id. ``points`` is scanned once per refinement pass."""
    if points.isEmpty():
        return points.withColumn(output_col, F.lit(0))
    histogram = _collect_label_stats(
        points, [_bin_index(F.col(feature)) for feature in feature_cols], feature_cols
    )
    if not np.isfinite(histogram.means).all():
        raise ValueError("only points with finite coordinates can be clustered")

    centroids = _init_centroids(histogram.means, histogram.counts, k)
    stats = _collect_label_stats(
        points, [_nearest_centroid(feature_cols, centroids)], feature_cols
    )
    for _ in range(MAX_PASSES):
        new_centroids = _update_centroids(
            centroids, stats.means, stats.counts, stats.labels[:, -1]
        )
        stats = _collect_label_stats(
            points,
            [
                _nearest_centroid(feature_cols, centroids),
                _nearest_centroid(feature_cols, new_centroids),
            ],
            feature_cols,
        )
        reassigned_count = stats.counts[stats.labels[:, 0] != stats.labels[:, 1]].sum()
        if reassigned_count <= CONVERGENCE_TOLERANCE * stats.counts.sum():
            return points.withColumn(
                output_col, _nearest_centroid(feature_cols, centroids)
            )
        centroids = new_centroids
    raise ConvergenceError(f"the clusters still moved after {MAX_PASSES} passes")


def _bin_index(value: Column) -> Column:
    return F.signum(value) * F.least(
        F.rint(3 * F.asinh(F.abs(value) / _FINEST_SCALE)), F.lit(_MAX_BIN)
    )


def _collect_label_stats(
    points: DataFrame, labels: Sequence[Column], feature_cols: Sequence[str]
) -> _LabelStats:
    """Collect counts and means per label combination, sorted and rounded to be independent of partitioning."""
    label_cols = (label.alias(f"label_{index}") for index, label in enumerate(labels))
    stats_df = points.groupBy(*label_cols).agg(
        F.count("*"), *(F.round(F.avg(feature), 12) for feature in feature_cols)
    )
    rows = np.array(sorted(stats_df.collect()), dtype=float)
    num_labels = len(labels)
    return _LabelStats(
        rows[:, :num_labels].astype(int), rows[:, num_labels], rows[:, num_labels + 1 :]
    )


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(feature) - float(coord)) ** 2
                for feature, coord in zip(feature_cols, centroid)
            )
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _init_centroids(bins: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of the lowest-cost weighted k-means++ run, in ascending order of coordinate sum."""
    runs = [
        _run_kmeans(bins, weights, k, np.random.default_rng(seed))
        for seed in range(STARTS)
    ]
    best = min(
        runs,
        key=lambda centroids: weights @ _squared_distances(bins, centroids).min(axis=1),
    )
    return best[np.argsort(best.sum(axis=1))]


def _run_kmeans(
    bins: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids, sampling_weights = bins[:0], weights
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(bins, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(bins, centroids).min(axis=1)
    for _ in range(MAX_PASSES):
        new_centroids = _update_centroids(
            centroids, bins, weights, _squared_distances(bins, centroids).argmin(axis=1)
        )
        if np.allclose(new_centroids, centroids):
            return new_centroids
        centroids = new_centroids
    raise ConvergenceError(f"the clusters still moved after {MAX_PASSES} passes")


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _update_centroids(
    centroids: np.ndarray, points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    new_centroids = centroids.copy()
    for label in np.unique(labels):
        new_centroids[label] = np.average(
            points[labels == label], axis=0, weights=weights[labels == label]
        )
    return new_centroids
