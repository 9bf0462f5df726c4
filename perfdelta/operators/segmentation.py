"""Binary segmentation: split series at change points into segments with a stable mean.

A series that fits in one task is fully segmented there. Oversized series are first split across the cluster
using cumulative sums, one split per piece per iteration, until each piece fits or needs no further split.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.operators.groups import (
    Groups,
    running_count,
    running_sum,
    split_by_group_size,
)
from perfdelta.operators.joins import join_null_safe
from perfdelta.settings import get_rows_per_task
from perfdelta.sources.folders import materialize, materialize_table

MIN_SEGMENT_LENGTH = 2

# Gains within this factor of the best count as ties, to allow for rounding. The earliest tied split is chosen.
_TIE_FACTOR = 1 - 1e-12


def segment_series(
    points: DataFrame, keys: Sequence[str], min_gain: float
) -> DataFrame:
    """Segment each series of (``at``, ``value``) points and return first, last, n and mean per segment.

    A segment's cost is its sum of squared deviations from its mean. It is split at the point that
    minimizes the combined cost of both sides, if the gain (cost reduction) exceeds ``min_gain``.
    """
    series = split_by_group_size(materialize(points.select(*keys, "at", "value")), keys)
    segments = _segment_within_tasks(series.ordinary, keys, min_gain)
    if series.oversized is None:
        return segments

    piece_keys = [*keys, "piece"]
    pieces = split_by_group_size(
        materialize(
            _split_oversized_series(series.oversized_groups, series.oversized, min_gain)
        ),
        piece_keys,
    )
    segments = segments.unionByName(
        _segment_within_tasks(pieces.ordinary, piece_keys, min_gain).drop("piece")
    )
    if pieces.oversized is None:
        return segments
    oversized_segments = pieces.oversized.groupBy(*piece_keys).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
    )
    return segments.unionByName(oversized_segments.drop("piece"))


def _split_oversized_series(
    groups: Groups, points: DataFrame, min_gain: float
) -> DataFrame:
    """Iteratively split pieces that are too large for one task and add each point's ``piece`` number."""
    keys = groups.keys
    rows_per_task = get_rows_per_task(points.sparkSession)
    with_mean = groups.totals(points, mean=F.avg("value"))
    prefix_sums = groups.running(
        with_mean,
        ["at"],
        k=running_count(),
        total=running_sum(F.col("value") - F.col("mean")),
    )
    prefix_sums = materialize_table(prefix_sums)

    # A span covers the positions in (start, end] and stores the cumulative sum at both bounds.
    spans = prefix_sums.groupBy(*keys).agg(
        F.lit(0).cast("bigint").alias("start"),
        F.lit(0.0).alias("start_total"),
        F.max("k").alias("end"),
        F.max_by("total", "k").alias("end_total"),
    )
    subspans_expr = "stack(2, start, start_total, k, total, k, total, end, end_total) AS (start, start_total, end, end_total)"
    spans = materialize_table(spans)
    piece_starts = spans.selectExpr(*keys, "start + 1 AS k")
    while not spans.isEmpty():
        splits = materialize_table(
            _find_best_splits(prefix_sums, spans, keys, rows_per_task).where(
                F.col("saving") > min_gain
            )
        )
        piece_starts = piece_starts.union(splits.selectExpr(*keys, "k + 1"))
        spans = splits.selectExpr(*keys, subspans_expr).where(
            F.col("end") - F.col("start") > rows_per_task
        )

    flagged = join_null_safe(
        prefix_sums, piece_starts.withColumn("opens", F.lit(1)), [*keys, "k"], "left"
    )
    return groups.running(flagged, ["at"], piece=running_sum(F.col("opens"))).select(
        *keys, "piece", "at", "value"
    )


def _find_best_splits(
    prefix_sums: DataFrame, spans: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Add each span's best position ``k`` to split after, its cumulative ``total`` and the gain as ``saving``.

    The range join between points and spans is binned by position; each block overlaps at most two spans.
    """
    blocks = spans.withColumn(
        "block",
        F.expr(f"explode(sequence(start div {block_size}, end div {block_size}))"),
    )
    n_left = F.col("k") - F.col("start")
    n_right = F.col("end") - F.col("k")
    mean_diff = (F.col("total") - F.col("start_total")) / n_left - (
        F.col("end_total") - F.col("total")
    ) / n_right
    gain = mean_diff**2 * n_left * n_right / (n_left + n_right)
    return (
        join_null_safe(
            prefix_sums.withColumn("block", F.expr(f"k div {block_size}")),
            blocks,
            [*keys, "block"],
        )
        .where(F.least(n_left, n_right) >= MIN_SEGMENT_LENGTH)
        .groupBy(*spans.columns)
        .agg(F.max(F.struct(gain.alias("saving"), n_right, "k", "total")).alias("best"))
        .select(*spans.columns, "best.saving", "best.k", "best.total")
    )


def _segment_within_tasks(
    points: DataFrame, keys: Sequence[str], min_gain: float
) -> DataFrame:
    @F.pandas_udf("array<struct<first:bigint,last:bigint,n:bigint,mean:double>>")
    def find_segments(positions: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _binary_segmentation(*series, min_gain)
                for series in zip(positions, values)
            ],
            dtype=object,
        )

    return (
        points.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("points"))
        .select(*keys, F.inline(find_segments("points.at", "points.value")))
    )


def _binary_segmentation(
    positions: np.ndarray, values: np.ndarray, min_gain: float
) -> list[dict]:
    segments, pending = [], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        n, mean = end - start, values[start:end].mean()
        k = np.arange(MIN_SEGMENT_LENGTH, n - MIN_SEGMENT_LENGTH + 1)
        gains = np.cumsum(values[start:end] - mean)[k - 1] ** 2 * n / k / (n - k)
        if (best_gain := gains.max(initial=0)) > min_gain:
            split_index = start + int(k[np.argmax(gains >= best_gain * _TIE_FACTOR)])
            pending += [(start, split_index), (split_index, end)]
        else:
            segments.append(
                {
                    "first": positions[start],
                    "last": positions[end - 1],
                    "n": n,
                    "mean": mean,
                }
            )
    return segments
