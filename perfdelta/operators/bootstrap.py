"""Reproducible bootstrap confidence intervals for the ratio of two group means, for groups of any size.

Each group's sorted values are split into fixed-size chunks, and each chunk's sampling is seeded by the
group keys and the chunk index. Results therefore depend only on the data, not on configuration.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfdelta.functions.numbers import floor_div
from perfdelta.operators.groups import Groups, apply_per_group, running_count
from perfdelta.settings import compute_partition_count
from perfdelta.sources.folders import materialize

RESAMPLES = 1000
CHUNK_SIZE = 1024


def build_bootstrap_bases(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group with ``n``, ``mean`` and the ``basis`` for :func:`ratio_confidence_interval`.

    Multi-chunk groups are resampled here, in parallel. A single chunk is smaller than its resamples, so its
    raw values are passed through and resampled later with identical draws.
    """

    def split_into_chunks(groups: Groups, subset_df: DataFrame) -> DataFrame:
        ranked = groups.running(
            groups.totals(subset_df, n=F.count("*")), [value_col], rank=running_count()
        )
        return ranked.groupBy(
            *keys, "n", floor_div(F.col("rank") - 1, CHUNK_SIZE).alias("chunk")
        ).agg(F.sort_array(F.collect_list(value_col)).alias("values"))

    total = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x)
    seed = F.xxhash64(*keys)
    chunks = apply_per_group(df.select(*keys, value_col), keys, split_into_chunks)
    chunks = materialize(
        chunks.withColumns({"total": total, "seed": F.shiftrightunsigned(seed, 1)})
    )
    single_chunk_df = chunks.where(F.col("n") <= CHUNK_SIZE).drop("chunk")
    multi_chunk_df = _resampled_means(
        chunks.where(F.col("n") > CHUNK_SIZE), [*keys, "n", "seed"]
    )
    return single_chunk_df.unionByName(multi_chunk_df).selectExpr(
        *keys, "n", "total / n AS mean", "struct(seed, n, values) AS basis"
    )


def ratio_confidence_interval(
    numerator: Column, denominator: Column, confidence: float = 0.95
) -> Column:
    """Return a (low, high) confidence interval struct for the ratio of two group means, given their bootstrap bases."""
    tail_count = round(RESAMPLES * (1 - confidence) / 2)
    bound_indices = [tail_count - 1, RESAMPLES - tail_count]

    def iter_means(bases: pd.DataFrame) -> Iterator[np.ndarray]:
        for seed, n, values in bases.itertuples(index=False):
            yield values if n > CHUNK_SIZE else _resampled_sums(seed, n, 0, values) / n

    @F.pandas_udf("low double, high double")
    def compute_interval(
        numerators: pd.DataFrame, denominators: pd.DataFrame
    ) -> pd.DataFrame:
        # Reversing one side keeps the draws independent even when a group is compared with itself.
        bounds = [
            np.sort(num / denom[::-1])[bound_indices]
            for num, denom in zip(iter_means(numerators), iter_means(denominators))
        ]
        return pd.DataFrame(bounds, columns=["low", "high"])

    return compute_interval(numerator, denominator)


def _resampled_means(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    @F.pandas_udf("array<double>")
    def compute_sums(
        seeds: pd.Series,
        group_sizes: pd.Series,
        chunk_indices: pd.Series,
        chunk_values: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            list(map(_resampled_sums, seeds, group_sizes, chunk_indices, chunk_values)),
            dtype=object,
        )

    return (
        chunks.repartition(compute_partition_count(chunks.sparkSession), *keys, "chunk")
        .select(
            *keys,
            "total",
            F.posexplode(compute_sums("seed", "n", "chunk", "values")).alias(
                "resample", "sum"
            )
        )
        .groupBy(*keys, "resample")
        .agg(F.sum("total").alias("total"), (F.sum("sum") / F.col("n")).alias("mean"))
        .groupBy(*keys)
        .agg(
            F.max("total").alias("total"),
            F.sort_array(F.collect_list(F.struct("resample", "mean")))["mean"].alias(
                "values"
            ),
        )
    )


def _resampled_sums(seed: int, n: int, chunk: int, values: np.ndarray) -> np.ndarray:
    """Return one chunk's contribution to the sum of each resample, for a group of ``n`` values."""
    draw_counts = _draws_in_chunk(seed, n, chunk)
    samples = values.take(
        np.random.default_rng([seed, chunk]).integers(
            len(values), size=draw_counts.sum()
        )
    )
    return np.bincount(np.repeat(np.arange(RESAMPLES), draw_counts), samples, RESAMPLES)


def _draws_in_chunk(seed: int, n: int, chunk: int) -> np.ndarray:
    """Return how many of each resample's ``n`` draws fall in the given chunk.

    The chunk range is bisected repeatedly, with a binomial split of the draws at each step. Each split has its
    own seed, so all chunks reproduce it without coordination and their draw counts sum to exactly ``n``.
    """
    draw_counts = np.full(RESAMPLES, n)
    start = 0
    end = math.ceil(n / CHUNK_SIZE)
    while end - start > 1:
        mid = (start + end) // 2
        left_fraction = (
            (mid - start) * CHUNK_SIZE / (min(end * CHUNK_SIZE, n) - start * CHUNK_SIZE)
        )
        left_counts = np.random.default_rng([seed, start, end]).binomial(
            draw_counts, left_fraction
        )
        draw_counts, start, end = (
            (left_counts, start, mid)
            if chunk < mid
            else (draw_counts - left_counts, mid, end)
        )
    return draw_counts
