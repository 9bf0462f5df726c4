"""Count, mean and variance aggregates that can be merged without rereading the samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOMENTS_SCHEMA = "n bigint, mean double, variance double"

# Scaling by a power of two is exact and allows summing a trillion of the largest doubles without overflow.
_HEADROOM = 2.0**40


def moments(value: Column) -> list[Column]:
    """Return aggregates for ``n``, ``mean`` and the sample ``variance``, which is null for a single value.

    Constant input yields exactly that value as the mean and a variance of exactly 0. Plain summation
    would leave a rounding error that could be mistaken for a small amount of real noise.
    """
    is_constant = F.min(value) == F.max(value)
    return [
        F.count("*").alias("n"),
        F.least(
            F.greatest(F.avg(value / _HEADROOM) * _HEADROOM, F.min(value)), F.max(value)
        ).alias("mean"),
        F.when(is_constant & (F.count("*") > 1), 0.0)
        .otherwise(F.var_samp(value))
        .alias("variance"),
    ]


def merge_moments(
    partial_moments: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial moments into one row per key and compute any ``extra_aggs``. Expects few rows per key.

    The result also includes ``n_parts`` and the two sums of squares that make up the variance:
    ``within`` the parts and ``between`` their means.
    """
    n = F.col("n")
    mean = F.col("mean")
    window = Window.partitionBy(*keys)
    means_equal = F.min(mean).over(window) == F.max(mean).over(window)
    pooled_mean = F.when(means_equal, mean).otherwise(
        F.sum(mean / _HEADROOM * n).over(window) / F.sum(n).over(window) * _HEADROOM
    )
    return (
        partial_moments.withColumn("pooled", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_parts"),
            F.sum(n).alias("n"),
            F.max("pooled").alias("mean"),
            F.sum(F.coalesce((n - 1) * F.col("variance"), F.lit(0.0))).alias("within"),
            F.sum(n * (mean - F.col("pooled")) ** 2).alias("between"),
            *extra_aggs,
        )
        .withColumn("variance", F.try_divide(F.col("within") + F.col("between"), n - 1))
    )
