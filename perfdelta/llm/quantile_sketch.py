"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a table of counts per logarithmic bucket. Merging sums the counts, so it is lossless, and
quantiles are unaffected by partitioning or task retries. Each group has a few hundred buckets,
regardless of its row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

MIN_VALUE = 1e-4
"""Values up to approximately this threshold are treated as zero."""

_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.ceil(math.log(MIN_VALUE, _GROWTH_FACTOR))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column per group, returning the keys, ``bucket`` and ``count``."""
    bucket = F.ceil(F.log(_GROWTH_FACTOR, F.greatest(value_col, F.lit(MIN_VALUE))))
    return df.groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, for example to roll up several days or finer-grained groups."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Merge sketches by ``keys`` and return each group's row count ``n`` and one column per quantile."""
    window = Window.partitionBy(*keys)
    ranked_df = merge_sketches(sketches, keys).withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket")),
            "n": F.sum("count").over(window),
        }
    )
    estimate = F.when(
        F.col("bucket") > _ZERO_BUCKET,
        F.pow(_GROWTH_FACTOR, "bucket") * 2 / (_GROWTH_FACTOR + 1),
    ).otherwise(0.0)
    return ranked_df.groupBy(*keys, "n").agg(
        *(
            F.min(F.when(F.col("rank") >= q * F.col("n"), estimate)).alias(name)
            for name, q in quantiles.items()
        )
    )
