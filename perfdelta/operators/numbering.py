"""Gapless global row numbering in a given order, without a single-partition sort."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfdelta.sources.folders import materialize

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str, after: int = 0
) -> DataFrame:
    """Add a sequential ``id_column`` starting at ``after + 1``, ordered by ``order_by``, which must have no ties.

    Rows are range partitioned and sorted; only the partition sizes are collected, to compute offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(id_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_column, _INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        id_column, offset + F.col(id_column).bitwiseAND(2**_INDEX_BITS - 1)
    )


def get_max_id(*id_dfs: DataFrame) -> int:
    """Return the maximum value across the single-column DataFrames, or 0 if they are all empty."""
    ids = reduce(DataFrame.union, id_dfs).toDF("id")
    return ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
