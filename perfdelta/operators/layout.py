"""Balanced partitioning from known row counts, avoiding the extra scan range partitioning needs to sample keys."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.functions.numbers import floor_div
from perfdelta.operators.joins import SALTS_PER_TASK, join_null_safe
from perfdelta.settings import compute_partition_count
from perfdelta.sources.folders import materialize


class PartitionLayout:
    """Assigns each group a contiguous partition range proportional to its size, so it is written to few files.

    ``counts`` holds the row ``count`` per ``group_column`` and ``key_column``; duplicate entries are summed. Rows
    with the same group and key are co-located, except for skewed keys, which are salted by ``spread_by``.
    ``group_column`` must have low cardinality, like a table's partition column.
    """

    def __init__(
        self, counts: DataFrame, group_column: str, key_column: str, spread_by: str
    ):
        spark = counts.sparkSession
        self._group = group_column
        self._unit = key_column
        self._spread_by = spread_by
        key_counts = materialize(
            counts.groupBy(group_column, key_column).agg(F.sum("count").alias("count"))
        )
        group_sizes = (
            key_counts.groupBy(group_column)
            .agg(F.sum("count").alias("_size"))
            .toArrow()
        )
        self._stretches = spark.createDataFrame(
            group_sizes.append_column("_end", pc.cumulative_sum(group_sizes["_size"]))
        )
        self._total = pc.sum(group_sizes["_size"]).as_py() or 1
        self._tasks = compute_partition_count(spark, self._total)
        # There are fewer than SALTS_PER_TASK skewed keys per task, regardless of key cardinality.
        skewed_keys = key_counts.filter(
            F.col("count") > self._total / self._tasks / SALTS_PER_TASK
        )
        self._large = skewed_keys.select(
            group_column, key_column, F.lit(True).alias("_is_large")
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` and add the partition id as ``_task``. Rows with equal keys get the same id."""
        joined = join_null_safe(df, F.broadcast(self._stretches), [self._group], "left")
        joined = join_null_safe(
            joined, F.broadcast(self._large), [self._group, self._unit], "left"
        )
        key_hash = F.xxhash64(
            self._unit, F.when(F.col("_is_large"), F.col(self._spread_by))
        )
        position = F.col("_end") - 1 - F.pmod(key_hash, F.col("_size"))
        partition_id = floor_div(position * self._tasks, self._total).cast("int")
        return joined.select(*df.columns, partition_id.alias("_task")).repartitionById(
            self._tasks, "_task"
        )
