"""Skew-tolerant window operations for groups of any size.

A window function sends each group to one task, which becomes a straggler when one group holds much of the
table. :func:`apply_per_group` checks group sizes first. Ordinary groups use plain windows. Oversized groups
are range-partitioned into slices, processed in parallel and combined using one summary row per slice.
Callers write their logic once against :class:`Groups`, and both strategies return the same rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from perfdelta.functions.numbers import floor_div
from perfdelta.operators.joins import broadcast_if_small, join_null_safe
from perfdelta.settings import get_rows_per_task, compute_partition_count
from perfdelta.sources.folders import materialize

Order = Sequence[Column | str]

FRAME_BLOCK = 4096
"""Sliding windows over an oversized group are computed in blocks of this many rows."""


class RunningAggregate(NamedTuple):
    """A cumulative aggregate within a group. ``merge`` combines two partial results, either of which may be null."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    inclusive: bool = True

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(self.value).over(frame)


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b), value)


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_min(value: Column, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(F.min, F.least, value, inclusive)


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value, inclusive)


class Groups(ABC):
    """Interface for window operations that add columns computed within each row's group."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    @abstractmethod
    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over the whole group."""

    @abstractmethod
    def running(
        self, df: DataFrame, order_by: Order, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over the group's rows up to the current row."""

    @abstractmethod
    def recent(
        self,
        df: DataFrame,
        order_by: Order,
        value: Column,
        window_size: int,
        output_col: str,
    ) -> DataFrame:
        """Add an array of the non-null ``value`` over the last ``window_size`` rows, including the current row."""

    @abstractmethod
    def quantiles(self, df: DataFrame, value_col: str, **levels: float) -> DataFrame:
        """Add exact quantiles of a non-null column, using linear interpolation."""

    def previous(
        self, df: DataFrame, order_by: Order, value: Column, output_col: str
    ) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for a group's first row. ``value`` must be non-null."""
        last_two = self.recent(df, order_by, value, 2, output_col)
        return last_two.withColumn(output_col, F.try_element_at(output_col, F.lit(-2)))


class SinglePartitionGroups(Groups):
    """Window operations for groups that each fit in one task."""

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: column.over(window) for name, column in aggregates.items()}
        )

    def running(
        self, df: DataFrame, order_by: Order, **aggregates: RunningAggregate
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def recent(
        self,
        df: DataFrame,
        order_by: Order,
        value: Column,
        window_size: int,
        output_col: str,
    ) -> DataFrame:
        frame = (
            Window.partitionBy(*self.keys)
            .orderBy(*order_by)
            .rowsBetween(1 - window_size, 0)
        )
        return df.withColumn(output_col, F.collect_list(value).over(frame))

    def quantiles(self, df: DataFrame, value_col: str, **levels: float) -> DataFrame:
        return self.totals(
            df,
            **{name: F.percentile(value_col, level) for name, level in levels.items()},
        )


class MultiPartitionGroups(Groups):
    """Window operations for a known number of groups that each span multiple partitions.

    The ``tiebreak`` columns allow a partition boundary to fall between rows with equal sort keys.
    """

    def __init__(
        self, keys: Sequence[str], group_count: int, tiebreak: Sequence[str] = ()
    ):
        super().__init__(keys)
        self._group_count = group_count
        self._tiebreak = tiebreak

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        totals = df.groupBy(*self.keys).agg(
            *(column.alias(name) for name, column in aggregates.items())
        )
        return join_null_safe(
            df, broadcast_if_small(materialize(totals), self._group_count), self.keys
        )

    def running(
        self, df: DataFrame, order_by: Order, **aggregates: RunningAggregate
    ) -> DataFrame:
        slice_count = compute_partition_count(df.sparkSession)
        slice_keys = [*self.keys, "_slice"]
        # Range boundaries are sampled, so materialize the slices to keep them identical across both reads.
        range_partitioned = df.repartitionByRange(
            slice_count, *self.keys, *order_by, *self._tiebreak
        )
        sliced = materialize(
            range_partitioned.withColumn("_slice", F.spark_partition_id())
        )
        partitioned_by_slice = sliced.repartitionById(slice_count, "_slice")
        within_slice = SinglePartitionGroups(slice_keys).running(
            partitioned_by_slice, order_by, **aggregates
        )

        carry_aggs = {f"_carry_{name}": agg for name, agg in aggregates.items()}
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_totals = (
            sliced.groupBy(*slice_keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in carry_aggs.items()
                )
            )
            .withColumns(
                {
                    name: agg.aggregate(name).over(preceding_slices)
                    for name, agg in carry_aggs.items()
                }
            )
        )
        carry_df = broadcast_if_small(prefix_totals, self._group_count + slice_count)
        merged_cols = {
            name: agg.merge(F.col(f"_carry_{name}"), F.col(name))
            for name, agg in aggregates.items()
        }
        return (
            join_null_safe(within_slice, carry_df, slice_keys)
            .withColumns(merged_cols)
            .drop("_slice", *carry_aggs)
        )

    def recent(
        self,
        df: DataFrame,
        order_by: Order,
        value: Column,
        window_size: int,
        output_col: str,
    ) -> DataFrame:
        # Replicate each block's trailing rows into the next block so windows can span block boundaries.
        block_size = max(
            min(get_rows_per_task(df.sparkSession), FRAME_BLOCK), window_size
        )
        source_block = floor_div(F.col("_position"), block_size)
        blocks = F.sequence(
            source_block, floor_div(F.col("_position") + window_size - 1, block_size)
        )
        replicated = self.running(df, order_by, _position=running_count()).withColumn(
            "_block", F.explode(blocks)
        )
        windowed = SinglePartitionGroups([*self.keys, "_block"]).recent(
            replicated, ["_position"], value, window_size, output_col
        )
        return windowed.filter(F.col("_block") == source_block).drop(
            "_position", "_block"
        )

    def quantiles(self, df: DataFrame, value_col: str, **levels: float) -> DataFrame:
        ranked = self.totals(
            self.running(df, [value_col], _rank=running_count()), _size=F.count("*")
        )
        bounds, quantile_cols = {}, {}
        for name, level in levels.items():
            position = (F.col("_size") - 1) * level
            lower_col = f"_below_{name}"
            upper_col = f"_above_{name}"
            bounds[lower_col] = F.max(
                F.when(F.col("_rank") == F.floor(position) + 1, F.col(value_col))
            )
            bounds[upper_col] = F.max(
                F.when(F.col("_rank") == F.ceil(position) + 1, F.col(value_col))
            )
            fraction = position - F.floor(position)
            interpolated = (
                F.col(lower_col) * (1 - fraction) + F.col(upper_col) * fraction
            )
            quantile_cols[name] = F.when(
                F.col(lower_col) == F.col(upper_col), F.col(lower_col)
            ).otherwise(interpolated)
        return (
            self.totals(ranked, **bounds)
            .withColumns(quantile_cols)
            .drop("_rank", "_size", *bounds)
        )


class GroupSizeSplit(NamedTuple):
    """A DataFrame's rows, split by whether their group fits in one task."""

    ordinary: DataFrame
    oversized: DataFrame | None = None
    oversized_groups: MultiPartitionGroups | None = None


def split_by_group_size(df: DataFrame, keys: Sequence[str]) -> GroupSizeSplit:
    """Count the rows per group and split off the oversized groups. This scans the key columns once."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    oversized_keys = materialize(
        group_sizes.filter(F.col("_rows") > get_rows_per_task(df.sparkSession)).select(
            *keys
        )
    )
    if oversized_keys.isEmpty():
        return GroupSizeSplit(df)
    group_count = oversized_keys.count()
    oversized_keys = broadcast_if_small(oversized_keys, group_count)
    oversized_df = join_null_safe(df, oversized_keys, keys, "left_semi")
    return GroupSizeSplit(
        join_null_safe(df, oversized_keys, keys, "left_anti"),
        materialize(oversized_df.withColumn("_row", F.monotonically_increasing_id())),
        MultiPartitionGroups(keys, group_count, tiebreak=["_row"]),
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[Groups, DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``transform`` separately to the ordinary and oversized groups, and union the results.

    ``df`` is scanned more than once, so callers should materialize it if it is expensive to compute. Ordinary
    groups are shuffled into ``num_partitions`` if given; otherwise Spark picks a count from their compressed size.
    """
    split = split_by_group_size(df, keys)
    ordinary_df = (
        split.ordinary.repartition(num_partitions, *keys)
        if num_partitions
        else split.ordinary.repartition(*keys)
    )
    # Sorts compare the leading column first, so a leading hash distinguishes groups cheaply for any keys.
    hashed_df = ordinary_df.withColumn("_group", F.xxhash64(*keys))
    result = transform(SinglePartitionGroups(["_group", *keys]), hashed_df).drop(
        "_group"
    )
    if split.oversized is None:
        return result
    return result.unionByName(
        transform(split.oversized_groups, split.oversized).drop("_row")
    )


def with_group_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each group."""
    return apply_per_group(
        df,
        keys,
        lambda groups, subset_df: groups.running(subset_df, order_by, **aggregates),
    )


def with_global_running_aggregates(
    df: DataFrame, order_by: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the whole table."""
    global_group = MultiPartitionGroups(["_table"], group_count=1)
    return global_group.running(
        df.withColumn("_table", F.lit(0)), order_by, **aggregates
    ).drop("_table")
