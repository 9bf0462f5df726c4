"""Reusable join patterns shared by the jobs."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfdelta.settings import (
    get_broadcast_row_limit,
    get_rows_per_task,
    compute_partition_count,
)
from perfdelta.sources.folders import materialize

ROWS_PER_PAGE = 1024

SALTS_PER_TASK = 16
"""Salt values per task's worth of rows. Using several lets hashing distribute a skewed key evenly."""


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` is within the broadcast row limit; otherwise the join shuffles."""
    return F.broadcast(df) if count <= get_broadcast_row_limit(df.sparkSession) else df


def join_salted(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting skewed values of ``key`` so that none overloads a task.

    Rows are counted per key unless ``counts`` supplies a precomputed ``count`` column. Rows with a
    skewed key are salted by a hash of ``spread_by``, which must vary within the key, and the matching
    dimension rows are replicated for each salt value.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    skewed_keys = (df.groupBy(key).count() if counts is None else counts).filter(
        F.col("count") > rows_per_task
    )
    salt_counts = materialize(
        skewed_keys.select(
            key, F.ceil(F.col("count") / rows_per_task * SALTS_PER_TASK).alias("_lanes")
        )
    )
    if salt_counts.isEmpty():
        return df.join(dimension, key, how)
    salt_counts = broadcast_if_small(salt_counts, salt_counts.count())
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted = join_null_safe(df, salt_counts, [key], "left").withColumn(
        "_lane", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated = dimension.join(salt_counts, key, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_lane"], how).drop("_lanes", "_lane")


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join a stored ``dimension`` if it is small enough; otherwise use :func:`join_salted`."""
    if dimension.count() <= get_broadcast_row_limit(df.sparkSession):
        return df.join(F.broadcast(dimension), key, how)
    return join_salted(df, dimension, key, spread_by, how, counts)


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows with a match in ``keys_df``, which must be distinct."""
    joined = df.join(
        keys_df.withColumn(flag_column, F.lit(True)), keys_df.columns, "left"
    )
    return joined.withColumn(flag_column, F.col(flag_column).isNotNull())


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows that may match ``keys_df``, without shuffling ``df``. No matching row is dropped.

    Keys are hashed into a bounded-size bitmap (a single-hash Bloom filter) that can always be broadcast;
    more keys only raise the false positive rate. Both sides must have the same key types.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    num_words = max(get_broadcast_row_limit(df.sparkSession), 1)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1),
        "left_semi",
    )


def collect_matches(
    df: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    column: str,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``column`` as an array of its non-null entries in ``values``, matched null-safely on ``keys``.

    Unlike a join, this returns rows sorted by key in evenly sized partitions, so they can be written
    partitioned by the first key without another shuffle. Range partitioning costs two extra scans of both
    inputs. To avoid them, pass a ``partitioner`` that repartitions by key and adds ``_task``; rows are
    then sorted only within each partition.
    """
    combined = df.withColumn("_is_row", F.lit(True)).unionByName(
        values.select(*keys, column), allowMissingColumns=True
    )
    if partitioner:
        partitioned = partitioner(combined)
        window_keys = [*keys, "_task"]
    else:
        partitioned = combined.repartitionByRange(
            compute_partition_count(df.sparkSession, combined.count()), *keys
        )
        window_keys = keys
    matches = F.collect_list(column).over(Window.partitionBy(*window_keys))
    return (
        partitioned.withColumn(column, matches)
        .filter("_is_row")
        .drop("_is_row", "_task")
    )


def cross_join_dimension(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cross join ``df`` with a dimension, for outputs that must list every combination.

    The dimension is packed into bounded-size pages and exploded after an equi-join on the page
    number. The exploded rows are never shuffled, and neither side has to fit in memory.
    """
    count = dimension.count()
    num_pages = max(math.ceil(count / ROWS_PER_PAGE), 1)
    pages = dimension.groupBy(
        F.pmod(F.hash(*dimension.columns), F.lit(num_pages)).alias("_page")
    ).agg(F.collect_list(F.struct(*dimension.columns)).alias("_members"))
    replicated = df.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), F.lit(num_pages - 1)))
    )
    return replicated.join(broadcast_if_small(pages, count), "_page").select(
        *df.columns, F.inline("_members")
    )
