"""Find the next value at or below a threshold in a series, without a quadratic self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.functions.numbers import floor_div
from perfdelta.operators.joins import join_null_safe


def find_first_at_most(
    values: DataFrame, probes: DataFrame, keys: Sequence[str], fan_out: int = 256
) -> DataFrame:
    """Add ``found`` to each probe: the first position at or after ``start`` with a value of at most ``threshold``.

    ``values`` has the series ``keys``, a non-negative ``position`` and a nullable ``value``, and is
    scanned once per level. The minima of blocks of ``fan_out`` positions form a segment tree. Each probe
    ascends until a block to its right has a qualifying minimum, then descends into it, checking one
    block per join. ``found`` is null if no position qualifies.
    """
    max_position = values.agg(F.max("position")).first()[0] or 0
    levels = [_build_blocks(values, keys, fan_out)]
    while fan_out ** len(levels) <= max_position:
        levels.append(
            _build_blocks(
                levels[-1].withColumnRenamed("block", "position"), keys, fan_out
            )
        )

    state = probes.withColumns({"level": F.lit(0), "found": F.col("start")})
    for level in [*range(len(levels)), *reversed(range(len(levels) - 1))]:
        is_at_level = F.col("level") == level
        # Probes at other levels get a negative join key, which matches no block.
        block = F.when(is_at_level, floor_div(F.col("found"), fan_out)).otherwise(
            -1 - F.col("start")
        )
        joined = join_null_safe(
            state.withColumn("block", block),
            levels[level].drop("value"),
            [*keys, "block"],
            "left",
        )
        matching_entries = F.filter(
            "entries",
            lambda entry: (entry["position"] >= F.col("found"))
            & (entry["value"] <= F.col("threshold")),
        )
        first_match = F.col("hit")
        state = joined.withColumn(
            "hit", F.array_min(matching_entries["position"])
        ).select(
            *probes.columns,
            F.when(~is_at_level, F.col("level"))
            .when(first_match.isNull(), level + 1)
            .otherwise(level - 1)
            .alias("level"),
            F.when(~is_at_level, F.col("found"))
            .when(first_match.isNull(), F.col("block") + 1)
            .otherwise(first_match * fan_out if level else first_match)
            .alias("found"),
        )
    return state.withColumn("found", F.when(F.col("level") < 0, F.col("found"))).drop(
        "level"
    )


def _build_blocks(values: DataFrame, keys: Sequence[str], fan_out: int) -> DataFrame:
    return values.groupBy(
        *keys, floor_div(F.col("position"), fan_out).alias("block")
    ).agg(
        F.collect_list(F.struct("position", "value")).alias("entries"),
        F.min("value").alias("value"),
    )
