"""Backtest how verdicts would change with fewer results per test."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.operators.moments import moments
from perfdelta.plans.cells import (
    CELL_KEY,
    compute_cell_moments,
    join_parent_cells,
    get_usable_results,
    with_commit,
    with_change_scores,
)
from perfdelta.plans.planning.coverage import SYSTEM_SLOT_KEYS
from perfdelta.settings import TARGET_RESULTS, compute_partition_count
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize

_TARGET_RANGE = ("from_target", "to_target")


def backtest_result_target(
    spark: SparkSession, source: Source, highest_target: int = TARGET_RESULTS
) -> DataFrame:
    """Backtest each target number of results per test to compare machine time with verdict accuracy.

    A target of N keeps each test's earliest N results. The baseline flags are computed from all results.
    A flag is confirmed if it matches the baseline and false otherwise; an unconfirmed baseline flag is missed.
    """
    catalog = Catalog(spark, source)
    target_cells = _compute_cell_moments_by_target(catalog, highest_target).withColumn(
        "is_final", F.lit(False)
    )
    baseline_cells = compute_cell_moments(catalog).withColumns(
        {
            "from_target": F.lit(1),
            "to_target": F.lit(highest_target),
            "is_final": F.lit(True),
        }
    )
    cells = materialize(
        with_commit(
            target_cells.unionByName(baseline_cells, allowMissingColumns=True),
            catalog["commits"],
        )
    )
    pairs = (
        join_parent_cells(
            cells, ("n", "mean", "variance", *_TARGET_RANGE), also_equal=["is_final"]
        )
        .withColumn("from_target", F.greatest("a_from_target", "b_from_target"))
        .withColumn("to_target", F.least("a_to_target", "b_to_target"))
        .filter("from_target <= to_target")
    )

    flag = F.col("flag")
    baseline_flag = F.col("final")
    is_baseline = F.col("is_final")
    exploded_targets = F.explode(F.sequence(*_TARGET_RANGE))
    n_confirmed = F.count_if(~is_baseline & (flag == baseline_flag))
    verdict_counts = (
        with_change_scores(pairs)
        .withColumn("flag", F.col("slower").cast("int") - F.col("faster").cast("int"))
        .filter(is_baseline | (flag != 0))
        .withColumn(
            "final",
            F.max(F.when(is_baseline, flag)).over(Window.partitionBy(*CELL_KEY)),
        )
        .withColumn("target", exploded_targets)
        .groupBy("system_config_id", "target")
        .agg(
            n_confirmed.alias("n_confirmed"),
            F.count_if(~is_baseline & (flag != baseline_flag)).alias("n_false"),
            (F.count_if(is_baseline & (baseline_flag != 0)) - n_confirmed).alias(
                "n_missed"
            ),
        )
    )
    costs = (
        cells.filter(~is_baseline)
        .withColumn("target", exploded_targets)
        .groupBy("system_config_id", "target")
        .agg(F.sum("n").alias("n_results"), F.sum("duration_us").alias("duration_us"))
    )
    return costs.join(verdict_counts, ["system_config_id", "target"])


def _compute_cell_moments_by_target(catalog: Catalog, highest_target: int) -> DataFrame:
    """Compute each cell's moments and ``duration_us`` per target range, ``from_target`` to ``to_target``.

    Once a target includes all of a cell's results, higher targets give the same values, so they share one row.
    """
    # Spark applies the rank limit before the shuffle, so a test with many results does not cause task skew.
    result_rank = F.row_number().over(
        Window.partitionBy(*SYSTEM_SLOT_KEYS).orderBy("result_at", "id")
    )
    target = F.col("from_target")
    max_rank = F.col("last_turn")
    return (
        get_usable_results(catalog)
        .withColumn("turn", result_rank)
        .filter(F.col("turn") <= highest_target)
        # Partition by cell so that results can be exploded per target and aggregated without another shuffle.
        .repartition(compute_partition_count(catalog.spark), *CELL_KEY)
        .withColumn("last_turn", F.max("turn").over(Window.partitionBy(*CELL_KEY)))
        .withColumn(
            "from_target", F.explode(F.sequence(F.col("turn").cast("bigint"), max_rank))
        )
        .withColumn(
            "to_target", F.when(target < max_rank, target).otherwise(highest_target)
        )
        .groupBy(*CELL_KEY, *_TARGET_RANGE)
        .agg(
            *moments(F.col("slope")),
            F.sum("benchmark_duration_us").alias("duration_us")
        )
    )
