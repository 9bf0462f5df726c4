"""Aggregations over the full results table. Each scans it once and shuffles only partial aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.functions.times import utc_month
from perfdelta.plans.cells import CASE, get_usable_results
from perfdelta.settings import MIN_R_SQUARED
from perfdelta.sources.catalog import Catalog, Source

SKETCH_BITS = 14
"""HyperLogLog sketches use 2**14 registers, for a standard error of about 0.8%."""

QUANTILE_ACCURACY = 1000
"""An approximate quantile has a relative rank error of at most ``1 / QUANTILE_ACCURACY``."""


def machine_time_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up result, commit and poor-fit counts and benchmark duration by month, suite, system and overall."""
    dimensions = ["system_config_id", "benchmark_id", "month_start"]
    # Pre-aggregate by commit so that the rollup's 4x row expansion is not applied to the raw rows.
    per_commit = (
        Catalog(spark, source)["results"]
        .withColumn("month_start", utc_month("result_at"))
        .groupBy(*dimensions, "commit_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("r_squared") < MIN_R_SQUARED).alias("n_poor"),
            F.sum("benchmark_duration_us").alias("spent"),
        )
    )
    level_name = F.get(
        F.lit(["month", "suite", "system", "total"]), F.bit_count(F.grouping_id())
    )
    totals = per_commit.rollup(*dimensions).agg(
        level_name.alias("level_name"),
        F.sum("n").alias("n_results"),
        F.count_distinct("commit_id").alias("n_commits"),
        F.sum("n_poor").alias("n_poor_fits"),
        F.sum("spent").alias("duration_us"),
    )
    return totals.select(
        "level_name",
        *dimensions,
        "n_results",
        "n_commits",
        "n_poor_fits",
        "duration_us"
    )


def approx_distinct_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each suite's distinct commits and (system, commit, test) combinations per month.

    The cumulative count of combinations merges the monthly HyperLogLog sketches, so no month is read twice.
    """
    cumulative_window = Window.partitionBy("benchmark_id").orderBy("month_start")
    return (
        Catalog(spark, source)["results"]
        .groupBy("benchmark_id", utc_month("result_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_results"),
            F.hll_sketch_agg("commit_id", SKETCH_BITS).alias("commits"),
            F.hll_sketch_agg(
                F.xxhash64("system_config_id", "commit_id", "test_id"), SKETCH_BITS
            ).alias("slots"),
        )
        .select(
            "benchmark_id",
            "month_start",
            "n_results",
            F.hll_sketch_estimate("commits").alias("approx_commits"),
            F.hll_sketch_estimate("slots").alias("approx_slots"),
            F.hll_sketch_estimate(
                F.hll_union_agg("slots").over(cumulative_window)
            ).alias("approx_slots_to_date"),
        )
    )


def approx_slope_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 time per call for each case and system over the full history."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "slope", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        get_usable_results(Catalog(spark, source))
        .groupBy("system_config_id", *CASE)
        .agg(
            F.count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles))
        )
    )
