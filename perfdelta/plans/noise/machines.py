"""Per-system analyses of measurement noise, drift and relative speed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.functions.text import json_text
from perfdelta.functions.times import utc_month
from perfdelta.operators.groups import Groups, apply_per_group
from perfdelta.plans.cells import (
    CASE,
    CELL_KEY,
    filter_to_stored_commits,
    get_time_cells,
    get_usable_results,
    get_scored_pairs,
)
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize


def system_noise_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank systems by timing repeatability. A cell's noise is its coefficient of variation (stddev / mean)."""

    def summarise_noise(groups: Groups, df: DataFrame) -> DataFrame:
        quantiles = groups.quantiles(df, "noise", median_noise=0.5, p90_noise=0.9)
        return quantiles.groupBy(
            "system_config_id", "median_noise", "p90_noise"
        ).count()

    catalog = Catalog(spark, source)
    cell_noise = (
        get_time_cells(catalog)
        .where("n > 1 AND mean > 0")
        .selectExpr("system_config_id", "sqrt(variance) / mean AS noise")
    )
    systems = catalog["system_configs"].withColumnRenamed("id", "system_config_id")
    has_noise_stats = F.col("count").isNotNull()
    rank = F.rank().over(Window.partitionBy(has_noise_stats).orderBy("median_noise"))
    noise_stats = apply_per_group(
        materialize(cell_noise), ["system_config_id"], summarise_noise
    )
    return systems.join(noise_stats, "system_config_id", "left").select(
        "system_config_id",
        json_text(F.col("cpu_info"), "brand").alias("brand"),
        F.coalesce("count", F.lit(0)).alias("n_cells"),
        "median_noise",
        "p90_noise",
        F.when(has_noise_stats, rank).cast("bigint").alias("noise_rank"),
    )


def system_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Detect performance drift per system, using cells measured in more than one month.

    ``relative_time`` is the geometric mean of a month's slopes, each divided by its cell's median.
    """

    def aggregate_by_month(groups: Groups, df: DataFrame) -> DataFrame:
        with_month_range = groups.totals(
            df, first_month=F.min("month_start"), last_month=F.max("month_start")
        )
        return (
            groups.quantiles(
                with_month_range.where("first_month < last_month"), "slope", median=0.5
            )
            .groupBy(*CELL_KEY, "month_start")
            .agg(
                F.count("*").alias("n"),
                F.sum(F.log(F.col("slope") / F.col("median"))).alias("log_sum"),
            )
        )

    catalog = Catalog(spark, source)
    results = (
        get_usable_results(catalog)
        .where("slope > 0")
        .select(*CELL_KEY, "slope", utc_month("result_at").alias("month_start"))
    )
    return (
        filter_to_stored_commits(
            apply_per_group(results, CELL_KEY, aggregate_by_month), catalog
        )
        .groupBy("system_config_id", "month_start")
        .agg(
            F.sum("n").alias("n_results"),
            F.count("*").alias("n_cells"),
            F.exp(F.sum("log_sum") / F.sum("n")).alias("relative_time"),
        )
    )


def identical_binary_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each system's false-alarm rate on commits that build the same executable as their parent."""
    catalog = Catalog(spark, source)
    builds = catalog["compilations"].distinct()
    is_control = F.col("own_digest") == F.col("parent_digest")
    return (
        get_scored_pairs(catalog)
        .join(
            builds.toDF("system_config_id", "commit_id", "own_digest"),
            ["system_config_id", "commit_id"],
            "left",
        )
        .join(
            builds.toDF("system_config_id", "parent_id", "parent_digest"),
            ["system_config_id", "parent_id"],
            "left",
        )
        .groupBy("system_config_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(is_control).alias("n_controls"),
            F.count_if(is_control & (F.col("slower") | F.col("faster"))).alias(
                "n_false_alarms"
            ),
        )
        .withColumn("false_alarm_rate", F.try_divide("n_false_alarms", "n_controls"))
    )


def system_speed_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise system speed ratios per function, using only the cells measured on both systems.

    ``geo_ratio`` is the time of ``system_b`` divided by that of ``system_a``. To avoid a self-join, each
    batch is pivoted into a workload-by-system matrix and only partial sums per system pair are emitted.
    """
    shared_workloads = (
        get_time_cells(Catalog(spark, source))
        .where("mean > 0")
        .groupBy("benchmark_id", "commit_id", *CASE)
        .agg(F.collect_list(F.struct("system_config_id", "mean")).alias("timings"))
        .where(F.size("timings") > 1)
        .select("function_id", "timings")
    )
    sums_schema = "system_a string, system_b string, function_id bigint, n bigint, log_sum double, n_b_faster bigint"
    return (
        shared_workloads.mapInArrow(_compute_comparison_sums, sums_schema)
        .groupBy("system_a", "system_b", "function_id")
        .agg(
            F.sum("n").alias("n_cells"),
            F.exp(F.sum("log_sum") / F.sum("n")).alias("geo_ratio"),
            F.sum("n_b_faster").alias("n_b_faster"),
        )
    )


def _compute_comparison_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        timings = pa.RecordBatch.from_struct_array(
            batch["timings"].flatten()
        ).to_pandas()
        timings["work"] = batch["timings"].value_parent_indices().to_numpy()
        for function_id, group in timings.groupby(
            batch["function_id"].to_numpy()[timings["work"]]
        ):
            matrix = group.pivot(
                index="work", columns="system_config_id", values="mean"
            ).sort_index(axis="columns")
            systems, means = matrix.columns.to_numpy(), matrix.to_numpy()
            measured_mask = (~np.isnan(means)).astype(float)
            counts = measured_mask.T @ measured_mask
            log_sums = measured_mask.T @ np.nan_to_num(np.log(means))
            faster_counts = np.array(
                [(means < means[:, [a]]).sum(axis=0) for a in range(len(systems))]
            )
            a, b = np.nonzero(np.triu(counts, 1))
            yield pa.record_batch(
                {
                    "system_a": systems[a],
                    "system_b": systems[b],
                    "function_id": np.full(len(a), function_id),
                    "n": counts[a, b].astype("int64"),
                    "log_sum": log_sums[a, b] - log_sums[b, a],
                    "n_b_faster": faster_counts[a, b],
                }
            )
