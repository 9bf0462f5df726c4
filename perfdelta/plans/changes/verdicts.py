"""Aggregate scored pairs into per-commit verdicts, change breakdowns and coverage gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.functions.numbers import geometric_mean
from perfdelta.functions.text import json_text
from perfdelta.operators.joins import flag_matches, join_null_safe
from perfdelta.operators.numbering import number_rows
from perfdelta.operators.set_cover import greedy_cover
from perfdelta.plans.cells import (
    CASE,
    get_time_cells,
    join_parent_cells,
    get_scored_pairs,
)
from perfdelta.plans.runners.systems import UNKNOWN
from perfdelta.plans.suites.watching import get_commits_touching_suites
from perfdelta.sources.catalog import Catalog, Source


def commit_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each commit per suite as slower, faster, mixed or unchanged, for use as a regression gate.

    ``geo_ratio`` is the geometric mean of the commit-to-parent time ratio across all its pairs.
    """
    slower = F.col("n_slower") > 0
    faster = F.col("n_faster") > 0
    verdict = (
        F.when(slower & faster, "mixed")
        .when(slower, "slower")
        .when(faster, "faster")
        .otherwise("unchanged")
    )
    return (
        get_scored_pairs(Catalog(spark, source))
        .groupBy("commit_id", "benchmark_id")
        .agg(
            F.count("*").alias("n_pairs"),
            *_change_count_columns(),
            geometric_mean(F.col("ratio")).alias("geo_ratio"),
        )
        .withColumn("verdict", verdict)
    )


def cross_system_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Report cross-system agreement and the affected architectures for each case that changed at a commit."""
    catalog = Catalog(spark, source)
    architectures = catalog["system_configs"].select(
        F.col("id").alias("system_config_id"),
        json_text(F.col("cpu_info"), "arch").alias("arch"),
    )
    affected_arch = F.when(
        F.col("slower") | F.col("faster"), F.coalesce("arch", F.lit(UNKNOWN))
    )
    n_systems = F.col("n_systems")
    n_slower = F.col("n_slower")
    n_faster = F.col("n_faster")
    agreement = (
        F.when(n_systems == 1, "single")
        .when((n_slower > 0) & (n_faster > 0), "opposed")
        .when(n_slower + n_faster == n_systems, "all")
        .otherwise("some")
    )
    group_keys = ["commit_id", "benchmark_id", *CASE]
    return (
        get_scored_pairs(catalog)
        .join(architectures, "system_config_id", "left")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_systems"),
            *_change_count_columns(),
            F.collect_set(affected_arch).alias("archs"),
        )
        .filter(n_slower + n_faster > 0)
        .select(
            *group_keys,
            n_systems,
            n_slower,
            n_faster,
            agreement.alias("agreement"),
            F.array_join(F.sort_array("archs"), ",").alias("moved_archs"),
        )
    )


def change_by_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return labelled heatmap data with each commit's time ratio per operand size and per function."""
    catalog = Catalog(spark, source)
    labels = catalog["bench_functions"].selectExpr(
        "id AS function_id", "x_label", "y_label"
    )
    function_window = Window.partitionBy("commit_id", "benchmark_id", "function_id")
    return (
        get_scored_pairs(catalog)
        .filter(F.col("ratio").isNotNull())
        .join(labels, "function_id")
        .groupBy("commit_id", "benchmark_id", *CASE, "x_label", "y_label")
        .agg(
            F.count("*").alias("n_systems"),
            geometric_mean(F.col("ratio")).alias("geo_ratio"),
        )
        .withColumn(
            "function_ratio", F.exp(F.avg(F.log("geo_ratio")).over(function_window))
        )
    )


def report_blind_spots(spark: SparkSession, source: Source) -> DataFrame:
    """Return measured commits that the regression report omits or cannot score, with cell counts by reason.

    A cell is ``unpaired`` if the parent commit has no matching cell, ``single`` if either side has one
    result, and ``flat`` if both sides have zero variance. ``touches_suite`` flags the highest-priority
    commits: those that touched a file the suite watches.
    """
    catalog = Catalog(spark, source)
    states = ("unpaired", "single", "flat", "scored")
    state = (
        F.when(F.col("a_n").isNull(), "unpaired")
        .when(F.least("a_n", "b_n") == 1, "single")
        .when(F.greatest("a_variance", "b_variance") == 0, "flat")
        .otherwise("scored")
    )
    state_counts = (
        join_parent_cells(get_time_cells(catalog), how="left")
        .withColumn("state", state)
        .groupBy("system_config_id", "benchmark_id", "commit_id")
        .agg(
            *(F.count_if(F.col("state") == name).alias(f"n_{name}") for name in states)
        )
        .filter("n_unpaired + n_single + n_flat > 0")
    )
    return flag_matches(
        state_counts, get_commits_touching_suites(catalog), "touches_suite"
    ).select(*state_counts.columns, "touches_suite")


def smoke_test_selection(spark: SparkSession, source: Source) -> DataFrame:
    """Select a small set of cases per suite that covers every commit with a regression.

    Uses greedy set cover: each step selects the case that detects the most commits not yet covered.
    """
    catalog = Catalog(spark, source)
    candidates = number_rows(
        catalog["tests"].select(*CASE).distinct(),
        [F.asc_nulls_last(c) for c in CASE],
        "option",
    )
    regressions = join_null_safe(
        get_scored_pairs(catalog).filter("slower"), candidates, CASE
    )
    selected_cases = greedy_cover(
        regressions.selectExpr(
            "benchmark_id AS problem", "option", "commit_id AS element"
        )
    )
    return selected_cases.join(candidates, "option").selectExpr(
        "problem AS benchmark_id", "pick_no", *CASE, "n_covered AS n_caught"
    )


def _change_count_columns() -> list[Column]:
    return [
        F.count_if("slower").alias("n_slower"),
        F.count_if("faster").alias("n_faster"),
    ]
