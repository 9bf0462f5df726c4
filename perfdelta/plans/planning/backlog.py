"""Coverage progress and remaining measurement backlog per system."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.operators.joins import cross_join_dimension
from perfdelta.plans.planning.coverage import SUITE_COMMIT_KEYS, SuiteRequirements
from perfdelta.settings import DEFAULT_BASELINE, TARGET_RESULTS
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize


def slot_coverage(
    spark: SparkSession,
    source: Source,
    baseline: str = DEFAULT_BASELINE,
    target_results: int = TARGET_RESULTS,
) -> DataFrame:
    """Return each required slot with the number of systems that have started and finished it.

    ``counts`` holds the result count per stored system; systems with no results are omitted.
    """
    catalog = Catalog(spark, source)
    slot_keys = [*SUITE_COMMIT_KEYS, "test_id"]
    requirements = SuiteRequirements(catalog, baseline)
    started_slots = (
        requirements.measured(catalog["results"])
        .join(
            catalog.ids("system_configs", "system_config_id"),
            "system_config_id",
            "left_semi",
        )
        .groupBy(*slot_keys)
        .agg(
            F.count("*").alias("n_started"),
            F.count_if(F.col("count_results") >= target_results).alias("n_finished"),
            F.sort_array(
                F.collect_list(F.struct("system_config_id", "count_results"))
            ).alias("counts"),
        )
    )
    return (
        requirements.slots()
        .join(started_slots, slot_keys, "left")
        .fillna(0)
        .withColumn("counts", F.coalesce("counts", F.array()))
    )


def coverage_progress(
    spark: SparkSession,
    source: Source,
    baseline: str = DEFAULT_BASELINE,
    target_results: int = TARGET_RESULTS,
) -> DataFrame:
    """Report progress towards ``target_results`` results in every slot, per system and suite.

    Counts are capped at the target, so extra results in one slot do not offset missing results in another.
    """
    catalog = Catalog(spark, source)
    requirements = SuiteRequirements(catalog, baseline)
    result_count = F.col("count_results")
    slot_counts = requirements.commits.groupBy("benchmark_id").agg(
        F.sum("n_tests").alias("n_slots")
    )
    progress = (
        requirements.measured(catalog["results"])
        .groupBy("system_config_id", "benchmark_id")
        .agg(
            F.count("*").alias("n_started"),
            F.count_if(result_count >= target_results).alias("n_finished"),
            F.sum(F.least(result_count, F.lit(target_results))).alias("useful"),
        )
    )
    target_total = F.col("n_slots") * target_results
    return (
        cross_join_dimension(
            slot_counts, catalog.ids("system_configs", "system_config_id")
        )
        .join(progress, ["system_config_id", "benchmark_id"], "left")
        .fillna(0, ["n_started", "n_finished", "useful"])
        .select(
            "system_config_id",
            "benchmark_id",
            "n_slots",
            (F.col("n_slots") - F.col("n_started")).alias("n_untouched"),
            "n_finished",
            (target_total - F.col("useful")).alias("results_missing"),
            F.try_divide("useful", target_total).alias("share_done"),
        )
    )


def remaining_cycles(
    spark: SparkSession,
    source: Source,
    baseline: str = DEFAULT_BASELINE,
    target_results: int = TARGET_RESULTS,
) -> DataFrame:
    """Return each system's remaining cycles with their slot count, commit count and estimated duration.

    A cycle adds one result to every slot at the system's minimum result count, so the cycle starting at
    level L runs all slots except those that currently have more than L results. A test's estimated
    duration is its historical mean across all systems.
    """
    catalog = Catalog(spark, source)
    requirements = SuiteRequirements(catalog, baseline)
    results = catalog["results"]
    # Use decimals so that the cost of skipped slots can be subtracted from the total without losing precision.
    test_costs = materialize(
        results.groupBy("test_id").agg(
            F.avg("benchmark_duration_us").cast("decimal(28,9)").alias("cost")
        )
    )
    suite_costs = (
        requirements.tests.join(test_costs, "test_id")
        .groupBy("benchmark_id")
        .agg(F.sum("cost").alias("cost"))
    )
    totals = requirements.commits.join(suite_costs, "benchmark_id", "left").agg(
        F.sum("n_tests").alias("slots"),
        F.count_distinct("commit_id").alias("commits"),
        F.sum("cost").alias("cost"),
    )
    skipped = _count_skipped_per_level(
        requirements.measured(results).join(test_costs, "test_id"),
        requirements,
        target_results,
    )
    cycles = catalog.ids("system_configs", "system_config_id").withColumn(
        "level", _explode_levels_below(F.lit(target_results))
    )
    return (
        cross_join_dimension(totals, cycles)
        .join(skipped, ["system_config_id", "level"], "left")
        .selectExpr(
            "system_config_id",
            "level",
            "slots - coalesce(skipped_slots, 0) AS n_slots",
            "commits - coalesce(skipped_commits, 0) AS n_commits",
            "CAST(coalesce(cost - skipped_cost, cost, 0) AS double) AS expected_us",
        )
        .filter("n_slots > 0")
        .withColumn(
            "cycle_no",
            F.count("*").over(Window.partitionBy("system_config_id").orderBy("level")),
        )
        .select("system_config_id", "cycle_no", "n_slots", "n_commits", "expected_us")
    )


def _count_skipped_per_level(
    measured_slots: DataFrame, requirements: SuiteRequirements, target_results: int
) -> DataFrame:
    """Aggregate skipped slots (result count > level), their cost and fully skipped commits per system and level."""
    slots_per_commit = requirements.commits.groupBy("commit_id").agg(
        F.sum("n_tests").alias("commit_slots")
    )
    return (
        measured_slots.withColumn(
            "level",
            _explode_levels_below(F.least("count_results", F.lit(target_results))),
        )
        .groupBy("system_config_id", "commit_id", "level")
        .agg(F.count("*").alias("slots"), F.sum("cost").alias("cost"))
        .join(slots_per_commit, "commit_id")
        .groupBy("system_config_id", "level")
        .agg(
            F.sum("slots").alias("skipped_slots"),
            F.count_if(F.col("slots") == F.col("commit_slots")).alias(
                "skipped_commits"
            ),
            F.sum("cost").alias("skipped_cost"),
        )
    )


def _explode_levels_below(count: Column) -> Column:
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)))
