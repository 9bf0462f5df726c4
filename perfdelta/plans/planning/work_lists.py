"""Work lists: the tests that each system should run in its next cycle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.numbers import floor_div
from perfdelta.operators.groups import with_group_running_aggregates, running_sum
from perfdelta.operators.joins import cross_join_dimension
from perfdelta.plans.planning.coverage import SUITE_COMMIT_KEYS, SuiteRequirements
from perfdelta.settings import (
    DEFAULT_BASELINE,
    TARGET_RESULTS,
    get_rows_per_task,
    compute_partition_count,
)
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store


def plan_next_cycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    baseline: str = DEFAULT_BASELINE,
    target_results: int = TARGET_RESULTS,
    seed: int = 0,
) -> DataFrame:
    """List each system's least-measured required tests, and write them to ``work_lists``.

    Each system is assigned the slots at its minimum result count across all suites, so new commits catch
    up before anything is repeated. Nothing is assigned once every slot has ``target_results``. ``run_order``
    groups tests by commit, so each commit is built once, and is randomised within a commit, so transient
    noise does not always affect the same tests.
    """
    store = Store(spark, source, target)
    planner = CyclePlanner(store, store["results"], baseline, target_results)
    store.replace(
        "work_lists",
        planner.next_tests(store.ids("system_configs", "system_config_id"), seed),
    )
    return store["work_lists"]


def system_work_list(
    spark: SparkSession,
    source: Source,
    system: str,
    baseline: str = DEFAULT_BASELINE,
    target_results: int = TARGET_RESULTS,
) -> DataFrame:
    """Return one system's next tests in run order. Reads only that system's results and writes nothing."""
    catalog = Catalog(spark, source)
    system_results = catalog["results"].filter(F.col("system_config_id") == system)
    system_df = spark.range(1).select(F.lit(system).alias("system_config_id"))
    return (
        CyclePlanner(catalog, system_results, baseline, target_results)
        .next_tests(system_df)
        .orderBy("run_order")
    )


class CyclePlanner:
    """Plans the next cycle for any set of systems in a single pass over their results."""

    def __init__(
        self,
        catalog: Catalog,
        results: DataFrame,
        baseline: str,
        target_results: int = TARGET_RESULTS,
    ):
        self._catalog = catalog
        self._target_results = target_results
        self._required = SuiteRequirements(catalog, baseline)
        self._measured = materialize(self._required.measured(results))
        self._slot_count = self._required.commits.agg(F.sum("n_tests")).first()[0] or 0

    def least_covered(self, systems: DataFrame) -> DataFrame:
        """Return each system's ``min_count`` across slots (null if none) and next-cycle test count ``n_next``."""
        coverage_stats = (
            self._measured.groupBy("system_config_id", "count_results")
            .count()
            .groupBy("system_config_id")
            .agg(
                F.sum("count").alias("started"),
                F.min("count_results").alias("lowest"),
                F.min_by("count", "count_results").alias("at_lowest"),
            )
        )
        n_unmeasured = self._slot_count - F.coalesce("started", F.lit(0))
        min_count = F.when(n_unmeasured > 0, 0).otherwise(F.col("lowest"))
        n_at_min_count = F.when(n_unmeasured > 0, n_unmeasured).otherwise(
            F.col("at_lowest")
        )
        return systems.join(coverage_stats, "system_config_id", "left").select(
            "system_config_id",
            min_count.alias("min_count"),
            F.when(min_count < self._target_results, n_at_min_count)
            .otherwise(0)
            .alias("n_next"),
        )

    def next_tests(self, systems: DataFrame, seed: int = 0) -> DataFrame:
        """Return one row per system and due slot, with its ``run_order``.

        A running sum gives each commit's starting offset. A commit's tests, bounded by the total number
        of tests, are only sorted and exploded after the last shuffle.
        """
        group_keys = ["system_config_id", "commit_id", "commit_hash", "min_count"]
        due_commits = (
            self._due_tests(systems)
            .groupBy(*group_keys)
            .agg(
                F.sum("n_due").alias("n_due"),
                F.collect_list(F.struct("benchmark_id", "measured_tests")).alias(
                    "suites"
                ),
            )
        )
        running_totals = with_group_running_aggregates(
            materialize(due_commits),
            group_keys[:1],
            ["commit_id"],
            through=running_sum(F.col("n_due")),
        )
        spark = self._catalog.spark
        offset = F.col("through") - F.col("n_due")
        tests_by_suite = self._required.tests.groupBy("benchmark_id").agg(
            F.collect_list("test_id").alias("all_tests")
        )
        suite_names = self._catalog["benchmarks"].selectExpr(
            "id AS benchmark_id", "name AS benchmark_name"
        )
        sorted_tests = F.sort_array(
            F.flatten(F.collect_list(_due_tests_with_sort_keys(seed)))
        )
        return (
            running_totals.withColumns(
                {"before": offset, "page": floor_div(offset, get_rows_per_task(spark))}
            )
            .repartition(compute_partition_count(spark), "system_config_id", "page")
            .select("*", F.inline("suites"))
            .join(tests_by_suite, "benchmark_id")
            .groupBy(*group_keys, "page", "before")
            .agg(sorted_tests.alias("queue"))
            .select("*", F.posexplode("queue").alias("place", "lot"))
            .withColumn("benchmark_id", F.col("lot.benchmark_id"))
            .join(suite_names, "benchmark_id")
            .selectExpr(
                "system_config_id",
                "commit_id",
                "commit_hash",
                "benchmark_id",
                "benchmark_name",
                "lot.test_id",
                "min_count AS count_results",
                "before + place + 1 AS run_order",
            )
        )

    def _due_tests(self, systems: DataFrame) -> DataFrame:
        """Return ``n_due`` and ``measured_tests`` for each system, suite and commit with tests due.

        ``measured_tests`` lists the tests to exclude when ``min_count`` is 0, and the tests to run otherwise.
        """
        pending_systems = materialize(
            self.least_covered(systems).filter("n_next > 0").drop("n_next")
        )
        measured_tests = (
            self._measured.join(pending_systems, "system_config_id")
            .filter("min_count IN (0, count_results)")
            .groupBy("system_config_id", *SUITE_COMMIT_KEYS)
            .agg(F.collect_list("test_id").alias("measured_tests"))
        )
        n_measured = F.coalesce(F.array_size("measured_tests"), F.lit(0))
        return (
            cross_join_dimension(self._required.commits, pending_systems)
            .join(measured_tests, ["system_config_id", *SUITE_COMMIT_KEYS], "left")
            .withColumn(
                "n_due",
                F.when(
                    F.col("min_count") == 0, F.col("n_tests") - n_measured
                ).otherwise(n_measured),
            )
            .filter("n_due > 0")
        )


def _due_tests_with_sort_keys(seed: int) -> Column:
    """Return a row's due tests, each prefixed with a deterministic hash sort key that varies by cycle."""
    unmeasured_tests = F.array_except(
        "all_tests", F.coalesce("measured_tests", F.array())
    )
    due_tests = F.when(F.col("min_count") == 0, unmeasured_tests).otherwise(
        F.col("measured_tests")
    )

    def with_sort_key(test_id: Column) -> Column:
        sort_key = F.xxhash64(
            F.lit(seed), "system_config_id", "commit_id", "min_count", test_id
        )
        return F.struct(
            sort_key.alias("draw"), "benchmark_id", test_id.alias("test_id")
        )

    return F.transform(due_tests, with_sort_key)
