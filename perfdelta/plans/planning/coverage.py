"""Measurement coverage of the required tests.

A *slot* is a (suite, required commit, test) combination. On most systems most slots have no results,
so aggregations run over measured slots only and derive the rest by subtraction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.plans.planning.impact import get_required_commits
from perfdelta.plans.suites.lookups import suite_tests
from perfdelta.sources.catalog import Catalog
from perfdelta.sources.folders import materialize

SUITE_COMMIT_KEYS = ["benchmark_id", "commit_id"]
SYSTEM_SLOT_KEYS = ["system_config_id", *SUITE_COMMIT_KEYS, "test_id"]


def count_results_per_slot(results: DataFrame) -> DataFrame:
    """Return ``count_results`` per system, suite, commit and test, across all measure types."""
    return results.groupBy(*SYSTEM_SLOT_KEYS).agg(F.count("*").alias("count_results"))


class SuiteRequirements:
    """The tests and commits that each suite requires since a baseline.

    ``tests`` has benchmark_id and test_id. ``commits`` has benchmark_id, commit_id, commit_hash and
    ``n_tests`` for the suites that have tests.
    """

    def __init__(self, catalog: Catalog, baseline: str):
        self.tests = suite_tests(catalog).select("benchmark_id", "test_id")
        test_counts = self.tests.groupBy("benchmark_id").agg(
            F.count("*").alias("n_tests")
        )
        required_commits = get_required_commits(catalog, baseline).select(
            *SUITE_COMMIT_KEYS, "commit_hash"
        )
        self.commits = materialize(required_commits.join(test_counts, "benchmark_id"))

    def slots(self) -> DataFrame:
        """Return the test matrix, with one row per suite, required commit and test."""
        return self.commits.join(self.tests, "benchmark_id").select(
            *SUITE_COMMIT_KEYS, "test_id"
        )

    def measured(self, results: DataFrame) -> DataFrame:
        """Return ``count_results`` for each system and required slot with at least one result."""
        suite_result_counts = count_results_per_slot(results).join(
            self.tests, ["benchmark_id", "test_id"], "left_semi"
        )
        return suite_result_counts.join(self.commits, SUITE_COMMIT_KEYS, "left_semi")
