"""Change impact analysis: which suites must run on which commits.

A suite *requires* every commit after the baseline that changed a file it watches, plus each such
commit's parent for comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.plans.history.importing import unseen_commits
from perfdelta.plans.suites.lookups import count_tests_per_suite
from perfdelta.plans.suites.watching import get_commits_touching_suites, watched_paths
from perfdelta.settings import DEFAULT_BASELINE
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.commit_log import (
    accepted_headers,
    changed_paths,
    read_commit_log,
)


def get_baseline_id(commits: DataFrame, baseline: str) -> Column:
    """Return the baseline's id as a literal for predicate pushdown, or null if it is not stored."""
    baseline_row = commits.filter(F.col("commit_hash") == baseline).select("id").first()
    return F.lit(baseline_row and baseline_row.id).cast("bigint")


def get_commits_since(commits: DataFrame, baseline: str) -> DataFrame:
    """Return commits with an id greater than the baseline's, or no rows if the baseline is not stored."""
    return commits.filter(F.col("id") > get_baseline_id(commits, baseline))


def get_affected_commits(catalog: Catalog, baseline: str) -> DataFrame:
    """Return one row per (commit, suite) where a commit after the baseline changed a file the suite watches."""
    recent_commits = get_commits_since(catalog["commits"], baseline).selectExpr(
        "id AS commit_id", "commit_hash", "parent_hash"
    )
    return get_commits_touching_suites(catalog).join(recent_commits, "commit_id")


def include_parent_commits(
    affected_commits: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return affected commits and their stored parents, deduplicated per suite and flagged by role."""
    commits_and_parents = affected_commits.select(
        "benchmark_id",
        F.posexplode(F.array("commit_hash", "parent_hash")).alias(
            "generation", "commit_hash"
        ),
    )
    return (
        commits_and_parents.groupBy("benchmark_id", "commit_hash")
        .agg(
            (F.min("generation") == 0).alias("is_affected"),
            (F.max("generation") == 1).alias("is_parent"),
        )
        .join(commits.selectExpr("commit_hash", "id AS commit_id"), "commit_hash")
    )


def get_required_commits(catalog: Catalog, baseline: str) -> DataFrame:
    """Return benchmark_id, commit_id, commit_hash, is_affected and is_parent for each suite's required commits."""
    return include_parent_commits(
        get_affected_commits(catalog, baseline), catalog["commits"]
    )


def commits_to_measure(
    spark: SparkSession, source: Source, baseline: str = DEFAULT_BASELINE
) -> DataFrame:
    """List each suite's required commits, with the reason they are required and the test count.

    "After the baseline" is determined by commit id, not by timestamp or ancestry.
    """
    catalog = Catalog(spark, source)
    return (
        get_required_commits(catalog, baseline)
        .join(count_tests_per_suite(catalog), "benchmark_id")
        .select(
            "commit_id",
            "benchmark_id",
            "commit_hash",
            "benchmark_name",
            "is_affected",
            "is_parent",
            "n_tests",
        )
    )


def incoming_commit_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report which suites are affected by the new commits in a history export, before it is imported."""
    catalog = Catalog(spark, source)
    matched_path_counts = (
        changed_paths(accepted_headers(read_commit_log(catalog["history_exports"])))
        .join(watched_paths(catalog), "file_path")
        .groupBy("commit_hash", "benchmark_id")
        .agg(F.count_distinct("file_path").alias("n_paths"))
    )
    return (
        unseen_commits(matched_path_counts, catalog["commits"])
        .join(count_tests_per_suite(catalog), "benchmark_id")
        .select("commit_hash", "benchmark_id", "benchmark_name", "n_paths", "n_tests")
    )
