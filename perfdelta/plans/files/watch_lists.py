"""Evaluate watch lists against the repository's file change history."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.text import enclosing_folders
from perfdelta.operators.components import connected_components
from perfdelta.operators.joins import flag_matches
from perfdelta.operators.set_similarity import JaccardMatcher
from perfdelta.plans.cells import filter_to_stored_commits
from perfdelta.plans.history.paths import stored_links, with_file
from perfdelta.plans.suites.watching import (
    get_commits_touching_suites,
    get_watched_files,
    watched_paths,
)
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize

MIN_COCHANGE_COMMITS = 2
MIN_COCHANGE_RATIO = Fraction(1, 4)

SKETCH_MERGE_TASKS = 64
"""Number of tasks that merge the per-partition frequency sketches, to avoid a single-task bottleneck."""


def watch_list_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest files for a suite's watch list based on how often they co-change with its watched files.

    ``confidence`` is the fraction of a file's commits that also touched the suite. ``lift`` is the ratio
    of that confidence to the base rate across all commits.
    """
    catalog = Catalog(spark, source)
    commit_files = materialize(stored_links(catalog))
    suite_commits = materialize(
        filter_to_stored_commits(get_commits_touching_suites(catalog), catalog)
    )
    commit_count = commit_files.agg(F.count_distinct("commit_id")).scalar()
    confidence = F.col("n_together") / F.col("file_commits")
    return (
        commit_files.join(suite_commits, "commit_id")
        .groupBy("benchmark_id", "file_id")
        .agg(F.count("*").alias("n_together"))
        .filter(F.col("n_together") >= MIN_COCHANGE_COMMITS)
        .join(get_watched_files(catalog), ["benchmark_id", "file_id"], "left_anti")
        .join(
            commit_files.groupBy("file_id").agg(F.count("*").alias("file_commits")),
            "file_id",
        )
        .join(catalog["repo_files"].withColumnRenamed("id", "file_id"), "file_id")
        .join(
            suite_commits.groupBy("benchmark_id").agg(
                F.count("*").alias("suite_commits")
            ),
            "benchmark_id",
        )
        .select(
            "benchmark_id",
            "file_id",
            "file_path",
            "n_together",
            confidence.alias("confidence"),
            (confidence * commit_count / F.col("suite_commits")).alias("lift"),
        )
    )


def watch_coverage_by_folder(spark: SparkSession, source: Source) -> DataFrame:
    """Report watch coverage at every folder level, including the number of commits that trigger no suite."""
    catalog = Catalog(spark, source)
    files = _get_files_with_watch_flag(catalog).withColumn(
        "folders", enclosing_folders(F.col("file_path"))
    )
    files = materialize(files.drop("file_path"))
    folder = F.explode("folders").alias("folder")
    file_counts = (
        files.select(folder, "is_watched")
        .groupBy("folder")
        .agg(F.count("*").alias("n_files"), F.count_if("is_watched").alias("n_watched"))
    )
    commits = flag_matches(
        catalog.ids("commits", "commit_id"),
        get_commits_touching_suites(catalog).select("commit_id").distinct(),
        "triggers",
    )
    commit_counts = (
        with_file(catalog["commit_files"], files)
        .join(materialize(commits), "commit_id")
        .select(folder, "commit_id", "triggers")
        .distinct()
        .groupBy("folder")
        .agg(
            F.count("*").alias("n_commits"),
            F.count_if(~F.col("triggers")).alias("n_unwatched_commits"),
        )
    )
    return file_counts.join(commit_counts, "folder", "left").fillna(0)


def cochange_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group files that frequently change together, as candidates for a shared watch list.

    Two files share an edge if at least two commits touched both and their commit sets have a Jaccard
    similarity of at least 0.25. Each group is a connected component, identified by its smallest file ID.
    """
    catalog = Catalog(spark, source)
    commit_files = materialize(
        stored_links(catalog).selectExpr("file_id AS item", "commit_id AS bucket")
    )
    components = connected_components(
        JaccardMatcher(MIN_COCHANGE_COMMITS, MIN_COCHANGE_RATIO).spanning_edges(
            commit_files
        )
    )
    files = materialize(
        _get_files_with_watch_flag(catalog)
        .join(components.toDF("file_id", "component"), "file_id", "left")
        .select(
            "file_id",
            F.coalesce("component", "file_id").alias("group_id"),
            "is_watched",
        )
    )
    groups = files.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.bool_or("is_watched").alias("group_watched")
    )
    return files.join(materialize(groups), "group_id").select(
        "file_id", "group_id", "group_size", "group_watched"
    )


def approx_hot_files(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Find files with at least ``min_share`` of all commit-file links, which would overload runners if watched.

    Uses a fixed-size frequent-items sketch instead of exact counts. Its error is below ``min_share / 4``,
    so no qualifying file is missed and no file below ``min_share / 2`` is returned.
    """
    catalog = Catalog(spark, source)
    max_tracked = round(40 / min_share)
    top_k = round(2 / min_share)
    return (
        catalog["commit_files"]
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_TASKS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(file_id, {max_tracked}) AS sketch"),
            F.count("*").alias("n_links"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("n_links").alias("n_links"),
        )
        .selectExpr(
            "n_links",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (file_id, approx_commits)",
        )
        .filter(F.col("approx_commits") >= 0.75 * min_share * F.col("n_links"))
        .join(
            catalog["repo_files"].withColumnRenamed("id", "file_id"), "file_id", "left"
        )
        .select("file_id", "file_path", "approx_commits")
    )


def _get_files_with_watch_flag(catalog: Catalog) -> DataFrame:
    files = catalog["repo_files"].withColumnRenamed("id", "file_id")
    return flag_matches(
        files, watched_paths(catalog).select("file_path").distinct(), "is_watched"
    )
