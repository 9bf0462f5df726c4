"""Commit tree structure. A commit without a stored parent is a root; commits that reach no root are dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.operators.forest import euler_tour
from perfdelta.operators.groups import Groups, apply_per_group, running_max
from perfdelta.operators.joins import join_dimension
from perfdelta.settings import DEFAULT_BASELINE
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize


def commit_parents(commits: DataFrame) -> DataFrame:
    """Return each commit's ``id`` and ``parent_id``, which is null if the parent is not stored."""
    parents = commits.selectExpr("commit_hash AS parent_hash", "id AS parent_id")
    joined = join_dimension(
        commits.select("id", "parent_hash"),
        parents,
        "parent_hash",
        spread_by="id",
        how="left",
    )
    return joined.groupBy("id").agg(F.min("parent_id").alias("parent_id"))


def commit_tour(commits: DataFrame) -> DataFrame:
    """Return commit_id, root_id, depth, enter and leave for each commit; see :func:`euler_tour`."""
    return materialize(
        euler_tour(commit_parents(commits)).withColumnRenamed("id", "commit_id")
    )


def commit_depths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each commit's root, depth and number of descendants."""
    return euler_tour(commit_parents(Catalog(spark, source)["commits"])).selectExpr(
        "id AS commit_id", "root_id", "depth", "(leave - enter) div 2 AS n_descendants"
    )


def baseline_ancestry(
    spark: SparkSession, source: Source, baseline: str = DEFAULT_BASELINE
) -> DataFrame:
    """Classify each commit's relation to the baseline and check whether the planner's "higher id" rule agrees."""
    commits = Catalog(spark, source)["commits"]
    tour = commit_tour(commits)
    baseline_ids = commits.filter(F.col("commit_hash") == baseline).selectExpr(
        "id AS commit_id"
    )
    baseline_row = tour.join(baseline_ids, "commit_id").first()
    baseline_commit = F.struct(
        *(
            F.lit(baseline_row and baseline_row[column]).cast("bigint").alias(column)
            for column in tour.columns
        )
    )
    commit = F.struct(*tour.columns)
    relation = (
        F.when(commit["commit_id"] == baseline_commit["commit_id"], "baseline")
        .when(_is_descendant_or_self(commit, baseline_commit), "descendant")
        .when(_is_descendant_or_self(baseline_commit, commit), "ancestor")
        .otherwise("other")
    )
    return (
        tour.filter(F.lit(baseline_row is not None))
        .withColumn("relation", relation)
        .select(
            "commit_id",
            "relation",
            F.when(
                F.col("relation") != "other",
                F.abs(commit["depth"] - baseline_commit["depth"]),
            ).alias("distance"),
            (
                (commit["commit_id"] > baseline_commit["commit_id"])
                == (F.col("relation") == "descendant")
            ).alias("id_rule_agrees"),
        )
    )


def branch_fork_points(spark: SparkSession, source: Source) -> DataFrame:
    """Find the mainline fork point that each side-branch commit should be benchmarked against.

    A tree's mainline consists of its highest-id commit and all of that commit's ancestors.
    """

    def with_branch_start(groups: Groups, tour: DataFrame) -> DataFrame:
        commit = F.struct("commit_id", "root_id", "enter", "leave")
        branch_commits = groups.totals(tour, head=F.max(commit)).filter(
            ~_is_descendant_or_self(F.col("head"), commit)
        )
        # Among the side-branch commits entered so far, the current branch's first commit has the largest ``leave``.
        return groups.running(
            branch_commits,
            ["enter"],
            start=running_max(F.struct("leave", "commit_id", "depth")),
        )

    commits = Catalog(spark, source)["commits"]
    return (
        apply_per_group(commit_tour(commits), ["root_id"], with_branch_start)
        .join(commit_parents(commits), F.col("start.commit_id") == F.col("id"))
        .selectExpr(
            "commit_id",
            "parent_id AS fork_commit_id",
            "depth - start.depth + 1 AS distance",
            "id AS branch_start_id",
            "leave = enter + 1 AS is_tip",
        )
    )


def _is_descendant_or_self(commit: Column, ancestor: Column) -> Column:
    """Check whether ``commit`` is ``ancestor`` or one of its descendants, using their Euler tour intervals."""
    return (commit["root_id"] == ancestor["root_id"]) & commit["enter"].between(
        ancestor["enter"], ancestor["leave"]
    )
