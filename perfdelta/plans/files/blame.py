"""Attribute performance regressions to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.plans.cells import get_scored_pairs
from perfdelta.plans.history.paths import stored_links
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize


def file_regression_blame(spark: SparkSession, source: Source) -> DataFrame:
    """Score files by how often their changes coincide with a regression.

    Each commit with a slower pair splits one unit of ``blame`` evenly across the files it touched, so a
    large commit contributes little to any single file.
    """
    catalog = Catalog(spark, source)
    compared_commits = (
        get_scored_pairs(catalog)
        .groupBy("commit_id")
        .agg(F.bool_or("slower").alias("regressed"))
    )
    commit_files = materialize(
        stored_links(catalog).join(materialize(compared_commits), "commit_id")
    )
    weights = materialize(
        commit_files.filter("regressed")
        .groupBy("commit_id")
        .agg((1 / F.count("*")).alias("share"))
    )
    return (
        commit_files.join(weights, "commit_id", "left")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if("regressed").alias("n_regressed"),
            F.coalesce(F.sum("share"), F.lit(0.0)).alias("blame"),
        )
        .join(catalog["repo_files"].withColumnRenamed("id", "file_id"), "file_id")
        .select("file_id", "file_path", "n_compared", "n_regressed", "blame")
    )
