"""Ref resolution. A *ref* is a release name or a full commit hash, matched exactly and never by prefix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.plans.history.staging import resolve_commit_ids
from perfdelta.sources.catalog import Catalog


def get_latest_release_tags(catalog: Catalog) -> DataFrame:
    """Return the latest ``commit_hash`` for each release ``name``, or null if the release was withdrawn."""
    return (
        catalog.or_empty("release_tags")
        .groupBy("name")
        .agg(F.max_by("commit_hash", "id").alias("commit_hash"))
    )


def resolve_refs(refs: DataFrame, catalog: Catalog) -> DataFrame:
    """Resolve each distinct ``ref`` to a stored ``commit_id``, dropping unmatched refs.

    A release name takes precedence over an identical commit hash.
    """
    refs_with_tags = refs.distinct().join(
        get_latest_release_tags(catalog), F.col("ref") == F.col("name"), "left"
    )
    ref_hashes = refs_with_tags.selectExpr(
        "ref", "if(name IS NULL, ref, commit_hash) AS commit_hash"
    )
    return (
        resolve_commit_ids(ref_hashes, catalog["commits"])
        .select("ref", "commit_id")
        .dropna()
    )
