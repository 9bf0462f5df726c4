"""Archive results that were measured on an executable that has since been replaced."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.functions.identifiers import pack_digest, unpack_digest
from perfdelta.operators.joins import (
    broadcast_if_small,
    collect_matches,
    join_dimension,
    prefilter_by_bitmap,
)
from perfdelta.operators.layout import PartitionLayout
from perfdelta.plans.planning.coverage import SYSTEM_SLOT_KEYS, count_results_per_slot
from perfdelta.plans.runners.builds import BUILD_KEYS
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import PrepartitionedRows, Store

DIGEST_COLUMNS = ["measured_hash", "current_hash"]
RESULT_SORT_KEYS = [*BUILD_KEYS, "id"]


def expire_superseded_results(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Move results measured on a superseded executable from ``results`` to ``superseded_results``.

    Each run re-evaluates all results: those in the target, those already archived and any new ones in the
    source. Archived results are restored if their executable becomes current again. A result is written to
    one table before it is removed from the other, so an interrupted job loses no data and the next run
    completes the move. Returns the archived results, each with the number of results remaining for the
    same test, system, suite and commit.
    """
    store = Store(spark, source, target)
    source_catalog = Catalog(spark, source)
    missing_results = _find_missing_results(store, source_catalog)
    all_results = store["results"].unionByName(missing_results)
    build_result_counts = materialize(all_results.groupBy(*BUILD_KEYS).count())
    superseded = materialize(
        find_superseded_ids(all_results, store, build_result_counts)
    )
    # Both writes process the results and the superseded IDs together, so both count towards partition size.
    row_counts = build_result_counts.unionByName(
        superseded.select(*BUILD_KEYS, F.lit(1).alias("count"))
    )
    layout = PartitionLayout(
        row_counts, "system_config_id", "commit_id", spread_by="id"
    )

    results_to_append = missing_results.join(superseded, "id", "left_anti")
    if not results_to_append.isEmpty():
        store.append("results", results_to_append)
    digests = superseded.select("id", *DIGEST_COLUMNS).distinct()
    if "superseded_results" not in store or _rows_differ(
        store["superseded_results"].select("id", *DIGEST_COLUMNS), digests
    ):
        store.replace(
            "superseded_results",
            _get_results_to_archive(all_results, superseded, layout),
        )
    if superseded.join(missing_results, "id", "left_anti").isEmpty():
        store.carry_over("results")
    else:
        store.replace(
            "results", _get_results_to_retain(store["results"], superseded, layout)
        )

    return (
        store["superseded_results"]
        .join(count_results_per_slot(store["results"]), SYSTEM_SLOT_KEYS, "left")
        .selectExpr(
            "id AS result_id",
            *SYSTEM_SLOT_KEYS,
            *DIGEST_COLUMNS,
            "coalesce(count_results, 0) AS n_left"
        )
    )


def find_superseded_ids(
    results: DataFrame, catalog: Catalog, build_result_counts: DataFrame | None = None
) -> DataFrame:
    """Return the ``id``, system, commit and both digests of each superseded result.

    A result is superseded if its measured and current digests are both non-null and differ. Pass
    ``build_result_counts``, the ``count`` of results per system and commit, to avoid recomputing it.
    """
    build_key = F.struct(*BUILD_KEYS).alias("build")
    digest = pack_digest(F.col("executable_hash"))
    result_builds = catalog["result_builds"].filter("executable_hash IS NOT NULL")
    measured_digests = result_builds.select(
        F.col("result_id").alias("id"), digest.alias("measured_hash")
    )
    current_digests = catalog["compilations"].select(
        build_key, digest.alias("current_hash")
    )
    key_counts = (
        None
        if build_result_counts is None
        else build_result_counts.select(build_key, "count")
    )
    return (
        join_dimension(
            results.select("id", build_key),
            current_digests,
            "build",
            spread_by="id",
            how="left",
            counts=key_counts,
        )
        .join(measured_digests, "id")
        # Archive all rows that share an ID together, so that no ID ends up in both tables.
        .withColumn("builds", F.collect_set("build").over(Window.partitionBy("id")))
        .filter("measured_hash != current_hash")
        .select("id", F.inline("builds"), *DIGEST_COLUMNS)
        .distinct()
        .withColumns({name: unpack_digest(F.col(name)) for name in DIGEST_COLUMNS})
    )


def _get_results_to_archive(
    results: DataFrame, superseded: DataFrame, layout: PartitionLayout
) -> DataFrame:
    """Return the full rows of the superseded results, with both digests.

    A bitmap prefilter drops most builds without superseded results before the shuffle.
    """
    candidates = prefilter_by_bitmap(results, superseded.select(*BUILD_KEYS))
    digests = superseded.withColumn("digests", F.struct(*DIGEST_COLUMNS))
    candidates_with_digests = collect_matches(
        candidates, digests, RESULT_SORT_KEYS, "digests", layout.deal
    )
    return candidates_with_digests.select(*results.columns, F.inline("digests"))


def _get_results_to_retain(
    results: DataFrame, superseded: DataFrame, layout: PartitionLayout
) -> PrepartitionedRows:
    """Return the results that are not superseded, using one shuffle to both find them and partition them by system."""
    flagged_results = collect_matches(
        results,
        superseded.withColumn("marks", F.lit(True)),
        RESULT_SORT_KEYS,
        "marks",
        layout.deal,
    )
    return PrepartitionedRows(flagged_results.filter(F.size("marks") == 0))


def _find_missing_results(store: Store, source_catalog: Catalog) -> DataFrame:
    """Return the archived or source results that are missing from the store's ``results`` table."""
    stored_results = store["results"]
    candidate_dfs = (
        [store["superseded_results"].select(*stored_results.columns)]
        if "superseded_results" in store
        else []
    )
    if store.location("results") != source_catalog.location("results"):
        candidate_dfs.append(source_catalog["results"])
    missing_results = stored_results.limit(0)
    seen_ids = stored_results.select("id")
    for df in candidate_dfs:
        # Anti-join on IDs only. The missing IDs are usually few enough to broadcast, which avoids shuffling the samples.
        missing_ids = materialize(df.select("id").join(seen_ids, "id", "left_anti"))
        missing_results = missing_results.unionByName(
            df.join(
                broadcast_if_small(missing_ids, missing_ids.count()), "id", "left_semi"
            )
        )
        seen_ids = seen_ids.union(df.select("id"))
    return missing_results


def _rows_differ(left: DataFrame, right: DataFrame) -> bool:
    return (
        not left.union(right)
        .groupBy(*left.columns)
        .count()
        .filter("count != 2")
        .isEmpty()
    )
