"""Watch lists: the exact file paths that trigger a suite rerun when they change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.operators.numbering import get_max_id, number_rows
from perfdelta.plans.history.paths import encode_files
from perfdelta.plans.suites.lookups import resolve_benchmark_ids
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import (
    StagedBatch,
    Store,
    run_concurrently,
    finish_staged_batches,
)


def explode_watched_paths(suites: DataFrame) -> DataFrame:
    """Return one (benchmark_id, file_path) row per non-null entry of ``watched_paths``, keeping duplicates."""
    return suites.select(
        F.col("id").alias("benchmark_id"), F.explode("watched_paths").alias("file_path")
    ).dropna()


def watched_paths(catalog: Catalog) -> DataFrame:
    """Return the distinct (benchmark_id, file_path) pairs declared by suites or linked to them later."""
    suite_paths = explode_watched_paths(catalog["benchmarks"])
    if "benchmark_files" in catalog:
        linked_files = catalog["benchmark_files"].join(
            _rename_file_id(catalog["repo_files"]), "file_id"
        )
        suite_paths = suite_paths.unionByName(linked_files.select(*suite_paths.columns))
    return suite_paths.distinct()


def get_watched_files(catalog: Catalog) -> DataFrame:
    """Return the distinct (benchmark_id, file_id) pairs for watched paths that exist in ``repo_files``."""
    return (
        watched_paths(catalog)
        .join(_rename_file_id(catalog["repo_files"]), "file_path")
        .drop("file_path")
    )


def get_commits_touching_suites(catalog: Catalog) -> DataFrame:
    """Return the distinct (benchmark_id, commit_id) pairs where the commit changed a watched file."""
    return (
        catalog["commit_files"]
        .join(get_watched_files(catalog), "file_id")
        .drop("file_id")
        .distinct()
    )


def stage_watch_links(
    batch: StagedBatch, store: Store, suite_paths: DataFrame
) -> DataFrame:
    """Stage a link for each (benchmark_id, file_path) row, and ``repo_files`` rows for unknown paths.

    Duplicate links are allowed. Existing links are subtracted from the requested rows, so repeating a
    request is idempotent. Returns the new ``repo_files`` rows.
    """
    new_files = batch.stage("repo_files", encode_files(store, suite_paths))
    files = _rename_file_id(store["repo_files"].unionByName(new_files))
    links = suite_paths.join(files, "file_path").select("benchmark_id", "file_id")
    max_id = 0
    if "benchmark_files" in store:
        stored_links = store["benchmark_files"]
        links = links.exceptAll(stored_links.select(*links.columns))
        max_id = get_max_id(stored_links.select("id"))
    batch.stage("benchmark_files", number_rows(links, links.columns, "id", max_id))
    return new_files


def register_watched_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Add each request's paths to the watch list of the matching stored suite.

    Requests for unknown suites are appended to ``refused_requests``. Returns each suite's distinct
    paths, their occurrence counts in the suite and the requests, and their file id before and after.
    """
    store = Store(spark, source, target)
    finish_staged_batches(store)
    suites = store["benchmarks"]
    stored_files = store["repo_files"]
    requests = resolve_benchmark_ids(
        store["suite_requests"].withColumn("benchmark_name", F.col("name")), suites
    )
    added = explode_watched_paths(requests.withColumnRenamed("benchmark_id", "id"))
    suite_paths = materialize(
        explode_watched_paths(suites)
        .withColumn("added", F.lit(False))
        .unionByName(added.withColumn("added", F.lit(True)))
    )
    rejected = requests.filter(F.col("benchmark_id").isNull()).withColumn(
        "reason", F.lit("unknown_suite")
    )
    batch = StagedBatch(store)
    new_files, _ = run_concurrently(
        spark,
        lambda: stage_watch_links(batch, store, suite_paths),
        lambda: store.append("refused_requests", rejected),
    )
    batch.apply()

    files = stored_files.withColumn("stored_file_id", F.col("id")).unionByName(
        new_files, allowMissingColumns=True
    )
    return (
        suite_paths.groupBy("benchmark_id", "file_path")
        .agg(
            F.count_if(~F.col("added")).alias("n_stored"),
            F.count_if("added").alias("n_added"),
        )
        .join(_rename_file_id(files), "file_path")
        .select(
            "benchmark_id",
            "file_path",
            "n_stored",
            "n_added",
            "stored_file_id",
            "file_id",
        )
    )


def _rename_file_id(repo_files: DataFrame) -> DataFrame:
    return repo_files.withColumnRenamed("id", "file_id")
