"""Set up a catalog directory that users can query with SQL."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.plans.reports.regressions import register_views
from perfdelta.plans.suites.watching import explode_watched_paths, stage_watch_links
from perfdelta.sources.catalog import Source
from perfdelta.sources.schemas import CATALOG_TABLES
from perfdelta.sources.store import (
    StagedBatch,
    Store,
    run_concurrently,
    finish_staged_batches,
)


def load_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate and load the ten catalog tables into ``target``, and register them and the reports as SQL views.

    A schema mismatch aborts the load before anything is written. Results are partitioned by system.
    The suites' watch lists populate the link table ``benchmark_files``, and watched paths that no
    commit has touched yet are added to ``repo_files``. Tables that already exist in the target are
    not copied again. Returns each table's row count.
    """
    store = Store(spark, source, target)
    source_tables = [name for name in CATALOG_TABLES if name != "benchmark_files"]
    run_concurrently(
        spark, *(partial(store.check_schema, name) for name in source_tables)
    )
    finish_staged_batches(store)

    def link_watched_files() -> None:
        batch = StagedBatch(store)
        stage_watch_links(batch, store, explode_watched_paths(store["benchmarks"]))
        batch.apply()

    copy_tasks = [
        partial(store.carry_over, name)
        for name in source_tables
        if name != "repo_files"
    ]
    run_concurrently(spark, link_watched_files, *copy_tasks)
    register_views(spark, store.target.path)
    row_counts = (
        store[name].agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name in CATALOG_TABLES
    )
    return reduce(DataFrame.unionByName, row_counts)
