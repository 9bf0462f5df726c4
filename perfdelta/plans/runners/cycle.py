"""One benchmarking cycle: ingest the runner feed, then plan the runners' next work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.plans.answers.golden import (
    resolve_golden_digests,
    find_mismatched_runs,
    get_observed_digests,
    store_golden_digests,
)
from perfdelta.plans.planning.work_lists import CyclePlanner
from perfdelta.plans.runners.builds import upsert_artifact_hashes
from perfdelta.plans.runners.measurements import ingest_runs
from perfdelta.plans.runners.systems import (
    match_system_configs,
    store_new_systems,
    extract_system_profiles,
)
from perfdelta.settings import DEFAULT_BASELINE, TARGET_RESULTS
from perfdelta.sources.catalog import Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store, run_concurrently

NEW_SYSTEM_PLACEHOLDER = "<any new system>"
"""Placeholder system ID for planning the shared initial work list. It never appears in results."""


def measurement_cycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    baseline: str = DEFAULT_BASELINE,
    target_results: int = TARGET_RESULTS,
) -> DataFrame:
    """Ingest the feed's hosts, builds, answers and measurements, then write the next work lists.

    Every step is idempotent, so an interrupted cycle can safely be rerun. Systems registered in this
    cycle that have no results share one work list, which is written once to ``first_work_list``.
    For each system that existed before the cycle, returns the number of valid runs in the feed, the
    minimum result count per slot after ingestion and the length of its work list.
    """
    store = Store(spark, source, target)
    feed = store["runner_feed"]
    new_systems, _ = run_concurrently(
        spark,
        lambda: _register_new_systems(store, feed),
        lambda: _record_answer_mismatches(store, feed),
    )
    valid_runs, _ = run_concurrently(
        spark,
        lambda: ingest_runs(store, feed),
        lambda: upsert_artifact_hashes(store, feed),
    )

    planner = CyclePlanner(store, store["results"], baseline, target_results)
    systems = store.ids("system_configs", "system_config_id")
    unmeasured_new_systems = materialize(
        new_systems.subtract(store["results"].select("system_config_id").distinct())
    )
    placeholder_system = unmeasured_new_systems.limit(1).select(
        F.lit(NEW_SYSTEM_PLACEHOLDER).alias("system_config_id")
    )
    run_concurrently(
        spark,
        lambda: store.replace(
            "work_lists", planner.next_tests(systems.subtract(unmeasured_new_systems))
        ),
        lambda: store.replace(
            "first_work_list", planner.next_tests(placeholder_system)
        ),
    )
    run_counts = valid_runs.groupBy("system_config_id").count()
    return (
        planner.least_covered(systems.subtract(new_systems))
        .join(run_counts, "system_config_id", "left")
        .selectExpr(
            "system_config_id",
            "coalesce(count, 0) AS n_appended",
            "min_count",
            "n_next",
        )
    )


def _record_answer_mismatches(store: Store, feed: DataFrame) -> None:
    runs = get_observed_digests(feed)
    golden_digests = materialize(resolve_golden_digests(store["tests"], runs))
    store_golden_digests(store, golden_digests)
    store.append("changed_answers", find_mismatched_runs(runs, golden_digests))


def _register_new_systems(store: Store, feed: DataFrame) -> DataFrame:
    """Register the feed's hosts and return the systems first registered in this cycle.

    New systems are recorded under a digest of the feed before registration, so that a rerun of the
    same cycle still identifies them as new.
    """
    message_keys = feed.select("message_key").distinct()
    cycle_id = message_keys.agg(
        F.coalesce(F.bit_xor(F.xxhash64("message_key")), F.lit(0))
    ).first()[0]
    hosts = match_system_configs(store, extract_system_profiles(feed))
    new_systems = (
        hosts.filter("stored_id IS NULL")
        .select("system_config_id", F.lit(cycle_id).alias("cycle"))
        .distinct()
    )
    store.append("cycle_newcomers", new_systems)
    store_new_systems(store, hosts)
    return (
        store["cycle_newcomers"]
        .filter(F.col("cycle") == cycle_id)
        .select("system_config_id")
    )
