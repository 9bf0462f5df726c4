"""Build tracking. Each compiled commit's digest is recorded so that cached artifacts can be validated later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.operators.groups import Groups, apply_per_group, running_max
from perfdelta.operators.joins import flag_matches, cross_join_dimension
from perfdelta.plans.planning.impact import get_required_commits
from perfdelta.settings import DEFAULT_BASELINE
from perfdelta.sources.artifacts import (
    artifact_digest,
    compute_artifact_digests,
    artifact_name,
    write_artifacts,
)
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.feed import get_unique_messages, filter_by_kind
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store, run_concurrently

BUILD_KEYS = ["system_config_id", "commit_id"]


def get_artifact_reports(feed: DataFrame, kind: str) -> DataFrame:
    """Return deduplicated ``build`` or ``cache`` messages, with an ``executable_hash`` in place of each file."""
    return get_unique_messages(
        feed,
        kind,
        "sent_at",
        *BUILD_KEYS,
        artifact_digest(F.col("executable")).alias("executable_hash"),
    )


def get_latest_digests(reports: DataFrame, name: str = "executable_hash") -> DataFrame:
    """Return the digest from the latest report per system and commit, even if it is null."""
    return reports.groupBy(*BUILD_KEYS).agg(
        F.max_by("executable_hash", F.struct("sent_at", "message_key")).alias(name)
    )


def validate_builds(builds: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a rejection ``reason`` to each build, or null if its system and commit exist in the catalog."""
    flagged_builds = flag_matches(
        builds,
        catalog.ids("system_configs", "system_config_id"),
        "known_system_config_id",
    )
    flagged_builds = flag_matches(
        flagged_builds, catalog.ids("commits", "commit_id"), "known_commit_id"
    )
    reason = F.coalesce(
        *(
            F.when(~F.col(f"known_{column}"), f"unknown_{column}")
            for column in BUILD_KEYS
        )
    )
    return flagged_builds.select(*builds.columns, reason.alias("reason"))


def upsert_artifact_hashes(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert and return the latest digest of each valid build in ``feed``, and quarantine invalid builds."""
    builds = materialize(validate_builds(get_artifact_reports(feed, "build"), store))
    latest_digests = get_latest_digests(builds.filter(F.col("reason").isNull()))
    run_concurrently(
        store.spark,
        lambda: store.upsert("compilations", latest_digests),
        lambda: store.append(
            "rejected_builds", builds.filter(F.col("reason").isNotNull())
        ),
    )
    return latest_digests


def record_build_digests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Hash newly built executables and upsert the most recently sent digest per build into ``compilations``.

    Returns the merged table with an ``action`` for each row: ``inserted``, ``updated`` or ``kept``.
    """
    store = Store(spark, source, target)
    existing_builds = (
        store["compilations"]
        .distinct()
        .selectExpr(*BUILD_KEYS, "executable_hash AS stored_hash", "true AS is_stored")
    )
    incoming_builds = upsert_artifact_hashes(store, store["runner_feed"]).withColumn(
        "is_built", F.lit(True)
    )
    return existing_builds.join(incoming_builds, BUILD_KEYS, "full").selectExpr(
        *BUILD_KEYS,
        "if(is_built, executable_hash, stored_hash) AS executable_hash",
        "CASE WHEN is_built AND is_stored THEN 'updated' WHEN is_built THEN 'inserted' ELSE 'kept' END AS action",
    )


def lookup_artifact_hashes(df: DataFrame, compilations: DataFrame) -> DataFrame:
    """Add the ``recorded_hash`` for each system and commit, or null if it was never built."""
    return df.join(
        compilations.distinct().withColumnRenamed("executable_hash", "recorded_hash"),
        BUILD_KEYS,
        "left",
    )


def check_cached_artifacts(
    required: DataFrame, compilations: DataFrame, cached: DataFrame
) -> DataFrame:
    """Flag the required builds that need compiling.

    A cached artifact is reusable only if its ``actual_hash`` matches the recorded hash.
    """
    recorded_hash = F.col("recorded_hash")
    actual_hash = F.col("actual_hash")
    reason = (
        F.when(recorded_hash.isNull(), "unrecorded")
        .when(actual_hash.isNull(), "missing")
        .when(recorded_hash != actual_hash, "mismatch")
        .otherwise("ok")
    )
    return (
        lookup_artifact_hashes(required, compilations)
        .join(cached, BUILD_KEYS, "left")
        .withColumn("reason", reason)
        .withColumn("should_compile", F.col("reason") != "ok")
    )


def plan_rebuilds(
    spark: SparkSession, source: Source, baseline: str = DEFAULT_BASELINE
) -> DataFrame:
    """Determine whether the cached build for each system and required commit is reusable, and if not, why."""
    catalog = Catalog(spark, source)
    commits = get_required_commits(catalog, baseline).select("commit_id").distinct()
    required_builds = cross_join_dimension(
        commits, catalog.ids("system_configs", "system_config_id")
    )
    cached_digests = get_latest_digests(
        get_artifact_reports(catalog["runner_feed"], "cache"), "actual_hash"
    )
    return check_cached_artifacts(
        required_builds, catalog["compilations"], cached_digests
    )


def digest_artifact_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Archive every built executable as a file, and return the size and SHA-512 of each archived file."""
    store = Store(spark, source, target)
    builds = filter_by_kind(store["runner_feed"], "build").filter(
        F.col("executable").isNotNull()
    )
    file_name = artifact_name(F.col("message_key")).alias("name")
    write_artifacts(
        builds.select(file_name, F.col("executable").alias("content")),
        store.target / "artifacts",
    )
    return (
        compute_artifact_digests(spark, store.target / "artifacts")
        .join(get_unique_messages(store["runner_feed"], "build", file_name), "name")
        .select("message_key", "n_bytes", "executable_hash")
    )


def run_build_provenance(spark: SparkSession, source: Source) -> DataFrame:
    """Match each run to the latest build as of its start time, and flag builds that were later superseded.

    Runs and builds are unioned into one timeline per system and commit to avoid a pairwise join.
    """
    feed = Catalog(spark, source)["runner_feed"]
    builds = (
        get_artifact_reports(feed, "build")
        .dropna(subset=BUILD_KEYS)
        .select(
            *BUILD_KEYS,
            F.col("sent_at").alias("at"),
            F.struct("sent_at", "message_key", "executable_hash").alias("build"),
        )
    )
    runs = get_unique_messages(
        feed, "run", *BUILD_KEYS, F.col("started_at").alias("at")
    ).dropna()
    timeline = materialize(builds.unionByName(runs, allowMissingColumns=True))

    def with_build_history(groups: Groups, events: DataFrame) -> DataFrame:
        # Build rows have a null message_key and nulls sort first, so a build precedes a run with the same timestamp.
        events = groups.running(
            events, ["at", "message_key"], current=running_max(F.col("build"))
        )
        events = groups.totals(events, final=F.max("build"))
        differs_from_final = F.expr(
            "build IS NOT NULL AND NOT build.executable_hash <=> final.executable_hash"
        )
        return groups.totals(
            events, last_other_at=F.max(F.when(differs_from_final, F.col("at")))
        )

    superseded_condition = "NOT current.executable_hash <=> final.executable_hash OR coalesce(last_other_at > at, false)"
    return (
        apply_per_group(timeline, BUILD_KEYS, with_build_history)
        .filter(F.col("message_key").isNotNull())
        .selectExpr(
            "message_key",
            "current.message_key AS build_key",
            "current.sent_at AS built_at",
            "current.executable_hash",
            f"CASE WHEN current IS NOT NULL THEN {superseded_condition} END AS superseded",
        )
    )
