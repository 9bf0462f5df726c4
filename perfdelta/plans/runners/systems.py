"""Register and deduplicate systems. A machine is identified by its CPU and OS JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.identifiers import stable_uuid
from perfdelta.functions.text import canonical_json
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.feed import get_unique_messages
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store, run_concurrently

UNKNOWN = "<unknown>"
PROFILE_COLUMNS = [
    "arch",
    "cores",
    "vendor_id",
    "brand",
    "os_name",
    "kernel_version",
    "os_version",
]

# Defaults for fields that a host could not report. Vendor and brand stay null.
PROFILE_DEFAULTS = {
    "arch": UNKNOWN,
    "cores": 0,
    "os_name": UNKNOWN,
    "kernel_version": UNKNOWN,
    "os_version": UNKNOWN,
}


def register_hosts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Look up or register a system config for each distinct host profile in the feed.

    ``stored_id`` is the id of the existing matching system, if any, and ``system_config_id`` is the id
    to use from now on.
    """
    store = Store(spark, source, target)
    return register_system_configs(
        store, extract_system_profiles(store["runner_feed"])
    ).select(*PROFILE_COLUMNS, "n_messages", "stored_id", "system_config_id")


def extract_system_profiles(feed: DataFrame) -> DataFrame:
    """Return the distinct host profiles with their CPU and OS JSON, message count and first-seen timestamp."""
    os_fields = F.struct(F.col("os_name").alias("name"), "kernel_version", "os_version")
    json_options = {"ignoreNullFields": "false"}
    return (
        get_unique_messages(feed, "host", "sent_at", "host.*")
        .fillna(PROFILE_DEFAULTS)
        .groupBy(*PROFILE_COLUMNS)
        .agg(F.count("*").alias("n_messages"), F.min("sent_at").alias("created_at"))
        .withColumn(
            "cpu_info",
            F.to_json(F.struct("arch", "cores", "vendor_id", "brand"), json_options),
        )
        .withColumn("os_info", F.to_json(os_fields, json_options))
    )


def register_system_configs(store: Store, profiles: DataFrame) -> DataFrame:
    """Insert new systems and return ``profiles`` with ``stored_id`` and ``system_config_id`` added."""
    resolved_profiles = match_system_configs(store, profiles)
    store_new_systems(store, resolved_profiles)
    return resolved_profiles


def match_system_configs(catalog: Catalog, profiles: DataFrame) -> DataFrame:
    """Add ``stored_id`` (null for a new system) and ``system_config_id`` (the existing or a generated id)."""
    existing = (
        with_machine_key(catalog["system_configs"])
        .groupBy("machine")
        .agg(F.min("id").alias("stored_id"))
    )
    config_id = F.coalesce("stored_id", stable_uuid("system", F.col("machine")))
    return materialize(
        with_machine_key(profiles)
        .join(existing, "machine", "left")
        .withColumn("system_config_id", config_id)
    )


def store_new_systems(store: Store, resolved_profiles: DataFrame) -> None:
    new_systems = resolved_profiles.filter(
        F.col("stored_id").isNull()
    ).withColumnRenamed("system_config_id", "id")
    store.append("system_configs", new_systems.dropDuplicates(["id"]))


def with_machine_key(systems: DataFrame) -> DataFrame:
    """Add the ``machine`` join key, built from the canonicalized CPU and OS JSON; null if either cannot be parsed."""
    return systems.withColumn(
        "machine",
        F.concat(
            canonical_json(F.col("cpu_info")),
            F.lit("\n"),
            canonical_json(F.col("os_info")),
        ),
    )


def merge_duplicate_systems(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge systems that describe the same machine, so that their results are aggregated together.

    The earliest registered system is canonical. The mapping is written to ``system_aliases`` and the
    results are rewritten with the canonical ids. Returns each system's result count before and after.
    """
    store = Store(spark, source, target)
    systems = with_machine_key(store["system_configs"])
    canonical_ids = systems.groupBy("machine").agg(
        F.min_by("id", F.struct("created_at", "id")).alias("first_id")
    )
    aliases = materialize(
        systems.join(canonical_ids, "machine", "left").selectExpr(
            "id AS system_config_id", "coalesce(first_id, id) AS canonical_id"
        )
    )
    results = store["results"]
    counts_before = materialize(
        aliases.join(
            results.groupBy("system_config_id").count(), "system_config_id", "left"
        )
    )

    def rewrite_results() -> None:
        if counts_before.filter(
            "system_config_id != canonical_id AND count > 0"
        ).isEmpty():
            store.carry_over("results")
            return
        joined = results.join(aliases, "system_config_id", "left")
        store.replace(
            "results",
            joined.withColumn(
                "system_config_id", F.coalesce("canonical_id", "system_config_id")
            ),
        )

    run_concurrently(
        spark, rewrite_results, lambda: store.replace("system_aliases", aliases)
    )
    counts_after = counts_before.groupBy(
        F.col("canonical_id").alias("system_config_id")
    ).agg(F.sum("count").alias("pooled"))
    return counts_before.join(counts_after, "system_config_id", "left").selectExpr(
        "system_config_id",
        "canonical_id",
        "coalesce(count, 0) AS n_results_before",
        "coalesce(pooled, 0) AS n_results_after",
    )
