"""Golden digests: a test's first observed digest is the permanent baseline for validating every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.plans.cells import with_commit
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.feed import get_unique_messages
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store


class DigestMismatchError(RuntimeError):
    """Raised when a test's answer digest differs from its golden digest."""


def get_observed_digests(feed: DataFrame) -> DataFrame:
    """Return the answer digest of every run, including runs that fail other validation."""
    return get_unique_messages(
        feed, "run", "sent_at", "test_id", "system_config_id", "commit_id", "hash_value"
    )


def resolve_golden_digests(tests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each test's ``golden`` digest: the stored one, or else the earliest non-null run digest.

    When the digest comes from a run, ``recorded_from`` holds that run's message key.
    """
    earliest_runs = (
        runs.filter(F.col("hash_value").isNotNull())
        .groupBy("test_id")
        .agg(F.min(F.struct("sent_at", "message_key", "hash_value")).alias("first"))
    )
    return (
        tests.withColumnRenamed("id", "test_id")
        .join(earliest_runs, "test_id", "left")
        .selectExpr(
            "test_id",
            "coalesce(hash_value, first.hash_value) AS golden",
            "CASE WHEN hash_value IS NULL THEN first.message_key END AS recorded_from",
        )
    )


def store_golden_digests(store: Store, golden: DataFrame) -> None:
    """Upsert the newly recorded digests into ``tests``."""
    new_digests = golden.filter(F.col("recorded_from").isNotNull()).selectExpr(
        "test_id AS id", "golden AS hash_value"
    )
    store.upsert("tests", store["tests"].drop("hash_value").join(new_digests, "id"))


def find_mismatched_runs(runs: DataFrame, golden: DataFrame) -> DataFrame:
    """Return runs whose ``actual`` digest differs from ``expected``, using a null-safe comparison."""
    return (
        runs.join(golden.select("test_id", "golden"), "test_id")
        .filter("NOT hash_value <=> golden")
        .withColumnsRenamed({"golden": "expected", "hash_value": "actual"})
    )


def raise_on_mismatch(mismatches: DataFrame) -> None:
    if mismatch := mismatches.orderBy("test_id", "actual").first():
        raise DigestMismatchError(
            f"test {mismatch.test_id} gave digest {mismatch.actual} instead of {mismatch.expected}"
        )


def record_golden_digests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the first observed digest for each test that has none, and return all digests with their origin."""
    store = Store(spark, source, target)
    golden = materialize(
        resolve_golden_digests(
            store["tests"], get_observed_digests(store["runner_feed"])
        )
    )
    store_golden_digests(store, golden)
    origin = F.expr(
        "CASE WHEN golden IS NULL THEN 'none' WHEN recorded_from IS NULL THEN 'stored' ELSE 'recorded' END"
    )
    return golden.select(
        "test_id",
        F.col("golden").alias("hash_value"),
        origin.alias("origin"),
        "recorded_from",
    )


def digest_mismatches(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """List every run whose digest differs from its test's golden digest.

    If ``strict`` is set, a mismatch raises :class:`DigestMismatchError` with the test id.
    """
    catalog = Catalog(spark, source)
    runs = get_observed_digests(catalog["runner_feed"])
    mismatches = find_mismatched_runs(
        runs, resolve_golden_digests(catalog["tests"], runs)
    )
    if strict:
        raise_on_mismatch(mismatches)
    return mismatches.select(
        "message_key", "test_id", "system_config_id", "commit_id", "expected", "actual"
    )


def answer_breaking_commits(spark: SparkSession, source: Source) -> DataFrame:
    """Classify digest mismatches per commit and test.

    The finding is ``flaky`` if the commit also has matching runs, ``inherited`` if its parent also has
    mismatches, ``introduced`` if all of the parent's runs match, and otherwise ``parent_untested``.
    """
    catalog = Catalog(spark, source)
    runs = get_observed_digests(catalog["runner_feed"]).filter(
        F.col("hash_value").isNotNull()
    )
    run_counts = (
        runs.join(resolve_golden_digests(catalog["tests"], runs), "test_id")
        .groupBy("commit_id", "test_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(F.col("hash_value") != F.col("golden")).alias("n_wrong"),
        )
    )
    run_counts = materialize(with_commit(run_counts, catalog["commits"]))
    parent_counts = run_counts.selectExpr(
        "commit_hash AS parent_hash", "test_id", "n_wrong AS parent_wrong"
    )
    finding = (
        F.when(F.col("n_wrong") < F.col("n_runs"), "flaky")
        .when(F.col("parent_wrong") > 0, "inherited")
        .when(F.col("parent_wrong") == 0, "introduced")
        .otherwise("parent_untested")
    )
    return (
        run_counts.filter("n_wrong > 0")
        .join(parent_counts, ["parent_hash", "test_id"], "left")
        .select("commit_id", "test_id", "n_runs", "n_wrong", finding.alias("finding"))
    )
