"""Live tables built from the runner feed. Resent messages are deduplicated no matter how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.times import MICROS_PER_MINUTE, micros_between
from perfdelta.plans.runners.builds import (
    BUILD_KEYS,
    get_artifact_reports,
    validate_builds,
)
from perfdelta.plans.runners.measurements import (
    INGESTED_COLUMNS,
    collect_epoch_days,
    ingest_runs,
    build_day_filter,
)
from perfdelta.sources.catalog import Source
from perfdelta.sources.feed import get_unique_messages
from perfdelta.sources.schemas import RUN_COLUMNS
from perfdelta.sources.store import Store
from perfdelta.streaming.live_table import AggregatedTable, LiveTable

ENVELOPE_COLUMNS = ("message_key", "kind", "sent_at")

DELAY_MINUTES = 10
"""A run counts as delayed if it is sent more than this many minutes after it ends."""


class LiveIngest(LiveTable):
    """Appends incoming runs to ``results`` or ``rejected_runs``, using the same logic as the batch job.

    The stream is stateless: runs are deduplicated against the results table. ``result_messages`` maps
    each result to its source message.
    """

    name = "ingest_results"
    input_table = "runner_feed"
    input_columns = ("kind", *RUN_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ingest_runs(self.store, batch_df)

    def read(self) -> DataFrame:
        messages_df = self.store.or_empty("result_messages")
        results_df = self.store.or_empty("results").filter(
            build_day_filter("result_at", collect_epoch_days(messages_df, "result_at"))
        )
        return results_df.join(messages_df, "id").select(*INGESTED_COLUMNS)


class LiveBuildDigests(AggregatedTable):
    """Tracks the latest digest per build. Multiple distinct digests mean the build is not reproducible."""

    name = "build_digests"
    input_table = "runner_feed"
    input_columns = (*ENVELOPE_COLUMNS, *BUILD_KEYS, "executable")
    totals_schema = (
        "system_config_id string, commit_id bigint, executable_hash string, "
        "n bigint, latest struct<sent_at:timestamp,message_key:string>"
    )
    totals_key = (*BUILD_KEYS, "executable_hash")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_artifact_reports(stream_df, "build")
            .groupBy(*self.totals_key)
            .agg(
                F.count("*").alias("n"),
                F.max(F.struct("sent_at", "message_key")).alias("latest"),
            )
        )

    def read(self) -> DataFrame:
        builds_df = (
            self.totals.read()
            .groupBy(*BUILD_KEYS)
            .agg(
                F.max_by("executable_hash", "latest").alias("executable_hash"),
                F.max("latest.sent_at").alias("built_at"),
                F.sum("n").alias("n_builds"),
                F.count("executable_hash").alias("n_digests"),
            )
        )
        return (
            validate_builds(builds_df, self.store)
            .filter(F.col("reason").isNull())
            .drop("reason")
        )


class LiveAnswers(AggregatedTable):
    """Tracks each test's golden digest and counts the runs that do not match it.

    Runs are counted per digest, so a late-arriving run that turns out to be the earliest only changes
    which counts are treated as mismatches.
    """

    name = "answer_watch"
    input_table = "runner_feed"
    input_columns = (*ENVELOPE_COLUMNS, "test_id", "hash_value")
    totals_schema = "test_id bigint, hash_value int, n bigint, earliest struct<sent_at:timestamp,message_key:string>"
    totals_key = ("test_id", "hash_value")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_unique_messages(stream_df, "run", "sent_at", *self.totals_key)
            .groupBy(*self.totals_key)
            .agg(
                F.count("*").alias("n"),
                F.min(F.struct("sent_at", "message_key")).alias("earliest"),
            )
        )

    def read(self) -> DataFrame:
        counts_df = self.totals.read()
        first_seen_df = (
            counts_df.dropna()
            .groupBy("test_id")
            .agg(F.min_by("hash_value", "earliest").alias("first_seen"))
        )
        golden_df = (
            self.store["tests"]
            .withColumnRenamed("id", "test_id")
            .join(first_seen_df, "test_id", "left")
            .selectExpr("test_id", "coalesce(hash_value, first_seen) AS golden_digest")
        )
        is_mismatch = ~F.col("hash_value").eqNullSafe(F.col("golden_digest"))
        return (
            counts_df.join(golden_df, "test_id")
            .groupBy("test_id", "golden_digest")
            .agg(
                F.sum("n").alias("n_runs"),
                F.sum(F.when(is_mismatch, F.col("n")).otherwise(0)).alias(
                    "n_mismatches"
                ),
                F.min(F.when(is_mismatch, F.col("earliest.sent_at"))).alias(
                    "first_mismatch_at"
                ),
            )
        )


class LiveThroughput(AggregatedTable):
    """Aggregates run count, busy time and delayed uploads by system and UTC hour of ``ended_at``."""

    name = "runner_throughput"
    input_table = "runner_feed"
    input_columns = (*ENVELOPE_COLUMNS, "system_config_id", "started_at", "ended_at")
    totals_schema = "system_config_id string, hour_start timestamp, n_runs bigint, busy_us bigint, n_delayed bigint"
    totals_key = ("system_config_id", "hour_start")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        is_delayed = (
            micros_between("ended_at", "sent_at") > DELAY_MINUTES * MICROS_PER_MINUTE
        )
        return (
            get_unique_messages(
                stream_df,
                "run",
                "sent_at",
                "system_config_id",
                "started_at",
                "ended_at",
            )
            .dropna()
            .groupBy("system_config_id", F.window("ended_at", "1 hour"))
            .agg(
                F.count("*").alias("n_runs"),
                F.sum(
                    F.greatest(micros_between("started_at", "ended_at"), F.lit(0))
                ).alias("busy_us"),
                F.count_if(is_delayed).alias("n_delayed"),
            )
            .withColumn("hour_start", F.col("window.start"))
            .drop("window")
        )

    def read(self) -> DataFrame:
        return self.totals.read()


def stream_ingest_results(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream runs from the feed into the results table exactly once, and return the appended results."""
    return LiveIngest(Store(spark, source, target)).catch_up(inbox)


def stream_build_digests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream build reports into a table of the latest digest per build, to detect non-reproducible builds."""
    return LiveBuildDigests(Store(spark, source, target)).catch_up(inbox)


def stream_answer_watch(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream runs into per-test counts of mismatches against the golden digest."""
    return LiveAnswers(Store(spark, source, target)).catch_up(inbox)


def stream_runner_throughput(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream runs into hourly throughput per system. Late-arriving runs update previously written windows."""
    return LiveThroughput(Store(spark, source, target)).catch_up(inbox)
