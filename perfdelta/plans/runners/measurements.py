"""Ingest raw timing samples into the results table.

A run times a test at several iteration counts. The slope of a linear regression over those samples
is the cost per call, excluding timer overhead, which is captured by the intercept.
"""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.identifiers import stable_uuid
from perfdelta.functions.numbers import floor_div
from perfdelta.functions.times import micros_between
from perfdelta.operators.joins import flag_matches
from perfdelta.operators.line_fit import (
    fit_lines,
    sample_validation_error,
    with_line_fit,
)
from perfdelta.settings import MIN_R_SQUARED, MEASURE_TYPES
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.feed import filter_by_kind
from perfdelta.sources.folders import materialize
from perfdelta.sources.schemas import RUN_COLUMNS
from perfdelta.sources.store import Store, run_concurrently

SECONDS_PER_DAY = 86_400
MAX_DAY_RANGES = 16

# Maps each foreign key column of a run to the table it references.
RUN_FOREIGN_KEYS = {
    "system_config_id": "system_configs",
    "benchmark_id": "benchmarks",
    "test_id": "tests",
    "commit_id": "commits",
}

INGESTED_COLUMNS = [
    "message_key",
    "measure_type",
    "slope",
    "intercept",
    "r_squared",
    "iterations",
    "benchmark_id",
    "system_config_id",
    "commit_id",
    "test_id",
    "benchmark_duration_us",
]


def fit_measurements(
    spark: SparkSession, source: Source, threshold: float = MIN_R_SQUARED
) -> DataFrame:
    """Fit a line to each run's samples, setting ``accepted`` to false if the fit is poor or undefined."""
    fits = fit_lines(
        filter_by_kind(Catalog(spark, source)["runner_feed"], "run"), "message_key"
    )
    return fits.withColumn(
        "accepted", F.coalesce(F.col("r_squared") >= threshold, F.lit(False))
    )


def ingest_measurements(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate and fit the feed's runs, and append them to ``results`` idempotently.

    Invalid runs go to ``rejected_runs`` with a reason; poor fits are kept. Returns the valid runs.
    """
    store = Store(spark, source, target)
    return ingest_runs(store, store["runner_feed"]).select(*INGESTED_COLUMNS, "id")


def ingest_runs(store: Store, feed: DataFrame) -> DataFrame:
    """Store the valid runs in ``feed`` as results, quarantine the rest, and return the valid runs."""
    runs = materialize(fit_and_validate_runs(feed, store))
    valid_runs = runs.filter(F.col("reason").isNull())
    days = collect_epoch_days(runs, "sent_at")
    run_concurrently(
        store.spark,
        lambda: append_results(store, valid_runs, days),
        lambda: store.append(
            "rejected_runs",
            runs.filter("reason IS NOT NULL"),
            among=build_day_filter("sent_at", days),
        ),
    )
    return valid_runs


def fit_and_validate_runs(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one result row per run with its rejection ``reason``, deduplicating before the fit and joins."""
    unique_runs = (
        filter_by_kind(feed, "run").select(*RUN_COLUMNS).dropDuplicates(["message_key"])
    )
    return with_result_columns(validate_runs(with_line_fit(unique_runs), catalog))


def validate_runs(runs: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a ``reason`` column with each run's first validation error, or null if the run is valid."""
    flagged = runs
    for column, table in RUN_FOREIGN_KEYS.items():
        flagged = flag_matches(flagged, catalog.ids(table, column), f"known_{column}")
    reason = F.coalesce(
        *(
            F.when(~F.col(f"known_{column}"), f"unknown_{column}")
            for column in RUN_FOREIGN_KEYS
        ),
        *(
            F.when(F.col(column).isNull(), f"null_{column}")
            for column in ("measure_type", "iterations", "started_at", "ended_at")
        ),
        F.when(~F.col("measure_type").isin(*MEASURE_TYPES), "bad_measure_type"),
        sample_validation_error(F.col("x"), F.col("y")),
    )
    return flagged.select(*runs.columns, reason.alias("reason"))


def with_result_columns(runs: DataFrame) -> DataFrame:
    """Add the result id, duration and timestamp. All derive from the message, so redeliveries get the same values."""
    return runs.withColumns(
        {
            "id": stable_uuid("result", F.col("message_key")),
            "benchmark_duration_us": micros_between("started_at", "ended_at"),
            "result_at": F.col("sent_at"),
        }
    )


def append_results(store: Store, results: DataFrame, days: Sequence[int]) -> None:
    """Append results that are not already stored, and record their source messages in ``result_messages``.

    A previously stored result has the same ``result_at``, so the check for existing ids only needs to
    scan the ``days`` covered by this batch.
    """
    day_filter = build_day_filter("result_at", days)
    run_concurrently(
        store.spark,
        lambda: store.append("results", results, day_filter),
        lambda: store.append("result_messages", results, day_filter),
    )


def collect_epoch_days(df: DataFrame, column: str) -> list[int]:
    """Collect a timestamp column's distinct UTC epoch days, sorted. The result size is bounded by the date range."""
    days = (
        df.select(floor_div(F.unix_seconds(column), SECONDS_PER_DAY))
        .dropna()
        .distinct()
    )
    return sorted(day for (day,) in days.collect())


def build_day_filter(column: str, days: Sequence[int]) -> Column:
    """Build a predicate covering at least ``days`` (sorted ascending), using a few ranges to enable file skipping."""
    gaps = sorted(
        (pair for pair in pairwise(days) if pair[1] > pair[0] + 1),
        key=lambda pair: pair[0] - pair[1],
    )
    endpoints = sorted(chain(days[:1], days[-1:], *gaps[: MAX_DAY_RANGES - 1]))
    predicate = F.lit(False)
    for first_day, last_day in zip(endpoints[::2], endpoints[1::2]):
        bounds = (
            F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY))
            for day in (first_day, last_day + 1)
        )
        predicate |= F.col(column).between(*bounds)
    return predicate
