"""Live tables built from incoming results: the regression report, test coverage and runner sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
)
from perfdelta.operators.moments import MOMENTS_SCHEMA, merge_moments, moments
from perfdelta.plans.cells import (
    CELL_KEY,
    join_parent_cells,
    filter_valid_results,
    with_case,
    with_commit,
    with_change_scores,
)
from perfdelta.plans.planning.coverage import (
    SUITE_COMMIT_KEYS,
    SYSTEM_SLOT_KEYS,
    SuiteRequirements,
    count_results_per_slot,
)
from perfdelta.plans.reports.regressions import (
    NAMED_SERIES_KEYS,
    TIME_COLUMNS,
    with_names,
    with_rounded_scores,
)
from perfdelta.settings import DEFAULT_BASELINE, TARGET_RESULTS
from perfdelta.sources.catalog import Source
from perfdelta.sources.store import Store
from perfdelta.streaming.live_table import AggregatedTable

_SLOT_SCHEMA = (
    "system_config_id string, benchmark_id bigint, commit_id bigint, test_id bigint"
)


class LiveReport(AggregatedTable):
    """Compares each commit's timings with its parent's, in seconds. State holds moments per system and slot."""

    name = "regression_report"
    input_table = "results"
    input_columns = (*SYSTEM_SLOT_KEYS, "measure_type", "slope")
    totals_schema = f"{_SLOT_SCHEMA}, {MOMENTS_SCHEMA}"
    totals_key = SYSTEM_SLOT_KEYS

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_results(stream_df)
            .groupBy(*SYSTEM_SLOT_KEYS)
            .agg(*moments(F.col("slope") / MICROS_PER_SECOND))
        )

    def read(self) -> DataFrame:
        moments_df = merge_moments(
            with_case(self.totals.read(), self.store["tests"]), CELL_KEY
        )
        cells_df = with_commit(
            moments_df.select(*CELL_KEY, "n", "mean", "variance"), self.store["commits"]
        )
        report_df = with_rounded_scores(
            with_names(with_change_scores(join_parent_cells(cells_df)), self.store)
        )
        return report_df.select(
            "commit_id",
            *NAMED_SERIES_KEYS,
            "a_n",
            "b_n",
            *TIME_COLUMNS,
            "rel_diff",
            "sigmas",
        )


class LiveCoverage(AggregatedTable):
    """Tracks measurement coverage for each required commit, per system and suite."""

    name = "test_coverage"
    input_table = "results"
    input_columns = SYSTEM_SLOT_KEYS
    totals_schema = f"{_SLOT_SCHEMA}, count_results bigint"
    totals_key = SYSTEM_SLOT_KEYS

    def __init__(
        self,
        store: Store,
        baseline: str = DEFAULT_BASELINE,
        target_results: int = TARGET_RESULTS,
    ):
        super().__init__(store)
        self._baseline = baseline
        self._target_results = target_results

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return count_results_per_slot(stream_df)

    def read(self) -> DataFrame:
        requirements = SuiteRequirements(self.store, self._baseline)
        result_count = F.col("count_results")
        return (
            self.totals.read()
            .join(requirements.tests, ["benchmark_id", "test_id"])
            .join(requirements.commits, SUITE_COMMIT_KEYS)
            .groupBy("system_config_id", *SUITE_COMMIT_KEYS, "n_tests")
            .agg(
                F.count("*").alias("n_started"),
                F.count_if(result_count >= self._target_results).alias("n_finished"),
                F.when(F.count("*") == F.col("n_tests"), F.min(result_count))
                .otherwise(0)
                .alias("min_count"),
            )
        )


class LiveSessions(AggregatedTable):
    """Sessionizes each system's results, starting a new session after a gap longer than ``gap_minutes``.

    Results are aggregated into tumbling windows of that length, which cannot contain a session boundary,
    and adjacent windows are merged at read time. This lets a late result merge two sessions, spreads a
    busy system's results across all tasks, and bounds its window count by elapsed time.
    """

    name = "runner_sessions"
    input_table = "results"
    input_columns = ("system_config_id", "result_at", "benchmark_duration_us")
    totals_schema = (
        "system_config_id string, window_start timestamp, first_at timestamp, last_at timestamp, "
        "n_results bigint, duration_us bigint"
    )
    totals_key = ("system_config_id", "window_start")

    def __init__(self, store: Store, gap_minutes: int = 10):
        super().__init__(store)
        self._gap_minutes = gap_minutes

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.groupBy(
                "system_config_id",
                F.window("result_at", f"{self._gap_minutes} minutes"),
            )
            .agg(
                F.min("result_at").alias("first_at"),
                F.max("result_at").alias("last_at"),
                F.count("*").alias("n_results"),
                F.sum("benchmark_duration_us").alias("duration_us"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )

    def read(self) -> DataFrame:
        window_spec = Window.partitionBy("system_config_id").orderBy("window_start")
        gap_us = micros_between(F.lag("last_at").over(window_spec), "first_at")
        return (
            self.totals.read()
            .withColumn("after_pause", gap_us > self._gap_minutes * MICROS_PER_MINUTE)
            .withColumn("session", F.count_if("after_pause").over(window_spec))
            .groupBy("system_config_id", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_results").alias("n_results"),
                F.sum("duration_us").alias("duration_us"),
            )
            .drop("session")
        )


def stream_regression_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream results into the regression report. Late results for a parent commit update its children's rows."""
    return LiveReport(Store(spark, source, target)).catch_up(inbox)


def stream_test_coverage(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    baseline: str = DEFAULT_BASELINE,
) -> DataFrame:
    """Stream results into counts of started and finished tests per system, suite and required commit."""
    return LiveCoverage(Store(spark, source, target), baseline).catch_up(inbox)


def stream_runner_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream results into per-system sessions that show when runners were active or stalled."""
    return LiveSessions(Store(spark, source, target)).catch_up(inbox)
