"""Unformatted report statistics and an incrementally refreshed summary table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.operators.joins import join_dimension, join_null_safe
from perfdelta.operators.moments import MOMENTS_SCHEMA, merge_moments, moments
from perfdelta.plans.cells import (
    CELL_KEY,
    filter_to_stored_commits,
    join_parent_cells,
    filter_valid_results,
    with_case,
    with_change_scores,
)
from perfdelta.plans.reports.regressions import (
    NAMED_SERIES_KEYS,
    get_report_cells,
    with_names,
)
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.changelog import ChangeLog
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store


def cell_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, mean and sample standard deviation for each cell and measure type.

    Values are slopes divided by one million: seconds for times, millions of cycles for cycle counts.
    """
    catalog = Catalog(spark, source)
    return with_names(get_report_cells(catalog, None), catalog).select(
        "commit_id",
        *NAMED_SERIES_KEYS,
        "measure_type",
        "commit_hash",
        "parent_hash",
        "summary",
        "n",
        F.col("mean").alias("mean_value"),
        F.sqrt("variance").alias("stddev_value"),
    )


def change_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return unrounded statistics comparing each commit with its parent, separately for time and cycles."""
    pairs = join_parent_cells(get_report_cells(Catalog(spark, source), None))
    return with_change_scores(pairs).selectExpr(
        *CELL_KEY,
        "measure_type",
        "a_n",
        "b_n",
        "a_mean AS a_avg",
        "b_mean AS b_avg",
        "sqrt(a_variance) AS a_stddev",
        "sqrt(b_variance) AS b_stddev",
        "pooled_stddev",
        "abs_diff",
        "100 * rel_change AS rel_diff",
        "sigmas",
    )


class CellSummary:
    """Persisted timing statistics per cell, with the time range and digest of the results they cover."""

    SCHEMA = (
        "benchmark_id bigint, system_config_id string, function_id bigint, x bigint, y bigint, "
        f"commit_id bigint, {MOMENTS_SCHEMA}, first_at timestamp, last_at timestamp, digest bigint"
    )

    def __init__(self, store: Store):
        self._store = store
        self._log = ChangeLog(
            store.spark, store.target / "cell_summary", self.SCHEMA, CELL_KEY
        )

    @property
    def batch_count(self) -> int:
        return self._log.next_batch_no()

    def refresh(self, results: DataFrame) -> None:
        """Sync the summary with ``results``, upserting only changed cells. Writes nothing if it is up to date.

        Results after the watermark (the latest timestamp already covered) are merged into the stored moments.
        A commit is recomputed in full if its older results no longer match its digests because of
        late-arriving or deleted rows.
        """
        time_results = with_case(filter_valid_results(results), self._store["tests"])
        time_results = time_results.withColumn(
            "digest", F.xxhash64("id", "slope", *CELL_KEY)
        )
        stored_coverage = materialize(
            self._log.read()
            .groupBy("commit_id")
            .agg(F.sum("n").alias("n"), *_coverage_aggregates())
        )
        watermark_micros = stored_coverage.agg(F.max(F.unix_micros("last_at"))).first()[
            0
        ]
        is_new = (
            F.lit(True)
            if watermark_micros is None
            else F.col("result_at") > F.timestamp_micros(F.lit(watermark_micros))
        )

        reconciliation = time_results.filter(~is_new).selectExpr(
            "commit_id", "-1 AS n", "digest"
        )
        reconciliation = reconciliation.union(
            stored_coverage.select(*reconciliation.columns)
        ).groupBy("commit_id")
        is_stale = ((F.sum("n") != 0) | (F.bit_xor("digest") != 0)).alias("stale")
        stale_commits = materialize(reconciliation.agg(is_stale).filter("stale"))
        pending_results = join_dimension(
            time_results, stale_commits, "commit_id", "id", "left"
        ).filter(is_new | F.col("stale"))
        batch = materialize(
            pending_results.groupBy(*CELL_KEY).agg(
                *moments(F.col("slope")),
                *_coverage_aggregates("result_at", "result_at"),
            )
        )
        if batch.isEmpty() and stale_commits.isEmpty():
            return

        existing_cells = (
            self._log.read(matching=batch.select(*CELL_KEY))
            .filter("n > 0")
            .join(stale_commits, "commit_id", "left_anti")
        )
        merged_cells = merge_moments(
            existing_cells.unionByName(batch), CELL_KEY, *_coverage_aggregates()
        ).select(*batch.columns)
        deleted_cells = join_null_safe(
            self._log.read(matching=stale_commits.select("commit_id")),
            batch,
            CELL_KEY,
            "left_anti",
        )
        updates = merged_cells.unionByName(
            deleted_cells.selectExpr(*CELL_KEY, "0L AS n"), allowMissingColumns=True
        )
        self._log.upsert(self.batch_count, updates)

    def read(self) -> DataFrame:
        """Return the non-empty cells of currently stored commits."""
        return filter_to_stored_commits(self._log.read().filter("n > 0"), self._store)


def refresh_cell_stats(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: str = "2024-09-01T00:00:00Z",
) -> DataFrame:
    """Incrementally merge unprocessed results into the target's cell statistics.

    A new target is first backfilled with the results before ``cutoff``. ``action`` indicates how the
    results at or after the cutoff affected each cell: ``kept``, ``inserted`` or ``updated``.
    """
    store = Store(spark, source, target)
    cutoff_ts = F.lit(cutoff).cast("timestamp")
    summary = CellSummary(store)
    if summary.batch_count == 0:
        summary.refresh(store["results"].filter(F.col("result_at") < cutoff_ts))
    summary.refresh(store["results"])
    action = (
        F.when(F.col("last_at") < cutoff_ts, "kept")
        .when(F.col("first_at") < cutoff_ts, "updated")
        .otherwise("inserted")
    )
    return summary.read().select(
        *CELL_KEY,
        "n",
        F.col("mean").alias("mean_slope"),
        F.sqrt("variance").alias("stddev_slope"),
        action.alias("action"),
    )


def _coverage_aggregates(
    first_at_column: str = "first_at", last_at_column: str = "last_at"
) -> list[Column]:
    return [
        F.min(first_at_column).alias("first_at"),
        F.max(last_at_column).alias("last_at"),
        F.bit_xor("digest").alias("digest"),
    ]
