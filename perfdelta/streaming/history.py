"""A live table built from incoming commit log exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.plans.history.importing import dedup_staged_commits, unseen_commits
from perfdelta.plans.suites.watching import watched_paths
from perfdelta.sources.catalog import Source
from perfdelta.sources.commit_log import (
    accepted_headers,
    changed_paths,
    read_commit_log,
    rejected_headers,
)
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store, run_concurrently
from perfdelta.streaming.live_table import LiveTable


class LiveCommits(LiveTable):
    """Tracks commits not yet in the catalog, with counts of their changed files and affected suites.

    Chunks may overlap or arrive out of order: a commit's parent is resolved by log position, not arrival order.
    """

    name = "new_commits"
    input_table = "history_exports"
    input_columns = ("chunk_no", "log_text")

    def __init__(self, store: Store):
        super().__init__(store)
        self.headers = self.change_log(
            "headers",
            "commit_hash string, parent_hash string, ordinal struct<chunk_no:bigint,line_no:bigint>",
            ["commit_hash", "ordinal"],
        )
        self.paths = self.change_log(
            "paths",
            "commit_hash string, file_path string",
            ["commit_hash", "file_path"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_df = materialize(read_commit_log(batch_df).drop("body"))
        accepted_df = accepted_headers(entries_df)
        headers_df = accepted_df.select(
            "commit_hash",
            "parent_hash",
            F.struct("chunk_no", "line_no").alias("ordinal"),
        )
        run_concurrently(
            self.store.spark,
            lambda: self.headers.upsert(batch_id, dedup_staged_commits(headers_df)),
            lambda: self.paths.upsert(batch_id, changed_paths(accepted_df).distinct()),
            lambda: self.store.append("rejected_headers", rejected_headers(entries_df)),
        )

    def read(self) -> DataFrame:
        paths_df = self.paths.read()
        file_counts_df = paths_df.groupBy("commit_hash").agg(
            F.count("*").alias("n_files")
        )
        suite_counts_df = (
            paths_df.join(watched_paths(self.store), "file_path")
            .groupBy("commit_hash")
            .agg(F.count_distinct("benchmark_id").alias("n_suites"))
        )
        commits_df = unseen_commits(
            dedup_staged_commits(self.headers.read()), self.store["commits"]
        ).drop("ordinal")
        return (
            commits_df.join(file_counts_df, "commit_hash", "left")
            .join(suite_counts_df, "commit_hash", "left")
            .fillna(0)
        )


def stream_new_commits(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream log exports into a table of new commits and the number of suites each one affects."""
    return LiveCommits(Store(spark, source, target)).catch_up(inbox)
