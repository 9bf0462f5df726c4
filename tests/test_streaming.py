"""Tests for live table state between micro-batches and after a mid-batch failure."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from perfdelta import streaming
from perfdelta.sources.store import Store
from perfdelta.streaming.feed import (
    LiveAnswers,
    LiveBuildDigests,
    LiveIngest,
    LiveThroughput,
)
from perfdelta.streaming.history import LiveCommits
from perfdelta.streaming.live_table import HistoryRewrittenError, read_parquet_stream
from perfdelta.streaming.results import LiveCoverage, LiveReport
from tests.support import (
    at,
    make_commit_chain,
    commit_hash,
    make_file_message,
    make_required_commit_tables,
    result,
    collect_rows,
    make_run_message,
    sha512,
    collect_sorted_values,
    write_catalog,
    write_table,
)


@pytest.fixture
def source(tmp_path):
    return write_catalog(tmp_path / "source", **make_required_commit_tables(3, 1))


@pytest.fixture
def deliver(spark, source, target, tmp_path):
    """Provide a helper that writes rows to the inbox, runs a streaming job on all available input and returns its table."""
    inbox = Path(tmp_path, "inbox")
    file_counter = itertools.count()
    inbox.mkdir()

    def write_and_run(job, table_name, rows, **options):
        path = inbox / f"{next(file_counter)}.parquet"
        write_table(path, table_name, rows)
        os.utime(path, (at().timestamp(),) * 2)
        return job(spark, source, target, str(inbox), **options)

    return write_and_run


def test_late_parent_results_upsert_child_report_row(deliver):
    def run_report(rows):
        return collect_sorted_values(
            deliver(streaming.stream_regression_report, "results", rows),
            "commit_id",
            "a_n",
            "rel_diff",
        )

    assert run_report([result(2, 30), result(3, 33)]) == [(3, 1, 10)]
    assert run_report([result(1, 10)]) == [(2, 1, 200), (3, 1, 10)]
    assert run_report([result(1, 30)]) == [(2, 2, 50), (3, 1, 10)]


def test_stream_processes_older_inbox_files_after_backfill(
    spark, source, target, deliver
):
    write_table(
        f"{source}/results.parquet",
        "results",
        [result(1, 1, result_at=at(minute)) for minute in range(6)],
    )
    for _ in range(2):
        assert collect_sorted_values(
            streaming.stream_runner_sessions(spark, source, target), "n_results"
        ) == [6]
    assert collect_sorted_values(
        deliver(streaming.stream_runner_sessions, "results", [result(1, 1)]),
        "n_results",
    ) == [7]


def test_late_result_merges_two_sessions(deliver):
    def run_sessions(*minutes):
        rows = [result(1, 1, result_at=at(minute)) for minute in minutes]
        return collect_sorted_values(
            deliver(streaming.stream_runner_sessions, "results", rows),
            "first_at",
            "n_results",
        )

    assert run_sessions(0, 20, 30.001) == [(at(0), 1), (at(20), 1), (at(30.001), 1)]
    assert run_sessions(10) == [(at(0), 3), (at(30.001), 1)]


def inject_failure_after_write(live_table_cls, monkeypatch):
    """Make the table's next micro-batch fail after it is written, so that Spark replays it on restart."""
    original_apply = live_table_cls.apply

    def apply_and_fail(self, batch_df, batch_id):
        original_apply(self, batch_df, batch_id)
        monkeypatch.undo()
        raise InterruptedError

    monkeypatch.setattr(live_table_cls, "apply", apply_and_fail)
    return pytest.raises(StreamingQueryException, match="InterruptedError")


def test_answer_watch_deduplicates_replays_and_uses_earliest_answer_even_if_late(
    deliver, monkeypatch
):
    later_runs = [
        make_run_message("b", 5, hash_value=8),
        make_run_message("c", 6, hash_value=8),
    ]
    with inject_failure_after_write(LiveAnswers, monkeypatch):
        deliver(streaming.stream_answer_watch, "runner_feed", later_runs)
    status_df = deliver(
        streaming.stream_answer_watch,
        "runner_feed",
        [*later_runs, make_run_message("a", 1, hash_value=7)],
    )
    assert collect_sorted_values(
        status_df, "golden_digest", "n_runs", "n_mismatches", "first_mismatch_at"
    ) == [(7, 3, 2, at(5))]


def test_replayed_batches_and_duplicate_messages_are_ingested_exactly_once(
    spark, source, target, deliver, monkeypatch
):
    first_runs = [make_run_message("a", 5), make_run_message("stray", 5, test_id=99)]
    with inject_failure_after_write(LiveIngest, monkeypatch):
        deliver(streaming.stream_ingest_results, "runner_feed", first_runs)
    appended_df = deliver(
        streaming.stream_ingest_results,
        "runner_feed",
        [*first_runs, make_run_message("b", 90_000)],
    )
    assert collect_sorted_values(appended_df, "message_key", "slope") == [
        ("a", 2),
        ("b", 2),
    ]
    store = Store(spark, source, target)
    assert collect_sorted_values(store["results"], "result_at", "y") == [
        (at(5), [5, 7]),
        (at(90_000), [5, 7]),
    ]
    assert collect_sorted_values(store["rejected_runs"], "message_key", "reason") == [
        ("stray", "unknown_test_id")
    ]


def test_report_includes_results_once_late_arriving_commit_or_test_is_stored(
    spark, source, target, deliver
):
    early_results = [
        result(3, 10),
        result(4, 20),
        result(1, 10, test_id=2),
        result(2, 30, test_id=2),
    ]
    assert (
        collect_rows(
            deliver(streaming.stream_regression_report, "results", early_results)
        )
        == []
    )
    write_catalog(source, **make_required_commit_tables(4, 2))
    assert collect_sorted_values(
        LiveReport(Store(spark, source, target)).read(), "commit_id", "rel_diff"
    ) == [(2, 200), (4, 100)]


def test_batch_writes_only_updated_slots_without_reading_stored_tables(
    spark, source, target, deliver, tmp_path
):
    deliver(
        streaming.stream_regression_report,
        "results",
        [result(commit, 1) for commit in (1, 2, 3)],
    )
    totals_dir = Path(target, "streams/regression_report/totals/epoch=0")
    # The stored files are deliberately corrupted, so that any attempt to read them would fail.
    for path in [
        *totals_dir.glob("batch=0/*.parquet"),
        *Path(source).glob("*.parquet"),
    ]:
        path.write_text("not Parquet")
    write_table(tmp_path / "inbox/more.parquet", "results", [result(2, 3)])
    stream_df = read_parquet_stream(spark, "results", str(tmp_path / "inbox"))
    LiveReport(Store(spark, source, target)).start(stream_df).awaitTermination()
    assert collect_sorted_values(
        spark.read.parquet(str(totals_dir / "batch=1")), "commit_id", "n", "mean"
    ) == [(2, 2, 2e-6)]


def test_repeated_replay_ingests_new_rows_and_raises_on_deleted_rows(
    spark, source, target
):
    def replay(*minutes):
        write_table(
            f"{source}/results.parquet",
            "results",
            [result(1, 1, result_at=at(minute)) for minute in minutes],
        )
        return collect_sorted_values(
            streaming.stream_runner_sessions(spark, source, target), "n_results"
        )

    assert replay(0) == [1]
    assert replay(0, 0) == [2]
    with pytest.raises(HistoryRewrittenError, match="lost 1 rows"):
        replay(0, 5)


def test_build_digests_update_incrementally_after_batch_failure(
    source, deliver, monkeypatch
):
    def run_build_digests(*messages):
        digests_df = deliver(
            streaming.stream_build_digests, "runner_feed", list(messages)
        )
        return collect_sorted_values(
            digests_df, "commit_id", "executable_hash", "n_builds", "n_digests"
        )

    with inject_failure_after_write(LiveBuildDigests, monkeypatch):
        run_build_digests(
            make_file_message("b", 5, b"new"),
            make_file_message("early", 5, b"four", commit_id=4),
        )
    assert run_build_digests(make_file_message("b", 5, b"new")) == [
        (1, sha512(b"new"), 1, 1)
    ]
    write_table(f"{source}/commits.parquet", "commits", make_commit_chain(4))
    assert run_build_digests(make_file_message("a", 1, b"old")) == [
        (1, sha512(b"new"), 2, 2),
        (4, sha512(b"four"), 1, 1),
    ]


def test_new_commits_update_incrementally_after_batch_failure(deliver, monkeypatch):
    def run_new_commits(chunk_no, parent, *paths):
        log_text = "\n".join(
            [
                f"{commit_hash(9)} {commit_hash(parent)}",
                *paths,
                commit_hash(1),
                "stored.c",
            ]
        )
        commits_df = deliver(
            streaming.stream_new_commits,
            "history_exports",
            [dict(chunk_no=chunk_no, log_text=log_text)],
        )
        return collect_sorted_values(commits_df, "parent_hash", "n_files", "n_suites")

    with inject_failure_after_write(LiveCommits, monkeypatch):
        run_new_commits(5, 2, "a.c")
    assert run_new_commits(4, 1, "a.c", "b.c") == [(commit_hash(2), 2, 0)]
    assert run_new_commits(6, 3, "watched.c") == [(commit_hash(3), 3, 1)]


def test_throughput_updates_incrementally_after_batch_failure(deliver, monkeypatch):
    def run_throughput(*runs):
        throughput_df = deliver(
            streaming.stream_runner_throughput, "runner_feed", list(runs)
        )
        return collect_sorted_values(
            throughput_df, "hour_start", "n_runs", "busy_us", "n_delayed"
        )

    with inject_failure_after_write(LiveThroughput, monkeypatch):
        run_throughput(make_run_message("a", 11))
    next_hour_run = make_run_message("b", 60, started_at=at(58), ended_at=at(60))
    assert run_throughput(make_run_message("a", 11), next_hour_run) == [
        (at(0), 1, 60e6, 0),
        (at(60), 1, 120e6, 0),
    ]
    assert run_throughput(make_run_message("late", 9000)) == [
        (at(0), 2, 120e6, 1),
        (at(60), 1, 120e6, 0),
    ]


def test_coverage_updates_incrementally_after_batch_failure(deliver, monkeypatch):
    def run_coverage(*commits):
        rows = [result(commit, 1) for commit in commits]
        coverage_df = deliver(
            streaming.stream_test_coverage, "results", rows, baseline=commit_hash(1)
        )
        return collect_sorted_values(
            coverage_df, "commit_id", "n_finished", "min_count"
        )

    with inject_failure_after_write(LiveCoverage, monkeypatch):
        run_coverage(*[2] * 8)
    assert run_coverage(2) == [(2, 0, 9)]
    assert run_coverage(2, 3) == [(2, 1, 10), (3, 0, 1)]
