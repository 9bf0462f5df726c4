"""Streaming jobs that incrementally update tables from log exports, runner messages and results.

Each job ingests new files from its ``inbox`` folder and stores its table and checkpoint under ``target``.
If no inbox is given, it replays the existing source table instead.
"""

from perfdelta.streaming.feed import (
    stream_answer_watch,
    stream_build_digests,
    stream_ingest_results,
    stream_runner_throughput,
)
from perfdelta.streaming.history import stream_new_commits
from perfdelta.streaming.results import (
    stream_regression_report,
    stream_runner_sessions,
    stream_test_coverage,
)

__all__ = [
    "stream_answer_watch",
    "stream_build_digests",
    "stream_ingest_results",
    "stream_new_commits",
    "stream_regression_report",
    "stream_runner_sessions",
    "stream_runner_throughput",
    "stream_test_coverage",
]
