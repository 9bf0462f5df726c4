"""Tests for the labels, thresholds and tie-breaking rules of the analyses, using hand-computed expected rows."""

import pytest

from perfdelta.plans import ancestry, answers, changes, planning, runners, trends
from tests.support import (
    at,
    make_commit_chain,
    commit_hash,
    make_file_message,
    make_suite_tables,
    make_required_commit_tables,
    result,
    collect_rows,
    make_run_message,
    sha512,
    small_task_session_settings,
    collect_sorted_values,
    write_catalog,
)


def cell(commit, mean, stddev=1, test=1):
    return [result(commit, mean + step * stddev, test) for step in (-1, 0, 1)]


def test_verdict_thresholds_are_five_percent_and_three_stddevs_inclusive(
    spark, tmp_path
):
    # Per suite: (parent mean, child mean, shared stddev) for one or two tests, and the expected verdict.
    suites = {
        1: ([(100, 105, 1)], "slower"),
        2: ([(100, 104.75, 1)], "unchanged"),
        3: ([(100, 94, 2)], "faster"),
        4: ([(100, 94.25, 2)], "unchanged"),
        5: ([(100, 200, 0)], "unchanged"),
        6: ([(100, 106, 2), (100, 95, 1)], "mixed"),
        7: ([(-100, 100, 1)], "unchanged"),
    }
    results = [
        row | dict(benchmark_id=suite)
        for suite, (tests, _) in suites.items()
        for test, (parent_mean, child_mean, stddev) in enumerate(tests, 1)
        for row in cell(1, parent_mean, stddev, test)
        + cell(2, child_mean, stddev, test)
    ]
    results += [row | dict(benchmark_id=8) for row in [result(1, 100), *cell(2, 200)]]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(2), results=results, **make_suite_tables(2)
    )
    verdicts = collect_rows(changes.commit_verdicts(spark, source))
    expected = {suite: verdict for suite, (_, verdict) in suites.items()} | {
        8: "unchanged"
    }
    assert dict(collect_sorted_values(verdicts, "benchmark_id", "verdict")) == expected
    assert collect_sorted_values(verdicts, "benchmark_id", "geo_ratio")[6:] == [
        (7, None),
        (8, 2),
    ]


def test_each_cycle_schedules_slots_with_fewest_results(spark, tmp_path):
    counts = {(1, 1): 7, (1, 2): 12, (2, 1): 9, (2, 2): 9}
    results = [
        result(commit, 1, test, benchmark_duration_us=10**test)
        for (commit, test), n in counts.items()
        for _ in range(n)
    ]
    source = write_catalog(
        tmp_path, results=results, **make_required_commit_tables(2, 2)
    )
    cycles_df = planning.remaining_cycles(spark, source, commit_hash(1))
    expected = [(1, 1, 1, 10), (2, 1, 1, 10), (3, 3, 2, 120)]
    assert (
        collect_sorted_values(
            cycles_df, "cycle_no", "n_slots", "n_commits", "expected_us"
        )
        == expected
    )


def test_rebuild_reasons_use_latest_cache_report(spark, tmp_path):
    recorded_hashes = {
        2: sha512(b"x"),
        3: sha512(b"x"),
        4: sha512(b""),
        5: None,
        6: sha512(b"x"),
    }
    cache_reports = [("a", 1, b"x", 1), ("b", 1, b"x", 2), ("c", 2, None, 2)]
    cache_reports += [("d", 1, b"x", 3), ("e", 1, b"y", 3), ("f", 1, b"", 4)]
    source = write_catalog(
        tmp_path,
        compilations=[
            dict(system_config_id="s", commit_id=n, executable_hash=recorded_hashes[n])
            for n in recorded_hashes
        ],
        runner_feed=[
            make_file_message(key, minute, content, "cache", commit)
            for key, minute, content, commit in cache_reports
        ],
        **make_required_commit_tables(6, 1),
    )
    assert collect_sorted_values(
        runners.plan_rebuilds(spark, source, commit_hash(1)),
        "commit_id",
        "reason",
        "should_compile",
    ) == [
        (1, "unrecorded", True),
        (2, "missing", True),
        (3, "mismatch", True),
        (4, "ok", False),
        (5, "unrecorded", True),
        (6, "missing", True),
    ]


def test_run_matches_latest_build_at_or_before_start_time(spark, tmp_path):
    builds = [
        ("a", 10, b"x"),
        ("b", 10, b"y"),
        ("c", 20, None),
        ("d", 30, b"y"),
        ("e", 40, b"y"),
    ]
    feed = [make_file_message(*build) for build in builds]
    feed += [
        make_run_message(f"run {minute:02}", 99, started_at=at(minute))
        for minute in (9, 10, 25, 30)
    ]
    provenance_df = runners.run_build_provenance(
        spark, write_catalog(tmp_path, runner_feed=feed)
    )
    assert collect_sorted_values(
        provenance_df, "message_key", "build_key", "executable_hash", "superseded"
    ) == [
        ("run 09", None, None, None),
        ("run 10", "b", sha512(b"y"), True),
        ("run 25", "c", None, True),
        ("run 30", "d", sha512(b"y"), False),
    ]


def test_classifies_wrong_answers_as_introduced_inherited_flaky_or_parent_untested(
    spark, tmp_path
):
    runs = [
        ("a", 1, 7),
        ("b", 2, 8),
        ("c", 3, 8),
        ("d", 4, 8),
        ("e", 4, 7),
        ("f", 5, None),
        ("g", 6, 8),
        ("g", 6, 8),
    ]
    feed = [
        make_run_message(key, 0, commit_id=commit, hash_value=answer)
        for key, commit, answer in runs
    ]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(6), runner_feed=feed, **make_suite_tables(1)
    )
    assert collect_sorted_values(
        answers.answer_breaking_commits(spark, source),
        "commit_id",
        "n_runs",
        "n_wrong",
        "finding",
    ) == [
        (2, 1, 1, "introduced"),
        (3, 1, 1, "inherited"),
        (4, 2, 1, "flaky"),
        (6, 1, 1, "parent_untested"),
    ]


def test_rank_test_counts_ties_as_half_and_interpolates_medians(spark, tmp_path):
    slopes = {1: [1, 2, 2, 5], 2: [2, 2, 3, 7], 3: [0, 0, 0], 5: [1]}
    results = [
        result(commit, slope) for commit, values in slopes.items() for slope in values
    ]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(5), results=results, **make_suite_tables(1)
    )
    rank_stats_df = changes.rank_test_changes(spark, source)
    assert collect_sorted_values(
        rank_stats_df,
        "commit_id",
        "b_n",
        "a_median",
        "b_median",
        "u_statistic",
        "cliffs_delta",
    ) == [
        (2, 4, 2, 2.5, 11, 0.375),
        (3, 3, 2.5, 0, 0, -1),
    ]


@pytest.mark.parametrize("task_rows", [None, 4])
def test_rank_test_handles_null_keys_duplicate_commits_and_extreme_slopes(
    spark, tmp_path, task_rows
):
    slopes = {
        (1, 1): [1, 3, 3],
        (2, 1): [3, 3],
        (3, 1): [2],
        (1, 2): [-0.0, -0.0],
        (3, 2): [1e308] * 2,
        (2, 3): [1],
    }
    results = [
        result(n, slope, test, id="repeated")
        for (n, test), values in slopes.items()
        for slope in values
    ]
    for key in ("system_config_id", "benchmark_id", "test_id"):
        results += [result(commit, 1, id=None, **{key: None}) for commit in (1, 2)]
    results += [result(None, 1), result(9, 1), result(1, float("nan"))]
    # Commit 2 is duplicated, and commit 3 has a second row with commit 1 as its parent.
    commits = [
        *make_commit_chain(3),
        make_commit_chain(3)[1],
        make_commit_chain(3)[2] | dict(parent_hash=commit_hash(1)),
    ]
    source = write_catalog(
        tmp_path, commits=commits, results=results, **make_suite_tables(3)
    )
    with small_task_session_settings(spark, task_rows):
        rank_stats = collect_rows(changes.rank_test_changes(spark, source))
    assert collect_sorted_values(
        rank_stats,
        "commit_id",
        "x",
        "a_n",
        "b_n",
        "a_median",
        "b_median",
        "u_statistic",
    ) == [
        *[(2, 1, 3, 2, 3, 3, 4)] * 2,
        *[(3, 1, 2, 1, 3, 2, 0)] * 2,
        (3, 1, 3, 1, 3, 2, 0),
        (3, 2, 2, 2, 0, 1e308, 4),
    ]
    assert repr(min(collect_sorted_values(rank_stats, "a_median"))) == "0.0"


def test_bisect_probes_middle_suspect_commit_of_each_range(spark, tmp_path):
    commits = [commit | dict(id=10 * commit["id"]) for commit in make_commit_chain(11)]
    results = [
        result(*timing)
        for timing in [(10, 100), (20, 100), (50, 110), (90, 99), (110, 100)]
    ]
    ranges_df = trends.bisect_ranges(
        spark,
        write_catalog(
            tmp_path, commits=commits, results=results, **make_suite_tables(1)
        ),
    )
    assert collect_sorted_values(
        ranges_df,
        "from_commit_id",
        "to_commit_id",
        "shifted",
        "n_suspects",
        "probe_commit_id",
    ) == [
        (20, 50, True, 3, 40),
        (50, 90, True, 4, 70),
        (90, 110, False, 2, 100),
    ]


def test_regression_recovers_within_two_percent_of_pre_regression_mean(spark, tmp_path):
    means = [100, 150, 102.25, -5, 102, 200, 199]
    results = [
        row for commit, mean in enumerate(means, 1) for row in cell(commit, mean)
    ]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(7), results=results, **make_suite_tables(1)
    )
    recovery_df = trends.regression_recovery(spark, source)
    assert collect_sorted_values(
        recovery_df, "commit_id", "recovered_commit_id", "n_slow_cells"
    ) == [(2, 5, 3), (6, None, 2)]


def test_fork_points_use_ancestry_of_highest_id_in_each_tree_as_mainline(
    spark, tmp_path
):
    parents = {
        1: None,
        2: 1,
        9: 2,
        3: 2,
        4: 3,
        5: 3,
        20: "lost",
        21: 20,
        22: 20,
        30: 31,
        31: 30,
        29: 30,
    }
    commits = [
        dict(id=n, commit_hash=commit_hash(n), parent_hash=p and commit_hash(p))
        for n, p in parents.items()
    ]
    assert sorted(
        ancestry.branch_fork_points(
            spark, write_catalog(tmp_path, commits=commits)
        ).collect()
    ) == [
        (3, 2, 1, 3, False),
        (4, 2, 2, 3, True),
        (5, 2, 2, 3, True),
        (21, 20, 1, 21, True),
    ]
