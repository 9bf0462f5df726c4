import pytest

from perfdelta.cli import main
from perfdelta.plans import changes, releases
from perfdelta.plans.releases.sql import RELEASE_CHANGES_SQL
from perfdelta.sources.catalog import Catalog
from tests.support import (
    assert_same_rows,
    at,
    make_commit_chain,
    commit_hash,
    make_suite_tables,
    result,
    run_sql,
    collect_sorted_values,
    write_catalog,
)


def tags(*updates):
    return [
        dict(id=n, name=name, commit_hash=commit and commit_hash(commit))
        for n, (name, commit) in enumerate(updates)
    ]


def test_cli_compares_two_refs(spark, tmp_path, target):
    results = [
        result(1, 9e6),
        result(1, 11e6),
        result(3, 14e6),
        result(3, 16e6),
        result(3, 1, test_id=2),
    ]
    release_tags = tags(("old", 2), ("old", 1))
    tables = dict(
        commits=make_commit_chain(3),
        results=results,
        release_tags=release_tags,
        **make_suite_tables(2),
    )
    source = write_catalog(tmp_path / "source", **tables)
    path_args = [
        "--source",
        source,
        "--target",
        target,
        "--output",
        str(tmp_path / "output"),
    ]
    main(["compare_two_commits", *path_args, "--base", commit_hash(3), "--head", "old"])
    (row,) = spark.read.parquet(path_args[-1]).collect()
    assert row[7:] == pytest.approx(
        (3, 1, 2, 2, 15, 10, 2**0.5, -5, -100 / 3, 5 / 2**0.5)
    )


def test_unanswered_comparison_requests_record_a_reason(spark, tmp_path, target):
    refs = [
        ("v1", "v1"),
        ("gone", "v1"),
        ("v1", commit_hash(1)[:12]),
        (None, None),
        ("v1", commit_hash(2)),
    ]
    source = write_catalog(
        tmp_path,
        commits=make_commit_chain(2),
        results=[result(1, 5)],
        release_tags=tags(("v1", 1), ("gone", 1), ("gone", None)),
        comparison_requests=[
            dict(request_id=n, base_ref=base, head_ref=head)
            for n, (base, head) in enumerate(refs)
        ],
        **make_suite_tables(1),
    )
    assert collect_sorted_values(
        releases.compare_two_commits(spark, source, target), "request_id", "abs_diff"
    ) == [(0, 0)]
    assert dict(
        collect_sorted_values(
            Catalog(spark, target)["unanswered_comparisons"], "request_id", "reason"
        )
    ) == {
        1: "unresolved_base_ref",
        2: "unresolved_head_ref",
        3: "unresolved_base_ref",
        4: "no_common_cell",
    }


def test_release_notes_with_overlapping_commit_ranges(spark, tmp_path, target):
    commits = [
        *make_commit_chain(5),
        dict(id=6, commit_hash=commit_hash(6), parent_hash=commit_hash(3)),
    ]
    slope_by_commit = {2: 100, 3: 200, 4: 200, 6: 100}
    source = write_catalog(
        tmp_path,
        commits=commits,
        results=[
            result(commit, slope + noise)
            for commit, slope in slope_by_commit.items()
            for noise in (-1, 1)
        ],
        release_tags=tags(("v1", 2), ("V1", 2), ("main", 5), ("side", 6)),
        **make_suite_tables(1),
    )
    assert sorted(releases.release_speed_notes(spark, source, target).collect()) == [
        ("V1", 2, None, 2, 0, 0, 0),
        ("main", 5, "V1", 3, 2, 1, 0),
        ("side", 6, "V1", 2, 2, 1, 1),
        ("v1", 2, None, 2, 0, 0, 0),
    ]
    written_changes = collect_sorted_values(
        Catalog(spark, target)["release_changes"],
        "name",
        "commit_id",
        "slower",
        "benchmark_name",
    )
    assert written_changes == [
        ("main", 3, True, "suite"),
        ("side", 3, True, "suite"),
        ("side", 6, False, "suite"),
    ]


def test_written_release_changes_match_reference_sql(spark, odd, target):
    releases.release_speed_notes(spark, odd, target)
    assert_same_rows(
        Catalog(spark, target)["release_changes"], run_sql(odd, RELEASE_CHANGES_SQL)
    )


def test_low_result_target_causes_false_positive_and_false_negative(spark, tmp_path):
    slopes = {
        (1, 1): [100, 101, 100],
        (2, 1): [120, 121, 60],
        (1, 2): [100, 100, 101],
        (2, 2): [50, 50, 51],
    }
    results = [
        result(commit, slope, test, result_at=at(minute))
        for (commit, test), values in slopes.items()
        for minute, slope in enumerate(values)
    ]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(2), results=results, **make_suite_tables(2)
    )
    assert sorted(
        changes.backtest_result_target(spark, source, highest_target=3).collect()
    ) == [
        ("s", 1, 4, 400, 0, 0, 1),
        ("s", 2, 8, 800, 0, 1, 1),
        ("s", 3, 12, 1200, 1, 0, 0),
    ]


def test_backtest_handles_unequal_cell_sizes_nulls_and_duplicates(spark, tmp_path):
    def make_timestamped_results(commit, *slopes, **overrides):
        return [
            result(commit, slope, result_at=at(minute), **overrides)
            for minute, slope in enumerate(slopes)
        ]

    results = [
        *make_timestamped_results(1, 100, 101),
        *make_timestamped_results(2, 120, 121, 122, 60),
        *make_timestamped_results(
            1, 100, 100, 101, 100, 100, 100, 100, test_id=2, id=None
        ),
        *make_timestamped_results(
            2, 50, 50, test_id=2, id="repeated", benchmark_duration_us=None
        ),
        *make_timestamped_results(1, 10, 11, benchmark_id=None),
        *make_timestamped_results(2, 90, 91, benchmark_id=None),
        *(
            row
            for commit in (1, 2)
            for system in (None, "flat")
            for row in make_timestamped_results(commit, 5, system_config_id=system)
        ),
        *make_timestamped_results(1, 1, 2, system_config_id="unpaired"),
        *make_timestamped_results(None, 1),
        *make_timestamped_results(9, 1),
        *make_timestamped_results(1, float("nan")),
    ]
    # Commit 2 is duplicated, so its results and pairs are counted twice.
    source = write_catalog(
        tmp_path,
        commits=[*make_commit_chain(2), make_commit_chain(2)[1]],
        results=results,
        **make_suite_tables(2),
    )
    assert sorted(
        changes.backtest_result_target(spark, source, highest_target=5).collect()
    ) == [
        *(("flat", target, 3, 300, 0, 0, 0) for target in range(1, 6)),
        ("s", 1, 9, 700, 0, 0, 2),
        ("s", 2, 18, 1400, 0, 2, 2),
        ("s", 3, 21, 1700, 2, 2, 0),
        ("s", 4, 24, 2000, 2, 0, 0),
        ("s", 5, 25, 2100, 2, 0, 0),
    ]
