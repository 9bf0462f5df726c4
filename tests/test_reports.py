import pyarrow.parquet as pq
import pytest

from perfdelta.functions.durations import format_durations
from perfdelta.plans import reports
from perfdelta.plans.reports.sql import REGRESSION_REPORT_SQL, TOP_CHANGE_PER_COMMIT_SQL
from perfdelta.plans.reports.sql import REFRESH_CELL_STATS_SQL
from perfdelta.plans.reports.statistics import CellSummary
from perfdelta.sources.catalog import SchemaMismatchError
from perfdelta.sources.store import Store
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    at,
    make_commit_chain,
    make_suite_tables,
    result,
    collect_rows,
    run_sql,
    snapshot_tables,
    collect_sorted_values,
    write_catalog,
)

# Each case: parent samples and child samples in seconds, then the expected (pooled_stddev, abs_diff, rel_diff, sigmas).
COMPARISONS = {
    "slower": ([9, 10, 11], [19, 20, 21], ("1 s", "10 s", 100, 10)),
    "faster": ([38, 40, 42], [28, 30, 32], ("2 s", "-10 s", -25, 5)),
    "unequal counts": ([10, 12], [13, 15, 17, 19], ("2.3 s", "5 s", 45, 2)),
    "sigmas go to even": ([18, 20, 22], [23, 25, 27], ("2 s", "5 s", 25, 2)),
    "percent goes away from zero": ([7, 8, 9], [6, 7, 8], ("1 s", "-1 s", -13, 1)),
    "a half that doubles miss": (
        [199, 200, 201],
        [256, 257, 258],
        ("1 s", "57 s", 29, 57),
    ),
    "no variance": ([0.1] * 7, [0.3] * 3, ("0 ns", "200 ms", 200, None)),
    "same stuck value": ([0.1] * 7, [0.1] * 3, ("0 ns", "0 ns", 0, None)),
    "one parent sample": ([10], [11, 12, 13], (None, "2 s", 20, None)),
    "one sample each": ([10], [15], (None, "5 s", 50, None)),
    "zero parent mean": ([-1, 0, 1], [2, 3, 4], ("1 s", "3 s", None, 3)),
}


@pytest.fixture(scope="module")
def compared(tmp_path_factory):
    results = [
        result(commit, seconds * 1e6, test_id)
        for test_id, (*samples_per_commit, _) in enumerate(COMPARISONS.values(), 1)
        for commit, samples in enumerate(samples_per_commit, 1)
        for seconds in samples
    ]
    suite_tables = make_suite_tables(len(COMPARISONS))
    return write_catalog(
        tmp_path_factory.mktemp("pairs"),
        commits=make_commit_chain(2),
        results=results,
        **suite_tables,
    )


def test_report_scores_and_rounding(spark, compared):
    report_df = reports.regression_report(spark, compared).select(
        "pooled_stddev", "abs_diff", "rel_diff", "sigmas"
    )
    assert dict(zip(COMPARISONS, map(tuple, report_df.collect()))) == {
        name: case[2] for name, case in COMPARISONS.items()
    }


def test_unscored_pairs_rank_first_by_default(spark, compared):
    assert collect_sorted_values(
        reports.top_change_per_commit(spark, compared), "x", "sigmas"
    ) == [(7, None)]
    assert collect_sorted_values(
        reports.top_change_per_commit(spark, compared, unscored_first=False), "sigmas"
    ) == [57]


def test_cell_is_compared_only_with_same_cell_at_direct_parent(spark, tmp_path):
    results = [
        result(1, 1),
        result(2, 2, system_config_id="other"),
        result(2, 3, measure_type="cycles"),
        result(3, 4),
    ]
    results += [result(3, 6, measure_type="cycles")]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(3), results=results, **make_suite_tables(1)
    )
    assert reports.regression_report(spark, source).isEmpty()
    assert collect_sorted_values(
        reports.change_scores(spark, source), "measure_type", "rel_diff"
    ) == [("cycles", 100)]


def test_durations_are_rounded_before_the_unit_is_chosen(spark):
    expected = {
        0.000123: "120 us",
        0.000999: "1 ms",
        -0.0000015: "-1.5 us",
        1.25e-7: "130 ns",
        0.1 + 0.7 - 0.455: "350 ms",
        4e-11: "0.04 ns",
        123456.0: "120000 s",
        -0.0: "0 ns",
        float("nan"): None,
        None: None,
    }
    seconds_df = spark.createDataFrame([(value,) for value in expected], "time double")
    assert [
        row.time for row in format_durations(seconds_df, ["time"]).collect()
    ] == list(expected.values())
    assert format_durations(seconds_df, ["time"], digits=3).first().time == "123 us"


@pytest.mark.parametrize(
    "report, sql",
    [
        (reports.regression_report, REGRESSION_REPORT_SQL),
        (reports.top_change_per_commit, TOP_CHANGE_PER_COMMIT_SQL),
    ],
    ids=["regression_report", "top_change_per_commit"],
)
def test_report_order_matches_reference_sql(spark, odd, report, sql):
    def extract_keys(rows):
        return [
            (
                row["commit_id"],
                row["system_config_id"],
                row["function_name"],
                row["x"],
                row["y"],
            )
            for row in rows
        ]

    assert extract_keys(collect_rows(report(spark, odd))) == extract_keys(
        run_sql(odd, sql)
    )


def test_report_accepts_tables_as_dataframes(spark, compared):
    tables = {
        name: spark.read.parquet(f"{compared}/{name}.parquet") for name in INPUT_TABLES
    }
    assert reports.regression_report(spark, tables).count() == len(COMPARISONS)


def test_load_catalog_preserves_data_partitions_results_and_registers_views(
    spark, odd, target
):
    initial_counts = collect_sorted_values(
        reports.load_catalog(spark, odd, target), "table_name", "n_rows"
    )
    assert (
        collect_sorted_values(
            reports.load_catalog(spark, odd, target), "table_name", "n_rows"
        )
        == initial_counts
    )
    copied_tables = ("benchmarks", "tests", "commits", "commit_files", "results")
    assert snapshot_tables(spark, target, *copied_tables) == snapshot_tables(
        spark, odd, *copied_tables
    )

    partition_df = spark.read.parquet(
        f"{target}/results.parquet/system_config_id=system-1"
    )
    assert (
        partition_df.count()
        == spark.sql(
            "SELECT * FROM results WHERE system_config_id = 'system-1'"
        ).count()
        > 0
    )
    for view in ("results_detail", "regression_report", "top_change_per_commit"):
        assert not spark.table(view).isEmpty()
        assert all(target in path for path in spark.table(view).inputFiles())


def test_schema_mismatch_aborts_load_before_any_write(spark, tmp_path):
    source = write_catalog(tmp_path / "source", commits=make_commit_chain(2))
    commits_path = f"{source}/commits.parquet"
    pq.write_table(pq.read_table(commits_path).drop_columns("summary"), commits_path)
    with pytest.raises(SchemaMismatchError, match="commits.*summary"):
        reports.load_catalog(spark, source, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_summary_refresh_is_idempotent(spark, tmp_path, target):
    results = [result(1, 1), result(1, 3), result(1, 8), result(2, 9)]
    store = Store(
        spark,
        write_catalog(
            tmp_path,
            commits=make_commit_chain(2),
            results=results,
            **make_suite_tables(1),
        ),
        target,
    )
    summary = CellSummary(store)
    summary.refresh(store["results"].filter("slope < 5"))
    for _ in range(2):
        summary.refresh(store["results"])
        assert collect_sorted_values(
            summary.read(), "commit_id", "n", "mean", "variance"
        ) == [(1, 3, 4, 13), (2, 1, 9, None)]
        assert summary.batch_count == 2


def test_summary_refresh_handles_new_late_arriving_and_deleted_results(
    spark, tmp_path, target
):
    def refresh_and_verify(step, results, cutoff):
        source = write_catalog(
            tmp_path / step,
            commits=make_commit_chain(3),
            results=results,
            **make_suite_tables(1),
        )
        refreshed_rows = collect_rows(
            reports.refresh_cell_stats(spark, source, target, at(cutoff).isoformat())
        )
        assert_same_rows(
            refreshed_rows,
            run_sql(
                source, f"SELECT * EXCLUDE (action) FROM ({REFRESH_CELL_STATS_SQL})"
            ),
        )
        return collect_sorted_values(refreshed_rows, "commit_id", "n", "action")

    def make_results(*rows):
        return [
            result(commit, slope, result_at=at(minute))
            for commit, slope, minute in rows
        ]

    results = make_results((1, 1, 0), (1, 3, 20), (2, 5, 1))
    assert refresh_and_verify("first", results, 10) == [
        (1, 2, "updated"),
        (2, 1, "kept"),
    ]
    results += make_results((2, 6, 30), (3, 7, 31))
    assert refresh_and_verify("newer", results, 10) == [
        (1, 2, "updated"),
        (2, 2, "updated"),
        (3, 1, "inserted"),
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{target}/cell_summary").filter("batch = 2"), "commit_id"
    ) == [2, 3]
    results += make_results((1, 9, 5), (1, 2, 40))
    assert refresh_and_verify("late", results, 35) == [
        (1, 4, "updated"),
        (2, 2, "kept"),
        (3, 1, "kept"),
    ]
    results = [row for row in results[1:] if row["commit_id"] != 2]
    assert refresh_and_verify("fewer", results, 35) == [
        (1, 3, "updated"),
        (3, 1, "kept"),
    ]


def test_cycles_and_top_changes_are_formatted_with_correct_units(spark, tmp_path):
    results = [
        result(commit, 800 * commit, measure_type=measure_type)
        for commit in (1, 2)
        for measure_type in ("time", "cycles")
    ]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(2), results=results, **make_suite_tables(1)
    )
    cycles_df = reports.regression_report(spark, source, "cycles")
    assert collect_sorted_values(cycles_df, "a_avg", "b_avg") == [
        ("800 cycles", "1.6 kcycles")
    ]
    top_changes_df = reports.top_change_per_commit(spark, source, readable=True)
    assert collect_sorted_values(top_changes_df, "a_avg", "b_avg") == [
        ("800 us", "1.6 ms")
    ]
