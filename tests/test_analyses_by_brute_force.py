"""Check analyses that cannot be expressed in SQL against brute-force implementations or their error bounds."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest

from perfdelta.plans import changes, files, noise, trends, usage
from perfdelta.plans.cells import CASE, CELL_KEY, SERIES_KEY
from perfdelta.plans.sql import CELLS_CTE, PAIRS_CTE
from perfdelta.plans.usage.sql import EXACT_DISTINCT_COVERAGE_SQL
from tests.support import (
    assert_same_rows,
    make_commit_chain,
    group_rows,
    make_suite_tables,
    result,
    collect_rows,
    run_sql,
    small_task_session_settings,
    collect_sorted_values,
    write_catalog,
)


@pytest.fixture(params=["sample", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(
    params=[("sample", None), ("odd", None), ("odd", 60)],
    ids=["sample", "odd", "odd in small tasks"],
)
def whole_or_split(request, spark):
    fixture_name, rows_per_task = request.param
    with small_task_session_settings(spark, rows_per_task):
        yield request.getfixturevalue(fixture_name)


def cell_of(row: dict, commit: str = "commit_id") -> tuple:
    return tuple(row[key] for key in [*SERIES_KEY, commit])


def test_segments_match_brute_force_binary_segmentation(spark, whole_or_split):
    def cost(cells):
        log_means = np.log([cell["mean"] for cell in cells])
        return ((log_means - log_means.mean()) ** 2).sum()

    def segment(cells):
        candidates = [
            (cost(cells[:k]) + cost(cells[k:]), k) for k in range(2, len(cells) - 1)
        ]
        best_cost, split = min(candidates, default=(math.inf, 0))
        return (
            segment(cells[:split]) + segment(cells[split:])
            if cost(cells) - best_cost > 0.02
            else [cells]
        )

    all_series = group_rows(
        run_sql(
            whole_or_split,
            f"WITH {CELLS_CTE} FROM cells WHERE mean > 0 ORDER BY commit_id",
        ),
        SERIES_KEY,
    )
    expected = [
        dict(
            zip(SERIES_KEY, key),
            first_commit_id=cells[0]["commit_id"],
            last_commit_id=cells[-1]["commit_id"],
            n_cells=len(cells),
            typical_slope=statistics.geometric_mean(cell["mean"] for cell in cells),
        )
        for key, series in all_series.items()
        for cells in segment(series)
    ]
    assert len(expected) > len(all_series)
    assert_same_rows(trends.change_point_segments(spark, whole_or_split), expected)


def test_smoke_test_selection_matches_greedy_set_cover(spark, whole_or_split):
    regressions = run_sql(
        whole_or_split,
        f"WITH {PAIRS_CTE} FROM pairs WHERE slower ORDER BY function_id, x, y NULLS LAST",
    )
    expected = []
    for (suite_id,), pairs in group_rows(regressions, ["benchmark_id"]).items():
        commits_by_case = {
            case: {pair["commit_id"] for pair in case_pairs}
            for case, case_pairs in group_rows(pairs, CASE).items()
        }
        uncovered, pick_no = set().union(*commits_by_case.values()), 0
        while uncovered:
            case, pick_no = (
                max(
                    commits_by_case,
                    key=lambda case: len(commits_by_case[case] & uncovered),
                ),
                pick_no + 1,
            )
            newly_covered = commits_by_case[case] & uncovered
            expected.append(
                dict(
                    zip(CASE, case),
                    benchmark_id=suite_id,
                    pick_no=pick_no,
                    n_caught=len(newly_covered),
                )
            )
            uncovered -= commits_by_case[case]
    assert_same_rows(changes.smoke_test_selection(spark, whole_or_split), expected)


def student_t_two_sided_p_value(t: float, dof: float) -> float:
    """Compute the two-sided p-value by integrating the density with the substitution t = sqrt(dof) * cot(angle)."""
    nodes, weights = np.polynomial.legendre.leggauss(120)
    max_angle = math.atan2(math.sqrt(dof), abs(t))
    unit_nodes = (nodes + 1) / 2
    area = weights @ (
        np.sin(max_angle * unit_nodes**4) ** (dof - 1) * 2 * max_angle * unit_nodes**3
    )
    return (
        2
        * area
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )


def test_q_values_match_benjamini_hochberg(spark, source):
    t_tests = []
    for pair in run_sql(source, f"WITH {PAIRS_CTE} FROM pairs WHERE pooled > 0"):
        a = pair["a_sd"] ** 2 / pair["a_n"]
        b = pair["b_sd"] ** 2 / pair["b_n"]
        t = (pair["b_mean"] - pair["a_mean"]) / math.sqrt(a + b)
        dof = (a + b) ** 2 / (a**2 / (pair["a_n"] - 1) + b**2 / (pair["b_n"] - 1))
        t_tests.append(
            dict(
                zip(CELL_KEY, cell_of(pair)),
                t_value=t,
                p_value=max(float(student_t_two_sided_p_value(t, dof)), 1e-12),
            )
        )
    t_tests.sort(key=lambda row: row["p_value"])
    scaled_p_values = [
        row["p_value"] * len(t_tests) / rank for rank, row in enumerate(t_tests, 1)
    ]
    q_values = [min(scaled_p_values[i:]) for i in range(len(scaled_p_values))]
    expected = [
        row | dict(q_value=q, is_discovery=q <= 0.05)
        for row, q in zip(t_tests, q_values)
    ]
    assert_same_rows(changes.false_discovery_control(spark, source), expected)


def test_bootstrap_intervals_agree_with_larger_reference_bootstrap(
    spark, whole_or_split
):
    cells = group_rows(
        run_sql(whole_or_split, f"WITH {CELLS_CTE} FROM samples WHERE slope > 0"),
        CELL_KEY,
    )
    slopes = {
        key: np.array([row["slope"] for row in rows])
        for key, rows in cells.items()
        if len(rows) >= 5
    }
    parents = {key: cell_of(cells[key][0], "parent_id") for key in slopes}
    intervals = collect_rows(changes.bootstrap_change_intervals(spark, whole_or_split))
    assert Counter(map(cell_of, intervals)) == Counter(
        key for key in slopes if parents[key] in slopes
    )

    rng = np.random.default_rng(0)
    out_of_bounds_count = 0
    for row in intervals:
        a = slopes[parents[cell_of(row)]]
        b = slopes[cell_of(row)]
        assert (row["a_n"], row["b_n"], row["ratio"]) == (
            len(a),
            len(b),
            pytest.approx(b.mean() / a.mean()),
        )
        ratios = rng.choice(b, (4000, len(b))).mean(axis=1) / rng.choice(
            a, (4000, len(a))
        ).mean(axis=1)
        bounds = np.quantile(ratios, [0.005, 0.06, 0.94, 0.995]) * (
            1 + np.array([-1, 1, -1, 1]) * 1e-12
        )
        in_bounds = (
            bounds[0] <= row["ratio_low"] <= bounds[1]
            and bounds[2] <= row["ratio_high"] <= bounds[3]
        )
        assert row["ratio_low"] <= row["ratio_high"] and (
            in_bounds or max(len(a), len(b)) < 100
        )
        out_of_bounds_count += not in_bounds
    assert out_of_bounds_count <= 0.01 * len(intervals)


def test_bootstrap_is_deterministic(spark, odd):
    first, second = (
        collect_sorted_values(
            changes.bootstrap_change_intervals(spark, odd), *CELL_KEY, "ratio_low"
        )
        for _ in range(2)
    )
    assert first == second


def test_bootstrap_is_invariant_to_task_size_and_resamples_cells_independently(
    spark, tmp_path
):
    sample_sizes = {1: 2500, 2: 300, 3: 20, 4: 20}
    slopes = np.random.default_rng(0).lognormal(size=(2, 2500))
    results = [
        result(side + 1, slope, test_id)
        for test_id, n in sample_sizes.items()
        for side in (0, 1)
        for slope in slopes[side, :n]
    ]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(2), results=results, **make_suite_tables(4)
    )
    intervals = collect_rows(
        changes.bootstrap_change_intervals(spark, source).orderBy("x")
    )
    with small_task_session_settings(spark, 60):
        assert_same_rows(changes.bootstrap_change_intervals(spark, source), intervals)
    assert (
        intervals[2]["ratio"] == intervals[3]["ratio"]
        and intervals[2]["ratio_low"] != intervals[3]["ratio_low"]
    )
    normal_width = (
        2 * 1.96 * np.sqrt((slopes.var(axis=1) / slopes.mean(axis=1) ** 2).sum() / 2500)
    )
    assert np.log(
        intervals[0]["ratio_high"] / intervals[0]["ratio_low"]
    ) == pytest.approx(normal_width, rel=0.1)


def test_stratified_sample_is_unbiased_and_capped_at_ten_rows_per_cell(spark, source):
    cells = group_rows(run_sql(source, f"WITH {CELLS_CTE} FROM samples"), CELL_KEY)
    sampled_rows = collect_rows(noise.balanced_result_sample(spark, source))
    assert_same_rows(noise.balanced_result_sample(spark, source), sampled_rows)
    assert set(map(cell_of, sampled_rows)) == set(cells)
    deviation_signs = []
    for key, rows in group_rows(sampled_rows, CELL_KEY).items():
        slopes = {result["id"]: result["slope"] for result in cells[key]}
        assert collect_sorted_values(rows, "draw_no", "n_cell") == [
            (n + 1, len(slopes)) for n in range(min(10, len(slopes)))
        ]
        assert len(
            {(row["result_id"], row["slope"]) for row in rows} & slopes.items()
        ) == len(rows)
        deviation_signs += [
            np.sign(row["slope"] - statistics.median(slopes.values()))
            for row in rows
            if len(slopes) > 10
        ]
    assert len(deviation_signs) > 1000 and abs(np.mean(deviation_signs)) < 0.06


def test_approx_quantiles_have_rank_error_within_one_percent(spark, source):
    keys = ["system_config_id", *CASE]
    timings = run_sql(
        source,
        "SELECT system_config_id, function_id, t.x, t.y, list(slope ORDER BY slope) AS slopes "
        "FROM results JOIN tests t ON t.id = test_id WHERE measure_type = 'time' AND isfinite(slope) GROUP BY ALL",
    )
    estimates = collect_sorted_values(
        usage.approx_slope_quantiles(spark, source), *keys, "n", "p50", "p90", "p99"
    )
    exact = collect_sorted_values(timings, *keys, "slopes")
    for (*expected_key, slopes), (*actual_key, n, p50, p90, p99) in zip(
        exact, estimates, strict=True
    ):
        assert (actual_key, n) == (expected_key, len(slopes))
        for quantile, value in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            assert (
                value
                in slopes[
                    max(math.floor((quantile - 0.01) * n) - 1, 0) : math.ceil(
                        (quantile + 0.01) * n
                    )
                ]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, large_sample):
    keys = ["benchmark_id", "month_start", "n_results"]
    count_columns = ["commits", "slots", "slots_to_date"]
    exact = collect_sorted_values(
        run_sql(large_sample, EXACT_DISTINCT_COVERAGE_SQL), *keys, *count_columns
    )
    estimates = collect_sorted_values(
        usage.approx_distinct_coverage(spark, large_sample),
        *keys,
        *(f"approx_{c}" for c in count_columns),
    )
    for expected, estimate in zip(exact, estimates, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_finds_hot_files_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = {file_id: max(20_000 // file_id, 1) for file_id in range(1, 100_000)}
    links = [
        dict(commit_id=commit_id, file_id=file_id)
        for file_id, count in counts.items()
        for commit_id in range(count)
    ]
    source = write_catalog(
        tmp_path, commit_files=links, repo_files=[dict(id=1, file_path="NEWS")]
    )
    hot_files = {
        row["file_id"]: row
        for row in collect_rows(files.approx_hot_files(spark, source))
    }
    error_bound = 0.001 * len(links)
    assert {
        file_id for file_id, count in counts.items() if count >= 2 * error_bound
    } <= set(hot_files)
    assert all(
        counts[file_id] >= error_bound >= abs(row["approx_commits"] - counts[file_id])
        for file_id, row in hot_files.items()
    )
    assert (hot_files[1]["file_path"], hot_files[2]["file_path"]) == ("NEWS", None)
