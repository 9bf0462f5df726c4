"""Evaluate the models on held-out data or on synthetic cases with known answers."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from perfdelta.plans import models
from perfdelta.plans.cells import CELL_KEY
from perfdelta.plans.models.persistence import load_model
from perfdelta.plans.models.timings import WORKLOAD_KEYS, predict_log_slopes
from perfdelta.plans.sql import CELLS_CTE, PAIRS_CTE
from perfdelta.sources.catalog import Catalog
from perfdelta.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_commit_chain,
    group_rows,
    make_suite_tables,
    result,
    collect_rows,
    run_sql,
    collect_sorted_values,
    write_catalog,
)

TIMED_CELLS_QUERY = f"""
WITH {CELLS_CTE}
SELECT {", ".join(CELL_KEY)}, mean AS actual_slope FROM cells JOIN commits ON id = commit_id WHERE mean > 0
"""
HELD_OUT_COMMITS_FILTER = "left(commit_hash, 1) BETWEEN '0' AND '3'"
HELD_OUT_CELLS_FILTER = "(right(commit_hash, 1) BETWEEN '0' AND '7' AND right(system_config_id, 1) BETWEEN '0' AND '7')"


def error(rows: list[dict], predictions) -> float:
    return np.median(
        np.abs(np.log(np.divide(predictions, [row["actual_slope"] for row in rows])))
    )


def test_runtime_model_beats_constant_baseline_and_can_be_reloaded(
    spark, large_sample, target
):
    predictions = collect_rows(models.runtime_model(spark, large_sample, target))
    assert_same_rows(
        predictions,
        run_sql(large_sample, f"{TIMED_CELLS_QUERY} AND {HELD_OUT_COMMITS_FILTER}"),
    )
    training_rows = run_sql(
        large_sample, f"{TIMED_CELLS_QUERY} AND NOT {HELD_OUT_COMMITS_FILTER}"
    )
    median_slope = statistics.median(
        collect_sorted_values(training_rows, "actual_slope")
    )
    assert error(
        predictions, [row["predicted_slope"] for row in predictions]
    ) < 0.4 * error(predictions, median_slope)

    loaded_model = load_model(Store(spark, large_sample, target), "runtime")
    unseen_df = spark.sql(
        "SELECT 'new' AS system_config_id, 999L AS function_id, 7L AS x, CAST(NULL AS bigint) AS y"
    )
    assert np.isfinite(predict_log_slopes(loaded_model, unseen_df).first().prediction)


def test_rescaled_peer_predictions_beat_unscaled_peer_mean(spark, large_sample):
    peers = group_rows(
        run_sql(large_sample, f"{TIMED_CELLS_QUERY} AND NOT {HELD_OUT_CELLS_FILTER}"),
        WORKLOAD_KEYS,
    )

    def get_peer_slopes(row):
        return [
            peer["actual_slope"]
            for peer in peers.get(tuple(row[key] for key in WORKLOAD_KEYS), [])
        ]

    predictions = collect_rows(models.predict_unmeasured_systems(spark, large_sample))
    held_out_rows = run_sql(
        large_sample, f"{TIMED_CELLS_QUERY} AND {HELD_OUT_CELLS_FILTER}"
    )
    assert_same_rows(
        predictions,
        [
            row | dict(n_peers=len(get_peer_slopes(row)))
            for row in held_out_rows
            if get_peer_slopes(row)
        ],
    )
    peer_means = [
        statistics.geometric_mean(get_peer_slopes(row)) for row in predictions
    ]
    assert error(
        predictions, [row["predicted_slope"] for row in predictions]
    ) < 0.3 * error(predictions, peer_means)


@pytest.mark.parametrize(
    "model, held_out",
    [
        (models.runtime_model, HELD_OUT_COMMITS_FILTER),
        (models.predict_unmeasured_systems, HELD_OUT_CELLS_FILTER),
    ],
    ids=["runtime_model", "predict_unmeasured_systems"],
)
def test_held_out_measurements_do_not_influence_predictions(
    spark, odd, model, held_out
):
    tables = {
        name: Catalog(spark, odd)[name] for name in ("results", "tests", "commits")
    }
    hashes_df = tables["commits"].selectExpr("id AS commit_id", "commit_hash")
    altered_results_df = (
        tables["results"]
        .join(hashes_df, "commit_id")
        .withColumn("slope", F.expr(f"slope * if({held_out}, 64, 1)"))
    )
    expected_df, actual_df = (
        model(spark, source)
        for source in (tables, tables | {"results": altered_results_df.repartition(3)})
    )
    assert (
        collect_sorted_values(expected_df, *CELL_KEY, "predicted_slope")
        == collect_sorted_values(actual_df, *CELL_KEY, "predicted_slope")
        != []
    )


def test_risk_ranks_changed_commits_higher(spark, large_sample):
    scored_rows = collect_rows(models.change_risk_model(spark, large_sample))
    labels_query = f"""
        WITH {PAIRS_CTE} SELECT commit_id, 10 * count(*) FILTER (slower OR faster) >= count(*) AS changed
        FROM pairs JOIN commits ON id = commit_id WHERE {HELD_OUT_COMMITS_FILTER} GROUP BY commit_id"""
    assert_same_rows(scored_rows, run_sql(large_sample, labels_query))
    changed_risks, unchanged_risks = (
        [row["risk"] for row in scored_rows if row["changed"] == label]
        for label in (True, False)
    )
    roc_auc = (
        np.sign(np.subtract.outer(changed_risks, unchanged_risks)).mean() + 1
    ) / 2
    assert roc_auc >= 0.7
    assert all(0 <= row["risk"] <= 1 for row in scored_rows)


def test_clusters_converge_with_cost_near_best_kmeans_restart(spark, large_sample):
    rows = collect_rows(models.cluster_change_patterns(spark, large_sample))
    changes_query = f"""
        WITH {PAIRS_CTE} SELECT commit_id, function_id, min(ln(ratio)) AS min_change, avg(ln(ratio)) AS mean_change,
        max(ln(ratio)) AS max_change FROM pairs WHERE ratio IS NOT NULL GROUP BY ALL"""
    assert_same_rows(rows, run_sql(large_sample, changes_query))
    points = np.array(
        [[row["min_change"], row["mean_change"], row["max_change"]] for row in rows]
    )

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = (
            ((points[:, None] - np.random.default_rng(seed).choice(points, 5)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(40):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    model_labels = np.array([row["cluster_no"] for row in rows])
    assert set(model_labels) == set(range(5))
    assert (
        compute_squared_distances(model_labels).argmin(axis=1) == model_labels
    ).mean() >= 0.99
    assert compute_squared_distances(model_labels)[
        np.arange(len(model_labels)), model_labels
    ].sum() <= 1.05 * min(map(compute_kmeans_cost, range(100)))


def test_models_handle_overflowing_timings(spark, tmp_path):
    # Test 2 has deliberately extreme synthetic slopes: their sums and ratios fall outside the range of a double.
    results = [result(commit, commit) for commit in range(1, 9)]
    results += [
        result(commit, 1e308 if commit % 2 else 1e-300, 2)
        for commit in range(1, 9)
        for _ in range(2)
    ]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(8), results=results, **make_suite_tables(2)
    )
    assert models.cluster_change_patterns(spark, source).count() == 7
    predictions = collect_sorted_values(
        models.runtime_model(spark, source), "predicted_slope"
    )
    assert predictions and np.isfinite(np.log(predictions)).all()


def test_disturbed_runs_are_scored_against_per_system_baseline(spark, tmp_path):
    rng = random.Random(0)
    iteration_counts = [2.0**power for power in range(5, 15)]

    def make_run(
        name,
        system="quiet",
        jitter=0.002,
        slope=1.0,
        first_sample_delay=0.0,
        **overrides,
    ):
        durations = [slope * count * rng.gauss(1, jitter) for count in iteration_counts]
        columns = dict(
            id=name,
            system_config_id=system,
            x=iteration_counts,
            y=[durations[0] + first_sample_delay, *durations[1:]],
        )
        return result(1, slope * rng.gauss(1, 0.01), **columns | overrides)

    # All timings are synthetic, including the injected faults.
    results = [make_run(f"quiet {n}") for n in range(200)] + [
        make_run(f"shaky {n}", "shaky", 0.1) for n in range(200)
    ]
    results += [
        make_run("shaky on the quiet system", jitter=0.2),
        make_run("interrupted", first_sample_delay=40.0),
        make_run("slow throughout", slope=3.0),
        make_run("stuck", y=[5.0] * 10),
        make_run("cut short", y=[5.0]),
        make_run("normal on a new system", "new", test_id=99),
    ]
    scores_df = models.disturbed_run_scores(
        spark, write_catalog(tmp_path, results=results, **make_suite_tables(1))
    )
    assert scores_df.filter("score >= 0").count() == len(results)
    findings = dict(
        collect_sorted_values(scores_df.filter("is_disturbed"), "result_id", "finding")
    )
    assert findings.pop("shaky on the quiet system") in (
        "scattered_samples",
        "interrupted",
    )
    assert findings == {
        "interrupted": "interrupted",
        "slow throughout": "whole_run_off",
        "stuck": "stuck_timer",
        "cut short": "broken_samples",
    }


def test_budget_is_allocated_to_inconclusive_pairs_cheapest_first(spark, tmp_path):
    def make_cell_results(commit, test, mean_slope, run_us):
        return [
            result(commit, mean_slope * factor, test, benchmark_duration_us=run_us)
            for factor in (0.97, 1, 1.03)
        ]

    clearly_slower = 1
    clearly_faster = 2
    cheap_inconclusive = 3
    costly_inconclusive = 4
    child_cells = {
        clearly_slower: (2, 10),
        clearly_faster: (0.5, 10),
        cheap_inconclusive: (1.07, 10),
        costly_inconclusive: (1.07, 1000),
    }
    results = [
        row
        for test, (mean_slope, run_us) in child_cells.items()
        for row in make_cell_results(1, test, 1, run_us)
        + make_cell_results(2, test, mean_slope, run_us)
    ]
    source = write_catalog(
        tmp_path,
        commits=make_commit_chain(2),
        system_configs=[dict(id="s")],
        results=results,
        **make_suite_tables(4),
    )

    full_plan = collect_rows(
        models.allocate_measurement_budget(spark, source, budget_seconds=10.0)
    )
    assert (
        collect_sorted_values(full_plan, "priority", "x")
        == [(1, cheap_inconclusive)] * 2 + [(2, costly_inconclusive)] * 2
    )
    insufficient_budget = (sum(row["cost_us"] for row in full_plan) - 1) / 1e6
    partial_plan_df = models.allocate_measurement_budget(
        spark, source, budget_seconds=insufficient_budget
    )
    assert collect_sorted_values(partial_plan_df, "x", "commit_id") == [
        (cheap_inconclusive, 1),
        (cheap_inconclusive, 2),
    ]


def test_cell_shared_by_two_pairs_is_budgeted_once_with_enough_runs(spark, tmp_path):
    results = [
        result(commit, 1.05**commit * factor)
        for commit in (1, 2, 3)
        for factor in (0.9, 1.1) * 100
    ]
    source = write_catalog(
        tmp_path,
        commits=make_commit_chain(3),
        system_configs=[dict(id="s")],
        results=results,
        **make_suite_tables(1),
    )
    plan = collect_rows(
        models.allocate_measurement_budget(spark, source, budget_seconds=10.0)
    )
    assert collect_sorted_values(plan, "commit_id", "n_pairs") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert all(
        row["cost_us"] == 100 * row["extra_runs"] and row["extra_runs"] >= 256
        for row in plan
    )


def test_disturbance_score_changes_smoothly_with_result_count(spark, tmp_path):
    def make_run(system, deviation, name):
        return result(
            1,
            1,
            id=f"{system} {name}",
            system_config_id=str(system),
            x=[1e6, 2e6],
            y=[1e6 + deviation, 2e6],
        )

    # Synthetic timings: one noisy system and several low-noise systems that differ only in result count.
    results = [make_run("shaky", 1000 + 10 * n, n) for n in range(2000)]
    for result_count in range(26, 34):
        results += [
            *(make_run(result_count, 1, n) for n in range(result_count - 1)),
            make_run(result_count, 500, "probe"),
        ]
    scores_df = models.disturbed_run_scores(
        spark, write_catalog(tmp_path, results=results, **make_suite_tables(1))
    )
    probe_scores = [
        score
        for _, score in collect_sorted_values(
            scores_df.filter("result_id LIKE '%probe'"), "result_id", "score"
        )
    ]
    assert all(
        1 < current / previous < 1.06
        for previous, current in zip(probe_scores, probe_scores[1:])
    )


def test_rows_with_overflowing_ratios_and_means_are_retained(spark, tmp_path):
    results = [result(1, 1e-300), result(2, 1.5e308), result(2, 1.7e308), result(3, 1)]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(3), results=results, **make_suite_tables(1)
    )
    changes = dict(
        collect_sorted_values(
            models.cluster_change_patterns(spark, source), "commit_id", "mean_change"
        )
    )
    assert changes == pytest.approx({2: 1400.4, 3: -709.7}, 1e-4)


def test_no_system_exceeds_its_budget(spark, odd):
    plans = group_rows(
        collect_rows(models.allocate_measurement_budget(spark, odd)),
        ["system_config_id", "budget_us"],
    )
    assert len(plans) == 4
    for (_, budget), plan in plans.items():
        assert 0.5 * budget < sum(row["cost_us"] for row in plan) <= budget
        assert all(
            0 < row["chance_settled"] < 1 and 0 < row["chance_slower"] < 1
            for row in plan
        )
