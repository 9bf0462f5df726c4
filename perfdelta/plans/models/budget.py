"""Allocate machine time to additional measurements by expected value per unit cost."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.numbers import geometric_mean
from perfdelta.functions.times import MICROS_PER_SECOND
from perfdelta.operators.groups import (
    running_count,
    running_max,
    with_group_running_aggregates,
    running_sum,
)
from perfdelta.operators.joins import broadcast_if_small, flag_matches
from perfdelta.operators.moments import moments
from perfdelta.plans.cells import (
    CELL_KEY,
    MIN_CHANGE,
    join_parent_cells,
    get_usable_results,
    with_commit,
)
from perfdelta.plans.reports.regressions import with_names
from perfdelta.plans.suites.watching import get_commits_touching_suites
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize

CONFIDENCE_Z_SCORE = 1.96
"""A pair is conclusive once its change is this many standard errors above or below the regression threshold."""

WATCHED_WEIGHT = 3
"""Value multiplier for an inconclusive pair whose commit touched a file that the suite watches."""

# A pair's noise estimate is shrunk towards its system's, which acts as a prior with this many degrees of freedom.
PRIOR_DEGREES_OF_FREEDOM = 4
DEFAULT_NOISE = 0.05


def allocate_measurement_budget(
    spark: SparkSession,
    source: Source,
    budget_share: float = 0.05,
    budget_seconds: float | None = None,
) -> DataFrame:
    """Allocate a machine time budget to the runs most likely to resolve inconclusive regressions.

    A pair is inconclusive if it is too noisy to tell whether it is 5% slower. Each such pair is assigned
    the number of extra runs per side that maximises expected value per unit cost. Expected value is the
    probability that the pair is slower times the probability that the extra runs are conclusive. Pairs
    are then selected per system in ``priority`` order until the budget is exhausted. The budget is
    ``budget_seconds`` if given, otherwise ``budget_share`` of the system's total cell runtime so far.

    A cell's runs are shared by all its pairs and charged once. Returns one row per cell to measure, with
    its ``extra_runs``, the number of pairs that use them and the metrics of the highest-priority pair.
    """
    catalog = Catalog(spark, source)
    run_time = F.greatest(F.ceil(F.avg("benchmark_duration_us")), F.lit(1)).alias(
        "run_us"
    )
    cells = (
        get_usable_results(catalog)
        .groupBy(*CELL_KEY)
        .agg(*moments(F.col("slope")), run_time)
        .filter("mean > 0")
    )
    cells = materialize(with_commit(cells, catalog["commits"]))
    total_run_us = F.sum(F.col("n") * F.col("run_us").cast("double"))
    budget = (
        total_run_us * budget_share
        if budget_seconds is None
        else F.lit(budget_seconds * MICROS_PER_SECOND)
    )
    systems = materialize(
        cells.groupBy("system_config_id")
        .agg(
            F.coalesce(
                geometric_mean(F.sqrt("variance") / F.col("mean")), F.lit(DEFAULT_NOISE)
            ).alias("usual_noise"),
            F.round(budget).cast("bigint").alias("budget_us"),
        )
        .join(catalog.ids("system_configs", "system_config_id"), "system_config_id")
    )
    pairs = join_parent_cells(cells, ("n", "mean", "variance", "run_us"))
    inconclusive = _filter_inconclusive_pairs(
        pairs.join(broadcast_if_small(systems, systems.count()), "system_config_id")
    )
    candidates = _with_optimal_run_counts(
        flag_matches(
            with_names(inconclusive, catalog),
            get_commits_touching_suites(catalog),
            "touches_suite",
        )
    )
    requests = materialize(_compute_incremental_cell_costs(candidates))
    pair_metrics = F.struct(
        "priority", "touches_suite", "ratio", "chance_slower", "chance_settled"
    )
    return (
        requests.join(_select_pairs_within_budget(requests), "pair")
        .groupBy(
            "system_config_id",
            "benchmark_name",
            "function_name",
            "x",
            "y",
            "commit_id",
            "budget_us",
        )
        .agg(
            F.max("runs_per_side").alias("extra_runs"),
            F.sum("added_us").alias("cost_us"),
            F.count("*").alias("n_pairs"),
            F.min(pair_metrics).alias("most_urgent"),
        )
        .select("*", "most_urgent.*")
        .drop("most_urgent")
    )


def _compute_incremental_cell_costs(candidates: DataFrame) -> DataFrame:
    """Return one row per ``pair`` and cell, with the cost (``added_us``) not covered by higher-priority pairs."""
    sides = F.expr(
        "stack(2, parent_id, a_run_us, pair.commit_id, b_run_us) AS (commit_id, run_us)"
    )
    requests = materialize(
        candidates.withColumn("pair", F.struct(*CELL_KEY))
        .drop("commit_id")
        .select("*", sides)
    )
    previous_max_runs = running_max(F.col("runs_per_side"), inclusive=False)
    added_runs = F.greatest(
        F.col("runs_per_side") - F.coalesce("asked_before", F.lit(0)), F.lit(0)
    )
    ranked = with_group_running_aggregates(
        requests, CELL_KEY, [F.desc("worth"), "pair"], asked_before=previous_max_runs
    )
    return ranked.withColumn("added_us", added_runs * F.col("run_us"))


def _select_pairs_within_budget(requests: DataFrame) -> DataFrame:
    """Return each ``pair`` that fits its system's budget, with ``priority`` ranked by descending ``worth``."""
    cost = F.sum(F.col("added_us").cast("double")).alias("cost_us")
    ranked = with_group_running_aggregates(
        requests.groupBy("system_config_id", "budget_us", "worth", "pair").agg(cost),
        ["system_config_id"],
        [F.desc("worth"), "pair"],
        priority=running_count(),
        spent_us=running_sum(F.col("cost_us")),
    )
    return ranked.filter("spent_us <= budget_us").select("pair", "priority")


def _filter_inconclusive_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose log-scale ``margin`` over the regression threshold is not significant given its ``error``."""
    sum_of_squares = sum(
        F.expr(
            f"coalesce(({side}_n - 1) * {side}_variance / {side}_mean / {side}_mean, 0)"
        )
        for side in "ab"
    )
    noise = F.sqrt(
        (sum_of_squares + PRIOR_DEGREES_OF_FREEDOM * F.col("usual_noise") ** 2)
        / (F.expr("a_n + b_n - 2") + PRIOR_DEGREES_OF_FREEDOM)
    )
    return (
        pairs.withColumns({"ratio": F.col("b_mean") / F.col("a_mean"), "noise": noise})
        .withColumns(
            {
                "margin": F.log("ratio") - math.log1p(MIN_CHANGE),
                "error": _projected_standard_error(F.lit(0)),
            }
        )
        .filter(F.abs("margin") < CONFIDENCE_Z_SCORE * F.col("error"))
        .withColumn(
            "chance_slower", _approx_normal_cdf(F.col("margin") / F.col("error"))
        )
    )


def _with_optimal_run_counts(inconclusive: DataFrame) -> DataFrame:
    """Add each pair's most cost-effective ``runs_per_side``, with its ``chance_settled`` and ``worth``.

    Evaluates every power-of-two run count that fits within the system's total budget.
    """
    pair_run_us = F.col("a_run_us") + F.col("b_run_us")

    def score_run_count(runs: Column) -> Column:
        required_margin = CONFIDENCE_Z_SCORE * _projected_standard_error(runs)
        # The variance of the update to the estimate equals the variance reduction from the extra runs.
        update_stddev = F.sqrt(
            F.col("error") ** 2 - _projected_standard_error(runs) ** 2
        )
        p_conclusive = sum(
            _approx_normal_cdf(
                F.try_divide(sign * F.col("margin") - required_margin, update_stddev)
            )
            for sign in (1, -1)
        )
        expected_value = (
            p_conclusive
            * F.col("chance_slower")
            * F.when(F.col("touches_suite"), WATCHED_WEIGHT).otherwise(1)
        )
        return F.struct(
            F.round(F.log(expected_value / (runs * pair_run_us)), 9).alias("worth"),
            runs.alias("runs_per_side"),
            p_conclusive.alias("chance_settled"),
        )

    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.col("budget_us") / pair_run_us)))
    best = F.array_max(
        F.transform(
            exponents,
            lambda exponent: score_run_count(F.pow(2.0, exponent).cast("bigint")),
        )
    )
    return inconclusive.filter(pair_run_us <= F.col("budget_us")).select(
        "*", F.inline(F.array(best))
    )


def _projected_standard_error(extra_runs: Column) -> Column:
    return F.col("noise") * F.sqrt(
        1 / (F.col("a_n") + extra_runs) + 1 / (F.col("b_n") + extra_runs)
    )


def _approx_normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with a logistic function (error below 0.01)."""
    return 1 / (1 + F.exp(-1.702 * z))
