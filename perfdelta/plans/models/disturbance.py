"""Detect anomalous measurements using per-system baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.numbers import is_finite
from perfdelta.operators.groups import Groups, apply_per_group
from perfdelta.operators.joins import broadcast_if_small
from perfdelta.operators.line_fit import sample_validation_error
from perfdelta.plans.cells import CASE, CELL_KEY
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize

# Label reported when each metric has the highest z-score. All metrics are log-scale; higher is more anomalous.
ANOMALY_LABELS = {
    "misfit": "scattered_samples",
    "spike": "interrupted",
    "shift": "whole_run_off",
}
BASELINE_KEYS = ["system_config_id", "measure_type"]

PRIOR_RESULTS = 10
"""A system's baselines are shrunk towards the global baselines, which are weighted as this many results."""

# Histogram bin width for the metrics. They are logarithms of doubles, so the number of bins is bounded.
_BIN_WIDTH = 0.005

# The 90th percentile of a normal distribution, in standard deviations.
_P90_Z_SCORE = 1.2816


def disturbed_run_scores(
    spark: SparkSession, source: Source, threshold: float = 6.0
) -> DataFrame:
    """Score every measurement for interference or a faulty timer.

    Computes three anomaly metrics: ``misfit``, the largest relative residual from the reported line;
    ``spike``, the ratio of the highest to the lowest per-iteration cost; and ``shift``, the slope's
    deviation from its cell's median. Baselines use each metric's median and 90th percentile per system
    and measure type. ``score`` is the highest robust z-score, floored at zero. At or above ``threshold``,
    ``finding`` holds that metric's label. Samples that a working timer could not produce are labelled
    with their fault type and score twice the threshold.
    """
    metrics = materialize(_compute_anomaly_metrics(Catalog(spark, source)))
    baselines = materialize(
        _compute_metric_baselines(metrics.filter(F.col("fault").isNull()))
    )
    top_anomaly = F.greatest(
        *(
            F.expr(
                f"struct(({name} - {name}_normal) / {name}_spread AS z, '{label}' AS finding)"
            )
            for name, label in ANOMALY_LABELS.items()
        )
    )
    score = F.when(F.col("fault").isNotNull(), 2 * threshold).otherwise(
        F.greatest("strongest.z", F.lit(0.0))
    )
    return (
        metrics.join(
            broadcast_if_small(baselines, baselines.count()), BASELINE_KEYS, "left"
        )
        .withColumn("strongest", top_anomaly)
        .select(
            F.col("id").alias("result_id"),
            *BASELINE_KEYS,
            "commit_id",
            "test_id",
            *ANOMALY_LABELS,
            score.alias("score"),
            (score >= threshold).alias("is_disturbed"),
            F.when(score >= threshold, F.coalesce("fault", "strongest.finding"))
            .otherwise("normal")
            .alias("finding"),
        )
    )


def _compute_anomaly_metrics(catalog: Catalog) -> DataFrame:
    x = F.col("x")
    y = F.col("y")
    slope = F.col("slope")
    fault = (
        F.when(sample_validation_error(x, y).isNotNull(), "broken_samples")
        .when(F.array_min(y) == F.array_max(y), "stuck_timer")
        .when(
            ~is_finite(slope) | ~is_finite(F.col("intercept")) | (slope <= 0),
            "impossible_line",
        )
    )
    # Add one tick to every reading, since timers count whole microseconds or cycles.
    residuals = F.zip_with(
        x,
        y,
        lambda iterations, elapsed: F.abs(
            elapsed - F.col("intercept") - slope * iterations
        ),
    )
    iteration_costs = F.zip_with(
        x,
        y,
        lambda iterations, elapsed: F.try_divide(F.abs(elapsed) + 1, F.abs(iterations)),
    )
    is_valid = F.col("fault").isNull()
    metrics = (
        catalog["results"]
        .withColumns({"fault": fault, "costs": iteration_costs})
        .select(
            "id",
            *BASELINE_KEYS,
            "benchmark_id",
            "commit_id",
            "test_id",
            "fault",
            F.when(
                is_valid,
                F.log((F.array_max(residuals) + 1) / (F.abs(F.array_max(y)) + 1)),
            ).alias("misfit"),
            F.when(
                is_valid,
                F.log(F.try_divide(F.array_max("costs"), F.array_min("costs"))),
            ).alias("spike"),
            F.when(is_valid, F.log(slope)).alias("log_slope"),
        )
    )
    metrics = materialize(
        metrics.join(
            catalog["tests"].selectExpr("id AS test_id", *CASE), "test_id", "left"
        )
    )
    has_cell = is_valid & F.col("function_id").isNotNull()
    with_median = apply_per_group(
        metrics.filter(has_cell), [*CELL_KEY, "measure_type"], _with_median_slope
    )
    return (
        with_median.withColumn("shift", F.abs(F.col("log_slope") - F.col("usual")))
        .unionByName(metrics.filter(~has_cell), allowMissingColumns=True)
        .select("id", *BASELINE_KEYS, "commit_id", "test_id", "fault", *ANOMALY_LABELS)
    )


def _with_median_slope(groups: Groups, shapes: DataFrame) -> DataFrame:
    return groups.quantiles(shapes, "log_slope", usual=0.5)


def _compute_metric_baselines(valid_metrics: DataFrame) -> DataFrame:
    """Compute each metric's baseline (``*_normal``) and scale (``*_spread``) per system and measure type."""
    histograms = materialize(
        valid_metrics.unpivot(BASELINE_KEYS, list(ANOMALY_LABELS), "symptom", "value")
        .groupBy(
            *BASELINE_KEYS,
            "symptom",
            (F.rint(F.col("value") / _BIN_WIDTH) * _BIN_WIDTH).alias("value"),
        )
        .agg(F.count("*").alias("n"))
        .filter(is_finite(F.col("value")))
    )
    percentiles = F.percentile("value", [0.5, 0.9], F.col("n"))
    system_stats = histograms.groupBy(*BASELINE_KEYS, "symptom").agg(
        percentiles.alias("own"), F.sum("n").alias("n")
    )
    global_stats = histograms.groupBy("measure_type", "symptom").agg(
        percentiles.alias("everywhere")
    )
    weight = F.col("n") / (F.col("n") + PRIOR_RESULTS)
    smoothed_percentiles = [
        weight * F.col("own")[i] + (1 - weight) * F.col("everywhere")[i]
        for i in range(2)
    ]
    spread = F.greatest(
        (smoothed_percentiles[1] - smoothed_percentiles[0]) / _P90_Z_SCORE,
        F.lit(4 * _BIN_WIDTH),
    )
    return (
        system_stats.join(global_stats, ["measure_type", "symptom"])
        .groupBy(*BASELINE_KEYS)
        .pivot("symptom", list(ANOMALY_LABELS))
        .agg(
            F.max(smoothed_percentiles[0]).alias("normal"),
            F.max(spread).alias("spread"),
        )
    )
