"""Models that predict time per call. Both are additive in log space, since speed effects are multiplicative."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.functions.numbers import is_finite
from perfdelta.operators.joins import broadcast_if_small, join_null_safe
from perfdelta.plans.cells import CASE, CELL_KEY, get_time_cells
from perfdelta.plans.models.persistence import (
    HOLDOUT_HASH_PATTERN,
    load_model,
    save_model,
)
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store

SYSTEM_CASE_KEYS = ["system_config_id", *CASE]
WORKLOAD_KEYS = ["benchmark_id", *CASE, "commit_id"]

BACKFIT_ITERATIONS = 4
SHRINKAGE = 5
"""Pseudo-count of zero-residual cells used to shrink a system's per-function effect towards zero."""


def runtime_model(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Train a time-per-call model on function, operand sizes and system, and evaluate it on held-out commits.

    The model is saved under ``models/runtime``. Returns the actual and predicted slope of each
    held-out cell.
    """
    store = Store(spark, source, target)
    cells = _get_positive_cells(store, F.col("commit_hash").rlike(HOLDOUT_HASH_PATTERN))
    train_df = cells.filter("NOT held_out")
    holdout_df = cells.filter("held_out")
    if train_df.isEmpty():
        predictions = holdout_df.withColumn("prediction", F.lit(0.0))
    else:
        save_model(store, "runtime", train_runtime_model(train_df))
        model = load_model(store, "runtime")
        predictions = join_null_safe(
            holdout_df,
            predict_log_slopes(model, holdout_df.select(*SYSTEM_CASE_KEYS).distinct()),
            SYSTEM_CASE_KEYS,
        )
    return predictions.select(
        *CELL_KEY, "actual_slope", _exp_log_slope(F.col("prediction"))
    )


def train_runtime_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log workload size, with categorical effects for system, function and size.

    Unseen categories have zero effect, so new systems and sizes fall back on the more general effects.
    Cells are first averaged per system and case, so the regression input does not grow with commit history.
    """
    system_cases = train_df.groupBy(*SYSTEM_CASE_KEYS).agg(
        F.avg("log_slope").alias("label"), F.sqrt(F.count("*")).alias("weight")
    )
    stages = [
        CountVectorizer(inputCol="traits", outputCol="effects"),
        VectorAssembler(inputCols=["effects", "log_work"], outputCol="features"),
        LinearRegression(weightCol="weight", regParam=1e-4, standardization=False),
    ]
    return Pipeline(stages=stages).fit(materialize(_with_features(system_cases)))


def predict_log_slopes(model: PipelineModel, system_cases: DataFrame) -> DataFrame:
    """Add a ``prediction`` column with the predicted log slope of each (system, case) row."""
    return model.transform(_with_features(system_cases)).select(
        *system_cases.columns, "prediction"
    )


def predict_unmeasured_systems(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a commit's timings on one system from its timings on others, and evaluate on held-out cells.

    The prediction is the median of the peer timings, each rescaled by the fitted speed ratio of the two systems.
    """
    is_held_out = F.col("commit_hash").rlike(r"[0-7]\z") & F.col(
        "system_config_id"
    ).rlike(r"[0-7]\z")
    cells = _get_positive_cells(Catalog(spark, source), is_held_out)
    cells = _with_system_effects(cells)
    adjusted_peer_log_slope = F.when(
        ~F.col("held_out"), F.col("log_slope") - F.col("effect")
    )
    window = Window.partitionBy(*WORKLOAD_KEYS)
    return (
        cells.withColumns(
            {
                "n_peers": F.count(adjusted_peer_log_slope).over(window),
                "level": F.median(adjusted_peer_log_slope).over(window),
            }
        )
        .filter("held_out AND n_peers > 0")
        .select(
            *CELL_KEY,
            "n_peers",
            "actual_slope",
            _exp_log_slope(F.col("level") + F.col("effect"))
        )
    )


def _with_system_effects(cells: DataFrame) -> DataFrame:
    """Add ``effect``, the relative log slowdown of each cell's system on its function, estimated by backfitting.

    Each iteration subtracts the current effects, computes the training cells' residuals from their workload
    mean, and adds each system's mean residual to its effect. The last iteration does so per system and function.
    """
    window = Window.partitionBy(*WORKLOAD_KEYS)
    adjusted_log_slope = F.col("log_slope") - F.col("effect")
    iterations = [(["system_config_id"], 0)] * BACKFIT_ITERATIONS + [
        (["system_config_id", "function_id"], SHRINKAGE)
    ]
    cells = cells.withColumn("effect", F.lit(0.0))
    for keys, shrinkage in iterations:
        corrections = materialize(
            cells.filter("NOT held_out")
            .withColumns(
                {
                    "left_over": adjusted_log_slope
                    - F.avg(adjusted_log_slope).over(window),
                    "n_systems": F.count("*").over(window),
                }
            )
            .filter("n_systems > 1")
            .groupBy(*keys)
            .agg((F.sum("left_over") / (F.count("*") + shrinkage)).alias("correction"))
        )
        joined = cells.join(
            broadcast_if_small(corrections, corrections.count()), keys, "left"
        )
        cells = joined.withColumn(
            "effect", F.expr("effect + coalesce(correction, 0)")
        ).drop("correction")
    return cells


def _get_positive_cells(catalog: Catalog, is_held_out: Column) -> DataFrame:
    cells = (
        get_time_cells(catalog)
        .filter((F.col("mean") > 0) & is_finite(F.col("mean")))
        .withColumn("held_out", is_held_out)
    )
    return materialize(
        cells.selectExpr(
            *CELL_KEY, "held_out", "mean AS actual_slope", "ln(mean) AS log_slope"
        )
    )


def _with_features(system_cases: DataFrame) -> DataFrame:
    effect_terms = (
        ["system_config_id"],
        ["function_id"],
        ["system_config_id", "function_id"],
        ["function_id", "x"],
        ["function_id", "y"],
        CASE,
    )
    feature_tokens = F.array(
        *(
            F.concat_ws(":", F.lit("*".join(columns)), *columns)
            for columns in effect_terms
        )
    )
    log_work = sum(F.log(F.greatest(size_col, F.lit(1))) for size_col in ("x", "y"))
    return system_cases.withColumns({"traits": feature_tokens, "log_work": log_work})


def _exp_log_slope(log_slope: Column) -> Column:
    """Exponentiate a log slope, clamped for a positive, finite result and rounded to mask summation-order error."""
    return F.exp(
        F.round(F.greatest(F.least(log_slope, F.lit(700)), F.lit(-700)), 5)
    ).alias("predicted_slope")
