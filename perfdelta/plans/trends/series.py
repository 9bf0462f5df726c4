"""Trends that pairwise comparisons miss: gradual drift, shifts across unmeasured commits, and recoveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.numbers import array_median
from perfdelta.operators.groups import (
    Groups,
    apply_per_group,
    running_count,
    running_min,
)
from perfdelta.operators.joins import join_null_safe
from perfdelta.operators.numbering import number_rows
from perfdelta.operators.segmentation import segment_series
from perfdelta.operators.threshold_search import find_first_at_most
from perfdelta.plans.cells import (
    CELL_KEY,
    SERIES_KEY,
    get_time_cells,
    join_parent_cells,
    with_change_scores,
)
from perfdelta.plans.planning.impact import get_baseline_id
from perfdelta.settings import DEFAULT_BASELINE
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize

MEDIAN_WINDOW = 5

# A ratio outside these bounds is a shift worth bisecting.
SHIFT_BOUNDS = (0.9, 1.1)

RECOVERY_RATIO = 1.02
"""A series has recovered once its time is at most this multiple of the pre-regression time."""


def drift_since_baseline(
    spark: SparkSession, source: Source, baseline: str = DEFAULT_BASELINE
) -> DataFrame:
    """Compare each series' latest cell with its baseline cell to detect cumulative drift."""
    catalog = Catalog(spark, source)
    baseline_id = get_baseline_id(catalog["commits"], baseline)
    commit_id = F.col("commit_id")
    return (
        get_time_cells(catalog)
        .filter(commit_id >= baseline_id)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count_if(commit_id > baseline_id).alias("n_later"),
            F.max(commit_id).alias("latest_commit_id"),
            F.max(F.when(commit_id == baseline_id, F.col("mean"))).alias(
                "baseline_slope"
            ),
            F.max_by("mean", commit_id).alias("latest_slope"),
        )
        .filter("n_later > 0 AND baseline_slope IS NOT NULL")
        .withColumn("ratio", F.try_divide("latest_slope", "baseline_slope"))
    )


def performance_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each series' five-cell moving median and each cell's ratio to the best earlier value."""
    mean = F.col("mean_slope")

    def add_window_stats(groups: Groups, df: DataFrame) -> DataFrame:
        prior_min = running_min(F.when(mean > 0, mean), inclusive=False)
        numbered = groups.running(
            df, ["commit_id"], series_position=running_count(), best_before=prior_min
        )
        return groups.recent(numbered, ["commit_id"], mean, MEDIAN_WINDOW, "latest")

    points = materialize(
        get_time_cells(Catalog(spark, source)).selectExpr(
            *CELL_KEY, "mean AS mean_slope"
        )
    )
    return apply_per_group(points, SERIES_KEY, add_window_stats).select(
        *CELL_KEY,
        "series_position",
        mean,
        array_median(F.col("latest")).alias("moving_median"),
        "best_before",
        (mean / F.col("best_before")).alias("over_best"),
    )


def bisect_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """List each series' unmeasured commit ranges, whether performance shifted, and the next commit to test.

    The candidates are all commits in ``(from_commit_id, to_commit_id]``, and the probe commit is their
    midpoint. Both are derived from commit ranks, which avoids a range scan.
    """
    catalog = Catalog(spark, source)
    ranks = number_rows(catalog.ids("commits", "commit_id"), ["commit_id"], "rank")
    points = materialize(
        get_time_cells(catalog)
        .select(*CELL_KEY, "commit_hash", "parent_hash", "mean")
        .join(ranks, "commit_id")
    )
    point = F.struct("commit_id", "commit_hash", "mean", "rank")
    gaps = (
        apply_per_group(
            points,
            SERIES_KEY,
            lambda groups, df: groups.previous(df, ["commit_id"], point, "earlier"),
        )
        .filter(
            "mean > 0 AND earlier.mean > 0 AND NOT earlier.commit_hash <=> parent_hash"
        )
        .selectExpr(
            *SERIES_KEY,
            "commit_id AS to_commit_id",
            "earlier.commit_id AS from_commit_id",
            "mean / earlier.mean AS ratio",
            "rank - earlier.rank AS n_suspects",
            "(earlier.rank + rank + 1) div 2 AS rank",
        )
    )
    low, high = SHIFT_BOUNDS
    return gaps.join(ranks, "rank").select(
        *SERIES_KEY,
        "to_commit_id",
        "from_commit_id",
        "ratio",
        ((F.col("ratio") <= low) | (F.col("ratio") >= high)).alias("shifted"),
        "n_suspects",
        F.col("commit_id").alias("probe_commit_id"),
    )


def regression_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Find the first commit after each regression at which performance recovered; null if unresolved.

    ``n_slow_cells`` counts the series' cells from the regression until recovery.
    """

    def add_position_and_length(groups: Groups, df: DataFrame) -> DataFrame:
        return groups.totals(
            groups.running(df, ["commit_id"], position=running_count()),
            length=F.count("*"),
        )

    points = materialize(
        apply_per_group(
            materialize(get_time_cells(Catalog(spark, source))),
            SERIES_KEY,
            add_position_and_length,
        )
    )
    regressions = (
        with_change_scores(join_parent_cells(points))
        .filter("slower")
        .select(
            *CELL_KEY,
            "length",
            (F.col("position") + 1).alias("start"),
            (F.col("a_mean") * RECOVERY_RATIO).alias("threshold"),
        )
    )
    values = points.selectExpr(
        *SERIES_KEY, "position", "CASE WHEN mean > 0 THEN mean END AS value"
    )
    commits = points.selectExpr(
        *SERIES_KEY, "position AS until", "commit_id AS recovered_commit_id"
    )
    recoveries = find_first_at_most(values, regressions, SERIES_KEY).withColumn(
        "until", F.expr("coalesce(found, length + 1)")
    )
    return join_null_safe(
        recoveries, commits, [*SERIES_KEY, "until"], "left"
    ).selectExpr(*CELL_KEY, "recovered_commit_id", "until - start + 1 AS n_slow_cells")


def change_point_segments(
    spark: SparkSession, source: Source, min_saving: float = 0.02
) -> DataFrame:
    """Split each series into segments of stable performance to distinguish persistent shifts from noise.

    Operates on the logarithms of the positive mean slopes. A split must leave at least two cells on
    each side and reduce the sum of squared deviations by more than ``min_saving``.
    """
    points = (
        get_time_cells(Catalog(spark, source))
        .filter("mean > 0")
        .selectExpr(*SERIES_KEY, "commit_id AS at", "ln(mean) AS value")
    )
    return segment_series(points, SERIES_KEY, min_saving).selectExpr(
        *SERIES_KEY,
        "first AS first_commit_id",
        "last AS last_commit_id",
        "n AS n_cells",
        "exp(mean) AS typical_slope",
    )
