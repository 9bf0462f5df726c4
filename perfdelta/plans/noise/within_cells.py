"""Within-cell analyses: outlier detection, variance decomposition and stratified sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.operators.groups import Groups, apply_per_group
from perfdelta.operators.joins import join_null_safe
from perfdelta.operators.moments import merge_moments, moments
from perfdelta.plans.cells import CELL_KEY, filter_to_stored_commits, get_usable_results
from perfdelta.sources.catalog import Catalog, Source

# Scale factor for the Iglewicz-Hoaglin modified z-score, and the minimum sample size for a meaningful score.
MAD_TO_SIGMA = 0.6745
MIN_RESULTS = 5


def slope_outliers(
    spark: SparkSession, source: Source, threshold: float = 3.5
) -> DataFrame:
    """Return outlier results by modified z-score, based on each cell's median absolute deviation (MAD)."""

    def with_median_and_mad(groups: Groups, df: DataFrame) -> DataFrame:
        eligible = groups.totals(df, n=F.count("*")).filter(F.col("n") >= MIN_RESULTS)
        with_median = groups.quantiles(eligible, "slope", median_slope=0.5)
        deviations = with_median.withColumn(
            "distance", F.abs(F.col("slope") - F.col("median_slope"))
        )
        return groups.quantiles(deviations, "distance", mad=0.5)

    catalog = Catalog(spark, source)
    outliers = (
        apply_per_group(
            get_usable_results(catalog).select(*CELL_KEY, "id", "test_id", "slope"),
            CELL_KEY,
            with_median_and_mad,
        )
        .withColumn(
            "score",
            F.try_divide(
                MAD_TO_SIGMA * (F.col("slope") - F.col("median_slope")), "mad"
            ),
        )
        .filter(F.abs("score") > threshold)
    )
    return outliers.join(catalog.ids("commits", "commit_id"), "commit_id").selectExpr(
        "id AS result_id",
        "system_config_id",
        "commit_id",
        "test_id",
        "slope",
        "median_slope",
        "mad",
        "score",
    )


def replica_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each cell's variance into operand choice (between replicas) and run-to-run noise (within).

    ``within_share`` is the fraction due to noise. ``inflation`` is the ratio of the cell's stddev to the
    within-replica stddev; values well above 1 mean that pooling replicas reduces the report's sensitivity.
    """
    catalog = Catalog(spark, source)
    replica_moments = (
        get_usable_results(catalog)
        .groupBy(*CELL_KEY, "test_id")
        .agg(*moments(F.col("slope")))
    )
    pooled = merge_moments(replica_moments, CELL_KEY).filter(
        "n_parts > 1 AND within > 0"
    )
    return filter_to_stored_commits(pooled, catalog).selectExpr(
        *CELL_KEY,
        "n",
        "n_parts AS n_replicas",
        "within / (within + between) AS within_share",
        "sqrt(variance / (within / (n - n_parts))) AS inflation",
    )


def balanced_result_sample(
    spark: SparkSession, source: Source, per_cell: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_cell`` results from each cell, so that frequently measured commits do not dominate.

    Results are ranked by a seeded hash of their id. Each task keeps only its top ``per_cell`` rows per
    cell before the shuffle, so a very large cell is never shuffled in full to one partition.
    """
    catalog = Catalog(spark, source)
    results = get_usable_results(catalog)
    sample_window = Window.partitionBy(*CELL_KEY).orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    sampled = results.withColumn("draw_no", F.row_number().over(sample_window)).filter(
        F.col("draw_no") <= per_cell
    )
    cell_sizes = filter_to_stored_commits(
        results.groupBy(*CELL_KEY).agg(F.count("*").alias("n_cell")), catalog
    )
    return join_null_safe(sampled, cell_sizes, CELL_KEY).selectExpr(
        *CELL_KEY,
        "CAST(draw_no AS bigint) AS draw_no",
        "n_cell",
        "id AS result_id",
        "slope",
    )
