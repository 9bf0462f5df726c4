"""Audits for stored results that satisfy every constraint but would still distort the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.numbers import is_finite
from perfdelta.operators.line_fit import with_line_fit
from perfdelta.plans.suites.lookups import suite_tests
from perfdelta.settings import MIN_R_SQUARED
from perfdelta.sources.catalog import Catalog, Source


def refit_stored_results(
    spark: SparkSession, source: Source, tolerance: float = 0.001
) -> DataFrame:
    """Refit a line to each stored result's samples and list the results whose slope fails validation.

    Reports use the slope from the runner's timer without checking it. The ``finding`` is ``unfittable``
    if no line can be fitted, ``slope_differs`` if the relative slope error exceeds ``tolerance``, and
    ``poor_fit`` if the slopes match but R-squared is below ``MIN_R_SQUARED``.
    """
    results = Catalog(spark, source)["results"].withColumnsRenamed(
        {"id": "result_id", "slope": "stored_slope"}
    )
    stored_slope = F.col("stored_slope")
    refitted_slope = F.col("slope")
    finding = (
        F.when(refitted_slope.isNull(), "unfittable")
        .when(
            ~is_finite(stored_slope)
            | (
                F.abs(stored_slope - refitted_slope) > tolerance * F.abs(refitted_slope)
            ),
            "slope_differs",
        )
        .when(F.col("r_squared") < MIN_R_SQUARED, "poor_fit")
    )
    result_cols = [
        "result_id",
        "system_config_id",
        "commit_id",
        "test_id",
        "stored_slope",
    ]
    return (
        with_line_fit(results.select(*result_cols, "x", "y"))
        .select(
            *result_cols,
            refitted_slope.alias("refitted_slope"),
            "r_squared",
            finding.alias("finding")
        )
        .filter(F.col("finding").isNotNull())
    )


def misfiled_results(spark: SparkSession, source: Source) -> DataFrame:
    """Count the results whose suite differs from their test's suite, per system.

    They neither count toward slot coverage nor pair with valid results, so their machine time is wasted.
    """
    catalog = Catalog(spark, source)
    expected_suites = suite_tests(catalog).selectExpr(
        "test_id", "benchmark_id AS test_benchmark_id"
    )
    return (
        catalog["results"]
        .join(expected_suites, "test_id")
        .filter("benchmark_id != test_benchmark_id")
        .groupBy("system_config_id", "benchmark_id", "test_benchmark_id")
        .agg(
            F.count("*").alias("n_results"),
            F.sum("benchmark_duration_us").alias("duration_us"),
            F.max("result_at").alias("last_at"),
        )
    )
