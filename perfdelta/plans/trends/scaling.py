"""Power-law fits of run time against operand size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.plans.cells import compute_cell_moments, with_commit
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize

CURVE_KEYS = ["benchmark_id", "system_config_id", "function_id"]


def scaling_exponents(spark: SparkSession, source: Source) -> DataFrame:
    """Fit ``time = unit_slope * size ** exponent`` per function, system and commit, and join the parent's exponent.

    Size is the product of the operand sizes. An exponent that differs from the parent commit's suggests
    an algorithm change, which may matter only at sizes beyond those tested.
    """
    catalog = Catalog(spark, source)
    problem_size = F.col("x").cast("double") * F.coalesce("y", F.lit(1))
    fits = (
        compute_cell_moments(catalog)
        .filter("mean > 0 AND least(x, y) > 0")
        .groupBy(*CURVE_KEYS, "commit_id")
        .agg(
            F.count("*").alias("n_cells"),
            F.regr_slope(F.log("mean"), F.log(problem_size)).alias("exponent"),
            F.exp(F.regr_intercept(F.log("mean"), F.log(problem_size))).alias(
                "unit_slope"
            ),
            (F.min(problem_size) < F.max(problem_size)).alias("has_spread"),
        )
        .filter("has_spread")
    )
    fits = materialize(with_commit(fits, catalog["commits"]))
    parent_fits = fits.selectExpr(
        *CURVE_KEYS, "commit_hash AS parent_hash", "exponent AS parent_exponent"
    )
    return fits.join(parent_fits, [*CURVE_KEYS, "parent_hash"], "left").select(
        *CURVE_KEYS, "commit_id", "n_cells", "exponent", "unit_slope", "parent_exponent"
    )
