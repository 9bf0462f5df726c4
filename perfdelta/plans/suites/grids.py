"""Generate a suite's test grid from its maximum operand size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.identifiers import stable_seed
from perfdelta.operators.groups import with_global_running_aggregates, running_sum
from perfdelta.operators.numbering import get_max_id
from perfdelta.settings import compute_partition_count
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.store import Store

REPLICAS = 3
"""Number of tests per grid point. Each has its own seed and therefore its own operands."""

MIN_HALVED_SIZE = 4
"""Sizes are halved while the result is at least this value, then decremented down to 1."""


def generate_operand_sizes(max_size: Column) -> Column:
    """Return descending sizes from ``max_size`` to 1 (fewer than 70); empty if ``max_size`` is null or below 1."""
    shifts = F.sequence(F.lit(0), F.length(F.bin(max_size)) - 1)
    candidate_sizes = F.transform(
        shifts, lambda shift: F.call_function("shiftright", max_size - 1, shift) + 1
    )
    halved_sizes = F.filter(
        candidate_sizes, lambda size, index: (index == 0) | (size >= MIN_HALVED_SIZE)
    )
    linear_sizes = F.sequence(F.array_min(halved_sizes), F.lit(1), F.lit(-1))
    return F.when(max_size >= 1, F.array_union(halved_sizes, linear_sizes)).otherwise(
        F.array()
    )


def build_binary_grid(sizes: Column) -> Column:
    """Return all (x, y) points with ``x <= y`` from an array of sizes in descending order."""
    return F.flatten(
        F.transform(
            sizes,
            lambda x, index: F.transform(
                F.slice(sizes, 1, index + 1), lambda y: _point_struct(x, y)
            ),
        )
    )


def build_unary_grid(sizes: Column) -> Column:
    """Return one (x, y) point per size, with a null ``y``."""
    return F.transform(sizes, lambda x: _point_struct(x, F.lit(None).cast("bigint")))


def size_series(spark: SparkSession, source: Source) -> DataFrame:
    """List each requested suite's operand sizes in descending order, e.g. 9 gives 9, 5, 4, 3, 2, 1."""
    sizes = F.posexplode(generate_operand_sizes(F.col("max_size"))).alias(
        "index", "operand_size"
    )
    return (
        Catalog(spark, source)["suite_requests"]
        .select("request_id", sizes)
        .selectExpr("request_id", "index + 1L AS step_no", "operand_size")
    )


def build_grid_entries(requests: DataFrame, replicas: int = REPLICAS) -> DataFrame:
    """Return one row per named function and per valid extra case, with its test count in ``n_tests``."""
    size_count = F.size("sizes")
    is_binary = F.col("spec.y_label").isNotNull()
    grid_entries = (
        requests.withColumn("sizes", generate_operand_sizes(F.col("max_size")))
        .select(
            "request_id", "sizes", F.posexplode("function_specs").alias("index", "spec")
        )
        .withColumns(
            {
                "origin": F.lit("grid"),
                "function_name": F.col("spec.name"),
                "is_binary": is_binary,
                "replicas": F.lit(replicas),
                "n_points": F.when(
                    is_binary, F.shiftright(size_count * (size_count + 1), 1)
                ).otherwise(size_count),
            }
        )
    )
    extra_entries = (
        requests.select(
            "request_id", F.posexplode("extra_cases").alias("index", "extra")
        )
        .filter(F.col("extra.x").isNotNull())
        .withColumns(
            {
                "origin": F.lit("extra"),
                "function_name": F.col("extra.function_name"),
                "replicas": F.lit(1),
                "n_points": F.lit(1),
            }
        )
    )
    return (
        grid_entries.unionByName(extra_entries, allowMissingColumns=True)
        .filter(F.col("function_name").isNotNull())
        .withColumns(
            {
                "entry_no": F.expr("index + 1L"),
                "n_tests": F.col("n_points") * F.col("replicas"),
            }
        )
        .drop("index", "spec", "n_points")
    )


def expand_tests(entries: DataFrame, id_offset: int, seed: int = 0) -> DataFrame:
    """Explode grid entries into tests with x, y, replica, a ``test_id`` above ``id_offset`` and a ``seed_value``.

    Id ranges are allocated per entry before exploding, which avoids shuffling the test rows.
    """
    id_ranges = with_global_running_aggregates(
        entries,
        ["request_id", "origin", "entry_no"],
        through=running_sum(F.col("n_tests")),
    )
    points = (
        F.when(
            F.col("origin") == "extra",
            F.array(_point_struct(F.col("extra.x"), F.col("extra.y"))),
        )
        .when(F.col("is_binary"), build_binary_grid(F.col("sizes")))
        .otherwise(build_unary_grid(F.col("sizes")))
    )
    return (
        id_ranges.repartition(
            compute_partition_count(entries.sparkSession), "request_id", "entry_no"
        )
        .select("*", F.posexplode(points).alias("point_index", "point"))
        .select(
            "*", "point.*", F.explode(F.sequence(F.lit(1), "replicas")).alias("replica")
        )
        .withColumn(
            "test_id",
            F.expr("through - n_tests + point_index * replicas + replica") + id_offset,
        )
        .withColumn("seed_value", stable_seed(F.lit(seed), F.col("test_id")))
    )


def build_test_grids(
    spark: SparkSession, source: Source, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Expand every suite request, valid or not, into its tests, and write them to ``planned_tests``.

    Binary functions get a grid point for every pair of sizes with ``x <= y``, and unary functions one
    per size. Each point has three replicas. An extra case produces a single test.
    """
    store = Store(spark, source, target)
    max_id = get_max_id(store["tests"].select("id"))
    store.replace(
        "planned_tests",
        expand_tests(build_grid_entries(store["suite_requests"]), max_id, seed),
    )
    return store["planned_tests"]


def _point_struct(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))
