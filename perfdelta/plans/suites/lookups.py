"""Suite definition lookups: resolve names to ids and test ids to the specs that runners need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.operators.groups import running_count, with_group_running_aggregates
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.feed import get_unique_messages


class UnknownTestError(LookupError):
    """Raised when a run references a test that has no spec in the catalog."""


def resolve_benchmark_ids(df: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Add the ``benchmark_id`` for each ``benchmark_name``; null if the suite does not exist."""
    return df.join(
        benchmarks.selectExpr("name AS benchmark_name", "id AS benchmark_id"),
        "benchmark_name",
        "left",
    )


def resolve_function_ids(df: DataFrame, functions: DataFrame) -> DataFrame:
    """Add the ``function_id`` for each ``function_name``; null if it is not in suite ``benchmark_id``."""
    function_lookup = functions.selectExpr(
        "benchmark_id", "name AS function_name", "id AS function_id"
    )
    return df.join(function_lookup, ["benchmark_id", "function_name"], "left")


def resolve_catalog_names(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve requested suite and function names to existing ids to identify name conflicts."""
    catalog = Catalog(spark, source)
    entries = (
        catalog["suite_requests"]
        .select(
            "request_id",
            "name",
            F.posexplode("function_specs.name").alias("index", "function_name"),
        )
        .selectExpr(
            "request_id",
            "index + 1L AS entry_no",
            "name AS benchmark_name",
            "function_name",
        )
    )
    resolved = resolve_function_ids(
        resolve_benchmark_ids(entries, catalog["benchmarks"]),
        catalog["bench_functions"],
    )
    return resolved.select(*entries.columns, "benchmark_id", "function_id")


def suite_tests(catalog: Catalog) -> DataFrame:
    """Inner join tests (keyed by ``test_id``) to their functions, adding ``function_name`` and ``benchmark_id``."""
    functions = catalog["bench_functions"].selectExpr(
        "id AS function_id", "name AS function_name", "benchmark_id"
    )
    return (
        catalog["tests"]
        .withColumnRenamed("id", "test_id")
        .join(functions, "function_id")
    )


def count_tests_per_suite(catalog: Catalog) -> DataFrame:
    """Return each suite's ``benchmark_id``, ``benchmark_name`` and ``n_tests``, which may be 0."""
    suites = catalog["benchmarks"].selectExpr(
        "id AS benchmark_id", "name AS benchmark_name"
    )
    counts = (
        suite_tests(catalog).groupBy("benchmark_id").agg(F.count("*").alias("n_tests"))
    )
    return suites.join(counts, "benchmark_id", "left").fillna(0, ["n_tests"])


def get_test_specs(catalog: Catalog) -> DataFrame:
    """Return the tests of all stored suites with their function, input generator and hash function names."""
    suites = catalog["benchmarks"].selectExpr(
        "id AS benchmark_id",
        "name AS benchmark_name",
        "generate_function",
        "hash_function",
    )
    return suite_tests(catalog).join(suites, "benchmark_id")


def get_benchmark_test_ids(catalog: Catalog, benchmark_name: str) -> DataFrame:
    """Return a suite's test ids in ascending order."""
    tests = get_test_specs(catalog).filter(F.col("benchmark_name") == benchmark_name)
    return tests.select("test_id").orderBy("test_id")


def suite_test_specs(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return each test's full spec, position within its suite and run count.

    Test ids that are referenced by runs but have no spec in the catalog are returned with ``known``
    set to false. If ``strict`` is set, they raise :class:`UnknownTestError` instead.
    """
    catalog = Catalog(spark, source)
    runs = get_unique_messages(catalog["runner_feed"], "run", "test_id").filter(
        F.col("test_id").isNotNull()
    )
    run_counts = (
        runs.unionByName(catalog.ids("tests", "test_id"), allowMissingColumns=True)
        .groupBy("test_id")
        .agg(F.count("message_key").alias("n_runs"))
    )
    specs = with_group_running_aggregates(
        get_test_specs(catalog),
        ["benchmark_id"],
        ["test_id"],
        suite_position=running_count(),
    )
    specs_with_counts = run_counts.join(specs, "test_id", "left").select(
        "test_id",
        F.col("suite_position").isNotNull().alias("known"),
        "n_runs",
        "benchmark_name",
        "suite_position",
        "generate_function",
        "hash_function",
        "function_name",
        "x",
        "y",
        "hash_value",
        "seed_value",
    )
    if strict and (
        unknown := specs_with_counts.filter("NOT known").orderBy("test_id").first()
    ):
        raise UnknownTestError(f"test {unknown.test_id} is not in the catalogue")
    return specs_with_counts
