"""Validate and install suite requests. Each request is either fully installed or rejected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.operators.joins import flag_matches
from perfdelta.operators.numbering import get_max_id, number_rows
from perfdelta.plans.suites.arithmetic import build_arithmetic_suite_request
from perfdelta.plans.suites.grids import expand_tests, build_grid_entries
from perfdelta.plans.suites.watching import explode_watched_paths, stage_watch_links
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import (
    StagedBatch,
    Store,
    run_concurrently,
    finish_staged_batches,
)


def install_suites(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = 0,
    arithmetic_paths: str | None = None,
) -> DataFrame:
    """Install the requested suites with their functions, watched file links and test grids.

    Invalid requests are written only to ``refused_requests``. Returns each request's status and, for
    installed requests, the new benchmark id and the counts of functions, watched paths and tests.

    If ``arithmetic_paths`` (a comma-separated list of files to watch) is given, the built-in arithmetic
    suite is installed instead of the requests in ``suite_requests``.
    """
    store = Store(spark, source, target)
    finish_staged_batches(store)
    if arithmetic_paths is None:
        raw_requests = store["suite_requests"]
    else:
        raw_requests = build_arithmetic_suite_request(
            spark, [path for path in arithmetic_paths.split(",") if path]
        )
    requests = materialize(validate_requests(raw_requests, store))
    valid_requests = requests.filter("status = 'installed'")
    entries = build_grid_entries(valid_requests)
    batch = StagedBatch(store)
    suites = batch.stage("benchmarks", register_benchmarks(store, valid_requests))
    installed = suites.withColumnRenamed("id", "benchmark_id")

    def stage_functions_and_tests() -> None:
        functions = batch.stage("bench_functions", register_functions(store, suites))
        batch.stage("tests", register_tests(store, entries, functions, seed))

    run_concurrently(
        spark,
        stage_functions_and_tests,
        lambda: stage_watch_links(batch, store, explode_watched_paths(suites)),
        lambda: batch.stage(
            "installed_requests", installed.select("request_id", "benchmark_id")
        ),
        lambda: store.append(
            "refused_requests", _get_rejected_requests(requests, store)
        ),
    )
    batch.apply()

    test_counts = entries.groupBy("request_id").agg(F.sum("n_tests").alias("n_tests"))
    install_stats = installed.join(test_counts, "request_id", "left").select(
        "request_id",
        _array_size_or_zero("function_specs").alias("n_functions"),
        _array_size_or_zero("watched_paths").alias("n_watched"),
        F.coalesce("n_tests", F.lit(0)).alias("n_tests"),
        "benchmark_id",
    )
    return requests.select("request_id", "status").join(
        install_stats, "request_id", "left"
    )


def validate_requests(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a ``status`` column with each request's first validation error, or ``installed`` if it is valid.

    Suite names must be unique, as must function names across all suites. Names in the catalog take
    precedence, followed by the earliest request to use the name, even if that request was rejected.
    """
    function_names = F.col("function_specs.name")
    is_incomplete = F.expr(
        "name IS NULL OR generate_function IS NULL OR hash_function IS NULL"
    )
    for array_column in (
        "watched_paths",
        "function_specs.name",
        "function_specs.x_label",
        "extra_cases.x",
    ):
        is_incomplete |= F.exists(array_column, lambda value: value.isNull())
    has_duplicate_functions = F.size(F.array_distinct(function_names)) < F.size(
        function_names
    )
    has_unknown_function = F.exists(
        "extra_cases.function_name",
        lambda name: ~F.coalesce(F.array_contains(function_names, name), F.lit(False)),
    )
    suite_conflicts = _find_name_conflicts(
        requests.select("request_id", "name"), catalog["benchmarks"]
    )
    function_conflicts = _find_name_conflicts(
        requests.select("request_id", F.explode(function_names).alias("name")),
        catalog["bench_functions"],
    )
    flagged = flag_matches(
        flag_matches(requests, suite_conflicts, "suite_taken"),
        function_conflicts,
        "function_taken",
    )
    status = (
        F.when(is_incomplete, "incomplete")
        .when(F.col("suite_taken"), "suite_exists")
        .when(F.col("function_taken") | has_duplicate_functions, "function_exists")
        .when(has_unknown_function, "unknown_function")
        .otherwise("installed")
    )
    return flagged.select(*requests.columns, status.alias("status"))


def register_benchmarks(catalog: Catalog, valid_requests: DataFrame) -> DataFrame:
    """Assign each valid request a new, unreferenced suite ``id`` in submission order."""
    max_id = _get_max_used_id(
        catalog,
        "benchmarks",
        "benchmark_id",
        ["bench_functions", "benchmark_files", "results"],
    )
    return number_rows(valid_requests, ["request_id"], "id", max_id)


def register_functions(catalog: Catalog, suites: DataFrame) -> DataFrame:
    """Build the ``bench_functions`` rows for new suites."""
    functions = suites.select(
        F.col("id").alias("benchmark_id"), F.inline("function_specs")
    )
    max_id = _get_max_used_id(catalog, "bench_functions", "function_id", ["tests"])
    return number_rows(functions, ["benchmark_id", "name"], "id", max_id)


def register_tests(
    catalog: Catalog, entries: DataFrame, functions: DataFrame, seed: int = 0
) -> DataFrame:
    """Build the ``tests`` rows from new functions' grid entries. The golden ``hash_value`` is initially null."""
    resolved = entries.join(
        functions.selectExpr("name AS function_name", "id AS function_id"),
        "function_name",
    )
    return expand_tests(
        resolved, _get_max_used_id(catalog, "tests", "test_id", ["results"]), seed
    ).selectExpr(
        "test_id AS id",
        "function_id",
        "x",
        "y",
        "CAST(NULL AS int) AS hash_value",
        "seed_value",
    )


def _get_max_used_id(
    catalog: Catalog, table: str, foreign_key: str, referencing_tables: list[str]
) -> int:
    """Return the highest id stored in ``table`` or referenced elsewhere, so new ids never match orphaned rows."""
    referenced_ids = (
        catalog[name].select(foreign_key)
        for name in referencing_tables
        if name in catalog
    )
    return get_max_id(catalog[table].select("id"), *referenced_ids)


def _find_name_conflicts(requested_names: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ids of requests that use a name already in ``existing`` or in an earlier request."""
    first_uses = (
        requested_names.groupBy("name")
        .agg(F.min("request_id").alias("request_id"))
        .join(existing, "name", "left_anti")
    )
    return (
        requested_names.join(first_uses, ["name", "request_id"], "left_anti")
        .select("request_id")
        .distinct()
    )


def _get_rejected_requests(requests: DataFrame, store: Store) -> DataFrame:
    """Return rejected requests, excluding those that only conflict with their own previous installation."""
    rejected = requests.filter("status != 'installed'").withColumnRenamed(
        "status", "reason"
    )
    if "installed_requests" not in store:
        return rejected
    already_installed = store["installed_requests"].join(
        store["benchmarks"], F.col("benchmark_id") == F.col("id")
    )
    return rejected.join(already_installed, ["request_id", "name"], "left_anti")


def _array_size_or_zero(column: str) -> Column:
    return F.coalesce(F.array_size(column), F.lit(0)).cast("bigint")
