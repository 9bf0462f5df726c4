"""Reports on performance changes per commit. Each is also registered as a SQL view of the same name."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.functions.durations import CYCLE_UNITS, UNITS, format_durations
from perfdelta.functions.numbers import round_to_percent
from perfdelta.functions.times import MICROS_PER_SECOND
from perfdelta.operators.joins import join_salted
from perfdelta.plans.cells import (
    compute_cell_moments,
    join_parent_cells,
    with_case,
    with_commit,
    with_change_scores,
)
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.schemas import CATALOG_TABLES

NAMED_SERIES_KEYS = ["benchmark_name", "system_config_id", "function_name", "x", "y"]
TIME_COLUMNS = ["a_avg", "b_avg", "pooled_stddev", "abs_diff"]
REPORT_COLUMNS = [
    "commit_id",
    "commit_hash",
    "summary",
    *NAMED_SERIES_KEYS,
    *TIME_COLUMNS,
    "rel_diff",
    "sigmas",
]
DETAIL_COLUMNS = [
    "measure_type",
    "slope",
    "result_at",
    *NAMED_SERIES_KEYS,
    "commit_id",
    "commit_hash",
    "parent_hash",
    "result_x",
    "result_y",
    "r_squared",
    "intercept",
]


def regression_report(
    spark: SparkSession, source: Source, measure_type: str = "time"
) -> DataFrame:
    """Compare every measured commit with its parent and report each change relative to measurement noise.

    Returns one row per pair, significant or not, ordered by commit. The parent and commit means, their
    pooled standard deviation and their signed difference are formatted as human-readable strings.
    ``rel_diff`` is the percent change and ``sigmas`` is its magnitude in pooled standard deviations,
    both rounded to whole numbers.
    """
    changes = with_rounded_scores(
        _get_changes_with_names(Catalog(spark, source), measure_type)
    )
    sorted_changes = changes.select(*REPORT_COLUMNS).orderBy(
        "commit_id", *_series_order()
    )
    units = CYCLE_UNITS if measure_type == "cycles" else UNITS
    return _register_temp_view(
        format_durations(sorted_changes, TIME_COLUMNS, units=units), "regression_report"
    )


def top_change_per_commit(
    spark: SparkSession,
    source: Source,
    unscored_first: bool = True,
    readable: bool = False,
) -> DataFrame:
    """Return each commit's most significant change, faster or slower, across all suites and systems.

    Times are in seconds, or formatted with a unit if ``readable``. Pairs with unknown noise rank first, since
    they need more measurements before a regression can be ruled out; ``unscored_first=False`` ranks them last.
    """
    changes = with_rounded_scores(
        _get_changes_with_names(Catalog(spark, source), "time")
    )
    significance_order = (
        F.desc_nulls_first("sigmas") if unscored_first else F.desc_nulls_last("sigmas")
    )
    rank = F.row_number().over(
        Window.partitionBy("commit_id").orderBy(significance_order, *_series_order())
    )
    top_changes = (
        changes.withColumn("place", rank)
        .filter("place = 1")
        .select(*REPORT_COLUMNS)
        .orderBy("commit_id")
    )
    return _register_temp_view(
        format_durations(top_changes, TIME_COLUMNS) if readable else top_changes,
        "top_change_per_commit",
    )


def results_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return every measurement with its suite, function, operand sizes and commit.

    ``x`` and ``y`` are the test's operand sizes; the timing samples are ``result_x`` and ``result_y``.
    """
    catalog = Catalog(spark, source)
    _register_detail_view(catalog)
    commits = catalog["commits"].withColumnRenamed("id", "commit_id")
    return join_salted(
        _get_results_with_names(catalog), commits, "commit_id", spread_by="id"
    ).select(*DETAIL_COLUMNS)


def register_views(spark: SparkSession, source: Source) -> None:
    """Register the catalog tables and the three reports as temporary views for ``spark.sql``."""
    catalog = Catalog(spark, source)
    for name in CATALOG_TABLES:
        if name in catalog:
            catalog[name].createOrReplaceTempView(name)
    _register_detail_view(catalog)
    regression_report(spark, source)
    top_change_per_commit(spark, source)


def with_names(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add suite and function names, dropping rows with an unknown suite or function."""
    suites = catalog["benchmarks"].selectExpr(
        "id AS benchmark_id", "name AS benchmark_name"
    )
    functions = catalog["bench_functions"].selectExpr(
        "id AS function_id", "name AS function_name"
    )
    return df.join(suites, "benchmark_id").join(functions, "function_id")


def with_rounded_scores(changes: DataFrame) -> DataFrame:
    """Prepare scored pairs for display: round percentages half away from zero and sigmas half to even."""
    return changes.withColumnsRenamed(
        {"a_mean": "a_avg", "b_mean": "b_avg"}
    ).withColumns(
        {"rel_diff": round_to_percent(F.col("rel_change")), "sigmas": F.rint("sigmas")}
    )


def get_report_cells(catalog: Catalog, measure_type: str | None) -> DataFrame:
    """Return cell statistics for reporting, scaled to seconds and joined with the commit summary."""
    return with_commit(
        compute_cell_moments(catalog, measure_type, MICROS_PER_SECOND),
        catalog["commits"],
        "summary",
    )


def _get_results_with_names(catalog: Catalog) -> DataFrame:
    results = catalog["results"].withColumnsRenamed({"x": "result_x", "y": "result_y"})
    return with_names(with_case(results, catalog["tests"]), catalog)


def _register_detail_view(catalog: Catalog) -> None:
    """Register the ``results_detail`` view.

    Most queries read only a small subset, so the view skips counting join keys and leaves skew
    handling to adaptive query execution.
    """
    _register_temp_view(
        with_commit(_get_results_with_names(catalog), catalog["commits"]).select(
            *DETAIL_COLUMNS
        ),
        "results_detail",
    )


def _get_changes_with_names(catalog: Catalog, measure_type: str) -> DataFrame:
    return with_names(
        with_change_scores(join_parent_cells(get_report_cells(catalog, measure_type))),
        catalog,
    )


def _series_order() -> list[Column]:
    return [F.asc_nulls_last(column) for column in NAMED_SERIES_KEYS]


def _register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df
