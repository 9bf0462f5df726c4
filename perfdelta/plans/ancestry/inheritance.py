"""Compare and accumulate measurements along commit ancestry.

In an Euler tour of the tree, a commit's ancestors are the commits entered but not yet exited.
Queries over any number of ancestors therefore reduce to running aggregates over the tour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.operators.groups import (
    running_max,
    with_group_running_aggregates,
    running_sum,
)
from perfdelta.plans.ancestry.tree import branch_fork_points, commit_tour
from perfdelta.plans.cells import (
    CELL_KEY,
    SERIES_KEY,
    compute_cell_moments,
    get_time_cells,
    join_parent_cells,
    get_scored_pairs,
    with_change_scores,
)
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import run_concurrently

TOUR_ORDER = ["root_id", "step"]


def nearest_measured_ancestor(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each cell with the matching cell at the nearest ancestor that has one, at any distance."""
    catalog = Catalog(spark, source)
    events = explode_tour_events(
        compute_cell_moments(catalog).select(*CELL_KEY, "mean"), catalog
    )
    entry_events = with_group_running_aggregates(
        events, SERIES_KEY, TOUR_ORDER, nesting=running_sum(F.col("sign"))
    ).filter("sign = 1")
    # A cell's nearest measured ancestor is the most recently entered cell at the enclosing nesting level.
    level_events = materialize(
        entry_events.withColumn(
            "level", F.explode(F.array("nesting", F.col("nesting") - 1))
        )
    )
    candidate = F.when(
        F.col("level") == F.col("nesting"),
        F.struct(*TOUR_ORDER, "commit_id", "depth", "mean"),
    )
    return (
        with_group_running_aggregates(
            level_events,
            [*SERIES_KEY, "level"],
            TOUR_ORDER,
            ancestor=running_max(candidate),
        )
        .filter("level < nesting")
        .selectExpr(
            *CELL_KEY,
            "ancestor.commit_id AS ancestor_commit_id",
            "depth - ancestor.depth AS distance",
            "try_divide(mean, ancestor.mean) AS ratio",
        )
    )


def cumulative_suite_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compound each suite's commit-to-parent ratios along the ancestry path into a chained time index.

    Each step compares only matching cells, so the index stays valid as systems and tests are added or removed.
    """
    catalog = Catalog(spark, source)
    log_ratios = (
        get_scored_pairs(catalog)
        .filter(F.col("ratio").isNotNull())
        .groupBy("benchmark_id", "commit_id")
        .agg(F.avg(F.log("ratio")).alias("log_step"))
    )
    sign = F.col("sign")
    running_totals = with_group_running_aggregates(
        explode_tour_events(log_ratios, catalog),
        ["benchmark_id", "root_id"],
        ["step"],
        n_steps=running_sum(sign),
        log_index=running_sum(sign * F.col("log_step")),
    )
    return running_totals.filter("sign = 1").selectExpr(
        "benchmark_id",
        "commit_id",
        "exp(log_step) AS step_ratio",
        "n_steps",
        "exp(log_index) AS time_index",
    )


def branch_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each cell on a side branch with the matching cell at the branch's mainline fork point.

    This gives the net effect of a patch series, whereas the report only shows per-commit changes.
    """
    catalog = Catalog(spark, source)
    fork_points = (
        branch_fork_points(spark, source)
        .join(catalog["commits"], F.col("fork_commit_id") == F.col("id"))
        .selectExpr("commit_id", "distance", "commit_hash AS parent_hash")
    )
    reparented_cells = materialize(
        get_time_cells(catalog)
        .drop("parent_hash")
        .join(fork_points, "commit_id", "left")
    )
    return with_change_scores(join_parent_cells(reparented_cells)).selectExpr(
        *CELL_KEY,
        "parent_id AS fork_commit_id",
        "distance",
        "ratio",
        "sigmas",
        "slower",
        "faster",
    )


def explode_tour_events(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Explode each row into its commit's entry (``sign`` 1) and exit (``sign`` -1) events, with their tour ``step``."""
    df, tour = run_concurrently(
        catalog.spark, lambda: materialize(df), lambda: commit_tour(catalog["commits"])
    )
    return df.join(tour, "commit_id").selectExpr(
        *df.columns, "root_id", "depth", "stack(2, enter, 1, leave, -1) AS (step, sign)"
    )
