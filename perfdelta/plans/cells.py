"""Build cells and pairs, the units that all analyses use to compare performance.

A *case* is a function at given operand sizes; its replicas are tests that differ only in their seed.
A *cell* aggregates the results of one case for one suite, system and commit, and a *series* is the cells
that differ only in commit. A *pair* is a cell, ``b``, and the matching cell at the parent commit, ``a``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.functions.numbers import is_finite
from perfdelta.operators.moments import moments
from perfdelta.sources.catalog import Catalog

CASE = ["function_id", "x", "y"]
SERIES_KEY = ["benchmark_id", "system_config_id", *CASE]
CELL_KEY = [*SERIES_KEY, "commit_id"]

# A significant change in means must reach both this fraction of the parent's mean and this many standard deviations.
MIN_CHANGE = 0.05
MIN_SIGMAS = 3


def with_case(df: DataFrame, tests: DataFrame) -> DataFrame:
    """Add the function and operand sizes of each row's test. Rows with unknown tests are dropped."""
    return df.join(tests.selectExpr("id AS test_id", *CASE), "test_id")


def with_commit(df: DataFrame, commits: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the hash, parent hash and ``extra_cols`` of each row's commit. Rows with unknown commits are dropped."""
    return df.join(
        commits.selectExpr(
            "id AS commit_id", "commit_hash", "parent_hash", *extra_cols
        ),
        "commit_id",
    )


def filter_to_stored_commits(df: DataFrame, catalog: Catalog) -> DataFrame:
    return df.join(
        catalog.ids("commits", "commit_id"), "commit_id", "left_semi"
    ).select(*df.columns)


def filter_valid_results(
    results: DataFrame, measure_type: str | None = "time"
) -> DataFrame:
    """Keep results with a finite slope and the given measure type (any if None), and drop the sample arrays."""
    valid_results = results.drop("x", "y").filter(is_finite(F.col("slope")))
    return (
        valid_results
        if measure_type is None
        else valid_results.filter(F.col("measure_type") == measure_type)
    )


def get_usable_results(
    catalog: Catalog, measure_type: str | None = "time"
) -> DataFrame:
    """Return the valid results with their case columns.

    Commits are not joined here. The table can be heavily skewed toward one commit, so callers join
    them after aggregating the samples.
    """
    return with_case(
        filter_valid_results(catalog["results"], measure_type), catalog["tests"]
    )


def compute_cell_moments(
    catalog: Catalog, measure_type: str | None = "time", unit: float = 1.0
) -> DataFrame:
    """Compute n, mean and variance of ``slope / unit`` per cell, including cells with unknown commits.

    If ``measure_type`` is None, results are also grouped by the ``measure_type`` column.
    """
    group_keys = CELL_KEY if measure_type else [*CELL_KEY, "measure_type"]
    return (
        get_usable_results(catalog, measure_type)
        .groupBy(*group_keys)
        .agg(*moments(F.col("slope") / unit))
    )


def get_time_cells(catalog: Catalog) -> DataFrame:
    """Return the moments of the time cells for stored commits, with the commit and parent hashes."""
    return with_commit(compute_cell_moments(catalog), catalog["commits"])


def join_parent_cells(
    cells: DataFrame,
    value_cols: Sequence[str] = ("n", "mean", "variance"),
    how: str = "inner",
    also_equal: Sequence[str] = (),
) -> DataFrame:
    """Join each cell to the matching cell at its parent commit, returning ``value_cols`` as ``a_*`` and ``b_*``.

    Only the direct parent is matched, since measured commits have gaps. The output also has the child's
    other columns and ``parent_id``. With ``how="left"``, unmatched cells are kept.
    """
    join_keys = [
        key
        for key in [*SERIES_KEY, "measure_type", *also_equal]
        if key in cells.columns and key != "y"
    ]
    # An outer join would infer this filter on one side only, preventing the two sides from reusing one scan.
    cells = cells.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in [*join_keys, "commit_hash"])
    )
    # Put the most selective key first, since a sort-merge join uses the first key as its sort prefix.
    join_condition = " AND ".join(
        [
            "a.commit_hash = b.parent_hash",
            "a.y <=> b.y",
            *(f"a.{key} = b.{key}" for key in join_keys),
        ]
    )
    return (
        cells.alias("b")
        .join(cells.alias("a"), F.expr(join_condition), how)
        .selectExpr(
            *(f"b.{column}" for column in cells.columns if column not in value_cols),
            "a.commit_id AS parent_id",
            *(
                f"{side}.{column} AS {side}_{column}"
                for column in value_cols
                for side in "ab"
            ),
        )
    )


def with_change_scores(pairs: DataFrame) -> DataFrame:
    """Add change scores to each pair. Scores that cannot be computed are null; no rows are dropped.

    ``abs_diff`` is child minus parent, ``rel_change`` is that difference relative to the parent, and
    ``sigmas`` is its magnitude in units of ``pooled_stddev``. ``ratio`` is child over parent if both are
    positive. ``slower`` and ``faster`` flag changes that reach both ``MIN_CHANGE`` and ``MIN_SIGMAS``.
    """
    a_mean = F.col("a_mean")
    b_mean = F.col("b_mean")
    difference = F.col("abs_diff")
    stddev = F.col("pooled_stddev")
    pooled_stddev_expr = F.expr(
        "sqrt(try_divide((a_n - 1) * a_variance + (b_n - 1) * b_variance, a_n + b_n - 2))"
    )
    magnitude = F.abs(difference)
    is_significant = (
        (a_mean > 0)
        & (stddev > 0)
        & (magnitude >= MIN_CHANGE * a_mean)
        & (magnitude >= MIN_SIGMAS * stddev)
    )
    return pairs.withColumns(
        {"pooled_stddev": pooled_stddev_expr, "abs_diff": b_mean - a_mean}
    ).withColumns(
        {
            "rel_change": F.try_divide(b_mean, a_mean) - 1,
            "ratio": F.when((a_mean > 0) & (b_mean > 0), F.try_divide(b_mean, a_mean)),
            "sigmas": F.try_divide(magnitude, stddev),
            "slower": F.coalesce(is_significant & (difference > 0), F.lit(False)),
            "faster": F.coalesce(is_significant & (difference < 0), F.lit(False)),
        }
    )


def get_scored_pairs(catalog: Catalog) -> DataFrame:
    """Return all pairs of time cells with their change scores."""
    return with_change_scores(join_parent_cells(get_time_cells(catalog)))
