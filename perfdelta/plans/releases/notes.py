"""Performance changes per release.

A release's *range* runs from its commit (inclusive) back to the nearest released ancestor (exclusive).
Ranges can be long and can overlap, so they are never enumerated. Instead, prefix sums over an Euler tour
of the commit tree give each commit's cumulative totals, and a range's totals are the difference between
those of its endpoints.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.operators.groups import (
    running_max,
    with_group_running_aggregates,
    running_sum,
)
from perfdelta.plans.ancestry.inheritance import explode_tour_events
from perfdelta.plans.cells import get_scored_pairs, with_commit
from perfdelta.plans.history.staging import resolve_commit_ids
from perfdelta.plans.releases.refs import get_latest_release_tags
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store, run_concurrently

_VERDICT_COLUMNS = ("compared", "slower", "faster")
_TOTAL_COLUMNS = ("n_commits", *(f"n_{verdict}" for verdict in _VERDICT_COLUMNS))
_GENERATION_KEYS = ["root_id", "generation"]


def release_speed_notes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the total, compared, slower and faster commits in each release since the previous release.

    Slower and faster commits are also written to ``release_changes`` with their hash, summary and suite.
    """
    store = Store(spark, source, target)
    verdict_aggs = [
        F.bool_or(verdict).alias(verdict) for verdict in ("slower", "faster")
    ]
    releases, suite_verdicts = run_concurrently(
        spark,
        lambda: materialize(
            resolve_commit_ids(get_latest_release_tags(store), store["commits"])
            .dropna()
            .drop("commit_hash")
        ),
        lambda: materialize(
            get_scored_pairs(store)
            .groupBy("commit_id", "benchmark_id")
            .agg(*verdict_aggs)
        ),
    )
    commit_verdicts = suite_verdicts.groupBy("commit_id").agg(
        F.lit(True).alias("compared"), *verdict_aggs
    )
    release_commits = releases.groupBy("commit_id").agg(
        F.min("name").alias("first_name")
    )
    tour_events = materialize(
        _traverse_commit_tree(
            commit_verdicts.join(release_commits, "commit_id", "full"), store
        )
    )
    release_heads = tour_events.filter("sign = 1").join(releases, "commit_id")

    changes = _get_changed_commits_per_release(tour_events, release_heads).join(
        suite_verdicts.filter("slower OR faster"), "commit_id"
    )
    suites = store["benchmarks"].selectExpr(
        "id AS benchmark_id", "name AS benchmark_name"
    )
    enriched_changes = with_commit(changes, store["commits"], "summary").join(
        suites, "benchmark_id", "left"
    )
    store.replace("release_changes", enriched_changes)
    return release_heads.selectExpr(
        "name",
        "commit_id",
        "previous.first_name AS previous_name",
        *(
            f"{column} - coalesce(previous.{column}, 0) AS {column}"
            for column in _TOTAL_COLUMNS
        ),
    )


def _traverse_commit_tree(flagged_commits: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the Euler tour events of compared or released commits, with cumulative totals over their ancestry.

    ``generation`` is the number of released ancestors. ``previous`` is the nearest one, i.e. the last release
    entered in the preceding generation. ``passed`` counts the released commits entered so far in the
    commit's own generation.
    """
    sign = F.col("sign")
    is_release = F.col("first_name").isNotNull()
    flags = {f"n_{verdict}": F.col(verdict) for verdict in _VERDICT_COLUMNS} | {
        "n_releases": is_release
    }
    running_sums = {
        name: running_sum(F.when(flag, sign).otherwise(0))
        for name, flag in flags.items()
    }
    events_with_totals = with_group_running_aggregates(
        explode_tour_events(flagged_commits, catalog),
        ["root_id"],
        ["step"],
        **running_sums,
    )

    release_entry_flag = (is_release & (sign == 1)).cast("int")
    own_generation = F.col("n_releases") - release_entry_flag
    # Copy each release's entry event into the next generation, where it is looked up as the previous release.
    events = events_with_totals.withColumns(
        {"n_commits": F.col("depth") + 1, "opens": release_entry_flag}
    )
    events = materialize(
        events.withColumn(
            "generation", F.explode(F.sequence(own_generation, "n_releases"))
        )
    )
    is_own_generation = F.col("generation") == own_generation
    return with_group_running_aggregates(
        events,
        _GENERATION_KEYS,
        ["step"],
        previous=running_max(
            F.when(~is_own_generation, F.struct("step", "first_name", *_TOTAL_COLUMNS))
        ),
        passed=running_sum(F.when(is_own_generation, F.col("opens")).otherwise(0)),
    ).filter(is_own_generation)


def _get_changed_commits_per_release(
    tour_events: DataFrame, release_heads: DataFrame
) -> DataFrame:
    """Return the release ``name`` and ``commit_id`` for each slower or faster commit in a release.

    A commit belongs to the releases of its generation that the tour enters between its entry and exit.
    """
    release_positions = F.sequence(F.col("before") + 1, "through")
    return (
        tour_events.filter("slower OR faster")
        .groupBy(*_GENERATION_KEYS, "commit_id")
        .agg(
            F.min(F.col("passed") - F.col("opens")).alias("before"),
            F.max("passed").alias("through"),
        )
        .filter("before < through")
        .withColumn("passed", F.explode(release_positions))
        .join(
            release_heads.select(*_GENERATION_KEYS, "passed", "name"),
            [*_GENERATION_KEYS, "passed"],
        )
        .select("name", "commit_id")
    )
