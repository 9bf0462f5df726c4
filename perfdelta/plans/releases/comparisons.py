"""Comparisons between any two commits, not only parent and child."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.times import MICROS_PER_SECOND
from perfdelta.operators.joins import join_dimension, join_null_safe
from perfdelta.plans.cells import SERIES_KEY, compute_cell_moments, with_change_scores
from perfdelta.plans.releases.refs import resolve_refs
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store

_TYPED_SERIES_KEYS = [*SERIES_KEY, "measure_type"]
_MOMENT_COLUMNS = ["n", "mean", "variance"]


def compare_two_commits(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    base: str | None = None,
    head: str | None = None,
) -> DataFrame:
    """Compare the refs ``base`` and ``head`` cell by cell, or every pair in ``comparison_requests`` if omitted.

    The base is side ``a`` and the head is side ``b``. Values are slopes divided by one million, unrounded.
    Requests that produce no rows are written to ``unanswered_comparisons`` with the reason.
    """
    if (base is None) != (head is None):
        raise ValueError("give both a base and a head, or neither")
    store = Store(spark, source, target)
    single_request = (
        spark.range(1, 2)
        .select("id", F.lit(base), F.lit(head))
        .toDF("request_id", "base_ref", "head_ref")
    )
    requests = materialize(
        _with_resolved_commits(
            store["comparison_requests"] if base is None else single_request, store
        )
    )
    comparisons = materialize(
        compare_commits(requests.select("commits.*").dropna().distinct(), store)
    )

    reason = (
        F.when(F.col("commits.a_commit_id").isNull(), "unresolved_base_ref")
        .when(F.col("commits.b_commit_id").isNull(), "unresolved_head_ref")
        .otherwise("no_common_cell")
    )
    unmatched_requests = requests.join(
        comparisons.select("commits").distinct(), "commits", "left_anti"
    )
    store.replace(
        "unanswered_comparisons", unmatched_requests.withColumn("reason", reason)
    )
    return join_dimension(
        requests, comparisons, "commits", spread_by="request_id"
    ).selectExpr(
        "request_id",
        *_TYPED_SERIES_KEYS,
        "commits.*",
        "a_n",
        "b_n",
        "a_mean AS a_avg",
        "b_mean AS b_avg",
        "pooled_stddev",
        "abs_diff",
        "100 * rel_change AS rel_diff",
        "sigmas",
    )


def compare_commits(commit_pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Score the cells shared by each distinct (a_commit_id, b_commit_id) pair, keyed by the ``commits`` struct.

    Each pair is joined first to the commit with fewer cells, then to the other commit's matching cells. This
    avoids duplicating all cells of a heavily measured baseline for every comparison against it.
    """
    commit_ids = commit_pairs.select(
        F.explode(F.array("a_commit_id", "b_commit_id")).alias("commit_id")
    )
    cells = compute_cell_moments(catalog, None, MICROS_PER_SECOND).join(
        commit_ids.distinct(), "commit_id", "left_semi"
    )
    cells = materialize(
        cells.select(
            "commit_id",
            *_TYPED_SERIES_KEYS,
            F.struct(*_MOMENT_COLUMNS).alias("moments"),
        )
    )
    cell_counts = materialize(cells.groupBy("commit_id").count())
    pairs = commit_pairs.withColumn("commits", F.struct("a_commit_id", "b_commit_id"))
    for side in "ab":
        pairs = join_dimension(
            pairs,
            cell_counts.toDF(f"{side}_commit_id", f"{side}_cells"),
            f"{side}_commit_id",
            "commits",
        )
    pairs = pairs.selectExpr(
        "commits",
        "a_cells <= b_cells AS a_leads",
        "if(a_cells <= b_cells, a_commit_id, b_commit_id) AS leader",
        "if(a_cells <= b_cells, b_commit_id, a_commit_id) AS commit_id",
    )
    driving_cells = cells.withColumnsRenamed({"commit_id": "leader", "moments": "own"})
    expanded_pairs = join_dimension(
        driving_cells, pairs, "leader", F.struct(*_TYPED_SERIES_KEYS)
    )
    matched_cells = join_null_safe(
        expanded_pairs, cells, ["commit_id", *_TYPED_SERIES_KEYS]
    ).selectExpr(
        "commits",
        *_TYPED_SERIES_KEYS,
        *(f"if(a_leads, own, moments).{name} AS a_{name}" for name in _MOMENT_COLUMNS),
        *(f"if(a_leads, moments, own).{name} AS b_{name}" for name in _MOMENT_COLUMNS),
    )
    return with_change_scores(matched_cells)


def _with_resolved_commits(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a ``commits`` struct with both refs' commit ids, each null if its ref matches no stored commit."""
    refs = materialize(
        resolve_refs(
            requests.select(F.explode(F.array("base_ref", "head_ref")).alias("ref")),
            catalog,
        )
    )
    resolved = requests
    for ref_col, commit_col in (
        ("base_ref", "a_commit_id"),
        ("head_ref", "b_commit_id"),
    ):
        resolved = join_dimension(
            resolved,
            refs.toDF(ref_col, commit_col),
            ref_col,
            spread_by="request_id",
            how="left",
        )
    return resolved.select(
        *requests.columns, F.struct("a_commit_id", "b_commit_id").alias("commits")
    )
