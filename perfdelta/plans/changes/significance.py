"""Statistical tests for commit/parent pairs, beyond the report's mean and standard deviation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfdelta.functions.numbers import student_t_p_value
from perfdelta.operators.bootstrap import (
    ratio_confidence_interval,
    build_bootstrap_bases,
)
from perfdelta.operators.groups import (
    Groups,
    apply_per_group,
    running_count,
    running_min,
    with_global_running_aggregates,
    running_sum,
)
from perfdelta.operators.joins import join_dimension
from perfdelta.plans.cells import (
    CELL_KEY,
    SERIES_KEY,
    get_time_cells,
    join_parent_cells,
    get_usable_results,
    with_commit,
)
from perfdelta.settings import compute_partition_count
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize

MIN_P_VALUE = 1e-12
MIN_BOOTSTRAP_RESULTS = 5


def rank_test_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each commit with its parent using medians and ranks, which are robust to outliers.

    ``u_statistic`` is the Mann-Whitney U statistic: the number of result pairs in which the commit is
    slower. ``cliffs_delta`` rescales it to [-1, 1]. To avoid a cross join, the slopes of each reference
    cell (``host``) are sorted once together with its children's slopes, which are ranked against them.
    """
    catalog = Catalog(spark, source)
    results = get_usable_results(catalog).dropna(
        subset=[key for key in SERIES_KEY if key != "y"]
    )
    paired_commits = materialize(_get_paired_commits(results, catalog["commits"]))
    slopes = join_dimension(
        results, paired_commits, "commit_id", "id", counts=paired_commits
    ).select(*CELL_KEY, "parent_ids", "slope")
    # Assign each slope to its own commit (side 0) and to the parent, where it appears twice in the sort.
    exploded_hosts = F.posexplode(
        F.array_prepend("parent_ids", F.col("commit_id"))
    ).alias("side", "host")
    entries = materialize(slopes).select(*CELL_KEY, "slope", exploded_hosts)
    sort_row_count = (
        paired_commits.selectExpr("sum(count * (1 + 2 * size(parent_ids)))").first()[0]
        or 0
    )

    is_host_commit = F.col("side") == 0
    cell_window = Window.partitionBy(*CELL_KEY)
    pairs = apply_per_group(
        entries,
        [*SERIES_KEY, "host"],
        _compute_u_statistics,
        compute_partition_count(spark, sort_row_count),
    ).withColumns(
        {
            "b_n": F.max(F.when(is_host_commit, F.col("a_n"))).over(cell_window),
            "b_median": F.max(F.when(is_host_commit, F.col("a_median"))).over(
                cell_window
            ),
            # A commit stored with multiple parents is ranked against the one with the highest id.
            "u_statistic": F.max_by(
                "u_statistic", F.when(~is_host_commit, F.col("host"))
            ).over(cell_window),
        }
    )
    return pairs.filter(~is_host_commit).selectExpr(
        *CELL_KEY,
        "a_n",
        "b_n",
        "a_median",
        "b_median",
        "u_statistic",
        "2 * u_statistic / a_n / b_n - 1 AS cliffs_delta"
    )


def _get_paired_commits(results: DataFrame, commits: DataFrame) -> DataFrame:
    """Return measured commits that have a measured parent or child, with their result ``count`` and measured ``parent_ids``."""
    # Treat each commit as a single cell for the parent join. Individual cells are matched during ranking.
    result_counts = results.groupBy("commit_id").count().withColumn("y", F.lit(0))
    unpivoted_pairs = join_parent_cells(
        with_commit(result_counts, commits), ["count"]
    ).selectExpr(
        "stack(2, parent_id, a_count, bigint(NULL), commit_id, b_count, parent_id) AS (commit_id, n, parent_id)"
    )
    return unpivoted_pairs.groupBy("commit_id").agg(
        F.max("n").alias("count"), F.collect_list("parent_id").alias("parent_ids")
    )


def _compute_u_statistics(groups: Groups, entries: DataFrame) -> DataFrame:
    """Return one row per cell and measured ``host``, with the host's ``a_n`` and ``a_median`` and, for children, ``u_statistic``."""
    is_host_commit = F.col("side") == 0
    # Duplicate each child slope to sort both before and after equal parent slopes, so ties count as 0.5.
    exploded = entries.withColumn(
        "role", F.explode(F.when(is_host_commit, F.lit([0])).otherwise(F.lit([-1, 1])))
    )
    ranked = groups.running(
        exploded, ["slope", "role"], rank=running_sum(is_host_commit.cast("int"))
    )
    middle_slope = F.when(
        is_host_commit & F.expr("a_n BETWEEN 2 * (rank - 1) AND 2 * rank"),
        F.col("slope"),
    )
    # Skip averaging equal middle slopes, since their sum could overflow. Adding zero normalizes -0.0 to 0.0.
    median = F.when(
        F.min(middle_slope) == F.max(middle_slope), F.max(middle_slope) + 0.0
    ).otherwise(F.avg(middle_slope))
    u_statistic = F.sum(F.when(~is_host_commit, F.col("rank").cast("double"))) / 2
    ranked_cells = (
        groups.totals(ranked, a_n=F.count_if(is_host_commit))
        .filter("a_n > 0")
        .groupBy(*groups.keys, "commit_id", "side", "a_n")
        .agg(median.alias("median"), u_statistic.alias("u_statistic"))
    )
    return groups.totals(ranked_cells, a_median=F.max("median"))


def false_discovery_control(
    spark: SparkSession, source: Source, rate: float = 0.05
) -> DataFrame:
    """Run Welch's t-test on every pair, controlling the overall false discovery rate at ``rate``.

    ``q_value`` is the Benjamini-Hochberg adjustment of the two-sided ``p_value``. Pairs with a single
    result on either side, or zero variance on both, cannot be tested and are excluded.
    """
    a_se_squared = F.col("a_variance") / F.col("a_n")
    b_se_squared = F.col("b_variance") / F.col("b_n")
    se_squared = a_se_squared + b_se_squared
    degrees_of_freedom = 1 / (
        (a_se_squared / se_squared) ** 2 / (F.col("a_n") - 1)
        + (b_se_squared / se_squared) ** 2 / (F.col("b_n") - 1)
    )
    t_test_results = materialize(
        join_parent_cells(get_time_cells(Catalog(spark, source)))
        .filter(se_squared > 0)
        .withColumn("t_value", (F.col("b_mean") - F.col("a_mean")) / F.sqrt(se_squared))
        .withColumn(
            "p_value",
            F.greatest(
                student_t_p_value(F.col("t_value"), degrees_of_freedom),
                F.lit(MIN_P_VALUE),
            ),
        )
        .select(*CELL_KEY, "t_value", "p_value")
    )
    # In descending p-value order, the first row of a tie has its highest rank, and the running
    # minimum propagates that row's q-value to the other tied rows.
    ranked = materialize(
        with_global_running_aggregates(
            t_test_results, [F.desc("p_value"), *CELL_KEY], place=running_count()
        )
    )
    num_tests = t_test_results.count()
    adjusted_p_value = F.col("p_value") * num_tests / (num_tests + 1 - F.col("place"))
    return with_global_running_aggregates(
        ranked, ["place"], q_value=running_min(adjusted_p_value)
    ).select(
        *t_test_results.columns,
        "q_value",
        (F.col("q_value") <= rate).alias("is_discovery")
    )


def bootstrap_change_intervals(
    spark: SparkSession, source: Source, confidence: float = 0.95
) -> DataFrame:
    """Bootstrap both sides of each pair to get a nonparametric confidence interval for its time ratio.

    Only positive slopes are used, and each side needs at least five.
    """
    catalog = Catalog(spark, source)
    bases = build_bootstrap_bases(
        get_usable_results(catalog).filter("slope > 0"), CELL_KEY, "slope"
    )
    eligible_bases = bases.filter(F.col("n") >= MIN_BOOTSTRAP_RESULTS)
    return (
        join_parent_cells(
            materialize(with_commit(eligible_bases, catalog["commits"])),
            ("n", "mean", "basis"),
        )
        .withColumn(
            "interval",
            ratio_confidence_interval(F.col("b_basis"), F.col("a_basis"), confidence),
        )
        .selectExpr(
            *CELL_KEY,
            "a_n",
            "b_n",
            "b_mean / a_mean AS ratio",
            "interval.low AS ratio_low",
            "interval.high AS ratio_high"
        )
    )
