"""Cluster measured performance changes for triage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.numbers import is_finite
from perfdelta.operators.clustering import with_clusters
from perfdelta.plans.cells import get_scored_pairs
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize


def cluster_change_patterns(
    spark: SparkSession, source: Source, clusters: int = 5
) -> DataFrame:
    """Cluster changes per commit and function by their minimum, mean and maximum log time ratio.

    The three features are near zero for a negligible change, equal for a uniform change, and far apart
    when only some sizes are affected. Clusters are numbered from largest speedup to largest slowdown.
    """
    log_ratio = F.log("b_mean") - F.log("a_mean")
    feature_exprs = {
        "min_change": F.min(log_ratio),
        "mean_change": F.avg(log_ratio),
        "max_change": F.max(log_ratio),
    }
    features = (
        get_scored_pairs(Catalog(spark, source))
        .filter(is_finite(log_ratio))
        .groupBy("commit_id", "function_id")
        .agg(*(aggregate.alias(name) for name, aggregate in feature_exprs.items()))
    )
    return with_clusters(
        materialize(features), list(feature_exprs), clusters, "cluster_no"
    )
