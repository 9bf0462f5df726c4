"""Predict which commits affect performance, using only features available before the build."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.text import enclosing_folders
from perfdelta.plans.cells import get_scored_pairs
from perfdelta.plans.history.paths import with_file
from perfdelta.plans.models.persistence import (
    HOLDOUT_HASH_PATTERN,
    load_model,
    save_model,
)
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.folders import materialize
from perfdelta.sources.store import Store

FEATURE_COUNT = 2**14


def change_risk_model(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Train a performance change classifier on commit summaries and changed files, and score the holdout set.

    A commit is labelled ``changed`` if at least 10% of its pairs are slower or faster. The model is saved
    under ``models/change_risk``. Returns each holdout commit's label and ``risk``, from 0 to 1.
    """
    store = Store(spark, source, target)
    labels = get_scored_pairs(store).groupBy(
        "commit_id", F.col("commit_hash").rlike(HOLDOUT_HASH_PATTERN).alias("held_out")
    )
    labels = materialize(
        labels.agg(F.expr("10 * count_if(slower OR faster) >= count(*) AS changed"))
    )
    examples = materialize(with_commit_terms(labels, store))
    training = examples.filter("NOT held_out")
    holdout = examples.filter("held_out")
    if training.isEmpty():
        return holdout.select("commit_id", "changed", F.lit(0.5).alias("risk"))
    save_model(store, "change_risk", train_risk_model(training))
    model = load_model(store, "change_risk")
    risk = F.round(1 - vector_to_array(F.col("probability"))[0], 6)
    return model.transform(holdout).select("commit_id", "changed", risk.alias("risk"))


def train_risk_model(training: DataFrame) -> PipelineModel:
    """Fit a regularised logistic regression that predicts ``changed`` from each commit's ``terms``."""
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=FEATURE_COUNT,
            binary=True,
        ),
        LogisticRegression(
            regParam=1 / training.count(), standardization=False, maxIter=25, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        training.withColumn("label", F.col("changed").cast("double"))
    )


def with_commit_terms(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a ``terms`` column built from each commit's summary tokens, changed files and their parent folders.

    Terms are hashed to a fixed range before aggregation, which bounds the array size even for a commit
    that touches every file.
    """
    commit_ids = df.select("commit_id")
    tokens = F.regexp_extract_all(F.lower("summary"), F.lit(r"\p{L}+"), 0)
    first_token_term = F.concat(F.lit("opens with "), F.get(tokens, 0))
    commits = (
        catalog["commits"]
        .withColumnRenamed("id", "commit_id")
        .join(commit_ids, "commit_id")
    )
    files = catalog["repo_files"].withColumnRenamed("id", "file_id")
    changed_files = with_file(
        catalog["commit_files"].join(commit_ids, "commit_id"), files
    )
    path_terms = F.array_append(
        enclosing_folders(F.col("file_path")), F.col("file_path")
    )
    terms = (
        commits.select(
            "commit_id",
            F.explode(F.array_append(tokens, first_token_term)).alias("term"),
        )
        .unionByName(
            changed_files.select("commit_id", F.explode(path_terms).alias("term"))
        )
        .groupBy("commit_id")
        .agg(
            F.collect_set(F.pmod(F.xxhash64("term"), F.lit(8 * FEATURE_COUNT))).alias(
                "terms"
            )
        )
    )
    return df.join(terms, "commit_id", "left").withColumn(
        "terms", F.coalesce("terms", F.array())
    )
