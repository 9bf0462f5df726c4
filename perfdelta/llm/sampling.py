"""Bounded, deterministic training samples. Sampling is hash-based, so partitioning and retries do not affect it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfdelta.operators.joins import join_dimension
from perfdelta.sources.folders import materialize_table


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``folds`` equals ``fold``; false for a null id."""
    return (F.crc32(doc_id.cast("string")) % folds).eqNullSafe(fold)


def downsample_by_label(df: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample approximately ``rows_per_label`` rows per ``label``.

    Labels at or below that size are kept in full. Rows with a null ``label`` or ``doc_id`` are dropped.
    """
    labelled_df = df.filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    counts = materialize_table(labelled_df.groupBy("label").count())
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.col("count")) < rows_per_label
    )
    return (
        join_dimension(labelled_df, counts, "label", "doc_id", counts=counts)
        .filter(is_sampled)
        .drop("count")
    )


def sample_by_byte_budget(df: DataFrame, bytes_per_label: int) -> DataFrame:
    """Sample distinct (label, text) rows with at most ``bytes_per_label`` bytes of text per label.

    Empty texts and texts larger than a quarter of the budget are excluded.
    """
    text_bytes = F.octet_length("text")
    running_window = (
        Window.partitionBy("label")
        .orderBy(F.xxhash64("text"), "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    eligible_df = (
        df.select("label", "text")
        .filter(text_bytes.between(1, bytes_per_label // 4))
        .distinct()
    )
    return (
        eligible_df.withColumn("filled", F.sum(text_bytes).over(running_window))
        .filter(F.col("filled") <= bytes_per_label)
        .drop("filled")
    )
