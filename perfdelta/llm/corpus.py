"""Utilities for reading corpus tables and joining per-document results back to their source rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.settings import get_broadcast_row_limit
from perfdelta.sources.catalog import Source

ROW_KEY = ["doc_id", "text_hash"]
"""Composite key that identifies rows even when ids are null or reused. Rows with the same key are duplicates."""

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the named table from ``source`` without enforcing a schema."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and the sanitized, non-null ``text``."""
    return documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        sanitized_text(),
    )


def join_by_row_key(
    documents: DataFrame, results: DataFrame, how: str, size: int | None = None
) -> DataFrame:
    """Join materialized ``results`` to the documents on ``ROW_KEY``, using a hash join to avoid sorting the texts.

    Small result tables are broadcast, which also avoids shuffling the texts. If ``results`` contains arrays,
    pass their total element count as ``size`` to use it instead of the row count.
    """
    can_broadcast = (
        results.count() if size is None else size
    ) <= get_broadcast_row_limit(documents.sparkSession)
    same_id = documents["doc_id"].eqNullSafe(results["doc_id"])
    same_text = F.xxhash64(documents["text"]) == results["text_hash"]
    return documents.join(
        results.hint("broadcast" if can_broadcast else "shuffle_hash"),
        same_id & same_text,
        how,
    )


def replace_columns(df: DataFrame, **replacements: Column) -> list[Column]:
    """Return the columns of ``df`` in order, substituting any that are named in ``replacements``."""
    columns = {name: df[f"`{name.replace('`', '``')}`"] for name in df.columns}
    return [
        replacements.get(name, column).alias(name) for name, column in columns.items()
    ]
