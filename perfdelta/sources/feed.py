"""Filtering and deduplication of the message feed from the benchmark hosts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_by_kind(feed: DataFrame, kind: str) -> DataFrame:
    """Return the ``host``, ``cache``, ``build`` or ``run`` messages, including duplicates."""
    return feed.where(F.col("kind") == kind)


def get_unique_messages(
    feed: DataFrame, kind: str, *columns: Column | str
) -> DataFrame:
    """Return ``message_key`` and the given columns for the deduplicated messages of one kind.

    Resent messages are exact duplicates. Columns are projected before deduplication, so large
    samples and executables are reduced map-side and never shuffled.
    """
    messages = filter_by_kind(feed, kind).select("message_key", *columns)
    if messages.isStreaming:
        # Streams do no partial aggregation before the shuffle, so a burst of duplicates would all go to one task.
        messages = messages.mapInArrow(_deduplicate_within_batches, messages.schema)
    return messages.distinct()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(~batch["message_key"].to_pandas().duplicated()))
