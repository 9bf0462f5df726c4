"""Corpus-wide deduplication of passages using sliding windows of lines.

A window is a run of consecutive lines, ignoring blank lines and leading or trailing whitespace. The
occurrence of a window with the lowest ``doc_id`` and position is kept, and the lines covered by any other
occurrence are removed. A long duplicate passage is thus removed entirely, while an isolated common line is
kept. Only digests and positions are shuffled to find the duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfdelta.functions.arrays import let
from perfdelta.llm.corpus import (
    ROW_KEY,
    WHITE_SPACE,
    replace_columns,
    select_keyed_texts,
)
from perfdelta.llm.spans import (
    total_span_length,
    join_spans,
    merge_spans,
    exclude_spans,
)
from perfdelta.operators.joins import join_dimension
from perfdelta.sources.folders import materialize_table

WINDOW_LINES = 3


def build_line_windows(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return one row per window: ``ROW_KEY``, a 128-bit ``digest``, and ``start`` and ``stop`` line numbers."""

    def to_numbered_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(WHITE_SPACE)).alias("line"), line_number.alias("number")
        )

    def build_windows(lines: Column) -> Column:
        def build_window(last_line: Column, first_index: Column) -> Column:
            content = F.array_join(
                F.slice(lines, first_index + 1, window_lines)["line"], "\n"
            )
            start = lines[first_index]["number"]
            stop = last_line["number"] + 1
            return F.struct(
                F.unhex(F.md5(content)).alias("digest"),
                start.alias("start"),
                stop.alias("stop"),
            )

        return F.transform(F.slice(lines, window_lines, F.size(lines)), build_window)

    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), to_numbered_line),
        lambda entry: entry["line"] != "",
    )
    return select_keyed_texts(documents).select(
        *ROW_KEY, F.inline(let(non_blank_lines, build_windows))
    )


def find_repeated_line_spans(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return ``ROW_KEY`` and the merged ``spans`` of lines to remove, for each document that has any."""
    windows = materialize_table(build_line_windows(documents, window_lines))
    position = F.struct(*ROW_KEY, "start")
    digest_stats = windows.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("count")
    )
    duplicate_digests = materialize_table(digest_stats.filter(F.col("count") > 1))
    occurrences = join_dimension(
        windows, duplicate_digests, "digest", position, counts=duplicate_digests
    )
    return merge_spans(
        occurrences.filter(position > F.col("first")).select(*ROW_KEY, "start", "stop")
    )


def dedup_lines(documents: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the ``removed`` spans and ``n_removed_lines`` for every row.

    Null texts and texts shorter than one window are unchanged. Duplicate rows count as one document, so
    they get the same result and are not deduplicated against each other. Null ids sort first, and
    different texts with the same id are ordered by hash. Texts are never truncated, other columns are
    ignored, and empty input gives empty output.
    """
    joined, spans = join_spans(
        documents, find_repeated_line_spans(documents, window_lines)
    )
    return joined.select(
        documents["doc_id"],
        _remove_line_spans(documents["text"], spans).alias("text"),
        spans.alias("removed"),
        total_span_length(spans).alias("n_removed_lines"),
    )


def drop_repeated_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines` and drop the rows that become blank as a result."""
    joined, spans = join_spans(
        documents, find_repeated_line_spans(documents, window_lines)
    )
    text = _remove_line_spans(documents["text"], spans)
    should_keep = (F.size(spans) == 0) | (F.btrim(text, F.lit(WHITE_SPACE)) != "")
    return joined.filter(should_keep).select(*replace_columns(documents, text=text))


def _remove_line_spans(text: Column, spans: Column) -> Column:
    return F.when(
        F.size(spans) > 0, F.array_join(exclude_spans(F.split(text, "\n"), spans), "\n")
    ).otherwise(text)
