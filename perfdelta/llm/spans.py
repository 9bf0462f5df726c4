"""Operations on half-open ``[start, stop)`` spans of a document's lines or words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfdelta.functions.arrays import let
from perfdelta.llm.corpus import ROW_KEY, join_by_row_key
from perfdelta.sources.folders import materialize_table


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans, returning ``ROW_KEY`` and a sorted ``spans`` array."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        prev_max_stop.isNull() | (F.col("start") > prev_max_stop), F.col("start")
    )
    return (
        spans_df.withColumn("opening", merged_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*ROW_KEY, "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def join_spans(documents: DataFrame, merged_df: DataFrame) -> tuple[DataFrame, Column]:
    """Left join documents to their merged spans. Return the result and its spans column (empty if unmatched)."""
    merged_df = materialize_table(merged_df)
    n_spans = merged_df.agg(F.sum(F.size("spans"))).first()[0] or 0
    return join_by_row_key(documents, merged_df, "left", n_spans), F.coalesce(
        merged_df["spans"], F.array()
    )


def total_span_length(spans: Column) -> Column:
    """Return the number of positions covered by the merged spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def exclude_spans(array_col: Column, spans: Column) -> Column:
    """Return the elements of ``array_col`` that are not covered by the merged spans."""

    def slice_gaps(elements: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["stop"])
        stops = F.concat(spans["start"], F.array(F.size(elements)))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(elements, start + 1, stop - start),
            )
        )

    return let(array_col, slice_gaps)
