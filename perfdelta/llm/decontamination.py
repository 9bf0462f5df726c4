"""Detect and remove benchmark contamination in training documents, using only built-in Spark functions.

The benchmark's distinct word n-gram hashes are broadcast and probed with each document's n-grams during
the scan, so only matching n-grams are shuffled. Each match is then verified against the n-gram text,
so a hash collision cannot cause a false positive.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfdelta.llm.corpus import (
    ROW_KEY,
    replace_columns,
    join_by_row_key,
    select_keyed_texts,
    sanitized_text,
)
from perfdelta.llm.spans import (
    total_span_length,
    join_spans,
    merge_spans,
    exclude_spans,
)
from perfdelta.operators.joins import join_dimension, join_null_safe
from perfdelta.sources.folders import materialize_table

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
"""All non-alphanumeric ASCII characters, for use inside a regex character class."""

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

MAX_BROADCAST_HASHES = 5_000_000


def normalised_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{SEPARATORS}]+"), 0)


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each benchmark item's distinct n-grams as ``item_id``, ``ngram``, ``width`` (in words) and ``hash``.

    An item with fewer than ``ngram_size`` words produces a single n-gram. An item with no words produces none.
    """
    items = benchmark.select(
        "item_id", normalised_words(sanitized_text()).alias("words")
    ).filter(F.size("words") > 0)
    ngrams = _explode_window_starts(items.withColumn("width", F.lit(ngram_size)))
    return ngrams.select(
        "item_id",
        F.array_join(_window_slice(), " ").alias("ngram"),
        F.size(_window_slice()).alias("width"),
        F.xxhash64(_window_slice()).alias("hash"),
    ).distinct()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Find the words in each document that are covered by an n-gram from ``benchmark`` (item_id, text).

    Returns ``ROW_KEY``, ``n_words``, the merged word ``spans``, their total length ``n_hit``, the sorted
    ``item_ids`` and ``contaminated``, which is true if matches exist and cover at least ``threshold_pct``
    percent of the words.

    Each broadcast is limited to roughly ``max_broadcast_hashes``; larger benchmarks are split into buckets,
    with one scan per bucket. Null texts have no words. Duplicate rows produce one result, and rows with a
    null id produce one per distinct text. Items with a null id still match but are omitted from ``item_ids``.
    Texts are never truncated and extra columns are ignored. An empty benchmark produces no matches, and an
    empty ``documents`` table produces no rows.
    """
    ngrams = materialize_table(build_benchmark_ngrams(benchmark, ngram_size))
    n_hashes, widths = ngrams.agg(
        F.count_distinct("hash"), F.collect_set("width")
    ).first()
    n_buckets = max(math.ceil(n_hashes / max_broadcast_hashes), 1)
    hash_sets = (
        ngrams.filter(F.pmod("hash", F.lit(n_buckets)) == bucket).select("hash")
        for bucket in range(n_buckets)
    )
    scans = [
        materialize_table(_scan(documents, hashes.distinct(), widths or [ngram_size]))
        for hashes in hash_sets
    ]

    candidates = reduce(DataFrame.union, scans).filter(F.col("ngram").isNotNull())
    matches = join_dimension(candidates, ngrams, "ngram", F.struct(*ROW_KEY, "start"))
    spans = merge_spans(
        matches.select(
            *ROW_KEY, "start", (F.col("start") + F.col("width")).alias("stop")
        )
    )
    matched_items = matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    word_counts = scans[0].select(*ROW_KEY, "n_words").distinct()
    return (
        join_null_safe(
            word_counts, join_null_safe(spans, matched_items, ROW_KEY), ROW_KEY, "left"
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn("n_hit", total_span_length(F.col("spans")))
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0)
            & (100 * F.col("n_hit") >= threshold_pct * F.col("n_words")),
        )
    )


def drop_contaminated(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop documents flagged as contaminated in ``findings``, the output of :func:`find_contamination`."""
    return join_by_row_key(
        documents,
        materialize_table(findings.filter("contaminated").select(*ROW_KEY)),
        "left_anti",
    )


def remove_contaminated_spans(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    joined_df, spans = join_spans(
        documents, findings.filter("n_hit > 0").select(*ROW_KEY, "spans")
    )
    text = documents["text"]
    words = F.regexp_extract_all(text, F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
    cleaned = F.concat(
        F.regexp_extract(text, f"^[{SEPARATORS}]*", 0),
        F.array_join(exclude_spans(words, spans), ""),
    )
    return joined_df.select(
        *replace_columns(
            documents, text=F.when(F.size(spans) > 0, cleaned).otherwise(text)
        )
    )


def _scan(documents: DataFrame, hashes: DataFrame, widths: list[int]) -> DataFrame:
    """Return n-grams whose hash is in ``hashes`` and at least one row per document (null ``ngram`` if unmatched)."""
    tokenized_df = select_keyed_texts(documents).select(
        *ROW_KEY, normalised_words(F.col("text")).alias("words")
    )
    ngrams = _explode_window_starts(
        tokenized_df.withColumn("width", F.explode(F.lit(widths)))
    )
    is_match = F.col("hash").isNotNull()
    return (
        ngrams.join(
            F.broadcast(hashes), F.xxhash64(_window_slice()) == F.col("hash"), "left"
        )
        .filter(is_match | (F.col("start") == 0))
        .select(
            *ROW_KEY,
            F.size("words").cast("long").alias("n_words"),
            "start",
            F.when(is_match, F.array_join(_window_slice(), " ")).alias("ngram"),
        )
    )


def _explode_window_starts(df: DataFrame) -> DataFrame:
    last_start = F.greatest(F.size("words") - F.col("width"), F.lit(0))
    return df.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))


def _window_slice() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("width"))
