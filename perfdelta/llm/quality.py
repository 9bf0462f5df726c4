"""Quality filtering with thresholds fitted per language and source, using only built-in Spark functions.

One scan reduces every text to a few counts. Their ratios, the *signals*, are summarized in quantile sketches
per language and source, and a document fails if a signal lies far outside its group's quartiles. Unlike a
percentile cutoff, these Tukey fences remove nothing from a clean source.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfdelta.functions.arrays import let
from perfdelta.llm.corpus import WHITE_SPACE, join_by_row_key, sanitized_text
from perfdelta.llm.quantile_sketch import build_sketches, sketch_quantiles
from perfdelta.operators.joins import join_dimension
from perfdelta.sources.folders import materialize_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``least_spread`` is the minimum interquartile range used for its thresholds.

    ``damping`` is added to the denominator so that a single occurrence in a short text does not inflate the ratio.
    """

    part: str
    whole: str
    least_spread: float
    damping: int = 0
    may_be_too_low: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, may_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "word_chars", 0.01),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
    "non_letters": QualitySignal("n_non_letters", "word_chars", 0.05),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1, damping=5),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.1),
}


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``source``, the text metrics and ``base_failed`` for every row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any trigram that occurs more than once. A text fails the base rules if it has fewer
    than 50 words or more than half of them are repeated; signals are unreliable for such texts.
    """
    lines = F.filter(
        F.split(sanitized_text(), "\n"),
        lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "",
    )
    tokenized = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        F.regexp_extract_all(sanitized_text(), F.lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
    ).withColumn("characters", F.array_join("words", ""))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("characters"),
        "n_symbols": _count_matching_chars(f"[{SYMBOLS}]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_capitals": _count_matching_chars(r"\p{Lu}"),
        "n_non_letters": _count_matching_chars(r"[^\p{L}\p{M}]"),
    }
    metrics = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    return metrics.drop("words", "lines", "characters").withColumn(
        "base_failed", base_failed
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from the texts that pass the base rules.

    Sketches from several crawls can be stored and unioned to fit thresholds without rereading old texts.
    """
    values = metrics.filter(~F.col("base_failed")).select(
        "lang", "source", F.explode(_signal_values()).alias("signal", "value")
    )
    return build_sketches(values, ["lang", "source", "signal"], "value")


def fit_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, prior_documents: int = 50
) -> DataFrame:
    """Return each signal's accepted range as ``lang``, ``source``, ``signal``, ``lower`` and ``upper``.

    The thresholds lie ``iqr_multiplier`` interquartile ranges outside the quartiles. A source's quartiles are
    smoothed towards those of its language, which carry the weight of ``prior_documents`` documents.
    """
    quartiles = {"first": 0.25, "third": 0.75}
    sketches = sketches.withColumn("pool", _group("lang", "signal"))
    source_quartiles = sketch_quantiles(
        sketches, ["pool", "lang", "source", "signal"], **quartiles
    )
    language_quartiles = sketch_quantiles(sketches, ["pool"], **quartiles).select(
        "pool", F.struct(*quartiles).alias("pooled")
    )
    weight = F.col("n") / (F.col("n") + prior_documents)
    q1, q3 = (
        weight * F.col(name) + (1 - weight) * F.col("pooled")[name]
        for name in quartiles
    )
    min_iqr = _to_signal_map(
        {name: F.lit(signal.least_spread) for name, signal in SIGNALS.items()}
    )
    margin = iqr_multiplier * F.greatest(q3 - q1, min_iqr[F.col("signal")])
    is_two_sided = F.col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.may_be_too_low]
    )
    return join_dimension(
        source_quartiles, materialize_table(language_quartiles), "pool", "source"
    ).select(
        "lang",
        "source",
        "signal",
        F.when(is_two_sided, q1 - margin).otherwise(0.0).alias("lower"),
        (q3 + margin).alias("upper"),
    )


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``failed_signals`` and ``kept``. Only the base rules apply to groups without thresholds."""
    group_key = _group("lang", "source").alias("group")
    group_thresholds = thresholds.groupBy(group_key).agg(
        F.collect_list(F.struct("signal", "lower", "upper")).alias("limits")
    )
    joined = join_dimension(
        metrics.select("*", group_key),
        materialize_table(group_thresholds),
        "group",
        "doc_id",
        "left",
    )

    def find_failed_signals(values: Column) -> Column:
        violations = F.filter(
            "limits",
            lambda bounds: ~values[bounds["signal"]].between(
                bounds["lower"], bounds["upper"]
            ),
        )
        return F.coalesce(F.sort_array(violations["signal"]), F.array())

    evaluated = joined.withColumn(
        "failed_signals", let(_signal_values(), find_failed_signals)
    ).drop("group", "limits")
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_signals") == 0)
    )


def evaluate_quality(documents: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Compute text metrics, fit thresholds on the whole corpus and evaluate each row against them.

    A null text has no words and fails. A null ``lang`` or ``source`` forms its own group. Thresholds are
    inclusive. Duplicate rows and rows with a null id are each counted and evaluated. Texts are never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    metrics = materialize_table(compute_text_metrics(documents))
    return apply_thresholds(
        metrics,
        fit_thresholds(materialize_table(sketch_signals(metrics)), iqr_multiplier),
    )


def drop_low_quality(documents: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`."""
    rejected = (
        evaluate_quality(documents, iqr_multiplier)
        .filter(~F.col("kept"))
        .select("doc_id", "text_hash")
    )
    return join_by_row_key(documents, materialize_table(rejected), "left_anti")


def _count_matching_chars(character_class: str) -> Column:
    return F.length("characters") - F.length(
        F.regexp_replace("characters", f"{character_class}+", "")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-gram hashes makes duplicates adjacent, so the cost is O(n log n) rather than O(n^2).
    """
    positions = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(
        positions,
        lambda pos: F.xxhash64(
            *(words[pos + offset] for offset in range(REPEAT_WINDOW))
        ),
    )

    def find_duplicate_positions(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                F.get(ngrams, index - 1)["hash"], F.get(ngrams, index + 1)["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["place"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda pos, index: F.least(
                pos - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    def count_from_hashes(ngram_hashes: Column) -> Column:
        ngrams = F.sort_array(
            F.transform(
                ngram_hashes,
                lambda value, pos: F.struct(value.alias("hash"), pos.alias("place")),
            )
        )
        all_distinct = F.size(F.array_distinct(ngram_hashes)) == F.size(ngram_hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(ngrams, find_duplicate_positions), count_covered_words)
        )

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)


def _signal_values() -> Column:
    return _to_signal_map(
        {
            name: F.try_divide(signal.part, F.col(signal.whole) + signal.damping)
            for name, signal in SIGNALS.items()
        }
    )


def _to_signal_map(values: dict[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))


def _group(*columns: str) -> Column:
    """Build a null-safe composite join key from the given columns."""
    return F.to_json(F.struct(*columns))
