import random
import re
from collections import Counter

import numpy as np
import pytest

from perfdelta.llm import jobs, quality, sql
from perfdelta.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tests.llm.support import (
    collect_multiset,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    generate_text,
    words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    text = text or ""
    doc_words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(doc_words) < 50 or 2 * num_repeated_words > len(doc_words)
    return (
        len(doc_words),
        len("".join(doc_words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_text_metrics_match_expected_values(spark):
    metrics_df = quality.compute_text_metrics(
        make_documents(spark, ["a b c d\n \na b c d\n \n#é <😀> a b c"])
    )
    assert tuple(metrics_df.select(*COUNT_COLUMNS).first()) == (13, 16, 3, 1, 11, True)


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "c#", "é", " ", " ", " ", "\n", "\r\n", "\x0b", " "]
    texts = [
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)),
    ]
    expected = Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    )
    assert (
        collect_multiset(
            quality.compute_text_metrics(make_documents(spark, texts)),
            "doc_id",
            *COUNT_COLUMNS,
        )
        == expected
    )


def test_base_rules_at_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(60)]
    word_lists = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    metrics = collect_by_id(
        quality.compute_text_metrics(make_documents(spark, map(" ".join, word_lists)))
    )
    assert [metrics[doc_id].base_failed for doc_id in range(4)] == [
        True,
        False,
        False,
        True,
    ]


def test_sketches_merge_losslessly_and_meet_error_bound(spark):
    values = np.random.default_rng(0).lognormal(size=3000)
    rows = [("all", i % 3, value) for i, value in enumerate(values.tolist())]
    df = spark.createDataFrame(rows, ["key", "day", "value"])
    daily_sketches_df = build_sketches(df, ["key", "day"], "value")
    assert collect_multiset(
        merge_sketches(daily_sketches_df, ["key"])
    ) == collect_multiset(build_sketches(df, ["key"], "value"))
    estimated = sketch_quantiles(daily_sketches_df, ["key"], low=0.1, high=0.75).first()
    exact = np.quantile(values, [0.1, 0.75], method="inverted_cdf")
    assert (estimated.n, estimated.low, estimated.high) == pytest.approx(
        (3000, *exact), rel=RELATIVE_ERROR
    )


def make_tabular_text(seed):
    return " ".join(
        f"{word} |" if i % 2 else word for i, word in enumerate(words(seed, 80))
    )


@pytest.mark.parametrize("scale", [None, "as_if_large"])
def test_thresholds_adapt_per_source(spark, request, scale):
    if scale:
        request.getfixturevalue(scale)
    rows = [(doc_id, generate_text(doc_id), "north", "web") for doc_id in range(400)]
    rows += [
        (doc_id, make_tabular_text(doc_id), "north", "tables")
        for doc_id in range(400, 599)
    ]
    rows += [(599, "\n".join(["Menu", " ".join(words(0, 80)), "Menu"]), "north", "web")]
    # Synthetic texts, deliberately corrupted for this test.
    rows += [
        (600, make_tabular_text(600), "north", "web"),
        (601, generate_text(601).upper(), "north", "web"),
    ]
    results = collect_by_id(quality.evaluate_quality(make_documents(spark, rows)))
    assert [doc_id for doc_id, row in sorted(results.items()) if not row.kept] == [
        600,
        601,
    ]
    assert "symbols" in results[600].failed_signals
    assert results[601].failed_signals == ["capitals"]


def test_evaluates_every_edge_case_row(odd_documents):
    evaluated_df = quality.evaluate_quality(odd_documents)
    assert collect_multiset(evaluated_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (row[0], *reference_counts(row[1])) for row in make_edge_case_rows()
    )
    filtered_df = quality.drop_low_quality(odd_documents)
    assert filtered_df.columns == odd_documents.columns
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        evaluated_df.filter("kept"), "doc_id"
    )
    assert collect_multiset(filtered_df, "doc_id") >= Counter(
        [(1,), (1,), (2,), (9,), (9,), (None,)]
    )


def test_handles_empty_input(no_documents):
    assert quality.drop_low_quality(no_documents).count() == 0


def test_sample_matches_sql_reference_and_labels(spark, sample, sample_sql):
    evaluated_df = jobs.quality_rules(spark, sample)
    columns, expected = sample_sql(sql.TEXT_STATISTICS_SQL)
    assert collect_multiset(evaluated_df, *columns) == expected
    labelled_df = evaluated_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    confusion_matrix = collect_multiset(labelled_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
