import random
import re

from pyspark.sql import functions as F

from perfdelta.llm import jobs, sql
from perfdelta.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    ascii_lower,
    collect_multiset,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)


def items(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def reference_contamination(text, benchmark, ngram_size):
    def split_words(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    doc_words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in benchmark):
        for ngram in (
            item[i : i + ngram_size]
            for i in range(max(len(item) - ngram_size, 0) + 1)
            if item
        ):
            for i in (
                i
                for i in range(len(doc_words))
                if doc_words[i : i + len(ngram)] == ngram
            ):
                matched_positions.update(range(i, i + len(ngram)))
                item_ids.add(item_id)
    return len(doc_words), len(matched_positions), sorted(item_ids)


def make_filler_text(num_words):
    return " ".join(f"w{i}" for i in range(num_words))


def test_find_contamination_returns_expected_findings(spark):
    texts = [
        f"Intro: {BENCHMARK_ITEM.upper().replace(' ', ', ')}! Outro.",
        BENCHMARK_ITEM.replace("seven", "7"),
        f"{make_filler_text(266)} {BENCHMARK_ITEM}",
        f"{make_filler_text(267)} {BENCHMARK_ITEM}",
        "Éa b and éa B",
    ]
    findings = collect_by_id(
        find_contamination(
            make_documents(spark, texts),
            items(spark, (10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM), (1, "éA-b")),
        )
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for _, row in sorted(findings.items())
    ] == [
        (16, 14, [9, 10], True),
        (14, 0, [], False),
        (280, 14, [9, 10], True),
        (281, 14, [9, 10], False),
        (5, 2, [1], True),
    ]
    assert findings[0].spans == [(1, 15)]


def test_benchmark_over_broadcast_limit_matches_reference(spark, as_if_large):
    rng = random.Random(1)

    def random_text(word_limit):
        return "".join(
            rng.choices(["a ", "B,", "c\n", "É ", "d_"], k=rng.randrange(word_limit))
        )

    texts = [random_text(60) for _ in range(80)]
    benchmark = [(item_id, random_text(9)) for item_id in range(12)]
    findings_df = find_contamination(
        make_documents(spark, texts),
        items(spark, *benchmark),
        4,
        max_broadcast_hashes=10,
    )
    expected = {
        doc_id: reference_contamination(text, benchmark, 4)
        for doc_id, text in enumerate(texts)
    }
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids)
        for doc_id, row in collect_by_id(findings_df).items()
    } == expected


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), F.lit(2)).cast("long")
    )
    findings = collect_by_id(
        find_contamination(
            make_documents(spark, [make_filler_text(100), BENCHMARK_ITEM]),
            items(spark, (1, BENCHMARK_ITEM)),
        )
    )
    assert (findings[0].n_hit, findings[1].n_hit) == (0, 14)


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    documents_df = make_documents(
        spark,
        [
            f"  Keep THIS: {BENCHMARK_ITEM}.\nAnd this; {BENCHMARK_ITEM}",
            "Clean,  text ",
            None,
            BENCHMARK_ITEM,
        ],
    )
    cleaned_df = remove_contaminated_spans(
        documents_df,
        find_contamination(documents_df, items(spark, (1, BENCHMARK_ITEM))),
    )
    assert [row.text for _, row in sorted(collect_by_id(cleaned_df).items())] == [
        "  Keep THIS: And this; ",
        "Clean,  text ",
        None,
        "",
    ]


def test_handles_edge_case_rows(spark, odd_documents):
    edge_case_items = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(10, lang="south")),
        (None, generate_text(11)),
        (3, None),
        (4, "?"),
    ]
    findings_df = find_contamination(
        odd_documents, with_conflicting_columns(items(spark, *edge_case_items))
    )
    contaminated = {
        row.doc_id: row.item_ids for row in findings_df.filter("contaminated").collect()
    }
    assert contaminated == {1: [1], 2: [1], 9: [2], None: []}
    assert findings_df.count() == odd_documents.count() - 1
    filtered_df = drop_contaminated(odd_documents, findings_df)
    assert (
        filtered_df.columns
        == remove_contaminated_spans(odd_documents, findings_df).columns
        == odd_documents.columns
    )
    assert filtered_df.count() == odd_documents.count() - 5


def test_handles_empty_input(spark, no_documents):
    assert (
        find_contamination(no_documents, items(spark, (1, BENCHMARK_ITEM))).count() == 0
    )
    assert collect_multiset(
        find_contamination(make_documents(spark, [BENCHMARK_ITEM]), items(spark)),
        "n_words",
        "n_hit",
    ) == {(14, 0): 1}


def test_sample_matches_sql_reference(spark, sample, sample_sql):
    columns, expected = sample_sql(sql.BENCHMARK_CONTAMINATION_SQL)
    assert (
        collect_multiset(jobs.benchmark_contamination(spark, sample), *columns)
        == expected
    )
    assert any(row[-1] for row in expected)
