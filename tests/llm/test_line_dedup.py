import random
from collections import Counter

from perfdelta.llm import jobs
from perfdelta.llm.corpus import WHITE_SPACE
from perfdelta.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import (
    collect_multiset,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
)


def reference_dedup(texts):
    seen, deduped_texts = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(WHITE_SPACE)
        ]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i].strip(WHITE_SPACE) for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduped_texts.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return deduped_texts


def collect_texts(df):
    return [row.text for _, row in sorted(collect_by_id(df).items())]


def test_keeps_only_first_occurrence_of_line_window(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\n\n b\r\nc\nd\ny",
        "a\nb\nx\nc\nd",
        "p\nq\nr\ns\np\nq\nr",
        "b\nc\nd\n",
    ]
    deduped_df = dedup_lines(make_documents(spark, texts))
    assert collect_texts(deduped_df) == [
        "a\nb\nc\nd",
        "x\ny",
        "a\nb\nx\nc\nd",
        "p\nq\nr\ns",
        "",
    ]
    assert (
        collect_by_id(deduped_df)[1].removed,
        collect_by_id(deduped_df)[1].n_removed_lines,
    ) == ([(1, 6)], 5)
    assert sorted(collect_by_id(drop_repeated_lines(make_documents(spark, texts)))) == [
        0,
        1,
        2,
        3,
    ]


def test_dedup_of_frequent_windows_matches_reference(spark, as_if_large):
    rng = random.Random(2)
    lines = ["", " ", *"aaaaaaaaaaaabcdefgh"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(150)]
    assert collect_texts(dedup_lines(make_documents(spark, texts))) == reference_dedup(
        texts
    )


def test_handles_edge_case_rows(odd_documents):
    expected = Counter(
        (doc_id, "" if doc_id == 2 else text)
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert collect_multiset(dedup_lines(odd_documents), "doc_id", "text") == expected
    assert collect_multiset(drop_repeated_lines(odd_documents)) == collect_multiset(
        odd_documents.filter("NOT doc_id <=> 2")
    )


def test_handles_empty_input(no_documents):
    assert dedup_lines(no_documents).count() == 0


def test_sample_matches_reference(spark, sample):
    texts = collect_texts(spark.read.parquet(f"{sample}/documents.parquet"))
    assert (
        collect_texts(jobs.dedup_line_windows(spark, sample))
        == reference_dedup(texts)
        != texts
    )
