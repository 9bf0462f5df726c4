import math
import zlib
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perfdelta.llm import jobs
from perfdelta.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from perfdelta.llm.packing_plan import best_fit_decreasing, fit_patterns, plan_sequences
from perfdelta.llm.tokenization import ID_TYPE
from tests.llm.support import make_documents, make_edge_case_rows, generate_text


def count_sequences(plan):
    return sum(count for _, count in plan)


def assert_valid_packing(chunks, documents, encode):
    """Assert that the chunks cover the documents exactly and are packed without gaps; return the sequence count."""
    expected = Counter()
    for doc_id, text in documents:
        token_ids = np.array([*encode(text), 0], ID_TYPE)
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected[doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)] += 1
    assert Counter(row[:5] for row in chunks) == expected
    sorted_chunks = sorted(chunks, key=lambda row: (row.sequence_id, row.offset))
    for expected_id, (sequence_id, rows) in enumerate(
        groupby(sorted_chunks, lambda row: row.sequence_id)
    ):
        num_tokens = 0
        for row in rows:
            assert row.offset == num_tokens
            num_tokens += row.length
        assert sequence_id == expected_id and num_tokens <= 2048
    return sorted_chunks[-1].sequence_id + 1


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=40))
def test_plan_assigns_each_chunk_exactly_once(counts):
    assigned_counts = [0] * (len(counts) + 1)
    for pattern, num_sequences in plan_sequences(np.array([0, *counts])):
        assert num_sequences > 0 and sum(
            length * num_chunks for length, num_chunks in pattern.items()
        ) <= len(counts)
        for length, num_chunks in pattern.items():
            assigned_counts[length] += num_chunks * num_sequences
    assert assigned_counts == [0, *counts]


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    patterns, pattern_counts = fit_patterns(histogram)
    assert patterns[pattern_counts.argmax()].tolist() == [4, 3, 3]
    assert (
        count_sequences(plan_sequences(histogram)),
        count_sequences(best_fit_decreasing(histogram.tolist())),
    ) == (600, 700)


def test_packs_ten_billion_chunks_with_minimal_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 0.9, 100_000).astype(int) % 2048 + 1
    )
    histogram = np.bincount(lengths, minlength=2049) * 100_000
    assert (
        count_sequences(plan_sequences(histogram))
        < 1.0005 * (histogram @ np.arange(2049)) / 2048
    )


def test_sequences_preserve_document_tokens(spark, vocabulary, plain_ids):
    texts = [generate_text(i, 1 + i % 9) for i in range(60)]
    tokens_by_doc = {}
    for row in assemble_sequences(
        pack_chunks(
            chunk_documents(make_documents(spark, texts), vocabulary, 0, 64), 64
        )
    ).collect():
        token_ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        assert len(token_ids) <= 64
        tokens_by_doc |= {
            doc_id: token_ids[slice(*span)]
            for doc_id, span in zip(row.doc_ids, pairwise([*row.offsets, None]))
        }
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in enumerate(texts)
    }


def test_splits_only_documents_exceeding_sequence_length(spark):
    chunks_df = jobs.pack_documents(
        spark, {"documents": make_documents(spark, ["a " * 2047, "a " * 2048])}
    )
    assert sorted(row[:4] for row in chunks_df.collect()) == [
        (0, 0, 0, 2048),
        (1, 0, 0, 2048),
        (1, 1, 2048, 1),
    ]


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_handles_edge_case_rows(spark, odd_documents, plain_ids):
    chunks = jobs.pack_documents(spark, {"documents": odd_documents}).collect()
    assert_valid_packing(chunks, [row[:2] for row in make_edge_case_rows()], plain_ids)


def test_handles_empty_input(spark, no_documents):
    assert jobs.pack_documents(spark, {"documents": no_documents}).count() == 0


def test_sample_sequence_count_is_near_lower_bound(spark, sample, plain_ids):
    chunks = jobs.pack_documents(spark, sample).collect()
    documents = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        assert_valid_packing(chunks, documents, plain_ids)
        <= math.ceil(sum(row.length for row in chunks) / 2048) + 2
    )
