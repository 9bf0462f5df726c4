import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from perfdelta.llm import jobs, rans
from perfdelta.llm.token_files import read_token_files, write_token_files
from perfdelta.llm.tokenization import ID_TYPE, Vocabulary, tokenize
from tests.llm.support import (
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_TEXTS = [
    "It's  ΟΔΟΣ é ́x y\x1cz\x85",
    "a<|endoftext|>b <|startoftext|>",
    "\n\n 12.5%\t😀 ",
    "",
    None,
]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, ID_TYPE).tolist()


@settings(deadline=None, max_examples=25)
@given(
    st.sampled_from([1, 31, 33, 5000, rans.BLOCK_SYMBOLS, 2 * rans.BLOCK_SYMBOLS + 1]),
    st.integers(1, 70_000),
)
def test_rans_round_trip(num_symbols, alphabet_size):
    symbols = (
        np.random.default_rng(alphabet_size).zipf(1.3, num_symbols) % alphabet_size
    )
    frequencies = rans.scale_counts(np.bincount(symbols))
    assert np.array_equal(
        rans.decode(rans.encode(symbols, frequencies), frequencies), symbols
    )


@pytest.fixture(scope="module")
def encoded():
    symbols = np.random.default_rng(0).zipf(1.2, 4 * rans.BLOCK_SYMBOLS) % 5000
    frequencies = rans.scale_counts(np.bincount(symbols))
    return symbols, frequencies, rans.encode(symbols, frequencies)


def test_encoded_size_is_near_entropy_bound(encoded):
    symbols, _, blocks = encoded
    entropy_bytes = -np.log2(np.bincount(symbols)[symbols] / len(symbols)).sum() / 8
    assert blocks.words.nbytes + blocks.checkpoints.nbytes < 1.015 * entropy_bytes


def test_corruption_is_detected_and_isolated_to_one_block(encoded):
    symbols, frequencies, blocks = encoded
    # Flip one bit in the first block to simulate corruption.
    corrupted_words = blocks.words.copy()
    corrupted_words[100] ^= 1
    with pytest.raises(rans.CorruptBlockError):
        rans.decode(
            rans.EncodedBlocks(blocks.checkpoints, corrupted_words), frequencies
        )
    third_block = rans.decode(
        rans.EncodedBlocks(blocks.checkpoints[2:3], corrupted_words), frequencies
    )
    assert np.array_equal(
        third_block, symbols[2 * rans.BLOCK_SYMBOLS : 3 * rans.BLOCK_SYMBOLS]
    )


def test_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="missing"):
        rans.encode(np.array([1]), rans.scale_counts(np.array([3, 0, 2])))


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(spark, name, wordwise):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    vocabulary = Vocabulary.load(path)
    tokenizer = Tokenizer.from_file(path)
    assert vocabulary.wordwise == wordwise
    tokenized_rows = collect_by_id(
        tokenize(make_documents(spark, EDGE_CASE_TEXTS).coalesce(1), vocabulary, 2)
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert unpack_token_ids(tokenized_rows[doc_id].ids) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_edge_case_rows_round_trip_in_order(
    spark, odd_documents, vocabulary, plain_ids, target
):
    write_token_files(odd_documents, target, vocabulary, 70_000)
    expected = [
        (doc_id, [*plain_ids(text), 70_000])
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            np.array(row[1], ID_TYPE).tobytes(),
        )
    )
    actual = read_token_files(spark, target).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == expected
    assert [row.start for row in actual] == list(
        accumulate((len(token_ids) for _, token_ids in expected[:-1]), initial=0)
    )


def test_doc_id_range_read_matches_full_scan(spark, vocabulary, target):
    rows = [(2 * i, generate_text(i, 4000)) for i in reversed(range(64))]
    write_token_files(make_documents(spark, rows), target, vocabulary, 2)
    all_rows = collect_by_id(read_token_files(spark, target))
    assert collect_by_id(read_token_files(spark, target, (11, 40))) == {
        doc_id: all_rows[doc_id] for doc_id in range(12, 41, 2)
    }
    assert read_token_files(spark, target, (3, 3)).count() == 0


def test_handles_empty_input(spark, no_documents):
    assert jobs.encode_token_files(spark, {"documents": no_documents}).count() == 0


def test_sample_matches_reference_tokenizer(spark, sample, plain_ids):
    expected, start = {}, 0
    for doc_id, row in sorted(
        collect_by_id(spark.read.parquet(f"{sample}/documents.parquet")).items()
    ):
        token_ids = np.array([*plain_ids(row.text), 2], ID_TYPE)
        expected[doc_id] = (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        start += len(token_ids)
    assert collect_by_id(jobs.encode_token_files(spark, sample)) == expected
