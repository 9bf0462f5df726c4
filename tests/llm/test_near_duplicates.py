import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from perfdelta.llm import jobs, near_duplicates
from perfdelta.llm.minhash import MinHash
from perfdelta.llm.near_duplicates import (
    NODE_BYTES,
    drop_near_duplicates,
    find_near_duplicates,
    merge_similar_sets,
    build_star_edges,
)
from tests.llm.support import (
    collect_multiset,
    collect_by_id,
    make_documents,
    reference_components,
)


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def collect_components(df):
    return {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_id(df).items()
    }


@pytest.mark.parametrize("length", [9, 40, 3000])
def test_signatures_estimate_jaccard_similarity(length):
    minhash, estimates = MinHash(shingle_words=1), []
    for start in range(0, 100 * length, 2 * length):
        texts = pa.array(
            [
                make_numbered_words(start, start + length),
                make_numbered_words(start + length // 3, start + length),
            ]
        )
        signature_a, signature_b = minhash.signatures(minhash.shingle_sets(texts))
        assert signature_a.all()
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(1 - length // 3 / length, abs=0.02)


def test_shared_buckets_produce_one_edge_per_node(spark):
    nodes_df = spark.range(500).selectExpr(
        "id AS node", "1 AS weight", "array(-1L, -2L, id) AS buckets"
    )
    assert collect_multiset(build_star_edges(nodes_df), "hub", "node") == Counter(
        (0, node) for node in range(500)
    )


def test_merges_similar_sets_that_do_not_match_first_hub():
    shingle_sets = [
        np.arange(0, 10),
        np.arange(5, 25),
        np.arange(6, 25),
        np.arange(9, 25),
    ]
    assert merge_similar_sets(
        shingle_sets, np.arange(4), range(4), Fraction(5, 6)
    ).tolist() == [0, 1, 1, 1]


def test_find_near_duplicates_returns_expected_components(spark):
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 89),
        make_numbered_words(200, 304),
        make_numbered_words(200, 288),
        "Few\tWORDS é",
        "few words é",
    ]
    components_df = find_near_duplicates(
        make_documents(spark, [*texts, "few words É", "", ""]), MinHash(0.85)
    )
    expected = [
        (100, 0),
        (85, 0),
        (100, 2),
        (84, 3),
        (1, 4),
        (1, 4),
        (1, 6),
        (0, 7),
        (0, 8),
    ]
    assert collect_components(components_df) == dict(enumerate(expected))


@pytest.fixture
def one_bucket():
    """Return a MinHash that puts all texts in the same LSH buckets (worst-case skew)."""

    class ConstantMinHash(MinHash):
        def signatures(self, shingle_sets):
            return np.ones((len(shingle_sets), self.bands * self.band_rows), np.uint64)

    return ConstantMinHash()


def test_boilerplate_bucket_reassigns_only_linkable_nodes(
    spark, one_bucket, monkeypatch
):
    texts = [
        f"{make_numbered_words(0, 70)} {make_numbered_words(100 * n, 100 * n + 30)}"
        for n in range(1, 61)
    ]
    texts += [f"{text} more" for text in texts[10:16]]
    original_fn = near_duplicates._second_seats
    captured_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "_second_seats",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    components_df = find_near_duplicates(
        make_documents(spark, texts), one_bucket, lane_bytes=8 * NODE_BYTES
    )
    assert collect_components(components_df) == reference_components(
        dict(enumerate(texts)), 80
    )
    assert {row.node for row in captured_dfs[0].collect()} <= {
        *range(10, 16),
        *range(60, 66),
    }


def test_splitting_skewed_bucket_preserves_components(spark, one_bucket):
    rng = random.Random(3)
    chain = [make_numbered_words(5 * step, 5 * step + 60) for step in range(25)]
    pairs = [
        make_numbered_words(start, start + length)
        for start in range(1000, 2500, 100)
        for length in (50, 52)
    ]
    texts = rng.sample(chain + pairs + [make_numbered_words(5000, 5050)] * 30, 85)
    components_df = find_near_duplicates(
        make_documents(spark, texts), one_bucket, lane_bytes=8 * NODE_BYTES
    )
    assert collect_components(components_df) == reference_components(
        dict(enumerate(texts)), 80
    )


def test_handles_edge_case_rows(odd_documents):
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert collect_multiset(deduped_df) == collect_multiset(
        odd_documents.filter("NOT doc_id <=> 2").distinct()
    )


def test_handles_empty_input(no_documents):
    assert find_near_duplicates(no_documents).count() == 0


def test_sample_matches_all_pairs_reference(spark, sample):
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_components(
        jobs.near_duplicate_groups(spark, sample)
    ) == reference_components(texts, 85)
