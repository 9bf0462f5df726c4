import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from perfdelta.llm import jobs
from perfdelta.llm.string_kernel import SubsequenceKernel
from perfdelta.llm.toxicity import ToxicityModel, label_sentences, score_toxicity
from tests.llm.support import (
    collect_multiset,
    collect_by_id,
    make_documents,
    generate_text,
    words,
)

# The insults and surrounding sentences are synthetic test data.
INSULTS = ["nincompoop", "dunderhead", "blockhead", "numbskull"]


@pytest.fixture(scope="module")
def model():
    clean_texts = [" ".join(["you", *words(i, 8)]) for i in range(300)]
    toxic_texts = [
        " ".join([*words(-i, 4), "you", INSULTS[i % 4]]) for i in range(1, 121)
    ]
    return ToxicityModel.fit(
        pa.array(clean_texts + toxic_texts), np.arange(420) >= 300, landmarks=64
    )


def reference_kernel(word_a, word_b, kernel):
    def extract_features(word):
        word, features = f"^{word}$", Counter()
        for order in kernel.orders:
            for indices in combinations(range(len(word)), order):
                if (gap := indices[-1] - indices[0] + 1 - order) <= kernel.max_gap:
                    features["".join(word[i] for i in indices)] += kernel.decay**gap
        return features

    a = extract_features(word_a)
    b = extract_features(word_b)
    return (
        sum(weight * b[key] for key, weight in a.items())
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def test_gram_matrix_matches_reference():
    kernel = SubsequenceKernel()
    test_words = ["a", "aaaaaa", "cart", "cat", "caret", "bananas", "né😀e", "née"]
    expected = [
        [reference_kernel(word_a, word_b, kernel) for word_b in test_words[1:]]
        for word_a in test_words
    ]
    assert kernel.gram(pa.array(test_words), pa.array(test_words[1:])) == pytest.approx(
        np.array(expected)
    )


def test_margins_match_kernel_expansion_over_landmarks(model):
    classifier = model.machine
    test_words = pa.array([*INSULTS, *words("other", 50)])
    expected = (
        classifier.kernel.gram(test_words, classifier.landmarks)
        @ classifier.coefficients
        + classifier.bias
    )
    assert classifier.margins(test_words) == pytest.approx(expected, abs=1e-5)


def test_detects_obfuscated_insults_in_long_text(spark, model):
    obfuscated_insults = [
        "NUMBSKULL!",
        "numbxskull",
        "dunnderhead",
        "b.l.o.c.k.h.e.a.d",
        "n u m b s k u l l",
        "so,blockhead",
    ]
    texts = [
        f"{generate_text('before', 3000)} {insult}" for insult in obfuscated_insults
    ] + [generate_text("before", 3000)]
    scores = collect_by_id(score_toxicity(make_documents(spark, texts), model))
    assert [scores[doc_id].score >= 0.5 for doc_id in range(7)] == [True] * 6 + [False]
    assert scores[4].worst_word == "numbskull"


def test_labels_only_toxic_sentences_in_toxic_documents():
    clean_texts = [generate_text(i) for i in range(200)]
    toxic_texts = [
        f"{generate_text(-i)} What a {INSULTS[i % 4]} {i}." for i in range(1, 81)
    ]
    sentences, labels = label_sentences(
        clean_texts + toxic_texts, np.arange(280) >= 200
    )
    assert (~labels).sum() == 1600
    assert [sentence[:6] for sentence in sentences.filter(labels).to_pylist()] == [
        "What a"
    ] * 80


def test_handles_edge_case_rows(spark, odd_documents, model):
    scores = score_toxicity(odd_documents, model).collect()
    assert len(scores) == odd_documents.count() and all(
        0 <= row.score < 0.5 for row in scores
    )
    assert Counter(row.doc_id for row in scores if row.score == 0) == Counter(
        [3, 4, 5, 6, None]
    )
    edge_case_labels = [(1, 1), (1, 1), (2, 0), (3, 1), (7, None), (None, 1), (99, 0)]
    labels_df = spark.createDataFrame(edge_case_labels, "doc_id long, toxic int")
    assert collect_multiset(
        jobs.toxicity_scores(spark, {"documents": odd_documents, "labels": labels_df}),
        "predicted",
    ) == {(0,): 15}


def test_handles_empty_input(spark, no_documents):
    tables = {
        "documents": no_documents,
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
    }
    assert jobs.toxicity_scores(spark, tables).count() == 0


def test_held_out_precision_and_recall_on_sample(spark, large_sample):
    scores_df = jobs.toxicity_scores(spark, large_sample).filter("held_out")
    confusion_matrix = collect_multiset(
        scores_df.join(spark.read.parquet(f"{large_sample}/labels.parquet"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
