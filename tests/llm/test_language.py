from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perfdelta.llm import jobs
from perfdelta.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    normalise,
)
from perfdelta.llm.suffix_automaton import build_automaton, count_phrases
from tests.llm.support import SYLLABLES, collect_multiset, make_documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(f"train{doc_id}", 200, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [
        (100, None, "silent"),
        (101, "123", "digits"),
        (102, "unlabelled", None),
        (None, "no id", "lost"),
    ]
    return LanguageModel.fit(make_documents(spark, rows))


def reference_phrases(exemplar, text):
    num_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in exemplar:
            length += 1
        num_phrases, text = num_phrases + 1, text[length:]
    return num_phrases


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=60))
def test_automaton_phrase_count_matches_substring_search(exemplar, text):
    padded_symbols = np.frombuffer(text.encode().ljust(64, b"\0"), np.uint8)[:, None]
    assert count_phrases(
        build_automaton(exemplar.encode()), padded_symbols
    ).tolist() == [reference_phrases(exemplar, text)]


def test_normalise_returns_expected_symbols_and_lengths():
    symbols, lengths = normalise(pa.array(["Été, 12 OK!", "", "a"]))
    assert (symbols.tobytes().decode(), lengths.tolist()) == (
        " été ok " + " " + " a ",
        [10, 1, 3],
    )


def test_classifies_unseen_documents_using_full_text(model):
    assert model.languages == ["east", "north", "south"]
    texts = [generate_text("test", 6, lang).upper() for lang in model.languages] + [
        generate_text(1, 500) + generate_text(1, 2000, "south")
    ]
    predicted_langs, scores, _ = model.classify(pa.array(texts))
    assert predicted_langs.to_pylist() == [*model.languages, "south"]
    assert (scores > 0.6).all()
    assert [model.classify(pa.array([text]))[1][0] for text in texts] == scores.tolist()


def test_tie_resolves_to_first_language():
    tied_model = LanguageModel(
        ["a", "b"], np.array([9, 9]), [build_automaton(b" the end ")] * 2
    )
    predicted_langs, scores, _ = tied_model.classify(pa.array(["the end"]))
    assert predicted_langs.to_pylist() == ["a"] and scores[0] < 0.5


def test_filters_out_unknown_scripts_and_unselected_languages(spark, model):
    documents_df = make_documents(
        spark,
        [
            generate_text(1),
            generate_text(2, lang="east"),
            "これは知らない言語の文章です" * 9,
        ],
    )
    assert collect_multiset(filter_by_language(documents_df, model), "doc_id") == {
        (0,): 1,
        (1,): 1,
    }
    assert collect_multiset(
        filter_by_language(documents_df, model, languages=["east"]), "doc_id"
    ) == {(1,): 1}


def test_handles_edge_case_rows(odd_documents, model):
    predictions = identify_languages(odd_documents, model).collect()
    assert len(predictions) == odd_documents.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert Counter(
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ) == Counter((doc_id, 0) for doc_id in (3, 4, 5, 6, None))
    filtered_rows = collect_multiset(filter_by_language(odd_documents, model))
    assert (
        collect_multiset(odd_documents.filter("doc_id IN (1, 2, 7, 9)"))
        < filtered_rows
        < collect_multiset(odd_documents)
    )


def test_empty_training_set_predicts_undetermined(spark, no_documents):
    empty_model = LanguageModel.fit(no_documents)
    assert identify_languages(no_documents, empty_model).count() == 0
    assert collect_multiset(
        identify_languages(make_documents(spark, ["text"]), empty_model)
    ) == {(0, "und", 0, None): 1}


def test_held_out_accuracy_on_sample(spark, sample):
    predictions_df = jobs.language_predictions(spark, sample).filter("held_out")
    labelled_df = predictions_df.join(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id"
    )
    match_counts = collect_multiset(labelled_df.selectExpr("lang = lang_pred"))
    assert match_counts[True,] >= 0.99 * match_counts.total() > 200
