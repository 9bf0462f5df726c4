"""Toxicity scoring with a string-kernel support vector machine (SVM) that is robust to obfuscated spellings.

A sentence's score is the maximum over its words, and a document's is the maximum over its sentences. The SVM
is trained by multiple-instance learning, with labelled sentences as bags of words (Andrews et al., 2002): no
word in a clean sentence may score high, and the most toxicity-associated word in a toxic one, its *witness*, must.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.llm.batches import (
    WordCache,
    TokenizedTexts,
    map_text_batches,
    sizes_to_offsets,
    run_starts,
    sorted_distinct,
    split_words,
)
from perfdelta.llm.corpus import sanitized_text
from perfdelta.llm.sampling import downsample_by_label, sample_by_byte_budget
from perfdelta.llm.string_kernel import NystromSvm, SubsequenceKernel
from perfdelta.operators.joins import broadcast_if_small
from perfdelta.sources.folders import materialize_table

SCORE_SCHEMA = "score double, worst_word string"

MIN_TOXIC_ASSOCIATION = 4
"""Minimum ratio of observed to expected frequency in toxic documents for a word to mark its sentence as toxic."""

LEAST_STANDING = 0.3
"""On average, the word's score must also exceed this fraction of the top score in the toxic documents containing it."""

STEM_LENGTHS = (4, 6)
MAX_WORD_LENGTH = 32
MIN_SPELLED_OUT_LETTERS = 3
"""Minimum number of consecutive single letters that are also treated as one word."""

_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_MINING_PASSES = 3
_FALSE_POSITIVE_COST = 4.0
_MAX_FALSE_NEGATIVE_COST = 60
_STEEPNESS = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    machine: NystromSvm

    @classmethod
    def fit(
        cls,
        sentences: pa.Array,
        is_toxic: np.ndarray,
        landmarks: int = 512,
        kernel: SubsequenceKernel = SubsequenceKernel(),
    ) -> "ToxicityModel":
        """Train on labelled sentences. If none is toxic, every text scores low.

        Clean words far outnumber witnesses, so each pass mines hard negatives using the previous model.
        Up to half of the landmarks are the most frequent witnesses, and the rest are the hardest negatives.
        Witnesses are augmented with variants that have a character inserted at each interior position.
        """
        words = extract_word_forms(sentences)
        vocabulary = words.vocabulary
        in_toxic = is_toxic[words.owners]
        witnesses = _argmax_per_text(
            words,
            _toxic_association_scores(_deduplicate_per_text(words), is_toxic)[
                words.ids
            ],
        )
        witness_counts = np.bincount(
            words.ids[witnesses[in_toxic[witnesses]]], minlength=len(vocabulary)
        )
        clean_counts = np.bincount(words.ids[~in_toxic], minlength=len(vocabulary))
        positives = _top_k_indices(witness_counts, landmarks)
        negatives = _top_k_indices(clean_counts, landmarks)
        false_negative_costs = np.minimum(
            witness_counts[positives], _MAX_FALSE_NEGATIVE_COST
        )
        augmented_words, augmented_costs = _augment_with_insertions(
            vocabulary.take(positives), false_negative_costs
        )

        svm = NystromSvm(kernel, vocabulary[:0], np.zeros(0), -1.0)
        hardness = (clean_counts > 0) * 1e-9
        for pass_index in range(_MINING_PASSES if len(positives) else 0):
            if pass_index:
                violations = (clean_counts > 0) * np.maximum(
                    svm.margins(vocabulary) + 1, 0
                )
                hardness = hardness / 4 + violations
                negatives = np.union1d(
                    negatives, _top_k_indices(violations, 2 * landmarks)
                )
            candidates = np.concatenate(
                [
                    positives[: landmarks // 2],
                    negatives[_top_k_indices(hardness[negatives], landmarks)],
                ]
            )
            svm = NystromSvm.fit(
                kernel,
                vocabulary.take(np.unique(candidates[:landmarks])),
                pa.concat_arrays([augmented_words, vocabulary.take(negatives)]),
                signs=np.repeat([1.0, -1.0], [len(augmented_words), len(negatives)]),
                costs=np.concatenate(
                    [augmented_costs, _FALSE_POSITIVE_COST * clean_counts[negatives]]
                ),
            )
        return cls(svm)

    @classmethod
    def from_documents(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        documents_per_class: int = 3000,
        bytes_per_class: int = 6 << 20,
    ) -> "ToxicityModel":
        """Train on the sentences of ``documents`` using document-level ``labels`` (doc_id, toxic).

        Samples about ``documents_per_class`` documents from each class, capped at ``bytes_per_class`` of
        distinct text per class. Rows with a null label, id or text do not contribute to training.
        """
        class_labels = labels.select(
            "doc_id", F.col("toxic").cast("boolean").alias("label")
        )
        sampled_labels = materialize_table(
            downsample_by_label(class_labels, documents_per_class)
        )
        labelled = documents.select("doc_id", sanitized_text()).join(
            broadcast_if_small(sampled_labels, sampled_labels.count()), "doc_id"
        )
        sample = sample_by_byte_budget(labelled, bytes_per_class).toArrow()
        sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
        return cls.fit(
            *label_sentences(
                sample["text"].to_pylist(), np.array(sample["label"].to_pylist(), bool)
            )
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``worst_word`` and a ``score`` from 0 to 1 for every row, including duplicates.

    The full text is scored and other columns are ignored. A score of 0.5 is the SVM's decision boundary.
    Text that is null or has no letters scores 0. Ties for ``worst_word`` go to the first word. Empty input
    produces empty output.
    """
    margin_cache = WordCache(lambda forms: pa.array(model.machine.margins(forms)))

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = extract_word_forms(texts)
        margins = margin_cache(words.vocabulary).to_numpy()[words.ids]
        max_positions = _argmax_per_text(words, margins)
        scores = np.zeros(len(texts))
        worst_word_ids = np.full(len(texts), -1)
        scores[words.owners[max_positions]] = 1 / (
            1 + np.exp(-_STEEPNESS * margins[max_positions])
        )
        worst_word_ids[words.owners[max_positions]] = words.ids[max_positions]
        return scores, words.vocabulary.take(
            pa.array(worst_word_ids, mask=worst_word_ids < 0)
        )

    return map_text_batches(
        documents.select("doc_id", "text"), score_batch, SCORE_SCHEMA
    )


def label_sentences(
    texts: list[str], is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return distinct sentences and their labels, inferred from document-level labels.

    Every sentence in a clean document is clean. A sentence in a toxic document is toxic if it contains a word
    associated with toxicity, unless words with a much stronger association explain the documents in which
    that word occurs. The remaining sentences cannot be labelled and are dropped.
    """
    sentence_to_doc: dict[str, int] = {}
    for doc_index in np.argsort(is_toxic, kind="stable").tolist():
        for sentence in _SENTENCE_END.split(texts[doc_index]):
            sentence_to_doc.setdefault(sentence, doc_index)
    sentences = pa.array(sentence_to_doc, pa.string())
    doc_indices = np.fromiter(sentence_to_doc.values(), np.int64)
    words = extract_word_forms(sentences)
    doc_words = _deduplicate_per_text(words._replace(owners=doc_indices[words.owners]))
    scores = _toxic_association_scores(doc_words, is_toxic)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_words.owners, scores[doc_words.ids])
    relative_excess = is_toxic[doc_words.owners] * (
        scores[doc_words.ids] / max_scores[doc_words.owners] - LEAST_STANDING
    )
    is_toxic_word = (scores >= MIN_TOXIC_ASSOCIATION) & (
        np.bincount(doc_words.ids, relative_excess, len(scores)) > 0
    )
    has_label = ~is_toxic[doc_indices]
    has_label[words.owners[is_toxic_word[words.ids]]] = True
    return sentences.filter(has_label), is_toxic[doc_indices][has_label]


def extract_word_forms(texts: pa.Array) -> TokenizedTexts:
    """Extract the lowercase, letters-only forms of each text's words.

    A word broken up by non-letters yields both its joined form and its parts. Runs of single letters also
    yield a joined form. Words longer than ``MAX_WORD_LENGTH`` are split into chunks.
    """
    tokens = split_words(pc.utf8_lower(texts))
    separated = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(tokens.vocabulary, r"[^\pL\pM]+", " ")
    )
    joined = pc.replace_substring(separated, " ", "")
    variants = pc.if_else(
        pc.equal(joined, separated),
        joined,
        pc.binary_join_element_wise(joined, separated, " "),
    )
    spelled_words, spelled_text_indices = _join_spelled_out_words(
        tokens._replace(vocabulary=joined)
    )

    forms = split_words(_split_long_words(pa.concat_arrays([variants, spelled_words])))
    counts = np.bincount(forms.owners, minlength=len(variants) + len(spelled_words))
    occurrences = np.concatenate(
        [tokens.ids, len(variants) + np.arange(len(spelled_words))]
    )
    id_lists = pa.LargeListArray.from_arrays(sizes_to_offsets(counts), forms.ids).take(
        occurrences
    )
    text_indices = np.repeat(
        np.concatenate([tokens.owners, spelled_text_indices]), counts[occurrences]
    )
    return TokenizedTexts(forms.vocabulary, id_lists.flatten().to_numpy(), text_indices)


def _join_spelled_out_words(words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    """Join runs of single letters into words and return them with their text indices."""
    positions = np.flatnonzero(
        (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.ids]
    )
    starts = run_starts(positions - np.arange(len(positions)) + words.owners[positions])
    runs = pa.ListArray.from_arrays(
        np.append(starts, len(positions)), words.vocabulary.take(words.ids[positions])
    )
    long_enough = runs.value_lengths().to_numpy() >= MIN_SPELLED_OUT_LETTERS
    return (
        pc.binary_join(runs.filter(long_enough), ""),
        words.owners[positions[starts[long_enough]]],
    )


def _split_long_words(variants: pa.Array) -> pa.Array:
    too_long = pc.greater(pc.binary_length(variants), MAX_WORD_LENGTH)
    chunked = pc.replace_substring_regex(
        variants.filter(too_long), rf"\S{{{MAX_WORD_LENGTH}}}", r"\0 "
    )
    return pc.replace_with_mask(variants, too_long, chunked)


def _augment_with_insertions(
    words: pa.Array, costs: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words and costs, plus variants with one ``*`` inserted that share about half of each word's cost."""
    cost_by_word = {}
    for word, cost in zip(words.to_pylist(), costs.tolist()):
        cost_by_word |= {word: cost} | {
            f"{word[:i]}*{word[i:]}": cost / 2 / len(word) for i in range(1, len(word))
        }
    return pa.array(cost_by_word, pa.string()), np.array(
        list(cost_by_word.values()), float
    )


def _deduplicate_per_text(words: TokenizedTexts) -> TokenizedTexts:
    vocab_size = max(len(words.vocabulary), 1)
    text_indices, ids = np.divmod(
        sorted_distinct(words.owners * vocab_size + words.ids), vocab_size
    )
    return TokenizedTexts(words.vocabulary, ids, text_indices)


def _toxic_association_scores(
    distinct_words: TokenizedTexts, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the highest toxic enrichment among each word and its stems. Stems pool rare inflections."""
    scores = _toxic_enrichment(distinct_words, is_toxic)
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            distinct_words.vocabulary, 0, stem_length
        ).dictionary_encode()
        stem_ids = stems.indices.to_numpy()
        distinct_stems = _deduplicate_per_text(
            TokenizedTexts(
                stems.dictionary, stem_ids[distinct_words.ids], distinct_words.owners
            )
        )
        scores = np.maximum(
            scores, _toxic_enrichment(distinct_stems, is_toxic)[stem_ids]
        )
    return scores


def _toxic_enrichment(
    distinct_words: TokenizedTexts, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the smoothed ratio of each word's document frequency in toxic texts to that expected from clean texts."""
    vocab_size = len(distinct_words.vocabulary)
    toxic_counts, clean_counts = (
        np.bincount(
            distinct_words.ids[mask[distinct_words.owners]], minlength=vocab_size
        )
        for mask in (is_toxic, ~is_toxic)
    )
    return (toxic_counts + 1) / (
        clean_counts * toxic_counts.sum() / max(clean_counts.sum(), 1) + 1
    )


def _argmax_per_text(words: TokenizedTexts, values: np.ndarray) -> np.ndarray:
    """Return the position of the first word with the maximum value in each text that has words."""
    max_values = np.full(words.owners.max(initial=0) + 1, -np.inf)
    np.maximum.at(max_values, words.owners, values)
    positions = np.flatnonzero(values == max_values[words.owners])
    return positions[np.unique(words.owners[positions], return_index=True)[1]]


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` positive values, largest first."""
    indices = np.argsort(-values, kind="stable")[:k]
    return indices[values[indices] > 0]
