"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a labelled reference text, its *exemplar*, stored as a suffix automaton. A document is
parsed greedily into the longest *phrases* that occur in an exemplar. Phrases per byte times the logarithm of
the exemplar's length estimates the cross-entropy, and the language with the lowest estimate is predicted.
Texts are parsed in full, as vectorized batches of 512-byte passages.
"""

from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.llm.batches import flatten_bytes, map_text_batches, sizes_to_offsets
from perfdelta.llm.corpus import sanitized_text
from perfdelta.llm.sampling import downsample_by_label, sample_by_byte_budget
from perfdelta.llm.suffix_automaton import EDGE, PADDING, build_automaton, count_phrases
from perfdelta.sources.folders import materialize_table

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"

PASSAGE_BYTES = 512
MIN_SCORE = 0.3

MAX_MODEL_BYTES = 256 << 20
MAX_EXEMPLAR_BYTES = 1 << 20

_SPACE = ord(" ")
_BYTE_TO_SYMBOL = np.array(
    [
        byte if byte > 127 or chr(byte) in ascii_lowercase else _SPACE
        for byte in range(256)
    ],
    np.uint8,
)
_TRAINING_PASSAGE_PATTERN = r"(?s).{1,100}\S{0,30}"


@dataclass(frozen=True)
class LanguageModel:
    """The name, exemplar length and suffix automaton of each language, in alphabetical order."""

    languages: list[str]
    exemplar_lengths: np.ndarray
    automata: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        documents_per_language: int = 1000,
        exemplar_bytes: int = 1 << 16,
    ) -> "LanguageModel":
        """Train a model on ``text`` and ``lang``, skipping rows that are missing either of them or an id.

        Each exemplar contains at most ``exemplar_bytes`` of distinct short passages, sampled from about
        ``documents_per_language`` documents, so that neither duplicates nor one long text can dominate it.
        """
        if exemplar_bytes > MAX_EXEMPLAR_BYTES:
            raise ValueError(f"an exemplar holds at most {MAX_EXEMPLAR_BYTES} bytes")
        labelled = documents.select(
            "doc_id", F.col("lang").cast("string").alias("label"), sanitized_text()
        )
        passage = F.explode(
            F.regexp_extract_all("text", F.lit(_TRAINING_PASSAGE_PATTERN), 0)
        ).alias("text")
        passages = (
            downsample_by_label(labelled, documents_per_language)
            .select("label", passage)
            .filter(F.col("text").rlike(r"\p{L}"))
        )
        exemplars = sample_by_byte_budget(passages, exemplar_bytes).groupBy("label")
        serialized_automata = materialize_table(
            exemplars.applyInArrow(
                _build_language_automaton, "label string, length long, edges binary"
            )
        )
        if (
            serialized_automata.agg(F.sum(F.length("edges"))).first()[0] or 0
        ) > MAX_MODEL_BYTES:
            raise ValueError(
                "the automata are too large to send to every task; lower exemplar_bytes"
            )
        rows = sorted(serialized_automata.collect())
        automata = [np.frombuffer(row.edges, EDGE) for row in rows]
        return cls(
            [row.label for row in rows],
            np.array([row.length for row in rows]),
            automata,
        )

    def classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return the ``PREDICTION_SCHEMA`` columns for non-null texts.

        The score is the best language's softmax probability, where each extra phrase divides the odds by e
        squared, times the fraction of bytes that extend a phrase. It is low for both ambiguous texts and
        unknown scripts.
        """
        if not self.languages:
            return (
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            )
        symbols, lengths = normalise(texts)
        passages, text_indices = _split_passages(symbols, lengths)
        phrase_counts = np.array(
            [
                np.bincount(text_indices, count_phrases(edges, passages), len(texts))
                for edges in self.automata
            ]
        )
        bits_per_phrase = np.log2(self.exemplar_lengths)[:, None]
        bits = phrase_counts * bits_per_phrase
        best_indices = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        confidence = 1 / np.exp(2 * (min_bits - bits) / bits_per_phrase.mean()).sum(
            axis=0
        )
        coverage = 1 - phrase_counts[best_indices, np.arange(len(texts))] / lengths
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        labels = pc.if_else(
            has_letter, pa.array(self.languages).take(best_indices), UNDETERMINED
        )
        return (
            labels,
            has_letter * confidence * coverage,
            pa.array(min_bits / lengths, mask=~has_letter),
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``PREDICTION_SCHEMA`` columns for every row, including duplicates.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the model has
    no languages. Ties are broken alphabetically. Predictions depend only on the text, which is never
    truncated. Other columns are ignored, and empty input gives empty output.
    """
    return map_text_batches(
        documents.select("doc_id", "text"), model.classify, PREDICTION_SCHEMA
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows scoring at least ``min_score`` in one of ``languages`` (default: any known)."""
    predictions = map_text_batches(
        documents.select(F.struct("*").alias("row"), "text"),
        model.classify,
        PREDICTION_SCHEMA,
    )
    is_target_language = F.col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    return predictions.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select("row.*")


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the normalised texts and the length of each.

    Each text is lowercased and padded with a space on both sides. Every run of non-letter ASCII characters
    collapses to one space.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    symbols = _BYTE_TO_SYMBOL.take(data)
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    return symbols[keep_mask], np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)


def _split_passages(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded matrix with one column per passage, and the index of each passage's text."""
    passage_counts = -(-lengths // PASSAGE_BYTES)
    text_indices = np.repeat(np.arange(len(lengths)), passage_counts)
    remaining_bytes = (
        lengths[text_indices]
        - (
            np.arange(len(text_indices))
            - sizes_to_offsets(passage_counts)[text_indices]
        )
        * PASSAGE_BYTES
    )
    passages = np.full((len(text_indices), PASSAGE_BYTES), PADDING, np.uint8)
    passages[np.arange(PASSAGE_BYTES) < remaining_bytes[:, None]] = symbols
    return np.ascontiguousarray(passages.T), text_indices


def _build_language_automaton(passages: pa.Table) -> pa.Table:
    exemplar, _ = normalise(pa.array([" ".join(sorted(passages["text"].to_pylist()))]))
    edges = build_automaton(exemplar.tobytes())
    return pa.table(
        {
            "label": passages["label"][:1],
            "length": [len(exemplar)],
            "edges": [edges.tobytes()],
        }
    )
