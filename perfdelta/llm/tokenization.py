"""Tokenize text into token ids with a pretrained tokenizer from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perfdelta.llm.batches import (
    WordCache,
    TokenizedTexts,
    to_binary_array,
    map_text_batches,
    split_words,
)
from perfdelta.llm.corpus import WHITE_SPACE

DEFAULT_VOCABULARY = "word_bpe_49k.json"

ID_TYPE = np.dtype("<u4")
"""Default dtype of the token ids packed into a binary ``ids`` column."""

_ID_LISTS = pa.large_list(pa.uint32())
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = '!"#$%&()*,.:;?'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+$"
_PROBE_TEXTS = [
    *(
        sep.join(["", "It's", "12", "of", "the", "naïve", "(tests).", "語", "", ""])
        for sep in WHITE_SPACE
    ),
    *(f"{letter} {letter}or{letter}" for letter in _LETTERS),
    *(f"Word{mark} word{mark}{_PUNCTUATION}" for mark in _PUNCTUATION),
]


class TextEncoder:
    """Encodes each text as a list of token ids by running the full tokenizer pipeline."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    @property
    def size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def __call__(self, texts: pa.Array) -> pa.Array:
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(id_lists, _ID_LISTS)


class WordEncoder(TextEncoder):
    """A much faster, equivalent encoder for case-insensitive tokenizers that split on whitespace and punctuation.

    Each distinct word is tokenized once and cached. A *plain* word (Latin-1 letters only) is split from its
    trailing punctuation and passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._known = WordCache(self._encode_new)
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        stems = pc.ascii_rtrim(words.vocabulary, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words.vocabulary, _LETTERS)
        separated = pc.binary_join_element_wise(pc.utf8_lower(stems), suffixes, " ")
        parts = split_words(
            pc.if_else(
                pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN),
                separated,
                words.vocabulary,
            )
        )
        ids_per_word = _concat_ids_per_text(
            parts, self._known(parts.vocabulary), len(words.vocabulary)
        )
        return _concat_ids_per_text(words, ids_per_word, len(texts))

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        normalized = "\n".join(
            words.filter(is_plain).to_numpy(zero_copy_only=False)
        ).translate(self._spelling)
        tokenize_word = self._tokenizer.model.tokenize
        plain_ids = [
            [token.id for token in tokenize_word(word)]
            for word in normalized.splitlines()
        ]
        id_lists = pa.concat_arrays(
            [pa.array(plain_ids, _ID_LISTS), super().__call__(words.filter(~is_plain))]
        )
        return id_lists.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer. It is shipped with the job, so executors do not need a copy of the file."""

    definition: str
    size: int
    wordwise: bool
    """Whether :class:`WordEncoder` matches the full tokenizer on probe texts covering all its assumptions."""

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a tokenizer file; by default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        text_encoder = TextEncoder(definition)
        probes = pa.array(_PROBE_TEXTS)
        return cls(
            definition,
            text_encoder.size,
            WordEncoder(definition)(probes).equals(text_encoder(probes)),
        )


def tokenize(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and binary ``ids`` terminated by ``eos_id``.

    Null text is treated as empty. No other special tokens are added.
    """
    encoder_cls = WordEncoder if vocabulary.wordwise else TextEncoder
    # Each Python worker reuses its copy of a broadcast variable across tasks, so the word cache persists too.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )

    def encode_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = encoder_cls(
                worker_state.value["definition"]
            )
        id_lists = worker_state.value["encoder"](texts)
        counts = id_lists.value_lengths().to_numpy()
        ids_with_eos = np.insert(
            id_lists.flatten().to_numpy().astype(id_type), np.cumsum(counts), eos_id
        )
        return counts + 1, to_binary_array(ids_with_eos, counts + 1)

    return map_text_batches(
        documents.select(F.col("doc_id").cast("long"), "text"),
        encode_batch,
        "n_tokens long, ids binary",
    )


def _concat_ids_per_text(
    words: TokenizedTexts, id_lists: pa.Array, num_texts: int
) -> pa.Array:
    """Concatenate the token ids of each text's words into one list per text."""
    ids_per_word = id_lists.take(words.ids)
    text_offsets = np.searchsorted(words.owners, np.arange(num_texts + 1))
    return pa.LargeListArray.from_arrays(
        ids_per_word.offsets.take(text_offsets), ids_per_word.values
    )
