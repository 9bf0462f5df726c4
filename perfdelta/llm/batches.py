"""Utilities for running NumPy and Arrow code over a partition's texts in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perfdelta.llm.corpus import sanitized_text

SLICE_BYTES = 2 << 20

ROW_BYTES = 512
"""Overhead added to each row's size, which bounds the row count of a slice when texts are very short."""


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges, each totaling less than ``limit`` excluding its first item."""
    bucket_ids = np.cumsum(sizes, dtype=np.int64) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with roughly ``target_bytes`` of data in ``column``. Oversized values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        for start, stop in split_ranges_by_size(sizes, target_bytes):
            yield batch.slice(start, stop - start)


def map_text_batches(
    df: DataFrame, batch_fn: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of non-null texts, replacing ``text`` with the output columns in ``schema_ddl``.

    Each task has its own copy of ``batch_fn``, so it can keep state between batches.
    """
    result_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches):
            for field, values in zip(
                arrow_schema, batch_fn(batch["text"].cast(pa.string())), strict=True
            ):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch.drop_columns("text")

    return df.withColumn("text", sanitized_text()).mapInArrow(
        process_partition, StructType([*df.drop("text").schema, *result_schema])
    )


class TokenizedTexts(NamedTuple):
    """Flattened words of a text batch. For each word, ``ids`` indexes ``vocabulary`` and ``owners`` the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, preserving text and word order."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    text_indices = word_lists.value_parent_indices().to_numpy()
    return TokenizedTexts(
        encoded.dictionary, word_ids[is_nonempty], text_indices[is_nonempty]
    )


class WordCache:
    """Per-word cache of ``compute_fn`` results that resets once it exceeds ``capacity`` words."""

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], capacity: int = 1_000_000
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing any cache misses. ``words`` must be distinct."""
        if self._words is None or len(self._words) > self._capacity:
            self._words, self._values = words, self._compute(words)
            return self._values
        # It is cheaper to build the hash table on the few requested words and probe it with the larger cache.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        return self._values.take(cache_indices)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a flat array into one binary value per entry in ``sizes``. Sizes are in elements, not bytes."""
    offsets = pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    ).cast(pa.binary())


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Equivalent to ``np.unique``, but several times faster on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
