"""Shingle sets and their one-permutation MinHash signatures with optimal densification (Shrivastava, 2017)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from perfdelta.llm.batches import (
    mix64,
    sizes_to_offsets,
    run_starts,
    sorted_distinct,
    split_words,
)

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<bigint>"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and hashing for near-duplicate detection.

    Two texts are near duplicates if their shingle sets have a Jaccard similarity of at least ``threshold``.
    Signatures have enough bands of ``band_rows`` bins that a pair exactly at the threshold shares no band
    with probability at most ``miss_rate``. This false negative rate falls steeply for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate))
            if band_miss_rate > 0
            else 1
        )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        padded = np.zeros(len(words.ids) + padding * len(texts), np.uint64)
        padded[np.arange(len(words.ids)) + padding * words.owners] = word_hashes[
            words.ids
        ]
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            shingles = (
                shingles * _ODD_MULTIPLIER + padded[offset : offset + len(shingles)]
            )
        shingles, n_words = mix64(shingles), np.bincount(
            words.owners, minlength=len(texts)
        )
        sizes = np.maximum(n_words - padding, n_words > 0)
        return [
            sorted_distinct(shingles[start : start + size])
            for start, size in zip(sizes_to_offsets(n_words + padding), sizes)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: the minimum hash in each equal-width bin of the hash range.

        Empty bins are densified by probing other bins and copying the first one that contains a shingle.
        Each bin has its own pseudorandom probe order, which is the same for all sets.
        """
        n_bins = self.bands * self.band_rows
        sizes = np.array([len(hashes) for hashes in sets])
        hashes = np.concatenate(sets)
        flat_indices = np.repeat(np.arange(len(sets)) * n_bins, sizes) + (
            (hashes >> 32) * n_bins >> 32
        ).astype(np.int64)
        min_positions = run_starts(flat_indices)
        min_hashes = np.zeros(len(sets) * n_bins, np.uint64)
        is_filled = np.zeros(len(sets) * n_bins, bool)
        (
            min_hashes[flat_indices[min_positions]],
            is_filled[flat_indices[min_positions]],
        ) = (hashes[min_positions], True)

        empty_indices = np.flatnonzero(~is_filled & np.repeat(sizes > 0, n_bins))
        bin_ids = empty_indices % n_bins
        for attempt in count(1):
            if len(empty_indices) == 0:
                return min_hashes.reshape(-1, n_bins)
            probes = (mix64(np.arange(n_bins) + attempt * n_bins) % n_bins).astype(
                np.int64
            )
            source_indices = empty_indices - bin_ids + probes[bin_ids]
            found = is_filled[source_indices]
            min_hashes[empty_indices[found]] = min_hashes[source_indices[found]]
            empty_indices = empty_indices[~found]
            bin_ids = bin_ids[~found]

    def sketch(self, texts: pa.Array) -> tuple[list[int], list[bytes], pa.Array]:
        """Return the ``SKETCH_SCHEMA`` columns: shingle count, 128-bit set digest, and one LSH bucket per band."""
        sets = self.shingle_sets(texts)
        banded_signatures = self.signatures(sets).reshape(
            len(sets), self.bands, self.band_rows
        )
        buckets = mix64(np.arange(self.bands) + 1)
        for row in range(self.band_rows):
            buckets = mix64(buckets ^ banded_signatures[:, :, row])
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * self.bands, buckets.ravel().view(np.int64)
        )
        return (
            [len(hashes) for hashes in sets],
            [xxhash.xxh3_128_digest(hashes) for hashes in sets],
            bucket_lists,
        )
