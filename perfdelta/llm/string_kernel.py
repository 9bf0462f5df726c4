"""A support vector machine (SVM) with the gap-weighted subsequence kernel (Lodhi et al., 2002).

Two words are similar if they share character subsequences. A subsequence may skip characters, and its
weight decays with each skip, which makes the kernel robust to insertions. The SVM is trained in the span
of a set of *landmark* words (the Nystrom method; Williams and Seeger, 2001). Its decision function, a
weighted sum of kernel values, then reduces to one weight per subsequence, so the cost of scoring a word
is independent of the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from perfdelta.llm.batches import (
    split_ranges_by_size,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    run_starts,
)

CODE_BITS = 22
"""Subsequences are hashed to this many bits."""

_GAP_BITS = 3
_BYTES_PER_BATCH = 8192
_NEWTON_STEPS = 25


class SparseFeatures(NamedTuple):
    """Unit vectors in the kernel's feature space, in coordinate (COO) format sorted by ``rows``."""

    rows: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences with lengths in ``orders`` that skip up to ``max_gap`` characters.

    Each skipped character multiplies the weight by ``decay``. Word boundary markers count as characters.
    """

    orders: tuple[int, ...] = (3, 4)
    max_gap: int = 2
    decay: float = 0.7

    def features(self, words: pa.Array) -> SparseFeatures:
        padded_words = pc.binary_join_element_wise("^", words, "$", "")
        code_points = np.frombuffer(
            flatten_bytes(padded_words)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        lengths = pc.utf8_length(padded_words).to_numpy()
        rows = np.repeat(np.arange(len(words)), lengths)
        remaining_chars = sizes_to_offsets(lengths)[1:][rows] - np.arange(
            len(code_points)
        )
        # Pack the row, hash code and gap into one integer so that a single sort groups equal subsequences.
        row_bits = rows << (CODE_BITS + _GAP_BITS)
        code_bits = [
            (
                mix64(code_points + (position << 24)) >> (64 - CODE_BITS) << _GAP_BITS
            ).astype(np.int64)
            for position in range(max(self.orders))
        ]
        entries = []
        for offsets in self._shapes():
            count, gap = max(len(code_points) - offsets[-1], 0), offsets[-1] + 1 - len(
                offsets
            )
            char_hashes = (
                bits[offset : offset + count]
                for bits, offset in zip(code_bits, offsets)
            )
            entries.append(
                reduce(np.bitwise_xor, char_hashes, row_bits[:count] | gap)[
                    remaining_chars[:count] > offsets[-1]
                ]
            )
        entries = np.sort(np.concatenate(entries))
        group_starts = run_starts(entries >> _GAP_BITS)
        decays = self.decay ** np.arange(1 << _GAP_BITS)
        weights = np.add.reduceat(
            decays.take(entries & (len(decays) - 1)), group_starts
        )
        keys = entries[group_starts] >> _GAP_BITS
        rows = keys >> CODE_BITS
        norms = np.sqrt(np.bincount(rows, weights * weights))
        return SparseFeatures(
            rows, keys & ((1 << CODE_BITS) - 1), weights / norms[rows]
        )

    def in_steps(self, words: pa.Array) -> Iterator[tuple[slice, SparseFeatures]]:
        """Yield features in batches small enough to fit in the CPU cache."""
        for start, stop in split_ranges_by_size(
            pc.binary_length(words).to_numpy() + 2, _BYTES_PER_BATCH
        ):
            yield slice(start, stop), self.features(words[start:stop])

    def gram(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between ``words`` and ``landmarks``, with values in [0, 1]."""
        landmark_features = self.features(landmarks)
        landmark_features = SparseFeatures(
            *(
                column[np.argsort(landmark_features.codes, kind="stable")]
                for column in landmark_features
            )
        )
        matrix = np.zeros((len(words), len(landmarks)))
        for batch, word_features in self.in_steps(words):
            match_starts = np.searchsorted(landmark_features.codes, word_features.codes)
            match_counts = (
                np.searchsorted(landmark_features.codes, word_features.codes, "right")
                - match_starts
            )
            left = np.repeat(np.arange(len(match_counts)), match_counts)
            right = (
                match_starts[left]
                + np.arange(len(left))
                - sizes_to_offsets(match_counts)[left]
            )
            flat_indices = (
                word_features.rows[left] * len(landmarks)
                + landmark_features.rows[right]
            )
            products = word_features.weights[left] * landmark_features.weights[right]
            matrix[batch] = np.bincount(
                flat_indices, products, matrix[batch].size
            ).reshape(-1, len(landmarks))
        return matrix

    def _shapes(self) -> list[tuple[int, ...]]:
        """Return the character offsets from the start of a subsequence, for each order and gap pattern."""
        return [
            (0, *rest)
            for order in self.orders
            for rest in combinations(range(1, order + self.max_gap), order - 1)
        ]


@dataclass
class NystromSvm:
    """A kernel SVM using the Nystrom approximation.

    A word's margin is ``bias`` plus the sum of its kernel values with the ``landmarks``, weighted by ``coefficients``.
    """

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        words: pa.Array,
        signs: np.ndarray,
        costs: np.ndarray,
    ) -> "NystromSvm":
        """Minimise the squared hinge loss, weighted by ``costs``, by Newton's method in the landmarks' span."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.column_stack(
            [kernel.gram(words, landmarks) @ whitening, np.ones(len(words))]
        )
        violations = np.ones(len(words), bool)
        for _ in range(_NEWTON_STEPS):
            sqrt_costs = np.sqrt(costs[violations])
            active = features[violations] * sqrt_costs[:, None]
            solution = np.linalg.solve(
                np.eye(features.shape[1]) + active.T @ active,
                (signs[violations] * sqrt_costs) @ active,
            )
            prev_violations = violations
            violations = signs * (features @ solution) < 1
            if np.array_equal(prev_violations, violations):
                break
        return cls(kernel, landmarks, whitening @ solution[:-1], float(solution[-1]))

    def margins(self, words: pa.Array) -> np.ndarray:
        margins = np.full(len(words), self.bias)
        for batch, features in self.kernel.in_steps(words):
            margins[batch] += np.bincount(
                features.rows,
                features.weights * self._folded.take(features.codes),
                batch.stop - batch.start,
            )
        return margins

    @cached_property
    def _folded(self) -> np.ndarray:
        features = self.kernel.features(self.landmarks)
        weights = np.zeros(1 << CODE_BITS, np.float32)
        np.add.at(
            weights,
            features.codes,
            (features.weights * self.coefficients[features.rows]).astype(np.float32),
        )
        return weights

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_folded"}
