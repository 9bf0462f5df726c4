"""Probability calibration for classifier logits, and threshold selection with a recall guarantee."""

import math

import numpy as np

from perfdelta.llm.char_cnn import sigmoid

_NEWTON_STEPS = 30


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out logits and labels, and return the slope and intercept.

    Following Platt (1999), targets are smoothed away from 0 and 1 so that separable classes give finite values.
    Returns the identity transform unless both classes are present.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    if not (n_positive and n_negative):
        return 1.0, 0.0
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def recall_threshold(
    positive_scores: np.ndarray, recall: float, confidence: float
) -> float:
    """Return the highest score threshold that achieves the target ``recall`` at the given ``confidence``.

    The threshold is an order statistic of held-out positive scores, selected using the binomial distribution
    (Tong, Feng and Li, 2018). If there are too few samples for the guarantee, returns 0 to avoid false negatives.
    """
    n = len(positive_scores)
    misses = np.arange(n)
    log_binomial_coeffs = np.cumsum(np.log((n - misses) / (misses + 1))) - np.log(
        (n - misses) / (misses + 1)
    )
    pmf = np.exp(
        log_binomial_coeffs
        + misses * math.log1p(-recall)
        + (n - misses) * math.log(recall)
    )
    rank = int((np.cumsum(pmf) <= 1 - confidence).sum())
    return float(np.sort(positive_scores)[rank - 1]) if rank else 0.0
