"""A linear support vector machine on sparse rows, fitted by dual coordinate descent (Hsieh et al. 2008)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]


def fit_svm(
    rows: Sequence[SparseRow],
    labels: Sequence[int],
    n_features: int,
    cost: float = 1.0,
    tolerance: float = 0.1,
) -> np.ndarray:
    """Return the weights that minimise half their squared L2 norm plus ``cost`` times the squared hinge losses.

    Each row is a pair of unique indices and their values, and each label is 1 or -1. The fit converges when no
    row's projected gradient exceeds ``tolerance``. Between full passes, only support vectors are updated.
    """
    weights = np.zeros(n_features)
    duals = [0.0] * len(rows)
    ridge = 1 / (2 * cost)
    hessian_diag = [float(values @ values) + ridge for _, values in rows]
    rng = np.random.default_rng(0)
    active_set = np.arange(len(rows))
    while True:
        max_violation = 0.0
        for i in rng.permutation(active_set).tolist():
            indices, values = rows[i]
            gradient = (
                labels[i] * float(weights.take(indices) @ values) - 1 + ridge * duals[i]
            )
            if gradient < 0 or duals[i] > 0:
                max_violation = max(max_violation, abs(gradient))
                step = max(-gradient / hessian_diag[i], -duals[i])
                duals[i] += step
                weights[indices] += step * labels[i] * values
        if max_violation <= tolerance and len(active_set) == len(rows):
            return weights
        active_set = (
            np.flatnonzero(duals) if max_violation > tolerance else np.arange(len(rows))
        )
