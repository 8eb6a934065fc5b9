"""Linear support vector machine (SVM) training on sparse features, with Platt scaling for calibration."""

from collections.abc import Sequence

import numpy as np

_TOLERANCE = 0.01
_MAX_PASSES = 500
_CALIBRATION_STEPS = 2_000


def fit_linear_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize half their squared L2 norm plus ``cost`` times the hinge loss.

    Each example is a pair of unique feature indices and their values; labels are 0 or 1. Uses dual
    coordinate descent (Hsieh et al., 2008). The active set shrinks to the support vectors until they
    converge, and training stops once a full pass over all examples is also within tolerance.
    """
    weights, bias = np.zeros(num_features), 0.0
    signs = (2.0 * labels - 1).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    duals = np.zeros(len(examples))
    active_indices = all_indices = np.arange(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_violation = 0.0
        for i in rng.permutation(active_indices).tolist():
            feature_indices, values = examples[i]
            gradient = signs[i] * (weights.take(feature_indices) @ values + bias) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (new_dual - duals[i]) * signs[i]:
                weights[feature_indices] += step * values
                bias += step
                duals[i] = new_dual
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE and active_indices is all_indices:
            break
        active_indices = (
            all_indices if max_violation < _TOLERANCE else np.flatnonzero(duals)
        )
    return weights, float(bias)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept with which ``logistic`` maps margins to the probability of label 1 (Platt, 1999).

    The slope is 0 if the margins are uninformative or negatively correlated with the labels.
    """
    positive_count = labels.sum()
    negative_count = len(labels) - labels.sum()
    targets = np.where(
        labels, (positive_count + 1) / (positive_count + 2), 1 / (negative_count + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))])
    # The second derivative of the logistic loss is at most 1/4, so these steps never overshoot.
    update_matrix = np.linalg.pinv(inputs @ inputs.T / 4) @ inputs
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        coefficients += update_matrix @ (targets - logistic(coefficients @ inputs))
    if coefficients[0] <= 0 or not positive_count or not negative_count:
        return 0.0, float(np.log((positive_count + 1) / (negative_count + 1)))
    return float(coefficients[0]), float(coefficients[1])


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-values))`` without overflow."""
    return (1 + np.tanh(values / 2)) / 2
