"""Sparse logistic regression with counterfactual logit pairing (Garg et al., AIES 2019)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 200
# Between full sweeps, only the active set (features with nonzero weights) is updated.
_FULL_SWEEP_INTERVAL = 10
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Penalties:
    """Coefficients of the regularization terms added to the summed log loss.

    ``lasso`` scales the L1 norm of the weights, and ``ridge`` scales half their squared L2 norm.
    ``counterfactual`` scales half the squared logit difference under a swap.
    """

    lasso: float = 0.05
    ridge: float = 0.1
    counterfactual: float = 5.0


class CounterfactualSwap(NamedTuple):
    """The features removed and added by a group of counterfactuals, and its total weight."""

    lost: list[int]
    gained: list[int]
    weight: float


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_weights(
    rows_by_feature: list[np.ndarray],
    labels: np.ndarray,
    swaps: list[CounterfactualSwap],
    penalties: Penalties,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias using cyclic coordinate descent with clipped Newton steps.

    ``rows_by_feature`` lists, for each binary feature, the indices of the examples that have it.
    Weights are constrained to be non-negative so that benign text cannot offset toxic text.
    """
    swaps_by_feature = [([], []) for _ in rows_by_feature]
    for swap_index, swap in enumerate(swaps):
        for sign, features in ((1.0, swap.lost), (-1.0, swap.gained)):
            for feature in features:
                swaps_by_feature[feature][0].append(swap_index)
                swaps_by_feature[feature][1].append(sign)
    swap_penalties = penalties.counterfactual * np.array(
        [swap.weight for swap in swaps]
    )
    weights = np.zeros(len(rows_by_feature))
    logit_diffs = np.zeros(len(swaps))
    logits, bias = np.zeros(len(labels)), 0.0

    def update_weight(feature: int) -> float:
        rows = rows_by_feature[feature]
        weight = weights[feature]
        probs = sigmoid(logits[rows] + bias)
        gradient = (
            (probs - labels[rows]).sum() + penalties.lasso + penalties.ridge * weight
        )
        hessian = probs @ (1 - probs) + penalties.ridge + 1e-9
        swap_indices, signs = swaps_by_feature[feature]
        if swap_indices:
            gradient += swap_penalties[swap_indices] * logit_diffs[swap_indices] @ signs
            hessian += swap_penalties[swap_indices].sum()
        step = max(min(-gradient / hessian, 1.0), -1.0, -weight)
        weights[feature] += step
        logits[rows] += step
        if swap_indices:
            logit_diffs[swap_indices] += step * np.array(signs)
        return abs(step)

    for sweep in range(_MAX_SWEEPS):
        bias = _fit_bias(logits, labels, bias)
        is_full_sweep = sweep % _FULL_SWEEP_INTERVAL == 0
        active_features = (
            range(len(rows_by_feature)) if is_full_sweep else np.flatnonzero(weights)
        )
        if (
            max(map(update_weight, active_features), default=0.0) < _TOLERANCE
            and is_full_sweep
        ):
            break
    return weights, _fit_bias(logits, labels, bias)


def _fit_bias(logits: np.ndarray, labels: np.ndarray, bias: float) -> float:
    """Fit the bias using clipped Newton steps.

    A featureless pseudo-example with label 0.1 keeps the bias finite if a class is missing.
    """
    logits = np.append(logits, 0.0)
    labels = np.append(labels, 0.1)
    step = 1.0
    while abs(step) > _TOLERANCE:
        probs = sigmoid(logits + bias)
        newton_step = (labels - probs).sum() / (probs @ (1 - probs) + 1e-9)
        step = np.clip(newton_step, -0.99 * abs(step), 0.99 * abs(step))
        bias += float(step)
    return bias
