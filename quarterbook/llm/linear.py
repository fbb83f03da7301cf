"""Linear classifiers for a bounded sample of labelled rows, fitted by Newton's method."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class LinearModel(NamedTuple):
    """A linear decision function. Positive scores predict label 1."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert `log_odds` to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives at each margin."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives at each margin."""
    hinge = np.maximum(1 - margins, 0)
    return hinge**2, -2 * hinge, 2.0 * (hinge > 0)


def fit_linear(
    features: np.ndarray, labels: np.ndarray, loss: LossFunction, l2_penalty: float
) -> LinearModel:
    """Fit a linear model to 0/1 labels by minimising `loss` plus `l2_penalty * ||w||^2 / 2`."""
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features *= (2.0 * labels - 1)[:, None]
    penalties = np.append(np.full(features.shape[1], l2_penalty), 1e-6)

    def objective(params: np.ndarray) -> float:
        return loss(signed_features @ params)[0].sum() + penalties @ params**2 / 2

    params = np.zeros(len(penalties))
    while True:
        _, slopes, curvatures = loss(signed_features @ params)
        gradient = slopes @ signed_features + penalties * params
        hessian_factor = signed_features[curvatures > 1e-9]
        hessian_factor *= np.sqrt(curvatures[curvatures > 1e-9, None])
        step = np.linalg.solve(
            hessian_factor.T @ hessian_factor + np.diag(penalties), gradient
        )
        current_objective = objective(params)
        while objective(params - step) > current_objective:
            step /= 2
        params = params - step
        if not gradient @ step > 1e-6 * (1 + current_objective):
            return LinearModel(params[:-1], float(params[-1]))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling from columns of `scores` to log odds. Stays finite on separable data."""
    return fit_linear(scores, labels, logistic_loss, 1.0)
