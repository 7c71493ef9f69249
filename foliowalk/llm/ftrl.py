"""Multinomial logistic regression with follow-the-regularized-leader (McMahan et al., 2013) and temperature scaling."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rates and elastic-net regularization.

    Each weight has two accumulators: ``z``, the adjusted sum of gradients, and ``n``, the sum of squared gradients.
    A weight is exactly 0 while ``abs(z) <= l1``, which keeps the model sparse.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        feature_indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update the accumulators, of shape (n_features, n_classes), in place with one sparse example."""
        active_z = z[feature_indices]
        active_n = n[feature_indices]
        weights = self.weights(active_z, active_n)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradients = np.outer(values, errors)
        new_n = active_n + gradients**2
        z[feature_indices] = (
            active_z
            + gradients
            - (np.sqrt(new_n) - np.sqrt(active_n)) / self.alpha * weights
        )
        n[feature_indices] = new_n


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature that minimizes cross-entropy on held-out examples (Guo et al., 2017).

    Labels are smoothed with a pseudocount of one error (Platt, 1999) to avoid overconfidence when every example is
    classified correctly. Returns 1 if there are no examples or fewer than two classes.
    """
    n_examples, n_classes = logits.shape
    if not n_examples or n_classes < 2:
        return 1.0
    smoothing = 1 / (n_examples + 2)
    targets = np.where(
        np.arange(n_classes) == labels[:, None],
        1 - smoothing,
        smoothing / (n_classes - 1),
    )
    # The loss is convex in the inverse temperature, so bisect on the sign of its derivative.
    low, high = 0.01, 100.0
    for _ in range(50):
        temperature = math.sqrt(low * high)
        is_overconfident = (
            (softmax(logits / temperature) - targets) * logits
        ).sum() > 0
        low, high = (temperature, high) if is_overconfident else (low, temperature)
    return temperature
