"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Crf:
    """A binary CRF. Label 1 has emission score ``features @ weights``; ``transitions[a, b]`` scores a followed by b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode the most likely labels of each sequence delimited by ``offsets``. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        emissions = (features @ self.weights).tolist()
        labels = np.zeros(len(emissions), bool)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                scores_0 = (best_0 + trans_00, best_1 + trans_10)
                scores_1 = (best_0 + trans_01, best_1 + trans_11)
                backpointers.append(
                    (scores_0[1] > scores_0[0], scores_1[1] > scores_1[0])
                )
                best_0 = max(scores_0)
                best_1 = max(scores_1) + emission
            path = [best_1 > best_0]
            for prev_labels in reversed(backpointers):
                path.append(prev_labels[path[-1]])
            labels[start:end] = path[::-1]
        return labels


def fit_crf(features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0) -> Crf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood. ``features`` has axes (sequence, step, feature)."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            _unpack_parameters(parameters), features, labels
        )
        return (
            loss + l2_penalty / 2 * parameters @ parameters,
            gradient + l2_penalty * parameters,
        )

    return _unpack_parameters(_minimize(objective, np.zeros(features.shape[2] + 4)))


def negative_log_likelihood(
    crf: Crf, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and gradient (weights, then transitions) for equal-length sequences using forward-backward."""
    emissions = np.stack([np.zeros(labels.shape), features @ crf.weights], axis=2)
    log_potentials = crf.transitions + emissions[:, 1:, None, :]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for step in range(1, labels.shape[1]):
        forward[:, step] = np.logaddexp.reduce(
            forward[:, step - 1, :, None] + log_potentials[:, step - 1], axis=1
        )
        backward[:, -step - 1] = np.logaddexp.reduce(
            log_potentials[:, -step] + backward[:, -step, None, :], axis=2
        )
    log_partition = np.logaddexp.reduce(forward[:, -1], axis=1)

    backward -= log_partition[:, None, None]
    marginals = np.exp(forward[..., 1] + backward[..., 1])
    pair_marginals = np.exp(
        forward[:, :-1, :, None] + log_potentials + backward[:, 1:, None, :]
    )
    transition_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    loss = (
        log_partition.sum()
        - (emissions[..., 1] * labels).sum()
        - transition_counts @ crf.transitions.ravel()
    )
    weight_gradient = np.tensordot(marginals - labels, features, 2)
    return loss, np.concatenate(
        [weight_gradient, pair_marginals.sum(axis=(0, 1)).ravel() - transition_counts]
    )


def _unpack_parameters(parameters: np.ndarray) -> Crf:
    return Crf(parameters[:-4], parameters[-4:].reshape(2, 2))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search.

    Stops when the expected decrease in loss is negligible.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, gradient = objective(x)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (gradient, gradient * max(1.0, np.linalg.norm(gradient)))
        )
        direction = direction * (step @ grad_diff) / max(grad_diff @ grad_diff, 1e-300)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (expected_decrease := -gradient @ direction) > 1e-7 * max(1.0, loss):
            new_loss, new_gradient = objective(x + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction = direction / 2
        else:
            return x
        history.append((direction, new_gradient - gradient))
        x = x + direction
        loss = new_loss
        gradient = new_gradient
