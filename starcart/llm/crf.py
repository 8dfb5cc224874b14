"""A binary linear-chain conditional random field (Lafferty et al., 2001).

Each item is a row of measurements discretised into small integer levels. Its features are a
cumulative encoding of its own levels and those of the previous and next items. Sequences are
concatenated and delimited by ``offsets``. With binary labels, each forward or backward message is
a scalar: the log-odds of label 1.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Feature levels range from 1 to LEVELS - 1. Level 0 is padding for a missing neighbour.
LEVELS = 16


@dataclass(frozen=True)
class ChainModel:
    """Weights of a binary linear-chain CRF.

    ``steps[feature, level]`` is the incremental emission weight for label 1, and
    ``transitions[a, b]`` is the weight of a transition from label a to label b.
    """

    steps: np.ndarray
    transitions: np.ndarray

    def marginals(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1. Sequences must be non-empty."""
        emissions = self.evidence(add_neighbour_features(levels, offsets))
        forward, backward = _forward_backward_messages(
            emissions, self.transitions, offsets
        )
        return _sigmoid(forward + backward - emissions)

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each item's emission log-odds, summing the weights up to each feature's level."""
        return sum(
            table.take(level)
            for table, level in zip(self.steps.cumsum(axis=1), features)
        )


def add_neighbour_features(levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build ``features[feature, item]`` from the levels of the current, previous and next items."""
    prev_levels = np.roll(levels, 1, axis=0)
    next_levels = np.roll(levels, -1, axis=0)
    prev_levels[offsets[:-1]] = next_levels[offsets[1:] - 1] = 0
    return np.ascontiguousarray(np.hstack([levels, prev_levels, next_levels]).T)


def fit_chain_model(
    levels: np.ndarray, labels: np.ndarray, offsets: np.ndarray, ridge: float
) -> ChainModel:
    """Fit the CRF by MAP estimation under a Gaussian prior (L2 penalty) of precision ``ridge``."""
    features = add_neighbour_features(levels, offsets).astype(np.intp)

    def unpack(weights: np.ndarray) -> ChainModel:
        return ChainModel(weights[4:].reshape(-1, LEVELS), weights[:4].reshape(2, 2))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            unpack(weights), features, labels, offsets
        )
        return loss + ridge * weights @ weights / 2, gradient + ridge * weights

    initial_weights = np.zeros(4 + len(features) * LEVELS)
    return unpack(
        _minimize(objective, initial_weights) if len(labels) else initial_weights
    )


def negative_log_likelihood(
    model: ChainModel, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss on labelled sequences and its gradient (``transitions``, then ``steps``)."""
    emissions = model.evidence(features)
    transitions = model.transitions
    forward, backward = _forward_backward_messages(emissions, transitions, offsets)
    next_idx = np.delete(np.arange(len(labels)), offsets[:-1])
    log_partition = np.logaddexp(
        transitions[0, 0], transitions[1, 0] + forward[next_idx - 1]
    ).sum()
    log_partition += np.logaddexp(0, forward[offsets[1:] - 1]).sum()
    transition_counts = np.bincount(
        2 * labels[next_idx - 1] + labels[next_idx], minlength=4
    )
    loss = log_partition - emissions @ labels - transition_counts @ transitions.ravel()

    pairwise = np.outer([0, 0, 1, 1], forward[next_idx - 1]) + np.outer(
        [0, 1, 0, 1], backward[next_idx]
    )
    pairwise += transitions.reshape(4, 1)
    pairwise = np.exp(pairwise - pairwise.max(axis=0))
    residuals = _sigmoid(forward + backward - emissions) - labels
    level_gradient = np.array(
        [np.bincount(level, residuals, LEVELS) for level in features]
    )
    steps_gradient = level_gradient[:, ::-1].cumsum(axis=1)[:, ::-1]
    return loss, np.append(
        (pairwise / pairwise.sum(axis=0)).sum(axis=1) - transition_counts,
        steps_gradient,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _forward_backward_messages(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the forward, then the backward log-odds. Both include each item's own emission.

    Vectorised across sequences, so the iteration count depends only on the longest sequence.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]
    for starts, step, weights in (
        (offsets[:-1], 1, transitions),
        (offsets[1:] - 1, -1, transitions.T),
    ):
        log_odds = emissions.copy()
        idx = starts[longest_first]
        (w00, w01), (w10, w11) = weights.tolist()
        for num_active in active_counts.tolist():
            prev = log_odds[idx[:num_active]]
            idx = idx[:num_active] + step
            log_odds[idx] += np.logaddexp(w01, w11 + prev) - np.logaddexp(
                w00, w10 + prev
            )
        yield log_odds


def _minimize(
    objective: Callable, x: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimize a strictly convex, positive function with L-BFGS.

    Stops when the relative improvement of a step is at most ``tolerance``.
    """
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    while True:
        step = -_newton_step(gradient, history)
        new_value, new_gradient = objective(x + step)
        while new_value > value + 1e-4 * gradient @ step:
            step /= 2
            new_value, new_gradient = objective(x + step)
        if value - new_value <= tolerance * value:
            return x + step
        history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step
