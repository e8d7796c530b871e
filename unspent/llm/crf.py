"""A binary linear-chain conditional random field (CRF), vectorised over a batch of chains.

Each item has ordinal features with :data:`FEATURE_LEVELS` levels. The unary log-odds of its label
is the sum of the weights for its own feature levels and those of the previous and next items. At
either end of a chain, an item is used in place of its missing neighbour, so that short chains are
scored as confidently as long ones. Adjacent items with different labels incur a learned transition
cost.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

FEATURE_LEVELS = 12


class Chains:
    """Concatenated chains: ``levels`` has one row per item and ``lengths`` one entry per chain."""

    def __init__(self, levels: np.ndarray, lengths: np.ndarray) -> None:
        indexes = np.arange(len(levels))
        position = indexes - np.repeat(np.cumsum(lengths) - lengths, lengths)
        has_next = position + 1 < np.repeat(lengths, lengths)
        self.cells = (levels + FEATURE_LEVELS * np.arange(levels.shape[1])).T.copy()
        self.neighbourhood = indexes, indexes - (position > 0), indexes + has_next
        self.followers = indexes[position > 0]
        self.last = indexes[~has_next]
        order = np.argsort(position, kind="stable")
        self.followers_by_position = np.split(order, np.cumsum(np.bincount(position)))[
            1:-1
        ]


@dataclass(frozen=True)
class Crf:
    """A binary linear-chain CRF model.

    Attributes:
        weights: Unary weights indexed by item (current, previous or next), feature and level.
        change_cost: The transition cost between adjacent items with different labels.
    """

    weights: np.ndarray
    change_cost: float

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        unary, forward, backward = self._forward_backward(chains)
        return _sigmoid(forward + backward - unary)

    @classmethod
    def fit(cls, chains: Chains, labels: np.ndarray, l2_penalty: float = 1.0) -> "Crf":
        """Fit the model to the labels by regularised maximum likelihood.

        The L2 penalty applies to the differences between the weights of adjacent levels, so a level
        unseen in training behaves like its neighbour.
        """

        def build_model(params: np.ndarray) -> Crf:
            return cls(
                params[:-1].reshape(3, -1, FEATURE_LEVELS).cumsum(axis=2),
                float(params[-1]),
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, weight_grad, cost_grad = build_model(params).loss_and_gradient(
                chains, labels
            )
            param_grad = np.append(
                weight_grad[..., ::-1].cumsum(axis=2)[..., ::-1], cost_grad
            )
            return (
                loss + l2_penalty * (params @ params) / 2,
                param_grad + l2_penalty * params,
            )

        return build_model(
            _minimise_lbfgs(
                objective, np.zeros(3 * len(chains.cells) * FEATURE_LEVELS + 1)
            )
        )

    def loss_and_gradient(
        self, chains: Chains, labels: np.ndarray
    ) -> tuple[float, np.ndarray, float]:
        """Return the negative log-likelihood and its weight and transition cost gradients."""
        unary, forward, backward = self._forward_backward(chains)
        current = chains.followers
        previous = chains.followers - 1
        left, right = forward[previous], backward[current]
        observed_changes = np.count_nonzero(labels[current] != labels[previous])
        log_partition = (
            np.logaddexp(0, left - self.change_cost).sum()
            + np.logaddexp(0, forward[chains.last]).sum()
        )
        expected_changes = _sigmoid(
            np.logaddexp(left, right) - self.change_cost - np.logaddexp(0, left + right)
        ).sum()

        errors = _sigmoid(forward + backward - unary) - labels
        error_sums = [
            np.bincount(indexes, errors, len(errors))
            for indexes in chains.neighbourhood
        ]
        size = self.weights[0].size
        weight_grad = [
            sum(np.bincount(feature_ids, row, size) for feature_ids in chains.cells)
            for row in error_sums
        ]
        return (
            log_partition - unary @ labels + self.change_cost * observed_changes,
            np.reshape(weight_grad, self.weights.shape),
            observed_changes - expected_changes,
        )

    def _forward_backward(
        self, chains: Chains
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unary, forward and backward log-odds of each item's label.

        The forward and backward values both include the unary term.
        """
        unary = sum(
            weights.ravel()[chains.cells].sum(axis=0)[indexes]
            for weights, indexes in zip(self.weights, chains.neighbourhood)
        )

        def compute_message(logits: np.ndarray) -> np.ndarray:
            return np.logaddexp(-self.change_cost, logits) - np.logaddexp(
                0, logits - self.change_cost
            )

        forward, backward = unary.copy(), unary.copy()
        for indexes in chains.followers_by_position:
            forward[indexes] += compute_message(forward[indexes - 1])
        for indexes in reversed(chains.followers_by_position):
            backward[indexes - 1] += compute_message(backward[indexes])
        return unary, forward, backward


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS until the loss improvement is negligible."""
    loss, gradient = objective(params)
    history = deque(maxlen=12)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= max(1.0, np.linalg.norm(direction))
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )

        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if loss - trial[0] <= 1e-4 * max(loss, 1.0):
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
