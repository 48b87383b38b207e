"""A linear-chain conditional random field (CRF) with binary labels.

See Lafferty, McCallum and Pereira, "Conditional random fields", ICML 2001. Sequences are processed
in batches: ``features`` has one row per item and ``offsets`` marks the sequence boundaries.
"""

from dataclasses import dataclass

import numpy as np

from tallycast.llm.common.arrays import get_segment_ids
from tallycast.llm.common.fitting import log_softmax, minimise

_MOST_STEPS = 256


@dataclass(frozen=True)
class ChainField:
    """A binary CRF. ``weights`` score the label true; ``transitions[a, b]`` scores b following a.

    Inference takes precomputed ``logits`` (``features @ weights``), so the full feature matrix of
    a long sequence never has to be held in memory.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, ridge: float
    ) -> "ChainField":
        """Fit the model by maximising the L2-penalised conditional log-likelihood."""
        labels, steps = labels.astype(int), _group_rows_by_position(offsets)
        non_first_rows = np.concatenate([np.zeros(0, int), *steps])
        observed_counts = np.bincount(
            2 * labels[non_first_rows - 1] + labels[non_first_rows], minlength=4
        )
        last_rows = offsets[1:][np.diff(offsets) > 0] - 1

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[:-4], params[-4:].reshape(2, 2))
            scores = _to_two_class_logits(features @ model.weights)
            forward = model._forward(scores, steps, np.logaddexp)
            backward = model._backward(scores, steps)
            probs = np.exp(log_softmax(forward + backward))[:, 1]
            edge_scores = (
                forward[non_first_rows - 1, :, None]
                + (scores + backward)[non_first_rows, None, :]
            )
            expected_counts = np.exp(
                log_softmax((edge_scores + model.transitions).reshape(-1, 4))
            ).sum(axis=0)
            loss = (
                np.logaddexp(*forward[last_rows].T).sum()
                - scores[:, 1] @ labels
                - params[-4:] @ observed_counts
            )
            return loss, np.concatenate(
                [(probs - labels) @ features, expected_counts - observed_counts]
            )

        best_params = minimise(objective, features.shape[1] + 4, ridge)
        return cls(best_params[:-4], best_params[-4:].reshape(2, 2))

    def marginals(self, logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of the label true, using forward-backward."""
        scores = _to_two_class_logits(logits)
        reversed_model = ChainField(self.weights, self.transitions.T)
        forward = self._totals(scores, offsets, np.logaddexp)
        backward = reversed_model._totals(
            scores[::-1], offsets[-1] - offsets[::-1], np.logaddexp
        )[::-1]
        return np.exp(log_softmax(forward + backward - scores))[:, 1]

    def decode(self, logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi. Ties resolve to false."""
        best_scores = self._totals(_to_two_class_logits(logits), offsets, np.maximum)
        # Each item's best label given the next label (false or true). Last items have no successor.
        backpointers = (best_scores[:, :, None] + self.transitions).argmax(axis=1)
        last_rows = offsets[1:][np.diff(offsets) > 0] - 1
        backpointers[last_rows] = best_scores[last_rows].argmax(axis=1)[:, None]
        stride = 1
        while (backpointers[:, 0] != backpointers[:, 1]).any():
            backpointers[:-stride] = np.take_along_axis(
                backpointers[:-stride], backpointers[stride:], axis=1
            )
            stride *= 2
        return backpointers[:, 0].astype(bool)

    def _totals(
        self, scores: np.ndarray, offsets: np.ndarray, reduce_op: np.ufunc
    ) -> np.ndarray:
        """Run the forward pass, batching short sequences and using a prefix scan for long ones."""
        totals = self._forward(
            scores, _group_rows_by_position(offsets, _MOST_STEPS), reduce_op
        )
        for start, end in np.column_stack([offsets[:-1], offsets[1:]])[
            np.diff(offsets) > _MOST_STEPS
        ]:
            log_potentials = scores[start:end, None, :] + self.transitions
            log_potentials[0] = scores[start]
            totals[start:end] = _prefix_products(log_potentials, reduce_op)[:, 0]
        return totals

    def _forward(
        self, scores: np.ndarray, steps: list[np.ndarray], reduce_op: np.ufunc
    ) -> np.ndarray:
        totals = scores.copy()
        for rows in steps:
            path_scores = totals[rows - 1, :, None] + self.transitions
            totals[rows] += reduce_op(path_scores[:, 0], path_scores[:, 1])
        return totals

    def _backward(self, scores: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
        totals = np.zeros_like(scores)
        for rows in reversed(steps):
            path_scores = (totals[rows] + scores[rows])[:, None, :] + self.transitions
            totals[rows - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
        return totals


def _to_two_class_logits(logits: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(logits)), logits])


def _group_rows_by_position(
    offsets: np.ndarray, max_steps: int | None = None
) -> list[np.ndarray]:
    """Group row indices by position in their sequence, starting from the second position."""
    positions = np.arange(offsets[-1]) - offsets[get_segment_ids(offsets)]
    return np.split(
        np.argsort(positions, kind="stable"),
        np.cumsum(np.bincount(positions))[:max_steps],
    )[1:-1]


def _prefix_products(log_potentials: np.ndarray, reduce_op: np.ufunc) -> np.ndarray:
    """Compute prefix products of 2 x 2 log-space matrices, combining paths with ``reduce_op``."""

    def semiring_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return reduce_op(
            left[:, :, :1] + right[:, :1, :], left[:, :, 1:] + right[:, 1:, :]
        )

    products = log_potentials.copy()
    if len(log_potentials) > 1:
        products[1::2] = _prefix_products(
            semiring_matmul(log_potentials[:-1:2], log_potentials[1::2]), reduce_op
        )
        products[2::2] = semiring_matmul(products[1:-1:2], log_potentials[2::2])
    return products
