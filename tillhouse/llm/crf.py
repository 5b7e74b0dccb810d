"""A binary linear-chain conditional random field (Lafferty et al., 2001), vectorized over batches of sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import RaggedArray


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences, with a ``features`` row per item and a ``steps`` row per sequence.

    ``steps`` holds the type of the transition into each item.
    """

    features: RaggedArray
    steps: RaggedArray

    def by_place(self) -> list[np.ndarray]:
        """Return item indices grouped by time step: the first item of every sequence, then the second, and so on."""
        lengths = self.steps.sizes
        starts = self.steps.bounds[:-1]
        return [starts[lengths > t] + t for t in range(lengths.max(initial=0))]


@dataclass(frozen=True)
class Crf:
    """CRF parameters: feature ``weights`` for label 1, and ``transitions[transition type, previous label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batch: SequenceBatch,
        labels: np.ndarray,
        n_features: int,
        n_transition_types: int,
        l2: float = 1.0,
        n_iter: int = 120,
    ) -> Crf:
        """Maximize the L2-regularized log-likelihood of the labels using resilient backpropagation (Rprop)."""
        parameters = np.zeros(n_features + 4 * n_transition_types)
        model = cls(
            parameters[:n_features],
            parameters[n_features:].reshape(n_transition_types, 2, 2),
        )
        step_sizes = np.full_like(parameters, 0.1)
        prev_sign = np.zeros_like(parameters)
        for _ in range(n_iter):
            grad_sign = np.sign(model.gradient(batch, labels) - l2 * parameters)
            step_sizes = np.minimum(
                step_sizes
                * np.choose((grad_sign * prev_sign + 1).astype(int), [0.5, 1, 1.2]),
                0.5,
            )
            prev_sign = np.where(grad_sign * prev_sign < 0, 0, grad_sign)
            parameters += step_sizes * prev_sign
        return model

    def viterbi(self, batch: SequenceBatch) -> np.ndarray:
        """Decode the most likely labels for each sequence."""
        best_scores = self._emissions(batch)
        time_steps = batch.by_place()
        backpointers = np.zeros(best_scores.shape, np.int8)
        for idx in time_steps[1:]:
            path_scores = (
                best_scores[idx - 1, :, None]
                + self.transitions[batch.steps.values[idx]]
            )
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for idx in reversed(time_steps[1:]):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels

    def gradient(self, batch: SequenceBatch, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts): weights first, then transitions."""
        forward = self._emissions(batch)
        time_steps = batch.by_place()
        potentials = self.transitions[batch.steps.values] + forward[:, None, :]
        backward = np.zeros_like(forward)
        for idx in time_steps[1:]:
            forward[idx] = np.logaddexp.reduce(
                forward[idx - 1, :, None] + potentials[idx], axis=1
            )
        for idx in reversed(time_steps[1:]):
            backward[idx - 1] = np.logaddexp.reduce(
                potentials[idx] + backward[idx, None, :], axis=2
            )

        residuals = np.repeat(
            labels - _softmax(forward + backward)[:, 1], batch.features.sizes
        )
        edges = np.concatenate([np.zeros(0, int), *time_steps[1:]])
        edge_marginals = _softmax(
            (
                forward[edges - 1, :, None]
                + potentials[edges]
                + backward[edges, None, :]
            ).reshape(-1, 4)
        )
        edge_residuals = (
            np.eye(4)[2 * labels[edges - 1] + labels[edges]] - edge_marginals
        )
        transition_grad = (
            np.eye(len(self.transitions))[batch.steps.values[edges]].T @ edge_residuals
        )
        return np.append(
            np.bincount(batch.features.values, residuals, len(self.weights)),
            transition_grad,
        )

    def _emissions(self, batch: SequenceBatch) -> np.ndarray:
        scores = batch.features.with_values(self.weights[batch.features.values]).sums()
        return np.stack([np.zeros_like(scores), scores], axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
