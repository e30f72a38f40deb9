"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Each token is a row of feature indices. Label 0 means "outside" and also serves as the start and end state.
Computation is vectorized across the batch, so each Python iteration handles one position of every sequence.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from keyatlas.llm.arrays import bounds_of

OUTSIDE = 0
_TOKENS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights indexed by (feature, label) and transition scores by (previous label, label)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        shape: tuple[int, int],
        steps: int = 60,
        l2_penalty: float = 0.05,
    ) -> Self:
        """Maximize the L2-regularized likelihood of ``labels`` with AdaGrad. ``shape`` is (n_features, n_labels)."""
        model = cls(np.zeros(shape), np.zeros((shape[1], shape[1])))
        parameters = (model.weights, model.transitions)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for _ in range(steps if len(labels) else 0):
            gradients = model.gradients(features, bounds, labels)
            for parameter, gradient, accumulator in zip(
                parameters, gradients, accumulators, strict=True
            ):
                gradient = np.clip(gradient - l2_penalty * parameter, -10, 10)
                accumulator += gradient**2
                parameter += gradient / np.sqrt(accumulator)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(features), self.weights.shape[1]))
        for column in features.T:
            scores += self.weights.take(column, axis=0)
        return scores

    def gradients(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the weight and transition gradients (observed minus expected counts) using forward-backward."""
        scores = self.emissions(features)
        exp_trans = np.exp(self.transitions)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        positions = _group_by_position(bounds)
        first = positions[0]
        last = bounds[1:][np.diff(bounds) > 0] - 1
        one_hot = np.eye(len(exp_trans))

        prev_alpha = np.empty_like(exp_scores)
        beta = np.empty_like(exp_scores)
        prev_alpha[first], beta[last] = one_hot[OUTSIDE], exp_trans[:, OUTSIDE]
        for tokens in positions[1:]:
            prev_alpha[tokens] = _normalize_rows(
                prev_alpha[tokens - 1] @ exp_trans * exp_scores[tokens - 1]
            )
        for tokens in reversed(positions[1:]):
            beta[tokens - 1] = _normalize_rows(
                (beta[tokens] * exp_scores[tokens]) @ exp_trans.T
            )

        forward = prev_alpha @ exp_trans
        backward = exp_scores * beta
        backward /= (forward * backward).sum(axis=1, keepdims=True)
        observed = one_hot[labels]
        prev_observed = one_hot[np.roll(labels, 1)]
        prev_observed[first] = one_hot[OUTSIDE]
        residuals = observed - forward * backward

        trans_grad = prev_observed.T @ observed - prev_alpha.T @ backward * exp_trans
        trans_grad[:, OUTSIDE] += residuals[last].sum(axis=0)
        repeated = (np.repeat(column, features.shape[1]) for column in residuals.T)
        return (
            np.stack(
                [np.bincount(features.ravel(), r, len(self.weights)) for r in repeated],
                axis=1,
            ),
            trans_grad,
        )

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely labels, skipping Viterbi for tokens that a score bound proves are ``OUTSIDE``."""
        candidates = np.flatnonzero(self._may_be_inside(features))
        starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, bounds)
        )
        labels = np.full(len(features), OUTSIDE)
        labels[candidates] = self.viterbi(
            features[candidates], np.append(starts, len(candidates))
        )
        return labels

    def viterbi(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        scores = self.emissions(features)
        positions = _group_by_position(bounds)
        labels = np.full(len(features), OUTSIDE)
        for position, tokens in enumerate(positions):
            if position:
                scores[tokens] += (scores[tokens - 1, :, None] + self.transitions).max(
                    axis=1
                )
            else:
                scores[tokens] += self.transitions[OUTSIDE]
        next_labels = np.full(len(bounds), OUTSIDE)
        for tokens in reversed(positions):
            best_labels = (
                scores[tokens] + self.transitions.T[next_labels[: len(tokens)]]
            ).argmax(axis=1)
            labels[tokens] = next_labels[: len(tokens)] = best_labels
        return labels

    def _may_be_inside(self, features: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens in any span where other labels could score as high as ``OUTSIDE``.

        This pruning is exact, and it splits a very long text into short, independent subproblems.
        """
        relative = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_entry = relative[:, 1:].max(axis=0)
        max_exit = relative[1:, OUTSIDE].max()
        gains = np.zeros(len(features) + 1)
        for start in range(0, len(features), _TOKENS_PER_BATCH):
            scores = self.emissions(
                features[start : start + _TOKENS_PER_BATCH]
            ).T.copy()
            gains[start + 1 :][: scores.shape[1]] = (
                scores[1:] + max_entry[:, None]
            ).max(axis=0) - scores[OUTSIDE]
        prefix_sums = np.cumsum(gains)
        suffix_max = np.maximum.accumulate(prefix_sums[::-1])[::-1]
        return suffix_max[1:] - np.minimum.accumulate(prefix_sums)[:-1] + max_exit > 0


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _group_by_position(bounds: np.ndarray) -> list[np.ndarray]:
    """Group token indices by position within their sequence. Longer sequences come first in each group."""
    lengths = np.diff(bounds)
    starts = bounds[:-1][np.argsort(-lengths, kind="stable")]
    ended_counts = bounds_of(np.bincount(lengths))[1:]
    return [
        starts[: len(starts) - n_ended] + position
        for position, (n_ended, _) in enumerate(pairwise(ended_counts))
    ]
