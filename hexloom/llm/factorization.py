"""A second-order factorization machine for binary classification (Rendle, 2010).

Each feature has a weight and a latent factor vector. The interaction weight of two features is the dot product of their
factors, so all pairs in a row are scored in time linear in its feature count, and unseen pairs still get a weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hexloom.llm.batches import sizes_to_offsets, segment_sums

_BATCH_ROWS = 128


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format. The ``columns`` and ``values`` of row ``n`` are at ``offsets[n]:offsets[n + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = sizes_to_offsets(sizes)
        entry_indices = np.arange(offsets[-1]) + (
            self.offsets[row_indices] - offsets[:-1]
        ).repeat(sizes)
        return SparseRows(
            self.columns[entry_indices], self.values[entry_indices], offsets
        )


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. L2 penalties apply to the summed loss, so their effect shrinks as the row count grows."""

    factors: int = 8
    steps: int = 1500
    learning_rate: float = 0.05
    weight_penalty: float = 1.0
    factor_penalty: float = 20.0
    positive_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        prior_mean: np.ndarray,
        prior_std: np.ndarray,
        config: Training,
    ) -> FactorizationMachine:
        """Minimize the logistic loss with Adam, under a Gaussian prior (``prior_mean``, ``prior_std``) on the weights."""
        rng = np.random.default_rng(config.seed)
        num_features = len(prior_mean)
        # Features absent from the training data are optimal at their prior with zero factors, so training skips them.
        seen = np.zeros(num_features, bool)
        seen[rows.columns] = True
        compact_index = np.cumsum(seen) - 1
        prior_weights = prior_mean[seen].astype(np.float32)
        l2_strength = (
            config.weight_penalty / len(labels) / prior_std[seen] ** 2
        ).astype(np.float32)
        bias = np.zeros(1, np.float32)
        weights = prior_weights.copy()
        factors = rng.normal(0, 0.01, (len(weights), config.factors)).astype(
            np.float32, order="F"
        )
        parameters = bias, weights, *factors.T
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        sample_probs = np.where(
            labels,
            config.positive_share / labels.sum(),
            (1 - config.positive_share) / (~labels).sum(),
        )
        for step, batch in enumerate(
            rng.choice(len(labels), (config.steps, _BATCH_ROWS), p=sample_probs), 1
        ):
            x = rows.take(batch)
            x = x._replace(columns=compact_index.take(x.columns))
            bias_grad, weight_grads, factor_grads = cls(
                bias.item(), weights, factors
            ).slopes(x, labels[batch])
            weight_grads += l2_strength * (weights - prior_weights)
            factor_grads += config.factor_penalty / len(labels) * factors
            step_size = config.learning_rate * (1 - (step - 1) / config.steps)
            step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for param, grad, (first_moment, second_moment) in zip(
                parameters, (bias_grad, weight_grads, *factor_grads.T), moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad * grad - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
        model = cls(
            bias.item(),
            prior_mean.astype(np.float32),
            np.zeros((num_features, config.factors), np.float32, order="F"),
        )
        model.weights[seen], model.factors[seen] = weights, factors
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def slopes(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        sizes = np.diff(rows.offsets)
        num_features = len(self.weights)
        entry_grads = errors.repeat(sizes) * rows.values
        factor_grads = self.factors.T * -np.bincount(
            rows.columns, entry_grads * rows.values, num_features
        ).astype(self.factors.dtype)
        for grad, total in zip(factor_grads, factor_sums):
            grad += np.bincount(
                rows.columns, entry_grads * total.repeat(sizes), num_features
            )
        return (
            errors.sum(),
            np.bincount(rows.columns, entry_grads, num_features).astype(
                self.weights.dtype
            ),
            factor_grads.T,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and, for each latent factor, the per-row weighted sums."""
        self_interactions = (
            rows.values**2 * (self.factors**2).sum(axis=1)[rows.columns] / 2
        )
        unary_terms = rows.values * self.weights[rows.columns] - self_interactions
        factor_sums = [
            segment_sums(rows.values * factor.take(rows.columns), rows.offsets)
            for factor in self.factors.T
        ]
        return (
            _logistic(
                self.bias
                + segment_sums(unary_terms, rows.offsets)
                + sum(total**2 for total in factor_sums) / 2
            ),
            factor_sums,
        )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
