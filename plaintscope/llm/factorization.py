"""A second-order factorization machine (Rendle, 2010) on binary features, with logistic loss."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from plaintscope.llm import arrays

_BATCH_SIZE = 256
_LINEAR_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.05
# L2 penalties (Gaussian priors) on the full-sample loss. Interactions are penalised more heavily.
_LINEAR_PENALTY = 0.1
_FACTOR_PENALTY = 1.0


class SparseFeatures(NamedTuple):
    """A sparse binary matrix, stored as concatenated feature indices and a count per row."""

    indices: np.ndarray
    sizes: np.ndarray


@dataclass
class FactorizationMachine:
    """Models log-odds as the sum of a bias, linear weights and pairwise factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(features)[0]

    def _forward(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability and factor sums for each row.

        Pairwise interactions are computed in linear time as (square of sum - sum of squares) / 2.
        """
        row_indices = arrays.parent_indices(features.sizes)
        factors = self.factors[features.indices]
        sums = _sum_by_group(row_indices, factors, len(features.sizes))
        unary_terms = self.weights[features.indices] - (factors**2).sum(axis=1) / 2
        logits = (
            self.bias
            + np.bincount(row_indices, unary_terms, len(sums))
            + (sums**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, sums

    def gradients(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the summed log loss with respect to bias, weights and factors."""
        probabilities, sums = self._forward(features)
        row_indices = arrays.parent_indices(features.sizes)
        errors = probabilities - labels
        factor_grads = errors[row_indices, None] * (
            sums[row_indices] - self.factors[features.indices]
        )
        return [
            errors.sum(keepdims=True),
            np.bincount(features.indices, errors[row_indices], len(self.weights)),
            _sum_by_group(features.indices, factor_grads, len(self.weights)),
        ]


def fit_factorization_machine(
    features: SparseFeatures,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    n_steps: int,
) -> FactorizationMachine:
    """Fit a model using mini-batch AdaGrad with a fixed seed.

    With no features, the model predicts the smoothed base rate.
    """
    rng = np.random.default_rng(0)
    base_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)])
    factors = rng.normal(0, 0.05, (n_features, rank))
    model = FactorizationMachine(base_logit, np.zeros(n_features), factors)
    if not n_features or not len(labels):
        return model

    params = [model.bias, model.weights, model.factors]
    accumulators = [np.full_like(param, 0.01) for param in params]
    learning_rates = [
        _LINEAR_LEARNING_RATE,
        _LINEAR_LEARNING_RATE,
        _FACTOR_LEARNING_RATE,
    ]
    batch_size = min(_BATCH_SIZE, len(labels))
    penalties = (
        np.array([0, _LINEAR_PENALTY, _FACTOR_PENALTY]) * batch_size / len(labels)
    )
    offsets = arrays.sizes_to_offsets(features.sizes)
    for _ in range(n_steps):
        batch_indices = rng.choice(len(labels), batch_size, replace=False)
        sizes = features.sizes[batch_indices]
        batch = SparseFeatures(
            features.indices[arrays.concat_ranges(offsets[batch_indices], sizes)], sizes
        )
        grads = model.gradients(batch, labels[batch_indices])
        for param, grad, accumulator, learning_rate, penalty in zip(
            params, grads, accumulators, learning_rates, penalties
        ):
            grad = grad + penalty * param
            accumulator += grad**2
            param -= learning_rate * grad / np.sqrt(accumulator)
    return model


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    totals = np.zeros((n_groups, rows.shape[1]))
    for column, values in enumerate(rows.T):
        totals[:, column] = np.bincount(group_ids, values, n_groups)
    return totals
