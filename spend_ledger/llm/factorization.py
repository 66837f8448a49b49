"""A factorization machine for binary classification of feature sets (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a short vector of latent factors. Two co-occurring features
contribute the dot product of their vectors. All pairwise interactions in a set are summed in linear
time as half the difference between the square of the sum and the sum of the squares.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from spend_ledger.llm.words import sizes_to_offsets, concat_ranges


class FeatureSets(NamedTuple):
    """CSR-style feature sets: set ``i`` holds the distinct feature indices ``members[offsets[i]:offsets[i + 1]]``."""

    members: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "FeatureSets":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return FeatureSets(
            self.members[concat_ranges(self.offsets[rows], sizes)].astype(np.int64),
            sizes_to_offsets(sizes),
        )

    def total(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum per-feature scalars or vectors over each set."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros((len(is_nonempty), *feature_values.shape[1:]))
        for column, values in zip(
            np.atleast_2d(sums.T), np.atleast_2d(feature_values.T)
        ):
            column[is_nonempty] = np.add.reduceat(
                values.take(self.members), self.offsets[:-1][is_nonempty]
            )
        return sums

    def spread(self, set_values: np.ndarray, num_features: int) -> np.ndarray:
        """For each feature, sum the values of the sets that contain it."""
        return np.bincount(
            self.members, np.repeat(set_values, np.diff(self.offsets)), num_features
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad with sparsity-inducing regularization.

    A long text has thousands of features and millions of pairs, of which only a few matter. Weights
    therefore get an L1 penalty and factor vectors a group lasso penalty, so each stays at zero unless
    its gradient outweighs the penalty.
    """

    factors: int = 4
    steps: int = 1500
    batch_rows: int = 512
    weight_rate: float = 1.0
    factor_rate: float = 0.1
    weight_penalty: float = 1.0
    factor_penalty: float = 3.0
    seed: int = 0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(eq=False)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _margins(self, feature_sets: FeatureSets) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = feature_sets.total(self.factors)
        unary_terms = feature_sets.total(
            self.weights - 0.5 * (self.factors**2).sum(axis=1)
        )
        return self.bias + unary_terms + 0.5 * (factor_sums**2).sum(axis=1), factor_sums

    def probabilities(self, feature_sets: FeatureSets) -> np.ndarray:
        return _sigmoid(self._margins(feature_sets)[0])

    @classmethod
    def fit(
        cls,
        feature_sets: FeatureSets,
        labels: np.ndarray,
        weight_penalty_scales: np.ndarray,
        training: TrainingConfig = TrainingConfig(),
        factor_penalty_scales: np.ndarray | float = 1.0,
    ) -> "FactorizationMachine":
        """Fit a model by minimizing log loss. Training is deterministic for the same input.

        ``weight_penalty_scales`` and ``factor_penalty_scales`` multiply each feature's weight and factor penalties.
        """
        rng = np.random.default_rng(training.seed)
        num_rows = len(labels)
        num_features = len(weight_penalty_scales)
        bias = np.log((labels.sum() + 0.1) / (num_rows - labels.sum() + 0.9))
        if not len(feature_sets.members):
            return cls(
                float(bias),
                np.zeros(num_features),
                np.zeros((num_features, training.factors)),
            )
        model = cls(
            float(bias),
            np.zeros(num_features),
            rng.normal(0, 0.01, (num_features, training.factors)),
        )
        bias_accumulator = 1.0
        weight_accumulator = np.ones(num_features)
        factor_accumulator = np.ones(num_features)
        batch_size = min(num_rows, training.batch_rows)
        factor_penalties = training.factor_penalty * np.reshape(
            factor_penalty_scales, (-1, 1)
        )
        for _ in range(training.steps):
            batch_indices = rng.choice(num_rows, batch_size, replace=False)
            batch = feature_sets.take(batch_indices)
            margins, factor_sums = model._margins(batch)
            errors = _sigmoid(margins) - labels[batch_indices]
            weight_grads = batch.spread(errors, num_features)
            factor_grads = -weight_grads[:, None] * model.factors
            for column in range(training.factors):
                factor_grads[:, column] += batch.spread(
                    errors * factor_sums[:, column], num_features
                )

            bias_accumulator += errors.sum() ** 2
            model.bias -= (
                training.weight_rate * errors.sum() / np.sqrt(bias_accumulator)
            )

            weight_accumulator += weight_grads**2
            learning_rates = training.weight_rate / np.sqrt(weight_accumulator)
            updated = model.weights - learning_rates * weight_grads
            shrinkage = (
                learning_rates
                * weight_penalty_scales
                * training.weight_penalty
                * batch_size
                / num_rows
            )
            model.weights = np.sign(updated) * np.maximum(
                np.abs(updated) - shrinkage, 0
            )

            factor_accumulator += (factor_grads**2).sum(axis=1)
            learning_rates = training.factor_rate / np.sqrt(factor_accumulator)[:, None]
            updated = model.factors - learning_rates * factor_grads
            norms = np.linalg.norm(updated, axis=1, keepdims=True) + 1e-12
            model.factors = updated * np.maximum(
                1 - learning_rates * factor_penalties * batch_size / num_rows / norms, 0
            )
        return model
