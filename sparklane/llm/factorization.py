"""A factorization machine for binary classification over sparse binary features (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors. Each pair of features in an example contributes
the dot product of their factors, so an interaction can matter even if neither feature does alone, without storing a
weight per pair. The interaction term is divided by the example's feature count, so that it grows no faster with
example size than the linear term.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sparklane.llm.adam import Adam, sigmoid

_EXAMPLES_PER_BATCH = 256
_FEATURES_PER_BATCH = 2**14


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. L2 penalties are relative to the loss summed over all examples."""

    factors: int = 8
    steps: int = 600
    rate: float = 0.1
    weight_penalty: float = 1.0
    factor_penalty: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier whose input examples are lists of distinct feature indices."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: pa.ListArray) -> np.ndarray:
        """Return the probability of label 1 for each example."""
        return self._evaluate(examples)[0]

    def gradients(self, examples: pa.ListArray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        example_ids, feature_ids, sizes = _flatten_examples(examples)
        probabilities, factor_sums = self._evaluate(examples)

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(feature_ids, values[example_ids], len(self.weights))

        grad_logits = (probabilities - labels) / len(labels)
        grad_interactions = grad_logits / sizes
        grad_factors = -self.factors * sum_by_feature(grad_interactions)[:, None]
        for grad_factor, factor_sum in zip(grad_factors.T, factor_sums):
            grad_factor += sum_by_feature(grad_interactions * factor_sum)
        return [
            grad_logits.sum(keepdims=True),
            sum_by_feature(grad_logits),
            grad_factors,
        ]

    def _evaluate(self, examples: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and the per-example sums of each factor."""
        example_ids, feature_ids, sizes = _flatten_examples(examples)

        def sum_by_example(values: np.ndarray) -> np.ndarray:
            return np.bincount(example_ids, values, len(examples))

        factors = self.factors.take(feature_ids, axis=0)
        factor_sums = [sum_by_example(factor) for factor in factors.T]
        interactions = sum(
            factor_sum**2 for factor_sum in factor_sums
        ) - sum_by_example(np.einsum("ij,ij->i", factors, factors))
        return (
            sigmoid(
                self.bias
                + sum_by_example(self.weights[feature_ids])
                + interactions / (2 * sizes)
            ),
            factor_sums,
        )


def fit(
    examples: pa.ListArray,
    labels: np.ndarray,
    scales: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train on mini-batches. `scales` sets how large each feature's weight can grow for the same L2 penalty.

    Each step updates only the features in its batch, and a feature's penalty is split evenly across its occurrences.
    Unseen features stay at 0. With no training examples, the model always predicts the smoothed prior of label 1,
    which is then below 0.5.
    """
    feature_counts = np.zeros(len(scales), np.int64)
    scales = scales.astype(np.float32)
    for start in range(0, len(examples), _EXAMPLES_PER_BATCH):
        np.add.at(
            feature_counts,
            examples.slice(start, _EXAMPLES_PER_BATCH).flatten().to_numpy(),
            1,
        )
    bias, params = _run_gradient_descent(
        examples, labels, scales, feature_counts, config
    )
    weights = np.zeros_like(scales)
    factors = np.zeros((len(scales), config.factors), np.float32)
    weights[feature_counts > 0], factors[feature_counts > 0] = (
        params[:, 0],
        params[:, 1:],
    )
    return FactorizationMachine(bias, weights * scales, factors)


def _run_gradient_descent(
    examples: pa.ListArray,
    labels: np.ndarray,
    scales: np.ndarray,
    feature_counts: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted bias and a matrix with one row per observed feature: its unscaled weight, then its factors."""
    rng = np.random.default_rng(config.seed)
    prior_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
    feature_to_row = np.cumsum(feature_counts > 0, dtype=np.int32) - 1
    params = np.zeros(
        (np.count_nonzero(feature_counts), 1 + config.factors), np.float32
    )
    for start in range(0, len(params), _FEATURES_PER_BATCH):
        factors = params[start : start + _FEATURES_PER_BATCH, 1:]
        factors[:] = rng.normal(0, 0.1, factors.shape)
    penalties = np.array(
        [config.weight_penalty] + [config.factor_penalty] * config.factors, np.float32
    )
    bias = np.log([prior_odds], dtype=np.float32)
    bias_optimiser, optimiser = (
        Adam([parameter], config.rate, config.steps) for parameter in (bias, params)
    )
    local_ids = np.zeros(len(scales), np.int64)
    for _ in range(config.steps if len(labels) else 0):
        batch_indices = rng.choice(
            len(labels), min(len(labels), _EXAMPLES_PER_BATCH), replace=False
        )
        batch = examples.take(batch_indices)
        batch_features, batch_counts = np.unique(
            batch.values.to_numpy(), return_counts=True
        )
        local_ids[batch_features] = np.arange(len(batch_features))
        reindexed_batch = pa.LargeListArray.from_arrays(
            batch.offsets, local_ids[batch.values.to_numpy()]
        )
        batch_params = params.take(feature_to_row[batch_features], axis=0)
        batch_scales = scales[batch_features]
        model = FactorizationMachine(
            bias, batch_params[:, 0] * batch_scales, batch_params[:, 1:].copy()
        )
        grad_bias, grad_weights, grad_factors = model.gradients(
            reindexed_batch, labels[batch_indices]
        )
        grad_params = np.hstack(
            [(grad_weights * batch_scales)[:, None], grad_factors], dtype=np.float32
        )
        penalty_fractions = (
            batch_counts / (feature_counts[batch_features] * len(batch_indices))
        ).astype(np.float32)
        bias_optimiser.step([grad_bias])
        optimiser.step_rows(
            feature_to_row[batch_features],
            grad_params + penalty_fractions[:, None] * penalties * batch_params,
        )
    return bias, params


def _flatten_examples(
    examples: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the example and feature index of each entry, and each example's size clamped to at least 1."""
    lengths = examples.value_lengths().to_numpy()
    return (
        np.repeat(np.arange(len(examples)), lengths),
        examples.flatten().to_numpy(),
        np.maximum(lengths, 1),
    )
