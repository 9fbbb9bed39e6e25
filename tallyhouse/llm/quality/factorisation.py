"""A second-order factorisation machine for binary classification.

See Rendle, "Factorization Machines", 2010.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import tanh

import numpy as np

# A labelled sparse vector as (unique indices, values, 0/1 label).
Example = tuple[np.ndarray, np.ndarray, int]

_LEARNING_RATE, _FACTOR_LEARNING_RATE = 0.15, 0.02
_WEIGHT_DECAY, _FACTOR_DECAY = 1e-4, 1e-3
_ROUNDS, _LEAST_STEPS_PER_ROUND = 6, 1_000
# Hold out 10% of the examples for validation, provided that yields at least this many.
_MIN_VALIDATION_EXAMPLES = 50


@dataclass(frozen=True)
class FactorisationMachine:
    """Models log odds as a linear term plus low-rank pairwise feature interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], dimensions: int, rank: int, seed: int
    ) -> "FactorisationMachine":
        """Minimise logistic loss with AdaGrad, stopping early when validation loss increases.

        With no training examples, the model always predicts 0.5.
        """
        rng = np.random.default_rng(seed)
        factors = rng.normal(0, 0.01 if examples else 0, (dimensions, rank))
        model = cls(np.zeros(1), np.zeros(dimensions), factors)
        accumulators = cls(*(np.full_like(param, 1e-2) for param in model._parts()))
        shuffled = [examples[index] for index in rng.permutation(len(examples))]
        val_size = (
            len(examples) // 10 if len(examples) >= 10 * _MIN_VALIDATION_EXAMPLES else 0
        )
        val_set = shuffled[:val_size]
        train_set = shuffled[val_size:]
        best_model, best_loss = model, np.inf
        for _ in range(_ROUNDS if train_set else 0):
            steps = max(len(train_set), _LEAST_STEPS_PER_ROUND)
            for index in rng.permutation(steps) % len(train_set):
                model._learn(*train_set[index], accumulators)
            loss = sum(
                np.logaddexp(0, (1 - 2 * y) * model.log_odds(i, v))
                for i, v, y in val_set
            )
            if loss > best_loss:
                break
            best_model = cls(*(param.copy() for param in model._parts()))
            best_loss = loss
        return best_model

    def log_odds(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Compute the log odds in linear time.

        The pairwise interaction term equals (square of the sum - sum of the squares) / 2.
        """
        terms = self.factors.take(indices, axis=0) * values[:, None]
        total = np.ones(len(terms)) @ terms
        interactions = (total @ total - np.vdot(terms, terms)) / 2
        return float(self.bias[0] + self.weights.take(indices) @ values + interactions)

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        return (1 + tanh(self.log_odds(indices, values) / 2)) / 2

    def _learn(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
        accumulators: "FactorisationMachine",
    ) -> None:
        error = self.probability(indices, values) - label
        factors = self.factors[indices]
        scales = values[:, None]
        weight_grad = error * values + _WEIGHT_DECAY * self.weights[indices]
        factor_grad = (
            error * scales * (values @ factors - factors * scales)
            + _FACTOR_DECAY * factors
        )
        _adagrad_step(self.bias, accumulators.bias, 0, error, _LEARNING_RATE)
        _adagrad_step(
            self.weights, accumulators.weights, indices, weight_grad, _LEARNING_RATE
        )
        _adagrad_step(
            self.factors,
            accumulators.factors,
            indices,
            factor_grad,
            _FACTOR_LEARNING_RATE,
        )

    def _parts(self) -> tuple[np.ndarray, ...]:
        return self.bias, self.weights, self.factors


def _adagrad_step(
    parameters: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray | int,
    gradient: np.ndarray | float,
    learning_rate: float,
) -> None:
    accumulator[indices] = squared_grad_sum = accumulator[indices] + gradient * gradient
    parameters[indices] -= learning_rate * gradient / np.sqrt(squared_grad_sum)
