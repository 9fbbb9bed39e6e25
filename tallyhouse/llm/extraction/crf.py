"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

_PASSES, _CHAINS_PER_STEP = 12, 32
_LEARNING_RATE, _DECAY = 0.3, 0.05


class Chain(NamedTuple):
    """A training sequence: the features, incoming edge type (`ties`) and label of each position."""

    features: Sequence[Sequence[str]]
    ties: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class ChainField:
    """A binary linear-chain CRF.

    `weights` holds the emission weights for label 1 relative to label 0.
    `transitions[edge_type][a][b]` is the score of a transition from label a to label b.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    @classmethod
    def fit(
        cls, chains: Sequence[Chain], tie_kinds: int, seed: int = 0
    ) -> "ChainField":
        """Maximise the L2-regularised conditional log-likelihood of the labels with AdaGrad."""
        chains = sorted(
            (seq for seq in chains if len(seq.labels)), key=lambda c: len(c.labels)
        )
        vocab = sorted(
            {name for seq in chains for names in seq.features for name in names}
        )
        feature_ids = {name: index for index, name in enumerate(vocab)}
        batch_starts = range(0, len(chains), _CHAINS_PER_STEP)
        batches = [
            _PaddedBatch(chains[start : start + _CHAINS_PER_STEP], feature_ids)
            for start in batch_starts
        ]
        parameters = np.zeros(len(vocab) + 4 * tie_kinds)
        weights = parameters[: len(vocab)]
        transitions = parameters[len(vocab) :].reshape(-1, 2, 2)
        squared_grad_sum = np.ones_like(parameters)
        rng = np.random.default_rng(seed)
        for _ in range(_PASSES):
            for index in rng.permutation(len(batches)):
                gradient = (
                    batches[index].gradient(weights, transitions) + _DECAY * parameters
                )
                squared_grad_sum += gradient**2
                parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return cls(dict(zip(vocab, weights.tolist())), transitions.tolist())

    def decode(
        self, features: Sequence[Sequence[str]], edge_types: Sequence[int]
    ) -> list[bool]:
        """Return the most likely labels using Viterbi. The start state is 0; ties resolve to 0."""
        score_0, score_1, backpointers = 0.0, -np.inf, []
        for names, edge_type in zip(features, edge_types):
            (trans_00, trans_01), (trans_10, trans_11) = self.transitions[edge_type]
            to_0 = (score_0 + trans_00, score_1 + trans_10)
            to_1 = (score_0 + trans_01, score_1 + trans_11)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            score_0 = max(to_0)
            score_1 = max(to_1) + sum(map(self.weights.get, names, repeat(0.0)))
        labels, label = [], score_1 > score_0
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


class _PaddedBatch:
    """A mini-batch stored as arrays of shape (position, chain), padded to the longest chain."""

    def __init__(self, chains: Sequence[Chain], feature_ids: Mapping[str, int]):
        lengths = np.array([len(seq.labels) for seq in chains])
        self._real = np.arange(lengths.max())[:, None] < lengths
        self._ties, self._labels = np.zeros((2, *self._real.shape), np.int64)
        self._ties.T[self._real.T] = np.concatenate([seq.ties for seq in chains])
        self._labels.T[self._real.T] = np.concatenate([seq.labels for seq in chains])
        position_features = [names for seq in chains for names in seq.features]
        flat_indices = (
            np.arange(self._real.size).reshape(self._real.shape).T[self._real.T]
        )
        self._cells = np.repeat(
            flat_indices, [len(names) for names in position_features]
        )
        self._features = np.fromiter(
            map(feature_ids.get, chain.from_iterable(position_features)), np.int64
        )

    def gradient(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Compute expected minus observed feature counts with the forward-backward algorithm."""
        mask, labels = self._real, self._labels
        emissions = np.bincount(
            self._cells, weights[self._features], mask.size
        ).reshape(mask.shape)
        # Padding scores the same under every labelling, so it does not affect the probabilities.
        log_potentials = transitions[self._ties] * mask[..., None, None]
        log_potentials[..., 1] += emissions[..., None]
        forward, backward = np.zeros((2, len(mask) + 1, mask.shape[1], 2))
        forward[0, :, 1] = -np.inf
        for t in range(len(mask)):
            forward[t + 1] = np.logaddexp.reduce(
                forward[t][:, :, None] + log_potentials[t], axis=1
            )
        for t in reversed(range(len(mask))):
            backward[t] = np.logaddexp.reduce(
                log_potentials[t] + backward[t + 1][:, None, :], axis=2
            )
        log_z = backward[0, :, 0, None, None]
        residuals = np.exp(
            forward[:-1, :, :, None] + log_potentials + backward[1:, :, None, :] - log_z
        )
        prev_labels = np.vstack([np.zeros_like(labels[:1]), labels[:-1]])
        residuals[*np.indices(mask.shape), prev_labels, labels] -= 1
        transition_grad = [
            residuals[mask & (self._ties == edge_type)].sum(axis=0)
            for edge_type in range(len(transitions))
        ]
        emission_grad = residuals[..., 1].sum(axis=2).ravel()
        weight_grad = np.bincount(
            self._features, emission_grad[self._cells], len(weights)
        )
        return np.concatenate([weight_grad, np.ravel(transition_grad)])
