"""One-vs-one linear SVMs over hashed character n-grams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations
from math import tanh

import numpy as np

from tallyhouse.llm.arrays import code_points, build_lowercase_table

_HASH_BITS = 14
DIMENSIONS = 1 << _HASH_BITS
MAX_NGRAM_LENGTH = 4
# Limits memory usage for very long texts.
_NGRAM_BATCH_SIZE = 1 << 16

_PENALTY, _TOLERANCE, _MOST_PASSES = 1.0, 0.05, 30
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")

# A sparse vector as (unique indices, values).
Vector = tuple[np.ndarray, np.ndarray]


def gram_vector(text: str) -> Vector | None:
    """Return the square roots of the relative n-gram frequencies of the full text.

    Letters are lowercased and each run of non-letters is collapsed to a single space. Returns None
    if the text contains no letters.
    """
    codes = _build_letter_table().take(code_points(f" {text} "))
    is_letter = codes != _SPACE
    codes = codes[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    if len(codes) == 1:
        return None
    batch_starts = range(0, len(codes), _NGRAM_BATCH_SIZE)
    counts = reduce(np.add, (_count_ngrams(codes[start:]) for start in batch_starts))
    indices = (counts > 0).nonzero()[0]
    counts = counts[indices]
    return indices.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _count_ngrams(codes: np.ndarray) -> np.ndarray:
    """Count the n-grams starting in the first `_NGRAM_BATCH_SIZE` code points, by hash bucket."""
    hashes = [codes[:_NGRAM_BATCH_SIZE] * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        next_codes = codes[offset : offset + _NGRAM_BATCH_SIZE]
        hashes.append((hashes[-1][: len(next_codes)] ^ next_codes) * _HASH_MULTIPLIER)
    return np.bincount(
        np.concatenate(hashes) >> np.uint32(32 - _HASH_BITS), minlength=DIMENSIONS
    )


def fit_linear_svm(vectors: Sequence[Vector], labels: Sequence[int]) -> np.ndarray:
    """Fit squared-hinge SVM weights using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(DIMENSIONS, np.float32)
    duals = [0.0] * len(vectors)
    ridge = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_MOST_PASSES):
        max_step = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            (indices, values), label = vectors[row], labels[row]
            gradient = (
                label * float(weights.take(indices) @ values) - 1 + ridge * duals[row]
            )
            # The vectors are L2-normalised, so the squared norm in the denominator is 1.
            if step := max(-duals[row], -gradient / (1 + ridge)):
                duals[row] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class Tournament:
    """A one-vs-one classifier with a binary SVM for each pair of `classes`.

    Each column of `weights` is one SVM, and a positive margin favours its first class. `pairs`
    holds the indices of each SVM's first and second class.
    """

    classes: Sequence[str]
    pairs: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, classes: set[str], svms: Mapping[tuple[str, str], np.ndarray]
    ) -> "Tournament":
        sorted_classes = sorted(classes)
        weights = np.array(
            [svms[pair] for pair in combinations(sorted_classes, 2)], np.float32
        )
        pairs = np.array(list(combinations(range(len(sorted_classes)), 2)))
        return cls(sorted_classes, pairs.T, np.ascontiguousarray(weights.T))

    def winner(self, vector: Vector) -> tuple[str, float]:
        """Return the class with the most votes and its minimum margin, scaled to [0, 1].

        Ties are broken by the largest minimum margin.
        """
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        indices, values = vector
        margins = np.full((len(self.classes),) * 2, np.inf)
        first, second = self.pairs
        margins[first, second] = values @ self.weights.take(indices, axis=0)
        margins[second, first] = -margins[first, second]
        scores = list(
            zip((margins > 0).sum(axis=1).tolist(), margins.min(axis=1).tolist())
        )
        best_score = max(scores)
        return self.classes[scores.index(best_score)], (1 + tanh(2 * best_score[1])) / 2


@cache
def _build_letter_table() -> np.ndarray:
    return build_lowercase_table(np.char.isalpha, _SPACE)
