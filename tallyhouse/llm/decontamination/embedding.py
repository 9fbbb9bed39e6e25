"""Locality-sensitive hashing for edit distance over sequences of word ids.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence.
Each step emits the current symbol and advances if the random bit for that step and symbol is set.
Two walks misaligned by an edit tend to resynchronise, so a small edit distance becomes a small
Hamming distance. Sampling coordinates then hashes similar sequences to the same bucket (Zhang and
Zhang, "EmbedJoin", 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SAMPLES_PER_WALK = 16
COORDINATES_PER_SAMPLE = 6
# Walks agree in contiguous runs, so each sample draws its coordinates from one band of steps.
_BAND_SIZE = 14
_RANDOM_BITS_PER_STEP = 256
_MAX_WALKS = 256
_NUM_TRIALS = 500

# Out-of-vocabulary id, shared by all words that appear in no benchmark item.
UNKNOWN = 0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Walks:
    """CGK random walks and the coordinates sampled from each.

    `coins` holds the random bits, indexed by step, walk and symbol. `samples` is indexed by
    coordinate, walk and sample.
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def reaching(
        cls,
        recall: float,
        chunks: Sequence[np.ndarray],
        edit_rate: float,
        rng: np.random.Generator,
    ) -> "Walks":
        """Generate enough walks to reach the target `recall` on randomly edited `chunks`.

        Each trial applies the maximum number of edits and checks only one window for a collision,
        so recall on real text is higher.
        """
        originals = [
            chunks[index] for index in rng.integers(len(chunks), size=_NUM_TRIALS)
        ]
        edited = [
            _apply_random_edits(chunk, allowed_edits(len(chunk), edit_rate), rng)
            for chunk in originals
        ]
        lengths = [len(chunk) for chunk in chunks]
        walks, detected = [], np.zeros(_NUM_TRIALS, bool)
        while not walks or detected.mean() < recall:
            if len(walks) == _MAX_WALKS:
                raise ValueError(
                    f"A recall of {recall} is out of reach at edit rate {edit_rate}."
                )
            walks.append(cls._one(min(lengths), max(lengths), rng))
            keys, in_bounds = walks[-1].keys_of_whole(originals)
            detected |= ((keys == walks[-1].keys_of_whole(edited)[0]) & in_bounds).any(
                axis=0
            )
        random_bits, samples = zip(*((walk.coins, walk.samples) for walk in walks))
        return cls(np.concatenate(random_bits, axis=1), np.concatenate(samples, axis=1))

    @classmethod
    def _one(
        cls, min_length: int, max_length: int, rng: np.random.Generator
    ) -> "Walks":
        def sample(num_steps: int) -> np.ndarray:
            band_size = min(_BAND_SIZE, num_steps)
            offsets = np.resize(rng.permutation(band_size), COORDINATES_PER_SAMPLE)
            return rng.integers(num_steps - band_size + 1) + offsets

        # A walk takes two steps per symbol on average and at least one, so the first sample stays
        # within every chunk and an exact copy always collides.
        num_steps = 2 * max_length
        samples = [
            sample(min_length),
            *(sample(num_steps) for _ in range(SAMPLES_PER_WALK - 1)),
        ]
        random_bits = rng.integers(
            2, size=(num_steps, 1, _RANDOM_BITS_PER_STEP), dtype=np.uint8
        )
        return cls(random_bits, np.array(samples).T[:, None, :])

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled symbols' hash and last position, indexed by table and start."""
        num_steps, num_walks, _ = self.coins.shape
        symbols = np.concatenate([symbols, np.full(num_steps, UNKNOWN)])
        bit_indices = symbols % _RANDOM_BITS_PER_STEP
        walk_ids = np.arange(num_walks)[:, None]
        positions = np.empty((num_steps, num_walks, len(starts)), np.int64)
        positions[0], offsets = starts, walk_ids * _RANDOM_BITS_PER_STEP
        for step_bits, pos, next_pos in zip(self.coins, positions, positions[1:]):
            np.add(pos, step_bits.take(bit_indices.take(pos) + offsets), out=next_pos)
        sampled = positions[self.samples, walk_ids].reshape(
            COORDINATES_PER_SAMPLE, -1, len(starts)
        )
        keys = np.arange(sampled.shape[1], dtype=np.uint64)[:, None]
        for coordinate in symbols.astype(np.uint64).take(sampled):
            keys = keys * _HASH_MULTIPLIER + coordinate
        return keys, sampled.max(axis=0)

    def keys_of_whole(
        self, chunks: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash key and whether its sample is in bounds, indexed by table and chunk."""
        ends = np.cumsum([len(chunk) for chunk in chunks])
        keys, last_positions = self.keys(
            np.concatenate(chunks), np.append(0, ends[:-1])
        )
        return keys, last_positions < ends


def allowed_edits(num_words: int, edit_rate: float) -> int:
    return int(num_words * edit_rate + 1e-9)


def _apply_random_edits(
    chunk: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Copy `chunk` with `num_edits` evenly or randomly spaced word edits.

    Each edit is a substitution, deletion or insertion.
    """
    if rng.random() < 0.5:
        positions = (
            (np.arange(num_edits) + rng.random()) * len(chunk) / max(num_edits, 1)
        ).astype(int)
    else:
        positions = np.sort(rng.permutation(len(chunk))[:num_edits])
    words = chunk.tolist()
    for pos, edit_type in zip(
        positions[::-1].tolist(), rng.integers(3, size=num_edits).tolist()
    ):
        words[pos : pos + 1] = ([UNKNOWN], [], [words[pos], UNKNOWN])[edit_type]
    return np.array(words, np.int64)
