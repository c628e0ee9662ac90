"""Multi-index hashing for the Hamming distance (Norouzi, Punjani and Fleet, CVPR 2012).

If two signatures differ in at most ``d`` positions and are split into ``m`` chunks, then by the
pigeonhole principle some chunk differs in at most ``d // m`` positions. Each chunk is therefore
indexed once per combination of that many positions, with those positions masked out.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

from hemwise.llm.kernels.words import mix64


@dataclass(frozen=True)
class MultiIndex:
    """An index in which any two signatures within Hamming distance ``max_distance`` share a key."""

    chunks: int = 16
    chunk_length: int = 6
    max_distance: int = 31

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.length:
            raise ValueError(
                f"max_distance must be at least 0 and below {self.length}."
            )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_length

    @property
    def chunk_errors(self) -> int:
        """The maximum number of mismatches in a chunk that still yields a shared key."""
        return self.max_distance // self.chunks

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's keys, one per chunk and combination of masked positions."""
        position_salts = np.arange(1, self.length + 1, dtype=np.uint64) << 32
        hashes = mix64(signatures + position_salts).reshape(
            -1, self.chunks, self.chunk_length
        )
        masked_positions = np.array(
            list(combinations(range(self.chunk_length), self.chunk_errors)), int
        )
        keys = hashes.sum(axis=2, keepdims=True) - hashes[:, :, masked_positions].sum(
            axis=3
        )
        return keys.reshape(len(signatures), -1).view(np.int64)

    def miss_chance(self, p_match: float) -> float:
        """Return the probability of sharing no key, given the per-symbol match probability."""
        return (
            binomial_tail(self.chunk_length, 1 - p_match, self.chunk_errors)
            ** self.chunks
        )


def binomial_tail(trials: int, probability: float, count: int) -> float:
    """Return the binomial probability of more than ``count`` successes."""
    tail = range(count + 1, trials + 1)
    return sum(
        comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in tail
    )
