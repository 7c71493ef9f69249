"""Word n-gram hashing, MinHash banding, and LSH parameter selection for a target recall (Broder, 1997)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from foliowalk.llm.batches import run_offsets, mix64

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_NGRAM_BATCH_SIZE = 1024


def hash_ngrams(text: bytes, n: int) -> np.ndarray:
    """Return a text's distinct word n-grams as sorted 64-bit hashes. Fewer than ``n`` words form one n-gram."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    hashes = word_hashes
    for shift in range(1, min(n, len(word_hashes))):
        hashes = hashes[:-1] * _GOLDEN_GAMMA + word_hashes[shift:]
    hashes.sort()
    return hashes[run_offsets(hashes)[:-1]]


@dataclass(frozen=True)
class LshBanding:
    """Two sets become candidates if all ``n_rows`` MinHash values match in at least one of ``n_bands`` bands."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Choose the longest bands that reach ``recall`` at the threshold, to minimize false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if (banding := cls(n_bands, n_rows)).recall(threshold) >= recall:
                    return banding
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity matches in at least one band."""
        return 1 - math.pow(1 - similarity**self.n_rows, self.n_bands)


class BandHasher:
    """Computes the MinHash signature of an n-gram set and reduces it to one hash per band."""

    def __init__(self, banding: LshBanding, seed: int) -> None:
        rng = np.random.default_rng(seed)
        # An odd multiplier permutes the 32-bit integers.
        self.permutations = (
            rng.integers(
                2**32, size=(banding.n_bands * banding.n_rows, 1), dtype=np.uint32
            )
            | 1
        )
        self.row_factors = (
            rng.integers(2**64, size=(banding.n_bands, banding.n_rows), dtype=np.uint64)
            | 1
        )

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = mix64(ngrams).astype(np.uint32)
        signature = np.full(len(self.permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _NGRAM_BATCH_SIZE):
            np.minimum(
                signature,
                (self.permutations * hashes[start : start + _NGRAM_BATCH_SIZE]).min(
                    axis=1
                ),
                out=signature,
            )
        return (
            (signature.reshape(self.row_factors.shape) * self.row_factors)
            .sum(axis=1)
            .view(np.int64)
        )
