"""Numeric helpers for mixing: per-source targets, per-shard slot counts, and block permutations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from foliowalk.llm.batches import mix64


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed among the other sources. If all reach their cap, the remainder is left unallocated.
    """
    caps = [Fraction(max_epochs) * size for size in sizes]
    exact_weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights)
    # Process sources in the order they reach their cap, so each allocation is final after a single pass.
    for source in sorted(
        (source for source, weight in enumerate(exact_weights) if weight),
        key=lambda s: caps[s] / exact_weights[s],
    ):
        targets[source] = min(
            caps[source], remaining * exact_weights[source] / remaining_weight
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def sample_slot_counts(
    rng: np.random.Generator, quotas: np.ndarray, n_slots: int
) -> np.ndarray:
    """Allocate ``n_slots`` slots among sources by multinomial sampling, in proportion to their remaining quotas.

    Counts that exceed a quota are resampled. Per-shard counts therefore vary, while totals across shards are exact.
    """
    counts = np.zeros_like(quotas)
    while n_unassigned := min(n_slots, quotas.sum()) - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range (Black and
    Rogaway, 2002). Permutations are never materialized. An index at or above its size is returned unchanged.
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(4):
            left, right = right, left ^ (
                mix64(keys[pending] + (right << 2 | round_index)) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
