"""Choose how many documents of each length to sample to meet a token budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Knapsack capacity in tokens, before adding twice the longest document. Sets the DP table size.
KNAPSACK_TOKENS = 2**16


def sample_to_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents to sample for each positive length.

    Most of a large budget is allocated proportionally to preserve the length distribution. A
    bounded knapsack fills the remainder by finding the reachable total nearest to the budget.
    """
    proportional_budget = max(0, budget - KNAPSACK_TOKENS - 2 * int(lengths.max()))
    sample_counts = _proportional_counts(lengths, counts, proportional_budget, rng)
    remaining = budget - int(lengths @ sample_counts)
    return sample_counts + nearest_subset_sum(
        lengths, counts - sample_counts, remaining, rng
    )


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return sample counts, bounded by ``counts``, whose token total is nearest to the budget.

    Ties go to the lower total. Reachable totals are stored in an integer bitset. Bundles are
    shuffled to avoid length bias, and each total has a backpointer to the first bundle to reach it.
    """
    bundles = list(_binary_split_counts(counts))
    rng.shuffle(bundles)
    table_size = budget + min(budget, int(lengths.max())) + 1
    reachable = 1
    table_mask = 2**table_size - 1
    backpointers = np.zeros(table_size, np.int32)
    for bundle_index, (length_index, bundle_size) in enumerate(bundles):
        if reachable >> budget & 1:
            break
        tokens = int(lengths[length_index]) * bundle_size
        if tokens < table_size and (
            newly_reachable := reachable << tokens & table_mask & ~reachable
        ):
            backpointers[_set_bit_indices(newly_reachable)] = bundle_index
            reachable |= newly_reachable

    totals = _set_bit_indices(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    sample_counts = np.zeros_like(counts)
    while total:
        length_index, bundle_size = bundles[backpointers[total]]
        sample_counts[length_index] += bundle_size
        total -= lengths[length_index] * bundle_size
    return sample_counts


def _proportional_counts(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the same fraction of every length, carrying rounding error over to the next length."""
    sample_counts = np.zeros_like(counts)
    fraction = budget / int(lengths @ counts)
    carry = 0.0
    for index in rng.permutation(len(lengths)):
        carry += fraction * lengths[index] * counts[index]
        sample_counts[index] = min(
            max(int(carry / lengths[index] + rng.random()), 0), counts[index]
        )
        carry -= sample_counts[index] * lengths[index]
    return sample_counts


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into bundles of size 1, 2, 4, ... that can sum to any smaller count."""
    for length_index, remaining in enumerate(counts.tolist()):
        bundle_size = 1
        while remaining > 0:
            yield length_index, min(bundle_size, remaining)
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size


def _set_bit_indices(bitset: int) -> np.ndarray:
    packed = np.frombuffer(
        bitset.to_bytes(bitset.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
