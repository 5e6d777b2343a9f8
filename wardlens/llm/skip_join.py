"""Exact set similarity join between two blocks, using set-relation skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017). Posting lists are split into runs of equal set size and sorted by position, so the rest
of a run is skipped once the positional filter fails. A set's overlaps are then computed
incrementally from those of a highly similar set, using only the tokens in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from wardlens.llm.words import expand_ranges


@dataclass(frozen=True)
class OrderedSet:
    """A set of ``size`` tokens, rarest first. ``tokens`` omits those unique to this set."""

    size: int
    tokens: np.ndarray

    def prefix(self, threshold: Fraction) -> np.ndarray:
        """Return the prefix-filter tokens. Any similar set has at least one in its own prefix."""
        return self.tokens[
            : max(0, len(self.tokens) - ceil_fraction(self.size, threshold) + 1)
        ]


def ceil_fraction(value, fraction: Fraction):
    """Compute ``ceil(value * fraction)`` for a scalar or array using exact arithmetic."""
    return -(-value * fraction.numerator // fraction.denominator)


def min_overlap(size, other_size, threshold: Fraction):
    """Return the minimum overlap that sets of these sizes need to meet the Jaccard threshold."""
    return ceil_fraction(size + other_size, threshold / (1 + threshold))


class SkipIndex:
    """Inverted index over set prefixes, sorted by token, set size and position."""

    def __init__(self, sets: Sequence[OrderedSet], threshold: Fraction):
        prefixes = [token_set.prefix(threshold) for token_set in sets]
        lengths = np.array([len(prefix) for prefix in prefixes])
        set_ids = np.repeat(np.arange(len(sets)), lengths)
        omitted_counts = np.array(
            [token_set.size - len(token_set.tokens) for token_set in sets]
        )
        positions = expand_ranges(omitted_counts, omitted_counts + lengths)
        self.threshold = threshold
        self.sizes = np.array([token_set.size for token_set in sets])

        tokens = np.concatenate(prefixes)
        sizes = self.sizes[set_ids]
        order = np.lexsort((positions, sizes, tokens))
        tokens, sizes = tokens[order], sizes[order]
        is_run_start = (np.diff(tokens, prepend=0) != 0) | (
            np.diff(sizes, prepend=0) != 0
        )
        self._owners = set_ids[order]
        self._run_starts = np.flatnonzero(is_run_start)
        self._run_tokens = tokens[is_run_start]
        self._run_sizes = sizes[is_run_start]
        self._stride = self.sizes.max() + 1
        self._run_and_position = (
            np.cumsum(is_run_start) - 1
        ) * self._stride + positions[order]

    def candidates(self, probe: OrderedSet) -> np.ndarray:
        """Return the indices of sets that pass the prefix and positional filters for ``probe``."""
        prefix = probe.prefix(self.threshold)
        starts = np.searchsorted(self._run_tokens, prefix, "left")
        ends = np.searchsorted(self._run_tokens, prefix, "right")
        runs = expand_ranges(starts, ends)
        remaining_tokens = np.repeat(
            len(probe.tokens) - np.arange(len(prefix)), ends - starts
        )
        required_overlap = min_overlap(
            probe.size, self._run_sizes[runs], self.threshold
        )
        max_positions = self._run_sizes[runs] - required_overlap
        is_viable = (remaining_tokens >= required_overlap) & (max_positions >= 0)
        runs = runs[is_viable]
        max_positions = max_positions[is_viable]
        skip_from = np.searchsorted(
            self._run_and_position, runs * self._stride + max_positions, "right"
        )
        entries = expand_ranges(self._run_starts[runs], skip_from)
        return np.flatnonzero(np.bincount(self._owners[entries]))


class OverlapCounter:
    """Incrementally counts overlaps between successive probe sets and a fixed collection of sets."""

    def __init__(self, sets: Sequence[OrderedSet]):
        tokens = np.concatenate([token_set.tokens for token_set in sets])
        set_ids = np.repeat(
            np.arange(len(sets)), [len(token_set.tokens) for token_set in sets]
        )
        order = np.argsort(tokens)
        self._tokens = tokens[order]
        self._owners = set_ids[order]
        self._sets = len(sets)
        self._last_tokens = tokens[:0]
        self._last_overlaps = np.zeros(len(sets), np.int64)

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Return the overlap with each set, updating the previous result if cheaper than a recount."""
        added = np.setdiff1d(tokens, self._last_tokens, assume_unique=True)
        removed = np.setdiff1d(self._last_tokens, tokens, assume_unique=True)
        if len(added) + len(removed) < len(tokens):
            overlaps = self._last_overlaps + self._count(added) - self._count(removed)
        else:
            overlaps = self._count(tokens)
        self._last_tokens, self._last_overlaps = tokens, overlaps
        return overlaps

    def _count(self, tokens: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._tokens, tokens, "left")
        ends = np.searchsorted(self._tokens, tokens, "right")
        return np.bincount(
            self._owners[expand_ranges(starts, ends)], minlength=self._sets
        )


def find_similar_sets(
    left: Sequence[OrderedSet], right: Sequence[OrderedSet] | None, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each left set that has matches, with the indices of its similar right sets.

    If ``right`` is None, self-join ``left``, comparing each set only with later sets.
    """
    indexed_sets = left if right is None else right
    index = SkipIndex(indexed_sets, threshold)
    counter = OverlapCounter(indexed_sets)
    for probe_id, probe in enumerate(left):
        candidates = index.candidates(probe)
        if right is None:
            candidates = candidates[candidates > probe_id]
        if len(candidates):
            required_overlap = min_overlap(
                probe.size, index.sizes[candidates], threshold
            )
            matches = candidates[
                counter.overlaps(probe.tokens)[candidates] >= required_overlap
            ]
            if len(matches):
                yield probe_id, matches
