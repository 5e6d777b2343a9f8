"""Content-defined sampling with minimizers, so identical text windows always share a sample.

A window's *anchor* (minimizer) is its shorter, fixed-length substring with the lowest hash, taking
the leftmost on ties. Identical windows have their anchors at the same offset. Consecutive windows
usually share an anchor and together form a *segment*. Each window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wardlens.llm.words import sliding_uint64_view, splitmix64_mix

# Process windows in chunks to bound working memory regardless of text length.
_WINDOWS_PER_CHUNK = 2**15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Segment ``i`` is ``text[starts[i]:ends[i]]``, and its anchor begins at ``anchors[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray


def anchor_length(window_size: int) -> int:
    """Return a power of two near a third of the window size, with a minimum of 8.

    Anchors of this length are rare in text but still shared by many overlapping windows.
    """
    return max(8, 2 ** ((window_size // 3).bit_length() - 1))


def find_segments(text: bytes, window_size: int) -> Iterator[Segments]:
    """Yield the segments of a text, one chunk of windows at a time."""
    for start in range(0, len(text) - window_size + 1, _WINDOWS_PER_CHUNK):
        yield _find_chunk_segments(
            text[start : start + _WINDOWS_PER_CHUNK + window_size - 1],
            start,
            window_size,
        )


def _find_chunk_segments(chunk: bytes, offset: int, window_size: int) -> Segments:
    length = anchor_length(window_size)
    hashes = _substring_hashes(chunk, length)

    # Pack the position into the low 32 bits so that the minimum also gives the argmin.
    packed_keys = (hashes & np.uint64(2**64 - 2**32)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    min_keys = _sliding_minimum(packed_keys, window_size - length + 1)
    change_indices = np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1
    bounds = np.concatenate([[0], change_indices, [len(min_keys)]])
    anchors = (min_keys[bounds[:-1]] & np.uint64(2**32 - 1)).view(np.int64)
    starts = offset + bounds[:-1]
    ends = offset + bounds[1:] + (window_size - 1)
    return Segments(hashes[anchors].view(np.int64), starts, offset + anchors, ends)


def _substring_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, doubling the hashed span from 8 bytes."""
    hashes = splitmix64_mix(sliding_uint64_view(text).copy())
    span = 8
    while span < length:
        hashes = (
            hashes[:-span] * (_HASH_MULTIPLIER + np.uint64(span**3)) + hashes[span:]
        )
        span *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
