"""Vectorized tokenization and word hashing for batches of texts within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

# Approximate chunk size, chosen to keep the working arrays in the CPU cache.
TEXT_CHUNK_BYTES = 2**19

_MAX_PACKED_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield chunks of a non-null binary column in order, without splitting any text."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py())
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= TEXT_CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset."""
    return np.ndarray(max(len(data) - 7, 0), dtype="<u8", buffer=data, strides=(1,))


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into a single concatenated array of integers."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def to_long_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Convert hash arrays to an Arrow column that Spark reads as ``array<long>``."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened words for a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def pattern_hashes(self, offsets: Sequence[int]) -> np.ndarray:
        """Return a combined hash of the words at the given offsets from each word.

        Hashes are not valid for patterns that extend past the end of their text.
        """
        num_words = len(self.hashes)
        padded = np.concatenate([self.hashes, np.zeros(max(offsets), np.uint64)])
        combined = np.zeros(num_words, np.uint64)
        for offset in offsets:
            combined *= _GOLDEN_RATIO
            combined += padded[offset : offset + num_words]
        return splitmix64_mix(combined)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        has_words = self.counts > 0
        totals = np.zeros(len(has_words))
        totals[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=float
        )
        return totals


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE
) -> TokenizedTexts:
    """Tokenize texts on ``separators``, which must include a space. Hashes ignore ASCII case."""
    data = b" ".join([b"", *texts, b" " * 8])
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    hashes = _hash_words(data.lower(), starts, lengths)
    return TokenizedTexts(
        data, starts, lengths, hashes, np.searchsorted(starts, text_starts)
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte blocks, falling back to xxHash for rare long words."""
    blocks = sliding_uint64_view(data)

    def mix_block(
        hashes: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return splitmix64_mix(
            hashes ^ (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        )

    hashes = mix_block(lengths.astype(np.uint64) * _GOLDEN_RATIO, starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_PACKED_WORD_BYTES, 8):
        hashes[pending] = mix_block(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
