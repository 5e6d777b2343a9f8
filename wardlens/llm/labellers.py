"""Cheap, noisy and overlapping labeling functions that vote on whether a text is prose or junk."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from wardlens.llm.words import WHITE_SPACE, TokenizedTexts, splitmix64_mix, split_words

GOOD, ABSTAIN, BAD = 1, 0, -1

# Byte class flags, ORed together to form a word's shape. Non-ASCII bytes count as letters.
LOWER, UPPER, DIGIT, SYMBOL, STOP, EXCLAMATION, PAUSE, NON_ASCII = (
    2**bit for bit in range(8)
)

_BYTE_CLASSES = {
    **dict.fromkeys(range(128), SYMBOL),
    **dict.fromkeys(range(128, 256), NON_ASCII),
    **dict.fromkeys(WHITE_SPACE, 0),
    **dict.fromkeys(string.ascii_lowercase.encode(), LOWER),
    **dict.fromkeys(string.ascii_uppercase.encode(), UPPER),
    **dict.fromkeys(string.digits.encode(), DIGIT),
    **dict.fromkeys(b".?", STOP),
    **dict.fromkeys(b"!", EXCLAMATION),
    **dict.fromkeys(b",;:'\"()-", PAUSE),
}
_BYTE_CLASS_TABLE = bytes(_BYTE_CLASSES[byte] for byte in range(256))

# Common stop words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    con del el las lo los no para por se su una y
"""
_STOP_WORD_HASHES = np.sort(split_words([STOP_WORDS.encode()]).hashes)


@dataclass(frozen=True)
class WordFeatures:
    """Per-word features for a batch of texts, used by the labeling functions and the scorer."""

    words: TokenizedTexts
    shapes: np.ndarray
    is_function_word: np.ndarray
    repeats_previous: np.ndarray
    starts_stale_phrase: np.ndarray

    def has(self, class_mask: int) -> np.ndarray:
        return self.shapes & class_mask != 0

    def flags(self) -> list[np.ndarray]:
        """Return one boolean array per feature, with an entry for each word."""
        class_masks = LOWER | NON_ASCII, UPPER, DIGIT, SYMBOL, STOP, EXCLAMATION
        context_flags = (
            self.is_function_word,
            self.repeats_previous,
            self.starts_stale_phrase,
        )
        return [*map(self.has, class_masks), *context_flags]


def word_traits(texts: Sequence[bytes]) -> WordFeatures:
    words = split_words(texts)
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    stop_word_indices = np.searchsorted(_STOP_WORD_HASHES[:-1], words.hashes)
    text_salts = splitmix64_mix(words.owners.view(np.uint64))
    salted_hashes = words.hashes + text_salts
    return WordFeatures(
        words,
        shapes=np.bitwise_or.reduceat(byte_classes, words.starts),
        is_function_word=_STOP_WORD_HASHES[stop_word_indices] == words.hashes,
        repeats_previous=_equals_previous(salted_hashes),
        starts_stale_phrase=_occurred_before(
            words.pattern_hashes(range(3)) + text_salts
        ),
    )


def _equals_previous(values: np.ndarray) -> np.ndarray:
    equal = np.zeros(len(values), bool)
    equal[1:] = values[1:] == values[:-1]
    return equal


def _occurred_before(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    run_starts = np.flatnonzero(~_equals_previous(values[order]))
    seen = np.ones(len(values), bool)
    seen[np.minimum.reduceat(order, run_starts)] = False
    return seen


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that labels a text by thresholding the mean of a per-word measure.

    Votes GOOD at or beyond the ``good`` threshold and BAD at or beyond the ``bad`` threshold.
    Abstains between the two, and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[WordFeatures], np.ndarray]
    good: float
    bad: float
    min_words: int

    def votes(self, traits: WordFeatures) -> np.ndarray:
        word_counts = traits.words.counts
        means = traits.words.totals(self.measure(traits)) / np.maximum(word_counts, 1)
        scaled_means = (means - self.good) / (self.bad - self.good)
        labels = np.select([scaled_means <= 0, scaled_means >= 1], [GOOD, BAD], ABSTAIN)
        return np.where(word_counts >= self.min_words, labels, ABSTAIN).astype(np.int8)


def _is_all_caps(traits: WordFeatures) -> np.ndarray:
    return traits.has(UPPER) & ~traits.has(LOWER)


def _is_plain_word(traits: WordFeatures) -> np.ndarray:
    has_letters = traits.has(LOWER | NON_ASCII) & ~_is_all_caps(traits)
    return has_letters & ~traits.has(SYMBOL | DIGIT) & ~traits.repeats_previous


LABELING_FUNCTIONS = (
    LabelingFunction("plain_words", _is_plain_word, good=0.85, bad=0.7, min_words=12),
    LabelingFunction(
        "symbols", lambda t: t.has(SYMBOL), good=0.08, bad=0.25, min_words=12
    ),
    LabelingFunction("capitals", _is_all_caps, good=0.15, bad=0.4, min_words=12),
    LabelingFunction(
        "exclamations", lambda t: t.has(EXCLAMATION), good=0.05, bad=0.3, min_words=12
    ),
    LabelingFunction(
        "stutter", lambda t: t.repeats_previous, good=0.1, bad=0.3, min_words=12
    ),
    LabelingFunction(
        "stale_phrases",
        lambda t: t.starts_stale_phrase,
        good=0.2,
        bad=0.5,
        min_words=25,
    ),
    LabelingFunction(
        "function_words",
        lambda t: t.is_function_word,
        good=0.15,
        bad=0.06,
        min_words=40,
    ),
)
