"""Finding license notices by conditional compression.

The text around legal cue words makes the candidate blocks. Each distinct block is compressed alone,
and with every template as a zstandard raw dictionary: a template that it quotes saves many bytes.
The templates that save most are then aligned with it word by word. That tells apart licenses which
differ in a word or a version number, and shows what a modified notice has changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.license_templates import CATEGORIES, TEMPLATES, Template
from wardlens.llm.rows import keyed_texts, row_key, settle
from wardlens.operators.joins import lookup
from wardlens.operators.sizing import spread
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import materialize

# Words, and parts of words, of which every license notice has some.
CUES = (
    r"licen[sc]|copyright|permission|redistribut|rights\W+reserved|public\W+domain"
    r"|creative\W+commons|\bcc\W*(?:by|0)\b"
)

# The share of a template's words that may differ in a notice that still counts as that license.
MAX_DIFFERENCE = 0.15

# Words that make it another license, or none, if they differ. So does a version number.
DECISIVE_WORDS = frozenset(
    {"not", "no", "lesser", "affero", "library", "noncommercial"}
)

# Room for indentation, comment marks and edits, as a multiple of a template's own length.
_SLACK = 2
_COMPRESSION_LEVEL = 6
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")

_FINDINGS = (
    "array<struct<start: int, end: int, license: string, category: string,"
    " saved_bytes: int, differences: array<string>>>"
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "license": pa.string(),
            "category": pa.string(),
            "saved_bytes": pa.int32(),
            "differences": pa.list_(pa.string()),
        }
    )
)


def find_notices(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """One row per license notice in a document.

    Returns ``doc_id``, the notice's ``start`` and ``end`` in code points, ``license``,
    ``category``, the ``saved_bytes`` of its block, and its ``differences`` from the template, such
    as ``"sell -> rent"``. Case, punctuation and layout are no differences. Where templates compete
    for the same words, the one with most words in agreement wins, and on a tie the first listed.

    Texts of any length are searched whole. A null or empty text has no notices, repeated rows count
    once, ``doc_id`` may be null, and no rows give none.
    """
    return settle(docs.sparkSession, partial(_notices, docs, templates)).drop("key")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """One row per input row, repeated ones too, with a summary of :func:`find_notices`.

    ``license`` and ``category`` are those of the strictest notice, the earliest on a tie, and null
    without any. ``licenses`` lists all in sorted order, ``n_notices`` counts the notices, and
    ``modified`` tells whether any differs from its template.
    """

    def summaries() -> DataFrame:
        strictness = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
        return (
            _notices(docs, templates)
            .groupBy("key")
            .agg(
                F.max(
                    F.struct(strictness, -F.col("start"), "license", "category")
                ).alias("strictest"),
                F.sort_array(F.collect_set("license")).alias("licenses"),
                F.count("*").alias("n_notices"),
                F.bool_or(F.size("differences") > 0).alias("modified"),
            )
        )

    rows = docs.select(row_key().alias("key"), "doc_id")
    return rows.join(settle(docs.sparkSession, summaries), "key", "left").select(
        "doc_id",
        "strictest.license",
        "strictest.category",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        F.coalesce("modified", F.lit(False)).alias("modified"),
    )


def _notices(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    texts = spread(keyed_texts(docs, decodable=True))
    blocks = materialize(
        texts.mapInArrow(
            partial(_candidate_blocks, *_cue_reach(templates)),
            "key binary, doc_id long, offset int, block string",
        ).withColumn("digest", F.unhex(F.md5("block")))
    )
    findings = materialize(
        blocks.select("digest", "block")
        .distinct()
        .repartition(shuffle_partitions(docs.sparkSession), "digest")
        .mapInArrow(
            partial(_match_blocks, templates), f"digest binary, findings {_FINDINGS}"
        )
        .filter(F.size("findings") > 0)
    )
    return (
        lookup(blocks.drop("block").distinct(), findings, "digest", spread_by="key")
        .select("key", "doc_id", "offset", F.inline("findings"))
        .withColumns({edge: F.col(edge) + F.col("offset") for edge in ("start", "end")})
        .drop("offset")
    )


def _cue_reach(templates: Sequence[Template]) -> tuple[int, int]:
    """How far a notice can reach beyond its outer cues, and how far apart its cues can be."""
    margin = gap = 0
    for template in templates:
        cues = [
            cue.span() for cue in re.finditer(CUES, template.wording, re.IGNORECASE)
        ]
        if not cues or template.category not in CATEGORIES:
            raise ValueError(
                f"the template of {template.license} needs a cue word and a category"
            )
        margin = max(margin, cues[0][0], len(template.wording) - cues[-1][1])
        gap = max(
            gap, 2 * margin, *(after[0] - before[1] for before, after in pairwise(cues))
        )
    return _SLACK * margin, _SLACK * gap


def _candidate_blocks(
    margin: int, gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cues = re.compile(CUES, re.IGNORECASE)
    for batch in batches:
        batch = batch.filter(
            pc.match_substring_regex(batch["text"], CUES, ignore_case=True)
        )
        owners, offsets, blocks = [], [], []
        for owner, text in enumerate(batch["text"].to_pylist()):
            clusters: list[list[int]] = []
            for cue in cues.finditer(text):
                if not clusters or cue.start() - clusters[-1][1] > gap:
                    clusters.append(list(cue.span()))
                clusters[-1][1] = cue.end()
            for start, end in clusters:
                owners.append(owner)
                offsets.append(max(0, start - margin))
                blocks.append(text[offsets[-1] : end + margin])
        found = batch.drop_columns("text").take(pa.array(owners, pa.int32()))
        found = found.append_column("offset", pa.array(offsets, pa.int32()))
        yield found.append_column("block", pa.array(blocks, pa.string()))


def _match_blocks(
    templates: Sequence[Template], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = NoticeMatcher(templates)
    for batch in batches:
        findings = [matcher.find(block) for block in batch["block"].to_pylist()]
        found = pa.array(findings, _FINDINGS_TYPE)
        yield pa.record_batch({"digest": batch["digest"], "findings": found})


class _Alignment(NamedTuple):
    """Words ``first:end`` of a block, read as a template."""

    agreement: int
    first: int
    end: int
    differences: list[str]


class NoticeMatcher:
    """Ranks templates for a block by compression, and confirms them by their wording."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        self._words = [_normal_words(template.wording) for template in templates]
        self._alone = _compressor(None)
        self._primed = [_compressor(words) for words in self._words]
        self._stride = _SLACK * max(map(len, self._words), default=1)
        # A notice that is repeated many times in a row poses the same question each time.
        self._confirm = lru_cache(maxsize=256)(self._confirm)

    def rank(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """The bytes that each helpful template saves, and its number; the most first."""
        block = _joined(words)
        alone = len(self._alone.compress(block))
        savings = [
            (alone - len(each.compress(block)), n)
            for n, each in enumerate(self._primed)
        ]
        return sorted(
            (pair for pair in savings if pair[0] > 0), key=lambda pair: -pair[0]
        )

    def find(self, block: str) -> list[tuple]:
        """All notices of a block, in order. After each, the words on either side are searched.

        A long block is read in overlapping stretches, so that the work stays linear.
        """
        spans = [word.span() for word in _WORD.finditer(block)]
        words = _normal_words(block)
        findings, pending = [], [(0, len(words))]
        while pending:
            start, stop = pending.pop()
            cut = min(stop, start + 2 * self._stride)
            winner = self._confirm(words[start:cut])
            if cut < stop and (not winner or winner[0].first >= self._stride):
                resume = start + (winner[0].first if winner else self._stride)
                pending += [(start, resume)] * bool(winner) + [(resume, stop)]
            elif winner:
                found, template, saved = winner
                first = start + found.first
                end = start + found.end
                place = spans[first][0], spans[end - 1][1]
                named = template.license, template.category
                findings.append((*place, *named, saved, found.differences))
                pending += [(start, first), (end, stop)]
        return sorted(findings)

    def _confirm(self, words: Sequence[str]) -> tuple[_Alignment, Template, int] | None:
        """Go down the ranking, as far as half of what the first confirmed template saves."""
        confirmed = []
        for saved, number in self.rank(words):
            if confirmed and 2 * saved < confirmed[0][2]:
                break
            if found := _align(self._words[number], words):
                confirmed.append((found, number, saved))
        if not confirmed:
            return None
        found, number, saved = max(
            confirmed, key=lambda each: (each[0].agreement, -each[1])
        )
        return found, self._templates[number], saved


def _normal_words(text: str) -> tuple[str, ...]:
    return tuple(
        word.lower().replace("licence", "license") for word in _WORD.findall(text)
    )


def _joined(words: Sequence[str]) -> bytes:
    """Words as they are compressed. The padding lets a match run up to either end."""
    return f"\n\n\n\n {' '.join(words)} \t\t\t\t\t\t\t\t".encode()


def _compressor(dictionary_words: Sequence[str] | None) -> zstandard.ZstdCompressor:
    raw = zstandard.DICT_TYPE_RAWCONTENT
    dictionary = zstandard.ZstdCompressionDict(
        _joined(dictionary_words or ()), dict_type=raw
    )
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary, write_dict_id=False)


def _align(template: Sequence[str], words: Sequence[str]) -> _Alignment | None:
    """The place where the words read as the template, unless they differ too much or decisively."""
    allowed = int(MAX_DIFFERENCE * len(template))
    core = SequenceMatcher(None, template, words, autojunk=False).find_longest_match()
    if (core.size + 1) * (allowed + 1) <= len(template):
        return None
    offset = max(0, core.b - core.a - allowed)
    nearby = words[offset : core.b - core.a + len(template) + allowed]
    steps = SequenceMatcher(None, template, nearby, autojunk=False).get_opcodes()
    agreeing = [step for step in steps if step[0] == "equal"]
    first, end = agreeing[0][3], agreeing[-1][4]

    differences, changed = [], 0
    for kind, from_word, to_word, start, stop in steps:
        expected = template[from_word:to_word]
        found = nearby[max(start, first) : min(stop, end)]
        if kind == "equal" or not (expected or found):
            continue
        versions = {"version", "v"}.intersection(
            template[max(0, from_word - 1) : to_word]
        )
        if versions or not DECISIVE_WORDS.isdisjoint([*expected, *found]):
            return None
        differences.append(f"{' '.join(expected)} -> {' '.join(found)}".strip())
        changed += max(len(expected), len(found))
    if changed > allowed:
        return None
    return _Alignment(
        len(template) - 2 * changed, offset + first, offset + end, differences
    )
