"""Detect benchmark contamination in training documents, tolerating word substitutions.

A *spaced seed* hashes the words at the 1s of a mask and ignores those at its 0s. Document seeds are
joined with benchmark seeds, and each hit is verified by comparing the surrounding words. A
size-capped Bloom filter prefilters the document seeds, so only likely hits are shuffled. Each seed
row includes its context, so the texts aren't scanned again.

A seed shared by many items, such as the opening of a question template, is a *hot* join key: it
would pair each of those items with every document containing the phrase. For hot seeds, whole
windows are hashed instead, under every mask that ignores the allowed number of words, so the join
produces only true matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.rows import (
    attach,
    pack_keyed_rows,
    select_keyed_texts,
    row_key,
    materialize_and_release,
    text_or_empty,
)
from wardlens.llm.words import TokenizedTexts, iter_text_chunks, split_words
from wardlens.operators.joins import join_dimension
from wardlens.operators.sizing import repartition_small_input
from wardlens.sources.scratch import materialize

# Bloom filter bits per benchmark seed, capped at 32 MB. Saturation only adds false positives.
_FILTER_BITS_PER_SEED = 512
_MAX_FILTER_BITS = 2**28

# Seeds with more benchmark occurrences than this are treated as hot keys. Does not affect results.
CROWD_PLACES = 256

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TYPOGRAPHIC_PUNCTUATION = "[\u00a0-\u00bf\u2000-\u206f\u3000-\u3003]"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Match ``window`` consecutive words of an item with at most ``substitutions`` replaced.

    Items shorter than the window must match exactly and in full. Items shorter than every mask
    never match, as they could occur by chance. The masks must detect every possible match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(replaced) for positions in placements):
                raise ValueError(
                    f"the masks miss a window with words {replaced} replaced"
                )
        if self.context > 62:
            raise ValueError("the window is too long for such short masks")

    @property
    def reach(self) -> int:
        """Maximum offset, in words, from the start of a window to a seed within it."""
        return self.window - min(map(len, self.masks))

    @property
    def context(self) -> int:
        """Number of words spanned by all windows around a seed."""
        return self.reach + self.window


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find each maximal document passage that matches a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the passage's zero-based word offsets (``doc_word``,
    ``item_word``) and ``n_words``. Words are runs of letters and digits; case and punctuation are
    ignored. Texts are never truncated. Null texts and texts without words match nothing, duplicate
    rows in either table count once, either id may be null, and empty input gives an empty result.
    """
    return materialize_and_release(
        docs.sparkSession, partial(_find_merged_overlaps, docs, benchmark, rule)
    ).drop("key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Summarize :func:`find_overlaps` for every input row, including duplicates.

    Returns ``doc_id``, ``contaminated``, ``n_items``, the sorted ``item_ids`` and the
    ``longest_overlap`` in words. Items with a null id count as contamination but aren't listed.
    """

    def summarize_overlaps() -> DataFrame:
        return (
            _find_merged_overlaps(docs, benchmark, rule)
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.max("n_words").alias("longest"),
            )
        )

    doc_keys = docs.select(row_key().alias("key"), "doc_id")
    item_ids = F.coalesce("item_ids", F.array())
    return doc_keys.join(
        materialize_and_release(docs.sparkSession, summarize_overlaps), "key", "left"
    ).select(
        "doc_id",
        F.col("longest").isNotNull().alias("contaminated"),
        F.size(item_ids).alias("n_items"),
        item_ids.alias("item_ids"),
        F.coalesce("longest", F.lit(0)).alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows matched by :func:`find_overlaps`, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        return (
            _find_matching_windows(docs, benchmark, rule, all_items=False)
            .select("key")
            .distinct()
        )

    contaminated_keys = materialize_and_release(
        docs.sparkSession, find_contaminated_keys
    )
    return attach(pack_keyed_rows(docs), contaminated_keys, "left_anti").select("row.*")


def _find_merged_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Merge overlapping or adjacent matching windows within each document-item alignment."""
    alignment_cols = ["key", "doc_id", "item_id", "shift"]
    window_spec = Window.partitionBy(alignment_cols).orderBy("start")
    starts_passage = F.coalesce(
        F.col("start") > F.lag("end").over(window_spec), F.lit(True)
    )
    return (
        _find_matching_windows(docs, benchmark, rule, all_items=True)
        .distinct()
        .withColumn("opens", starts_passage.cast("int"))
        .withColumn("passage", F.sum("opens").over(window_spec))
        .groupBy(*alignment_cols, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(
            "key",
            "doc_id",
            "item_id",
            F.col("start").alias("doc_word"),
            (F.col("start") - F.col("shift")).alias("item_word"),
            (F.col("end") - F.col("start")).alias("n_words"),
        )
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, all_items: bool
) -> DataFrame:
    """Find the windows around seed hits that satisfy the rule. May return duplicates.

    If ``all_items`` is false, each window is only guaranteed one of its matching items.
    """
    items = benchmark.select(
        "item_id", F.make_valid_utf8(text_or_empty()).alias("text")
    )
    item_seeds = materialize(_extract_seeds(items.distinct(), rule, None))
    texts = repartition_small_input(select_keyed_texts(docs, decodable=True))
    doc_seeds = materialize(
        _extract_seeds(texts, rule, _broadcast_bloom_filter(item_seeds))
    )
    hot_seeds = item_seeds.groupBy("seed").count().filter(F.col("count") > CROWD_PLACES)
    if hot_seeds.isEmpty():
        return _verify_seed_hits(doc_seeds, item_seeds, rule)

    hot_seeds = materialize(hot_seeds)
    item_seeds = join_dimension(
        item_seeds, hot_seeds, "seed", spread_by="item_id", how="left"
    )
    hot_doc_seeds = join_dimension(doc_seeds, hot_seeds, "seed", spread_by="key")
    return _verify_seed_hits(
        doc_seeds, item_seeds.filter(F.isnull("count")), rule
    ).unionByName(
        _join_windows(
            hot_doc_seeds, item_seeds.filter(F.isnotnull("count")), rule, all_items
        )
    )


def _verify_seed_hits(
    doc_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join documents to items on seed and verify each hit by comparing the context words."""
    item_renames = {name: f"item_{name}" for name in ("at", "words", "context")}
    hits = join_dimension(
        doc_seeds, item_seeds.withColumnsRenamed(item_renames), "seed", spread_by="key"
    )

    def match_bit(position: int) -> Column:
        is_match = F.col("context")[position] == F.col("item_context")[position]
        return F.shiftleft(is_match.cast("long"), position)

    length = F.least("item_words", F.lit(rule.window))
    seed_offset = F.col("back")
    start = F.col("at") - seed_offset
    item_start = F.col("item_at") - seed_offset
    aligned_bits = F.call_function(
        "shiftright", F.col("agreement"), rule.reach - seed_offset
    )
    window_bits = F.call_function("shiftleft", aligned_bits, 64 - length)
    max_mismatches = F.when(length == rule.window, rule.substitutions).otherwise(0)
    return (
        hits.withColumn("agreement", reduce(add, map(match_bit, range(rule.context))))
        .withColumn("back", F.explode(F.lit(list(range(rule.reach + 1)))))
        .filter(start.between(0, F.col("words") - length))
        .filter(item_start.between(0, F.col("item_words") - length))
        .filter(length - F.bit_count(window_bits) <= max_mismatches)
        .select(_window_columns(start, item_start, length))
    )


def _window_columns(
    start: Column, item_start: Column, length: Column
) -> list[Column | str]:
    shift = (start - item_start).alias("shift")
    end = (start + length).alias("end")
    return ["key", "doc_id", "item_id", shift, start.alias("start"), end]


def _join_windows(
    doc_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule, all_items: bool
) -> DataFrame:
    """Find the same windows as :func:`_verify_seed_hits`, at a cost that scales with match count."""
    item_length = F.least("words", F.lit(rule.window))
    item_windows = _extract_windows(
        item_seeds.withColumn("length", item_length), ["item_id"], rule
    )
    lengths = F.lit(item_windows.agg(F.collect_set("length")).first()[0])
    doc_seeds = doc_seeds.withColumn("length", F.explode(lengths))
    doc_windows = _extract_windows(doc_seeds, ["key", "doc_id"], rule)

    item_hashes = _masked_hashes(item_windows, rule).toDF("item_wording", "masked")
    item_positions = item_windows.selectExpr(
        "item_id", "start AS item_start", "wording AS item_wording"
    )
    if not all_items:
        item_hashes = item_hashes.dropDuplicates(["masked"])
        item_positions = item_positions.dropDuplicates(["item_wording"])
    doc_hashes = _masked_hashes(doc_windows, rule)
    hash_pairs = join_dimension(
        doc_hashes, materialize(item_hashes), "masked", spread_by="wording"
    )
    hash_pairs = materialize(hash_pairs.select("wording", "item_wording").distinct())
    matches = join_dimension(
        doc_windows.drop("context"), hash_pairs, "wording", spread_by="key"
    )
    return join_dimension(
        matches, item_positions, "item_wording", spread_by="key"
    ).select(_window_columns(F.col("start"), F.col("item_start"), F.col("length")))


def _extract_windows(
    seeds: DataFrame, labels: list[str], rule: OverlapRule
) -> DataFrame:
    """Extract distinct ``length``-word windows around seeds, with a content hash in ``wording``."""
    seed_offset = F.col("back")
    length = F.col("length")
    words = F.slice("context", rule.reach - seed_offset + 1, length)
    return materialize(
        seeds.withColumn("back", F.explode(F.lit(list(range(rule.reach + 1)))))
        .withColumns({"start": F.col("at") - seed_offset, "context": words})
        .filter(F.col("start").between(0, F.col("words") - length))
        .select(
            *labels,
            "start",
            "length",
            "context",
            F.xxhash64("context").alias("wording"),
        )
        .distinct()
    )


def _masked_hashes(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Hash each distinct window under every substitution mask. Short windows are not masked."""
    position_sets = combinations(range(rule.window), rule.substitutions)
    masks = F.lit(
        [sum(2**position for position in positions) for positions in position_sets]
    )
    window_masks = F.when(F.col("length") == rule.window, masks).otherwise(F.lit([0]))
    unmasked_words = [
        F.when(
            F.col("ignored").bitwiseAND(2**position) == 0, F.get("context", position)
        )
        for position in range(rule.window)
    ]
    return (
        windows.select("wording", "length", "context")
        .distinct()
        .withColumn("ignored", F.explode(window_masks))
        .select("wording", F.xxhash64("ignored", *unmasked_words).alias("masked"))
    )


def _broadcast_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter; each seed sets two bits in one 64-bit block."""
    n_blocks = (
        1 + min(item_seeds.count() * _FILTER_BITS_PER_SEED, _MAX_FILTER_BITS) // 64
    )
    seed, one = F.col("seed"), F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(seed, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6)
    )
    nonzero_blocks = (
        item_seeds.groupBy((F.shiftrightunsigned(seed, 12) % n_blocks).alias("cell"))
        .agg(F.bit_or(first_bit.bitwiseOR(second_bit)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_blocks, np.int64)
    bloom_filter[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def _bloom_might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    blocks = bloom_filter[(seeds >> 12) % len(bloom_filter)]
    return ((blocks >> (seeds & 63)) & (blocks >> (seeds >> 6 & 63)) & 1).astype(bool)


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, seed_filter: Broadcast | None
) -> DataFrame:
    """Explode ``text`` into seeds, each with its position, the text's word count and its context."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filter = None if seed_filter is None else seed_filter.value
        for batch in batches:
            id_columns = batch.drop_columns("text")
            row_offset = 0
            for chunk in iter_text_chunks(batch["text"].cast(pa.binary())):
                words = split_words(_normalize_texts(chunk), _SEPARATORS)
                for mask_index in range(len(rule.masks)):
                    text_indices, seed_columns = _extract_seeds_for_mask(
                        words, rule, mask_index, bloom_filter
                    )
                    ids = id_columns.take(text_indices + row_offset)
                    yield pa.record_batch(
                        dict(zip(ids.column_names, ids.columns)) | seed_columns
                    )
                row_offset += len(chunk)

    seed_schema = "seed long, at int, words int, context array<long>"
    return texts.mapInArrow(
        extract_batches,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {seed_schema}",
    )


def _normalize_texts(texts: list[bytes]) -> list[bytes]:
    """Lowercase non-ASCII texts and replace their typographic punctuation with spaces."""
    non_ascii = pa.array([text for text in texts if not text.isascii()], pa.string())
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(non_ascii), _TYPOGRAPHIC_PUNCTUATION, " "
    )
    normalized_iter = iter(normalized.cast(pa.binary()).to_pylist())
    return [text if text.isascii() else next(normalized_iter) for text in texts]


def _extract_seeds_for_mask(
    words: TokenizedTexts,
    rule: OverlapRule,
    mask_index: int,
    bloom_filter: np.ndarray | None,
) -> tuple[np.ndarray, dict]:
    """Return the text indices and columns of one mask's seeds that pass the optional filter."""
    mask = rule.masks[mask_index]
    seeds = words.pattern_hashes(_mask_offsets(mask)) + np.uint64(mask_index)
    positions = (
        np.arange(len(seeds))
        if bloom_filter is None
        else np.flatnonzero(_bloom_might_contain(bloom_filter, seeds))
    )
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    in_bounds = positions + len(mask) <= words.bounds[text_indices + 1]
    positions = positions[in_bounds]
    text_indices = text_indices[in_bounds]

    # The context may cross text boundaries, but verified windows never include those words.
    context_positions = positions[:, None] + np.arange(-rule.reach, rule.window)
    context = words.hashes.take(context_positions.ravel(), mode="clip").view(np.int64)
    offsets = np.arange(len(positions) + 1, dtype=np.int32) * rule.context
    return text_indices, {
        "seed": seeds[positions].view(np.int64),
        "at": (positions - words.bounds[text_indices]).astype(np.int32),
        "words": words.counts[text_indices].astype(np.int32),
        "context": pa.ListArray.from_arrays(offsets, context),
    }
