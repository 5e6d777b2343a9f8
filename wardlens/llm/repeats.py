"""Exact substring deduplication using a sparse suffix array.

Only suffixes that start at anchors (:mod:`wardlens.llm.anchors`) are sorted, because two identical
windows always have an anchor at the same offset. This samples about one in 140 byte positions.

1. Exact duplicate texts are removed in full. One representative of each stays in the search.
2. Anchors are counted, and segments are extracted only for anchors that occur more than once.
3. Anchors with too many segments for one task are extended until every group fits.
4. Tasks sort complete groups with deep-shallow sorting (:mod:`wardlens.llm.deep_shallow`), forwards
   and backwards from the anchor, and find duplicates from the common prefixes of adjacent entries.

Hashes only partition the segments. Matches between different texts are verified byte for byte.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.anchors import Segments, anchor_length, find_segments
from wardlens.llm.deep_shallow import common_prefix_length, sort_suffixes
from wardlens.llm.rows import attach, select_keyed_texts, materialize_and_release
from wardlens.operators.joins import join_dimension
from wardlens.operators.sizing import repartition_small_input
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import materialize

# Maximum segments per anchor that one task sorts, and the target chunk size for batching groups.
MAX_GROUP = 20_000
SEGMENTS_PER_CHUNK = 256

Span = tuple[int, int]

_SPANS_SPARK_TYPE = "array<struct<start: int, end: int>>"
_SEGMENTS_SPARK_TYPE = "array<struct<group: long, start: int, anchor: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_SEGMENT_DTYPES = {
    "group": np.int64,
    "start": np.int32,
    "anchor": np.int32,
    "end": np.int32,
}


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the removed half-open byte
    ranges, merged and sorted) and ``kept`` (the remaining UTF-8 bytes; a span boundary may split a
    character). All occurrences are removed, including overlapping ones and those within a single
    document. Matches are computed on the original input and never cross document boundaries.
    Texts may be of any length.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Duplicate
    rows count as duplicate texts. ``doc_id`` is only passed through, so it may be null. Empty input
    gives empty output.
    """
    if min_bytes < 8:
        raise ValueError("repeats must be at least eight bytes long")
    texts = select_keyed_texts(docs)
    spans = materialize_and_release(
        docs.sparkSession, partial(_find_duplicate_spans, texts, min_bytes)
    )
    with_spans = attach(texts, spans, "left").select("doc_id", "text", "spans")
    return with_spans.mapInArrow(
        _remove_spans,
        f"doc_id long, n_bytes long, spans {_SPANS_SPARK_TYPE}, kept binary",
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return ``key`` and possibly overlapping ``spans`` for each text with duplicate content."""
    long_texts = (
        repartition_small_input(texts)
        .filter(F.length("text") >= window)
        .select("key", "text")
    )
    schema = f"key binary, digest binary, n_bytes int, spans {_SPANS_SPARK_TYPE}, segments {_SEGMENTS_SPARK_TYPE}"
    segmented = materialize(
        long_texts.mapInArrow(partial(_segment_texts, window), schema)
    )

    duplicates = materialize(
        _find_exact_duplicates(segmented.select("key", "digest", "n_bytes"))
    )
    search_texts = attach(
        segmented, duplicates.filter(~F.col("is_witness")), "left_anti"
    )
    segments = search_texts.select("key", F.inline("segments"))
    candidates = materialize_and_release(
        texts.sparkSession, partial(_extract_candidate_segments, texts, segments)
    )

    span_dfs = [
        duplicates.select(
            "key", F.lit(0).alias("start"), F.col("n_bytes").alias("end")
        ),
        segmented.select("key", F.inline("spans")),
        *_find_group_spans(candidates, window),
    ]
    spans = F.collect_set(F.struct("start", "end")).alias("spans")
    return reduce(DataFrame.unionByName, span_dfs).groupBy("key").agg(spans)


def _segment_texts(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        digests, lengths, spans, segments, offsets = [], [], [], [], [0]
        for text in (text.as_py() for text in batch["text"]):
            chunk_results = map(
                partial(_deduplicate_within_text, text), find_segments(text, window)
            )
            distinct, duplicate_spans = zip(*chunk_results)
            digests.append(xxhash.xxh3_128_digest(text))
            lengths.append(len(text))
            spans.append(merge_spans(chain(*duplicate_spans)))
            segments += distinct
            offsets.append(offsets[-1] + sum(len(chunk.hashes) for chunk in distinct))
        dtypes = _SEGMENT_DTYPES.values()
        fields = [
            np.concatenate(arrays).astype(dtype)
            for arrays, dtype in zip(zip(*segments), dtypes)
        ]
        flat_segments = pa.StructArray.from_arrays(fields, names=list(_SEGMENT_DTYPES))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": pa.array(digests, pa.binary()),
                "n_bytes": pa.array(lengths, pa.int32()),
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
                "segments": pa.ListArray.from_arrays(offsets, flat_segments),
            }
        )


def _deduplicate_within_text(
    text: bytes, segments: Segments
) -> tuple[Segments, list[Span]]:
    """Deduplicate segments of one text, returning the distinct segments and the duplicate spans.

    Periodic text produces one segment per period. Deduplicating here keeps them out of the shuffle.
    """
    if len(set(segments.hashes.tolist())) == len(segments.hashes):
        return segments, []
    spans = list(zip(segments.starts.tolist(), segments.ends.tolist()))
    first_seen: dict[bytes, int] = {}
    first_indices = [
        first_seen.setdefault(text[a:b], index) for index, (a, b) in enumerate(spans)
    ]
    counts = Counter(first_indices)
    duplicate_spans = merge_spans(
        span for span, index in zip(spans, first_indices) if counts[index] > 1
    )
    return Segments(*(values[list(counts)] for values in segments)), duplicate_spans


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the keys of duplicate texts. ``is_witness`` flags one representative key per text."""
    duplicate_digests = materialize(
        texts.groupBy("digest")
        .agg(F.count("*").alias("rows"), F.min("key").alias("witness"))
        .filter(F.col("rows") > 1)
    )
    is_representative = F.col("key") == F.col("witness")
    duplicates = join_dimension(texts, duplicate_digests, "digest", spread_by="key")
    return duplicates.select(
        "key", "n_bytes", is_representative.alias("is_witness")
    ).distinct()


def _with_group_sizes(segments: DataFrame) -> DataFrame:
    """Add each segment's group size as ``members`` and drop singleton groups."""
    sizes = segments.groupBy("group").agg(F.count("*").alias("members"))
    candidate_groups = materialize(sizes.filter(F.col("members") > 1))
    return _salted_lookup(segments, candidate_groups, "group")


def _salted_lookup(segments: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    salted = segments.withColumn("place", F.hash("key", "start"))
    return join_dimension(salted, lookup, on, spread_by="place").drop("place")


def _extract_candidate_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract the ``bytes`` and anchor offset (``lead``) of each segment with a repeated anchor."""
    candidates = F.collect_set(
        F.struct("group", "members", "start", "anchor", "end")
    ).alias("wanted")
    candidates_by_text = materialize(
        _with_group_sizes(segments).groupBy("key").agg(candidates)
    )
    start = F.col("start")
    length = F.col("end") - F.col("start")
    return (
        attach(texts, candidates_by_text)
        .dropDuplicates(["key"])
        .select("key", "text", F.inline("wanted"))
        .select(
            "group",
            "members",
            "key",
            "start",
            (F.col("anchor") - start).alias("lead"),
            F.substring("text", start + 1, length).alias("bytes"),
        )
    )


def _find_group_spans(segments: DataFrame, window: int) -> Iterator[DataFrame]:
    """Yield DataFrames of duplicate spans, sorting groups that fit a task and splitting the rest."""
    spark = segments.sparkSession
    anchor = anchor_length(window)
    while True:
        within_limit = F.col("members") <= MAX_GROUP
        yield (
            segments.filter(within_limit)
            .select("group", "key", "start", "lead", "bytes")
            .repartition(shuffle_partitions(spark), "group")
            .sortWithinPartitions("group")
            .mapInArrow(
                partial(_sort_groups, window, anchor), "key binary, start int, end int"
            )
        )
        oversized = segments.filter(~within_limit).drop("members")
        if oversized.isEmpty():
            return
        distinct, duplicate_spans = _deduplicate_across_texts(oversized)
        yield duplicate_spans
        if anchor == window:
            return
        extension = (window - anchor + 1) // 2
        segments = materialize(
            _with_group_sizes(_extend_anchors(distinct, window, anchor, extension))
        )
        anchor += extension


def _deduplicate_across_texts(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate segments by content, returning the distinct segments and all duplicate spans."""
    hashed = segments.withColumn("digest", F.sha2("bytes", 256))
    distinct = materialize(
        hashed.groupBy("digest").agg(
            F.count("*").alias("times"),
            F.min(F.struct(*segments.columns)).alias("witness"),
        )
    )
    duplicates = _salted_lookup(
        hashed, distinct.filter("times > 1").select("digest"), "digest"
    )
    end = F.col("start") + F.length("bytes")
    return distinct.select("witness.*"), duplicates.select(
        "key", "start", end.alias("end")
    )


def _extend_anchors(
    segments: DataFrame, window: int, anchor: int, extension: int
) -> DataFrame:
    """Split each segment in two, extending the anchors by ``extension`` bytes.

    Every window has that many bytes available on at least one side of its anchor. The anchor is
    extended to the left where possible and to the right otherwise. Identical windows extend in the
    same direction, so they stay in the same group.
    """

    def slice_segment(offset: Column, stop: Column, anchor_offset: Column) -> Column:
        return F.struct(
            F.xxhash64(
                F.substring("bytes", anchor_offset + 1, F.lit(anchor + extension))
            ).alias("group"),
            (F.col("start") + offset).alias("start"),
            (anchor_offset - offset).alias("lead"),
            F.substring("bytes", offset + 1, stop - offset).alias("bytes"),
        )

    lead = F.col("lead")
    left_segment = slice_segment(F.lit(0), lead - extension + window, lead - extension)
    right_segment = slice_segment(
        F.greatest(lead - extension + 1, F.lit(0)), F.length("bytes"), lead
    )
    split_segments = segments.select(
        "key", F.inline(F.array(left_segment, right_segment))
    )
    return split_segments.filter(F.length("bytes") >= window)


def _sort_groups(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_sorted_groups(batches):
        _, keys, starts, anchor_offsets, contents = zip(*chunk)
        anchors = [start + offset for start, offset in zip(starts, anchor_offsets)]
        matches = [
            (keys[index], anchors[index] - before, anchors[index] + after)
            for index, before, after in _find_match_extents(
                contents, anchor_offsets, window, anchor
            )
        ]
        if matches:
            dtypes = pa.binary(), pa.int32(), pa.int32()
            columns = [
                pa.array(values, dtype) for values, dtype in zip(zip(*matches), dtypes)
            ]
            yield pa.record_batch(columns, names=["key", "start", "end"])


def _chunk_sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield chunks of complete groups. Rows must be sorted by their first column, the group key."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    chunk: list[tuple] = []
    for _, group in groupby(rows, itemgetter(0)):
        chunk += group
        if len(chunk) >= SEGMENTS_PER_CHUNK:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _find_match_extents(
    segments: Sequence[bytes], anchor_offsets: Sequence[int], window: int, anchor: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each matching segment's index and match lengths before and after its anchor offset."""
    suffixes = [segment[offset:] for segment, offset in zip(segments, anchor_offsets)]
    suffix_array, lcp_array = zip(*sort_suffixes(suffixes))
    boundaries = [rank for rank, length in enumerate(lcp_array) if length < anchor]
    for start, end in pairwise([*boundaries, len(suffixes)]):
        members = suffix_array[start:end]
        reversed_prefixes = [
            segments[index][: anchor_offsets[index]][::-1] for index in members
        ]
        group_suffixes = [suffixes[index] for index in members]
        for rank, (before, after) in _find_group_match_extents(
            reversed_prefixes, group_suffixes, window
        ).items():
            yield members[rank], before, after


def _find_group_match_extents(
    reversed_prefixes: Sequence[bytes], suffixes: Sequence[bytes], window: int
) -> dict[int, Span]:
    """Return match extents for the occurrences of one anchor, which must be sorted by ``suffixes``.

    When sorted by reversed prefix, occurrences that share the bytes before the anchor form an
    interval. Within it, each occurrence's longest forward match is with a neighbour in suffix order.
    """
    order, lcp_array = zip(*sort_suffixes(reversed_prefixes))
    extents: dict[int, Span] = {}
    intervals = [(0, len(order))] if len(order) > 1 else []
    while intervals:
        start, end = intervals.pop()
        before = min(lcp_array[start + 1 : end])
        for neighbours in pairwise(sorted(order[start:end])):
            after = common_prefix_length(
                suffixes[neighbours[0]], suffixes[neighbours[1]]
            )
            if before + after >= window:
                for rank in neighbours:
                    current = extents.get(rank, (0, 0))
                    extents[rank] = max(before, current[0]), max(after, current[1])
        boundaries = [
            index for index in range(start + 1, end) if lcp_array[index] == before
        ]
        intervals += [
            (a, b) for a, b in pairwise([start, *boundaries, end]) if b - a > 1
        ]
    return extents


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, removed_spans, cleaned_texts = [], [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            text = text.as_py()
            merged = merge_spans((span["start"], span["end"]) for span in spans or ())
            boundaries = [0, *(offset for span in merged for offset in span), len(text)]
            lengths.append(len(text))
            removed_spans.append(merged)
            cleaned_texts.append(
                b"".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(lengths, pa.int64()),
                "spans": pa.array(removed_spans, _SPANS_ARROW_TYPE),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
