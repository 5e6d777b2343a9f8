"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

Each fingerprint bit is the weighted majority vote of that bit across all term hashes
(Charikar, 2002). The search follows Manku, Jain and Das Sarma (2007): fingerprints that differ in
r bits differ in at most r blocks. One table is built per combination of matching blocks, and only
fingerprints in the same bucket of the same table are compared.

Implemented entirely with DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.rows import WORD_PATTERN, text_or_empty
from wardlens.operators.joins import join_dimension
from wardlens.sources.scratch import materialize

FINGERPRINT_BITS = 64

# Terms are weighted by byte length up to this cap, so n-grams of short, common words weigh less.
MAX_TERM_WEIGHT = 32

# Blocks per table key. At radius 3, this gives 20 tables with keys of about 32 bits.
KEY_BLOCKS = 3

# Larger buckets are split into sub-buckets of about this many fingerprints.
PART_SIZE = 256

# Each sum packs the vote counts for two bits, one per 32-bit half. Supports up to 60 million words.
_HALF_BITS = FINGERPRINT_BITS // 2
_BOTH_HALVES_MULTIPLIER = 2**_HALF_BITS + 1


def fingerprint_texts(
    docs: DataFrame, ids: Sequence[str] = ("doc_id",), ngram_size: int = 5
) -> DataFrame:
    """Return the ``ids`` columns and a 64-bit long ``fingerprint`` for each distinct id and text.

    Terms are the lower-cased n-grams of ``ngram_size`` words over the whole text, counted once per
    occurrence; a shorter text is a single term. Ties give a 0 bit, so a null or blank text has
    fingerprint 0. Duplicate rows give one row, ids may be null, and empty input gives empty output.
    """
    text = text_or_empty()
    id_aliases = [f"id_{index}" for index in range(len(ids))]
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    last_start = F.greatest(F.size("words") - ngram_size, F.lit(0))
    term = [F.get("words", F.col("start") + offset) for offset in range(ngram_size)]
    term_bytes = reduce(
        add, (F.coalesce(F.octet_length(word), F.lit(0)) for word in term)
    )
    terms = (
        docs.select(*ids, F.xxhash64(text), words)
        .toDF(*id_aliases, "content", "words")
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("hash", F.xxhash64(*term))
        .withColumn("weight", F.least(term_bytes, F.lit(MAX_TERM_WEIGHT)).cast("long"))
    )

    def sum_bit_votes(bit: int) -> Column:
        bit_pair = F.shiftrightunsigned("hash", bit).bitwiseAND(_BOTH_HALVES_MULTIPLIER)
        return F.sum(bit_pair * F.col("weight"))

    def append_majority_bits(acc: Column, votes: Column) -> Column:
        low = votes.bitwiseAND(2**_HALF_BITS - 1)
        high = F.shiftright(votes, _HALF_BITS)
        low_bit, high_bit = (
            (2 * half > F.col("total")).cast("long") for half in (low, high)
        )
        return (
            F.shiftleft(acc, 1)
            .bitwiseOR(low_bit)
            .bitwiseOR(F.shiftleft(high_bit, _HALF_BITS))
        )

    vote_totals = terms.groupBy(*id_aliases, "content").agg(
        F.sum("weight").alias("total"),
        F.array([sum_bit_votes(bit) for bit in reversed(range(_HALF_BITS))]).alias(
            "votes"
        ),
    )
    fingerprint = F.aggregate("votes", F.lit(0).cast("long"), append_majority_bits)
    return vote_totals.select(*id_aliases, fingerprint).toDF(*ids, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    return F.format_string("%016x", fingerprint)


def find_near_pairs(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    Returns ``fingerprint``, ``neighbour`` (the greater value) and their ``distance``. Rows with
    identical fingerprints are grouped together, and null fingerprints are ignored.
    """
    fingerprint = F.col("fingerprint")
    neighbour = F.col("neighbour")
    return (
        _find_neighbours(_count_by_fingerprint(fingerprints), radius)
        .select(fingerprint, F.explode("neighbours.fingerprint").alias("neighbour"))
        .filter(fingerprint < neighbour)
        .withColumn("distance", hamming_distance(fingerprint, neighbour))
    )


def count_near_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``n_near``, the neighbour count for each of its rows.

    Counts :func:`find_near_pairs` matches and other rows with an identical fingerprint, without
    enumerating the pairs.
    """
    counts = _count_by_fingerprint(fingerprints)
    neighbour_rows = F.aggregate(
        "neighbours.rows", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    neighbour_counts = _find_neighbours(counts, radius).select(
        "fingerprint", neighbour_rows.alias("rows")
    )
    return (
        counts.union(neighbour_counts)
        .groupBy("fingerprint")
        .agg((F.sum("rows") - 1).alias("n_near"))
    )


def table_masks(radius: int) -> list[int]:
    """Return the key bitmask of each table as a signed long.

    Masking the key blocks produces the same buckets as permuting them to the front and sorting.
    """
    n_blocks = radius + KEY_BLOCKS
    if not KEY_BLOCKS <= n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"the radius must be from 0 to {FINGERPRINT_BITS - KEY_BLOCKS}"
        )
    boundaries = [
        2 ** (FINGERPRINT_BITS * block // n_blocks) for block in range(n_blocks + 1)
    ]
    masks = map(
        sum,
        combinations(
            [high - low for low, high in zip(boundaries, boundaries[1:])], KEY_BLOCKS
        ),
    )
    return [
        mask - 2**FINGERPRINT_BITS if mask >= 2 ** (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def _count_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    non_null = fingerprints.filter(F.col("fingerprint").isNotNull())
    return materialize(non_null.groupBy("fingerprint").agg(F.count("*").alias("rows")))


def _find_neighbours(fingerprint_counts: DataFrame, radius: int) -> DataFrame:
    """Return fingerprints with arrays of their ``neighbours``.

    A fingerprint may span several rows, but each of its neighbours appears in exactly one of them.
    """
    fingerprint = F.col("fingerprint")
    masks = F.lit(table_masks(radius)).cast("array<long>")
    bucket_keys = ["mask", "key"]
    entries = fingerprint_counts.withColumn("mask", F.explode(masks))
    entries = entries.withColumn("key", fingerprint.bitwiseAND(F.col("mask")))
    candidate_buckets = materialize(
        entries.groupBy(bucket_keys)
        .count()
        .filter(F.col("count") > 1)
        .select(*bucket_keys, F.ceil(F.col("count") / PART_SIZE).alias("parts"))
    )
    entries = materialize(
        join_dimension(entries, candidate_buckets, bucket_keys, spread_by="fingerprint")
    )
    sub_buckets = entries.groupBy(
        *bucket_keys, F.pmod(F.xxhash64(fingerprint), "parts").alias("part")
    ).agg(F.collect_list(F.struct("fingerprint", "rows")).alias("members"))
    probes = entries.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )

    def is_first_match(candidate: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(candidate["fingerprint"])
        first_mask = F.get(
            F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
        )
        return F.bit_count(diff_bits).between(1, radius) & (first_mask == F.col("mask"))

    neighbours = F.filter("members", is_first_match).alias("neighbours")
    return probes.join(sub_buckets, [*bucket_keys, "part"]).select(
        fingerprint, neighbours
    )
