"""Partition a corpus into size-bounded shards using extendible hashing.

A directory maps the leading bits of a row's hash to its bucket, and a bucket over the byte limit
splits on the next bit. As a result, shards are random samples of the corpus, their layout is
independent of input partitioning, and adding documents only moves rows in buckets that split.

A bucket's code is its hash prefix with a leading 1 bit: 1 is the root, 2 and 3 are its children.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.errors import WardlensError
from wardlens.llm.rows import text_or_empty
from wardlens.operators.ordering import with_rank
from wardlens.sources import files
from wardlens.sources.scratch import materialize, scratch_scope

MAX_SHARD_BYTES = 2**24
HASH_BITS = 62

# The directory is broadcast, so its size is capped. This allows 500 TB with 256 MB shards.
MAX_SHARDS = 2**21

# Target number of prefixes returned per statistics scan. Sets how many bits a scan looks ahead.
_CELLS_PER_SCAN = 2**12


class BucketStats(NamedTuple):
    """Row count, byte size and hash range of a bucket."""

    rows: int = 0
    n_bytes: int = 0
    lowest_hash: int = 0
    highest_hash: int = 0


class Bucket(NamedTuple):
    """A directory entry. Its rows go to ``shards`` shards, numbered from ``first_shard``."""

    code: int
    rows: int
    n_bytes: int
    first_shard: int
    shards: int

    @property
    def prefix(self) -> str:
        return _code_to_prefix(self.code)


@dataclass(frozen=True)
class ShardDirectory:
    """Buckets sorted by hash prefix. Every hash matches exactly one prefix."""

    buckets: tuple[Bucket, ...]
    max_bytes: int
    seed: int

    @property
    def shards(self) -> int:
        return sum(bucket.shards for bucket in self.buckets)


def build_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = 42
) -> ShardDirectory:
    """Split buckets until each holds at most ``max_bytes`` (inclusive) of UTF-8 text.

    Duplicate rows share a hash and cannot be split by prefix. If together they exceed the limit,
    their bucket gets overflow shards. A single oversized text is kept intact in its own shard.
    Null texts count as zero bytes, ``doc_id`` may be null, and empty input gives one empty bucket.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    leaf_stats: dict[int, BucketStats] = {}
    with scratch_scope(docs.sparkSession):
        sizes = materialize(
            docs.select(_hash(seed).alias("hash"), _text_byte_length().alias("n_bytes"))
        )
        oversized, depth = [1], 0
        while oversized:
            _check_shard_count(len(leaf_stats) + len(oversized))
            lookahead_bits = (_CELLS_PER_SCAN // len(oversized)).bit_length() - 1
            bits = min(max(1, lookahead_bits), HASH_BITS - depth)
            prefix_stats = _compute_prefix_stats(sizes, oversized, depth, bits)
            oversized, depth = (
                _split_buckets(oversized, prefix_stats, bits, max_bytes, leaf_stats),
                depth + bits,
            )

    buckets, next_shard = [], 0
    for code in sorted(leaf_stats, key=_code_to_prefix):
        n_rows, n_bytes, _, _ = leaf_stats[code]
        shards = (
            1
            if n_bytes <= max_bytes
            else -(-n_rows // max(1, max_bytes * n_rows // n_bytes))
        )
        buckets.append(Bucket(code, n_rows, n_bytes, next_shard, shards))
        next_shard += shards
    _check_shard_count(next_shard)
    return ShardDirectory(tuple(buckets), max_bytes, seed)


def assign_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add each row's ``shard`` from the directory and repartition to one partition per shard.

    Rows are sorted by hash within each shard. All columns are preserved, except that an existing
    ``shard`` column is replaced.
    """
    spark = docs.sparkSession
    buckets = directory.buckets
    rows = (
        docs.drop("shard")
        .select(F.struct("*"), _hash(directory.seed))
        .toDF("row", "hash")
    )
    directory_df = spark.createDataFrame(
        pa.table(
            {
                "code": pa.array([bucket.code for bucket in buckets], pa.int64()),
                "shard": pa.array(
                    [bucket.first_shard for bucket in buckets], pa.int32()
                ),
                "shards": pa.array([bucket.shards for bucket in buckets], pa.int32()),
            }
        )
    )

    # Generate each hash's prefix at every depth in use; exactly one matches a bucket.
    depths = sorted({len(bucket.prefix) for bucket in buckets})
    prefixes = F.explode(F.array([_hash_prefix_code(depth) for depth in depths]))
    assigned = rows.withColumn("code", prefixes).join(F.broadcast(directory_df), "code")
    if directory.shards > len(buckets):
        has_overflow = F.col("shards") > 1
        assigned = assigned.filter(~has_overflow).unionByName(
            _assign_overflow_shards(assigned.filter(has_overflow))
        )
    return (
        assigned.repartitionById(directory.shards, "shard")
        .sortWithinPartitions("shard", "hash")
        .select("row.*", "shard")
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, seed: int = 42
) -> DataFrame:
    """Write one Parquet file per shard under ``path``, which must not exist, and read them back.

    An empty shard has no file. ``_directory.json`` is written last, and marks the output complete.
    """
    spark = docs.sparkSession
    directory = build_directory(docs, max_bytes, seed)
    sharded = assign_shards(docs, directory)
    sharded.write.partitionBy("shard").parquet(
        path, mode="errorifexists", compression="zstd"
    )
    entries = [
        {"prefix": bucket.prefix, **bucket._asdict()} for bucket in directory.buckets
    ]
    manifest = {"max_bytes": max_bytes, "seed": seed, "buckets": entries}
    files.write_json(spark, f"{path}/_directory.json", manifest)
    return spark.read.schema(sharded.schema).parquet(path)


def _hash(seed: int) -> Column:
    row_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text_or_empty())
    return F.shiftrightunsigned(row_hash, 64 - HASH_BITS)


def _text_byte_length() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def _hash_prefix_code(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth) + 2**depth


def _code_to_prefix(code: int) -> str:
    return f"{code:b}"[1:]


def _check_shard_count(shards: int) -> None:
    if shards > MAX_SHARDS:
        raise WardlensError(
            f"that would make over {MAX_SHARDS} shards; allow more bytes in each"
        )


def _compute_prefix_stats(
    sizes: DataFrame, codes: list[int], depth: int, bits: int
) -> dict[int, BucketStats]:
    """Compute statistics for the prefixes that extend the given buckets by ``bits`` bits."""
    codes_df = sizes.sparkSession.createDataFrame(
        pa.table({"code": pa.array(codes, pa.int64())})
    )
    prefix_stats = (
        sizes.join(
            F.broadcast(codes_df),
            _hash_prefix_code(depth) == F.col("code"),
            "left_semi",
        )
        .groupBy(_hash_prefix_code(depth + bits))
        .agg(F.count("*"), F.sum("n_bytes"), F.min("hash"), F.max("hash"))
    )
    return {code: BucketStats(*stats) for code, *stats in prefix_stats.collect()}


def _split_buckets(
    codes: list[int],
    prefix_stats: dict[int, BucketStats],
    bits: int,
    max_bytes: int,
    leaf_stats: dict[int, BucketStats],
) -> list[int]:
    """Split buckets by up to ``bits`` levels and return the codes of those still oversized.

    Buckets that fit or cannot be split further are added to ``leaf_stats``.
    """
    levels = [prefix_stats]
    for _ in range(bits):
        children_by_parent = defaultdict(list)
        for code, stats in levels[-1].items():
            children_by_parent[code >> 1].append(stats)
        levels.append(
            {
                code: _merge_stats(children)
                for code, children in children_by_parent.items()
            }
        )

    for level_stats in reversed(levels):
        oversized = []
        for code in codes:
            stats = level_stats.get(code, BucketStats())
            if stats.n_bytes <= max_bytes or stats.lowest_hash == stats.highest_hash:
                leaf_stats[code] = stats
            else:
                oversized.append(code)
        codes = [2 * code + bit for code in oversized for bit in (0, 1)]
    return oversized


def _merge_stats(stats: Iterable[BucketStats]) -> BucketStats:
    row_counts, byte_counts, min_hashes, max_hashes = zip(*stats)
    return BucketStats(
        sum(row_counts), sum(byte_counts), min(min_hashes), max(max_hashes)
    )


def _assign_overflow_shards(rows: DataFrame) -> DataFrame:
    """Distribute duplicate rows round-robin across their bucket's shards.

    Row ids are materialized first so that task retries produce the same assignment.
    """
    numbered = materialize(rows.withColumn("serial", F.monotonically_increasing_id()))
    ranked = with_rank(numbered, partition_by=["code"], order_by=["serial"])
    shard = F.col("shard") + (F.col("rank") % F.col("shards")).cast("int")
    return ranked.withColumn("shard", shard).select(rows.columns)
