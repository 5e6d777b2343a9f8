"""Helpers for reading documents and building compact join keys that keep text out of shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.scratch import materialize_with_cleanup
from wardlens.sources.tables import require_tables, table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's broadcast hash table takes about 100 MB for this many keys.
MAX_BROADCAST_KEYS = 1_000_000

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: the JVM and Python hold several off-heap copies of each.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    require_tables(spark, data_dir, [name])
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def row_key(*extra_columns: str) -> Column:
    """Build a 16-byte hash key identifying a row by ``doc_id``, text and ``extra_columns``.

    Unlike the id alone, the key is never null and distinguishes texts that share an id.
    """
    content_hash = F.xxhash64("text", *extra_columns)
    return F.unhex(
        F.md5(
            F.concat_ws(
                ":", F.col("doc_id").cast("string"), content_hash.cast("string")
            )
        )
    )


def select_keyed_texts(docs: DataFrame, decodable: bool = False) -> DataFrame:
    """Select ``key``, ``doc_id`` and ``text``.

    The text is binary by default, or a string with invalid UTF-8 replaced if ``decodable`` is set.
    """
    text = F.make_valid_utf8(text_or_empty()) if decodable else text_bytes()
    return docs.select(
        row_key().alias("key"), F.col("doc_id").cast("long"), text.alias("text")
    )


def pack_keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``key`` and pack all input columns into a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(*extra_columns).alias("key"), F.struct("*").alias("row"))


def attach(rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join wide rows on ``key`` to a materialized lookup table that covers a subset of them.

    ``how`` is ``inner``, ``left`` or ``left_anti``. If the lookup table is small enough, its keys
    are broadcast and only matching rows are shuffled. Otherwise all rows are shuffled.
    """
    if lookup.count() > MAX_BROADCAST_KEYS:
        return rows.join(lookup, "key", how)
    keys = F.broadcast(lookup.select("key"))
    unmatched = rows.join(keys, "key", "left_anti")
    if how == "left_anti":
        return unmatched
    joined = rows.join(keys, "key", "left_semi").join(lookup, "key")
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def materialize_and_release(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` to shared storage and clean up intermediate data.

    The stored table survives executor loss. Intermediate tables are deleted at the end, and shuffle
    files are deleted as soon as their downstream table is written.
    """
    with _low_resource_session(spark):
        return materialize_with_cleanup(spark, build)


@contextmanager
def _low_resource_session(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_CONF}
    changed_keys = [
        name
        for name, value in _LOW_RESOURCE_CONF.items()
        if original_conf[name] != value
    ]
    try:
        for name in changed_keys:
            spark.conf.set(name, _LOW_RESOURCE_CONF[name])
        yield
    finally:
        for name in changed_keys:
            spark.conf.set(name, original_conf[name])
