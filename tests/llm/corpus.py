"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "count",
    "hash",
    "digest",
    "seed",
    "start",
    "words",
    "copies",
    "rank",
    "keep",
    "code",
    "host",
    "path",
    "weight",
    "spans",
    "kind",
    "odd.name",
)

_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add the conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows], _DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns).coalesce(3)


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnopé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def generate_prose(word_count: int, seed: int) -> str:
    """Generate sentences of random words interspersed with stop words."""
    rng, words = random.Random(seed), generate_words(word_count, seed)
    words = [
        rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else w
        for w in words
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, word_count, 9)
    )


def replace_words(words: list[str], positions: Iterable[int], tag: object) -> str:
    """Join the words into a text, substituting a unique token at each of the given positions."""
    position_set = set(positions)
    return " ".join(
        f"other{tag}x{i}" if i in position_set else w for i, w in enumerate(words)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in the given columns."""
    return Counter(tuple(row[name] for name in columns) for row in collect_rows(df))


def run_sql(query: str, data_dir: str, table: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]
