"""Tests that sharding assigns each row once, respects the size limit and splits only when needed."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import make_documents_df, count_by_columns
from tests.support import read_json_file, collect_rows, read_table_rows
from wardlens.errors import WardlensError
from wardlens.llm import sharding
from wardlens.llm.queries import document_shards

ROWS = [(n, "é" * (n % 150)) for n in range(600)]


def test_splits_only_oversized_buckets(spark, monkeypatch):
    docs_df = make_documents_df(spark, ROWS)
    directory = sharding.build_directory(docs_df, max_bytes=400)
    buckets = directory.buckets
    assert sum(bucket.rows for bucket in buckets) == len(ROWS)
    assert sum(0.5 ** len(bucket.prefix) for bucket in buckets) == 1
    assert len({len(bucket.prefix) for bucket in buckets}) > 3
    for bucket in buckets:
        sizes_under_parent = [
            b.n_bytes for b in buckets if b.prefix.startswith(bucket.prefix[:-1])
        ]
        assert bucket.n_bytes <= 400 < sum(sizes_under_parent)
        assert sum(other.prefix.startswith(bucket.prefix) for other in buckets) == 1

    monkeypatch.setattr(sharding, "_CELLS_PER_SCAN", 256)
    assert sharding.build_directory(docs_df.repartition(7), max_bytes=400) == directory


def test_adding_documents_only_splits_existing_buckets(spark):
    old_directory, new_directory = (
        sharding.build_directory(make_documents_df(spark, ROWS[:n]), 5_000)
        for n in (500, 600)
    )
    old_prefixes = tuple(bucket.prefix for bucket in old_directory.buckets)
    assert old_directory.shards < new_directory.shards
    assert all(
        bucket.prefix.startswith(old_prefixes) for bucket in new_directory.buckets
    )


def test_size_limit_is_inclusive(spark):
    docs_df = make_documents_df(spark, [(1, "abc"), (2, "éé")])
    assert [
        sharding.build_directory(docs_df, max_bytes).shards for max_bytes in (7, 6)
    ] == [1, 2]


def test_edge_case_rows_round_trip_with_one_file_per_shard(spark, tmp_path):
    rows = [*ROWS[:150], *[(700, "repeated " * 10)] * 100, *[(701, "x" * 500_000)] * 2]
    docs_df = make_documents_df(
        spark, [*rows, (None, "no id"), (702, None), (702, "same id")]
    )
    path = tmp_path / "shards"
    sharded_df = sharding.write_shards(
        docs_df.selectExpr("*", "'old' AS shard"), str(path), 3_000
    )
    assert sharded_df.columns == [*docs_df.columns, "shard"]
    assert count_by_columns(sharded_df, *docs_df.columns) == count_by_columns(
        docs_df, *docs_df.columns
    )

    sizes_by_shard = defaultdict(list)
    for row in collect_rows(sharded_df):
        sizes_by_shard[row["shard"]].append(len((row["text"] or "").encode()))
    assert all(
        sum(doc_sizes) <= 3_000 or doc_sizes == [500_000]
        for doc_sizes in sizes_by_shard.values()
    )
    buckets = read_json_file(path / "_directory.json")["buckets"]
    shard_ids = [
        b["first_shard"] + n for b in buckets if b["rows"] for n in range(b["shards"])
    ]
    assert sorted(sizes_by_shard) == shard_ids and len(
        list(path.rglob("*.parquet"))
    ) == len(shard_ids)
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.write_shards(docs_df, str(path))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        collect_rows(
            sharding.write_shards(
                make_documents_df(spark, []), str(tmp_path / "shards")
            )
        )
        == []
    )


def test_raises_when_max_shards_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_SHARDS", 10)
    with pytest.raises(WardlensError, match="allow more bytes"):
        sharding.build_directory(make_documents_df(spark, ROWS), max_bytes=400)


def test_query_assigns_every_document_to_a_shard(spark, small_data):
    input_rows = read_table_rows(small_data, "documents")
    expected = Counter((row["doc_id"], len(row["text"].encode())) for row in input_rows)
    assert (
        count_by_columns(document_shards(spark, small_data), "doc_id", "n_bytes")
        == expected
    )
