"""Tests that jobs limit disk usage by cleaning up shuffle files and compressing scratch tables."""

import os
import time
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import configured
from wardlens.session import SHUFFLE_CLEANUP_KEY, releasing_shuffles
from wardlens.sources import scratch
from wardlens.sources.tables import write_table


@pytest.fixture
def scratch_columns(monkeypatch):
    """Return a function that lists the columns of each of the test's scratch tables still on disk."""
    columns_by_path = {}
    original_write = scratch._write

    def record_write(df, path):
        columns_by_path[urlparse(path).path] = df.columns
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write", record_write)
    return lambda: [
        columns for path, columns in columns_by_path.items() if os.path.exists(path)
    ]


def get_compression_codecs(part_files) -> set[str]:
    return {
        pq.read_metadata(path).row_group(0).column(0).compression for path in part_files
    }


def list_shuffle_files(spark) -> set[str]:
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    filenames = (
        name
        for local_dir in local_dirs
        for *_, filenames in os.walk(str(local_dir))
        for name in filenames
    )
    return {name for name in filenames if name.startswith("shuffle_")}


@pytest.mark.parametrize("is_output", [False, True])
def test_writing_a_table_cleans_up_shuffle_files(spark, tmp_path, is_output):
    files_before = list_shuffle_files(spark)
    df = spark.range(1_000).repartition(3, "id")
    written_df = (
        write_table(df, str(tmp_path / "rows"))
        if is_output
        else scratch.materialize(df)
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= files_before
    assert written_df.count() == 1_000


def test_shuffle_cleanup_preserves_session_config(spark):
    with releasing_shuffles(spark):
        scratch.materialize(spark.range(1))
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    with configured(spark, {SHUFFLE_CLEANUP_KEY: "false"}), releasing_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_scratch_tables_use_zstd_compression(spark):
    part_files = scratch.materialize(spark.range(1_000)).inputFiles()
    assert get_compression_codecs(urlparse(uri).path for uri in part_files) == {"ZSTD"}
