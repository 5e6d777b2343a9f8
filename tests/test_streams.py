"""Test that streams match batch results regardless of micro-batch boundaries or restarts."""

import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import generate_edge_case_tables, make_log_entry
from tests.support import append_rows, collect_rows
from wardlens.catalog import QUERIES
from wardlens.streaming import lookups, sinks
from wardlens.streaming.audit import audit_activity_stream

STREAMED_TABLES = {
    "daily_request_validation_stream": "scoring_requests",
    "audit_activity_stream": "audit_log",
    "visit_intake_stream": "raw_visits",
    "insurer_history_stream": "billing",
}


def run_with_crash_and_replay(
    spark, name: str, table: str, data_dir, output_dir, monkeypatch
):
    """Stream a table's shuffled rows in three parts, injecting one batch replay and one crash."""
    tables = generate_edge_case_tables()
    rows = tables.pop(table)
    random.Random(5).shuffle(rows)
    append_rows(data_dir, **tables)
    monkeypatch.setattr(lookups, "RANGE_ROWS", 25)
    original_write_table = sinks.write_table

    def run_stream(new_rows: list[dict]):
        return QUERIES[name](
            spark, append_rows(data_dir, **{table: new_rows}), output_dir
        )

    def write_and_crash(df, path):
        original_write_table(df, path)
        raise RuntimeError("power cut")

    run_stream(rows[0::3])
    # Delete the checkpoint commit files so Spark replays a batch that was already fully written.
    for commit_file in output_dir.glob("streams/*/checkpoint/commits/*"):
        commit_file.unlink()
    run_stream([])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(sinks, "write_table", write_and_crash)
        run_stream(rows[1::3])
    return run_stream(rows[2::3])


def test_stream_reads_late_arriving_file_with_old_mtime(spark, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    for name, mtime in (("recent", 1_750_000_000), ("restored", 1_600_000_000)):
        (log_dir / name).write_text(json.dumps(make_log_entry()))
        os.utime(log_dir / name, (mtime, mtime))
        (daily_stats,) = collect_rows(
            audit_activity_stream(spark, "", tmp_path, str(log_dir))
        )
    assert (daily_stats["record_count"], daily_stats["duplicate_request_id_count"]) == (
        2,
        1,
    )


def test_small_batch_lookup_prunes_range_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "RANGE_ROWS", 500)
    df = spark.range(10_000).selectExpr(
        "id * id * 90000000000 - 7 AS visit_id", "id AS place"
    )
    table = lookups.RangePartitionedTable(str(tmp_path / "table"), "visit_id")
    table.refresh(spark, "first state", lambda: df)
    table.refresh(
        spark, "first state", lambda: pytest.fail("the same state was written again")
    )

    batch_df = df.filter("place IN (0, 9998, 9999)").selectExpr(
        "visit_id", "place AS bill_id"
    )
    assert table.near(batch_df).count() < 2_000
    joined_df = table.attach(batch_df, spread_by="bill_id")
    assert sorted(row.place for row in joined_df.collect()) == [0, 9_998, 9_999]


def test_deduplication_reads_only_state_for_batch_dates(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "id", "DATE'2025-01-01' + int(id % 30) AS visit_date"
    )
    dedup_store = sinks.DeduplicationStore(str(tmp_path / "seen"), "visit_date")
    dedup_store.remember(df.filter("id < 200"), batch_id=0)

    batch_df = df.filter("id IN (7, 277)")
    assert len(dedup_store.on_days_of(batch_df, batch_id=1).inputFiles()) == 1
    assert [row.id for row in dedup_store.unseen(batch_df, batch_id=1).collect()] == [
        277
    ]
    assert dedup_store.unseen(batch_df, batch_id=0).count() == 2
