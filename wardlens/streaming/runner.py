"""Helpers for reading streaming file sources and running a stream into a sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.schemas import get_schema_ddl
from wardlens.sources.tables import require_tables

_FILE_SOURCE_OPTIONS = {
    # Cap the micro-batch size so that a restart during a backlog has little to reprocess.
    "maxBytesPerTrigger": 64 * 2**30,
    # By default, Spark ignores files more than a week older than the newest one.
    "maxFileAge": "36500d",
}


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    require_tables(spark, data_dir, [name])
    reader = spark.readStream.schema(get_schema_ddl(name)).options(
        **_FILE_SOURCE_OPTIONS
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_log_stream(spark: SparkSession, log_dir: str) -> DataFrame:
    """Recursively read the JSON Lines files under ``log_dir`` as a stream of raw text lines."""
    reader = spark.readStream.options(**_FILE_SOURCE_OPTIONS)
    return reader.text(log_dir, recursiveFileLookup=True).toDF("line_text")


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    stream_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch``.

    Checkpoints are stored under ``stream_dir``. After a restart, the last batch may be replayed
    with the same id, so sinks must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{stream_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
