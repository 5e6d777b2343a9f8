"""Streaming aggregation of the prediction audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import ratio, sum_or_zero
from wardlens.functions.dates import utc_date
from wardlens.operators.audit import UNKNOWN, parse_log
from wardlens.sources.scratch import cached
from wardlens.sources.workspace import Workspace
from wardlens.streaming.runner import read_log_stream, read_table_stream, run_stream
from wardlens.streaming.sinks import DeduplicationStore, SummaryTable
from wardlens.tasks import BUSINESS_CLASSES

_KEYS = ["log_date", "model_name", "model_version"]
_KEY_SCHEMA = "log_date date, model_name string, model_version string"


def audit_activity_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily volumes, alert rates and duplicate request ID counts per model version.

    Reads the JSON Lines files under ``log_dir`` if given, otherwise the ``audit_log`` table in
    ``data_dir``. Malformed lines are skipped. Late records update the totals for their event date.
    """
    stream_dir = (
        f"{Workspace.for_run(spark, output_dir, 'audit-stream').streams}/audit_activity"
    )
    seen_request_ids = DeduplicationStore(f"{stream_dir}/seen_request_ids", "log_date")
    daily_summary = SummaryTable(
        f"{stream_dir}/daily",
        f"{_KEY_SCHEMA}, record_count bigint, business_class_count bigint, "
        "business_class_rate double, duplicate_request_id_count bigint",
        _KEYS,
    )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        if daily_summary.has_batch(spark, batch_id):
            return
        with cached(_parse_dated_records(lines)) as records:
            request_ids = records.select(*_KEYS, "request_id").dropna()
            with cached(
                seen_request_ids.unseen(request_ids, batch_id)
            ) as new_request_ids:
                seen_request_ids.remember(new_request_ids, batch_id)
                daily_summary.replace(
                    _merge_batch_counts(
                        daily_summary.read(lines.sparkSession), records, new_request_ids
                    ),
                    batch_id,
                )

    if log_dir:
        run_stream(read_log_stream(spark, log_dir), write_batch, stream_dir, every)
    else:
        run_stream(
            read_table_stream(spark, data_dir, "audit_log"),
            write_batch,
            stream_dir,
            every,
        )
    return daily_summary.read(spark)


def _parse_dated_records(lines: DataFrame) -> DataFrame:
    return (
        parse_log(lines)
        .withColumn("log_date", utc_date("logged_at"))
        .dropna(subset="log_date")
        .fillna(UNKNOWN, ["model_name", "model_version"])
        .select(*_KEYS, "request_id", "prediction")
    )


def _merge_batch_counts(
    stored_counts: DataFrame, records: DataFrame, new_request_ids: DataFrame
) -> DataFrame:
    """Add a micro-batch's counts to the stored totals.

    Every occurrence of a request ID after the first counts as a duplicate.
    """
    duplicate_count_col = "duplicate_request_id_count"
    batch_counts = records.groupBy(_KEYS).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("prediction").isin(*BUSINESS_CLASSES)).alias(
            "business_class_count"
        ),
        F.count("request_id").alias(duplicate_count_col),
    )
    new_id_adjustments = new_request_ids.groupBy(_KEYS).agg(
        (-F.count("*")).alias(duplicate_count_col)
    )
    record_count = sum_or_zero("record_count")
    alert_count = sum_or_zero("business_class_count")
    return (
        stored_counts.unionByName(batch_counts, allowMissingColumns=True)
        .unionByName(new_id_adjustments, allowMissingColumns=True)
        .groupBy(_KEYS)
        .agg(
            record_count.alias("record_count"),
            alert_count.alias("business_class_count"),
            ratio(alert_count, record_count, 6).alias("business_class_rate"),
            sum_or_zero(duplicate_count_col).alias(duplicate_count_col),
        )
    )
