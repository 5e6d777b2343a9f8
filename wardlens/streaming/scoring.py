"""Streaming scoring and validation of incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import ratio
from wardlens.models.serving import score_requests
from wardlens.operators.audit import to_log_lines
from wardlens.operators.requests import (
    check_single_calls,
    is_accepted,
    refused_single_calls,
)
from wardlens.operators.sizing import repartition_small_input
from wardlens.plans.scoring.requests import read_categories
from wardlens.plans.scoring.service import serving_models
from wardlens.sources import files
from wardlens.sources.scratch import cached
from wardlens.sources.text_files import write_log_lines
from wardlens.sources.workspace import Workspace
from wardlens.streaming.runner import read_table_stream, run_stream
from wardlens.streaming.sinks import AppendOnlyTable, SummaryTable


def request_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming risk and claim requests, logging each prediction exactly once across restarts.

    The models are loaded once and stay fixed while the stream runs. A batch's predictions are
    written before they are logged and are never recomputed, so generated request ids are stable.
    """
    classifiers = serving_models(spark, data_dir, output_dir)
    categories = read_categories(spark, data_dir)
    workspace = Workspace.for_run(spark, output_dir, "scoring-stream")
    stream_dir = f"{workspace.streams}/request_scoring"
    predictions_table = AppendOnlyTable(
        f"{stream_dir}/answers",
        "call_id bigint, model_name string, given_request_id string, request_id string, "
        "model_version string, api_version string, prediction string, "
        "probabilities array<double>, feature_hash string",
    )
    invalid_requests_table = AppendOnlyTable(
        f"{stream_dir}/refused",
        "call_id bigint, received_at timestamp_ntz, model_name string, bad_fields string",
    )

    def write_batch(requests_df: DataFrame, batch_id: int) -> None:
        with cached(
            check_single_calls(repartition_small_input(requests_df), categories)
        ) as checked_df:
            invalid_requests_table.append(refused_single_calls(checked_df), batch_id)
            valid_df = checked_df.filter(is_accepted())
            scored_df = score_requests(valid_df, classifiers, ["call_id", "model_name"])
            committed_df = predictions_table.append(scored_df, batch_id)
        batch_log_dir = f"{workspace.prediction_log}/stream-batch-{batch_id}"
        if not files.is_committed(spark, batch_log_dir):
            write_log_lines(to_log_lines(committed_df), batch_log_dir)

    run_stream(
        read_table_stream(spark, data_dir, "scoring_requests"),
        write_batch,
        stream_dir,
        every,
    )
    return predictions_table.read(spark).drop("model_version", "api_version")


def daily_request_validation_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of requests that fail validation, by received date (UTC) and endpoint.

    A late-arriving request updates the counts for its received date. The streaming state holds
    two rows per day.
    """
    stream_dir = f"{Workspace.for_run(spark, output_dir, 'validation').streams}/request_validation"
    table = SummaryTable(
        f"{stream_dir}/daily",
        "received_date date, endpoint string, call_count bigint, invalid_calls bigint, "
        "unreadable_bodies bigint, invalid_rate double, severity string",
        keys=["received_date", "endpoint"],
    )
    invalid_count = F.count_if(~is_accepted())
    requests_df = read_table_stream(spark, data_dir, "scoring_requests")
    daily_df = (
        check_single_calls(requests_df, read_categories(spark, data_dir))
        .withColumns(
            {"received_date": F.to_date("received_at"), "endpoint": F.col("model_name")}
        )
        .groupBy(table.keys)
        .agg(
            F.count("*").alias("call_count"),
            invalid_count.alias("invalid_calls"),
            F.count_if(~F.col("is_readable")).alias("unreadable_bodies"),
            ratio(invalid_count, F.count("*"), 6).alias("invalid_rate"),
            F.when(invalid_count > 0, "fail").otherwise("pass").alias("severity"),
        )
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.replace(table.upserted(updates_df), batch_id)

    run_stream(daily_df, write_batch, stream_dir, every)
    return table.read(spark)
