"""Streaming ingestion of visits and bills."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import as_flag, ratio
from wardlens.functions.outcomes import is_rejected
from wardlens.operators.constraints import is_valid, raw_record, type_rows
from wardlens.operators.reshape import alias_columns
from wardlens.plans.inputs import read_patient_visits
from wardlens.sources.schemas import VISITS, get_schema_ddl
from wardlens.sources.scratch import cached
from wardlens.sources.tables import read_table, tables_fingerprint
from wardlens.sources.workspace import Workspace
from wardlens.streaming.lookups import RangePartitionedTable
from wardlens.streaming.runner import read_table_stream, run_stream
from wardlens.streaming.sinks import AppendOnlyTable, DeduplicationStore, SummaryTable


def visit_intake_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Cast, validate and deduplicate incoming raw visits, then enrich them with patient data.

    Invalid rows are quarantined with their failed fields. Exact duplicates are dropped no matter
    how late they arrive; rows that share an id but differ in other columns are all kept.
    """
    stream_dir = (
        f"{Workspace.for_run(spark, output_dir, 'intake').streams}/visit_intake"
    )
    visits_table = AppendOnlyTable(
        f"{stream_dir}/visits",
        f"{get_schema_ddl(VISITS.name)}, patient_known boolean, city string, insurance_provider string",
    )
    quarantine_table = AppendOnlyTable(
        f"{stream_dir}/quarantine",
        "visit_id bigint, failed_fields string, raw_record string",
    )
    dedup_store = DeduplicationStore(f"{stream_dir}/seen", "visit_date")
    patient_lookup = RangePartitionedTable(f"{stream_dir}/patients", "patient_id")

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        fingerprint = tables_fingerprint(spark, data_dir, ["patients"])
        patient_lookup.refresh(
            spark, fingerprint, partial(_known_patients, spark, data_dir)
        )
        with cached(type_rows(raw_df, VISITS)) as typed_df:
            quarantine_table.append(
                typed_df.filter(~is_valid()).select("*", raw_record()), batch_id
            )
            valid_df = typed_df.filter(is_valid()).select(VISITS.columns)
            with cached(dedup_store.unseen(valid_df, batch_id)) as new_visits_df:
                hashed_df = new_visits_df.withColumn(
                    "row_hash", F.xxhash64(*new_visits_df.columns)
                )
                enriched_df = patient_lookup.attach(
                    hashed_df, spread_by="row_hash", how="left"
                )
                visits_table.append(
                    enriched_df.fillna(False, "patient_known"), batch_id
                )
                dedup_store.remember(new_visits_df, batch_id)

    run_stream(
        read_table_stream(spark, data_dir, VISITS.raw_name),
        write_batch,
        stream_dir,
        every,
    )
    return visits_table.read(spark)


def insurer_history_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each insurer's daily claim and rejection history for use in claim requests.

    A late-arriving bill updates its billing date and the running totals of all later dates. The
    table stores one row per insurer and day, and the running totals are a window over only those
    rows. The visit-to-insurer lookup is a snapshot taken when the stream starts.
    """
    stream_dir = (
        f"{Workspace.for_run(spark, output_dir, 'history').streams}/insurer_history"
    )
    table = SummaryTable(
        f"{stream_dir}/daily",
        "insurance_provider string, billing_date date, day_claims bigint, day_rejected bigint, "
        "prior_claim_count bigint, prior_rejected_count bigint, prior_rejection_rate double",
        keys=["insurance_provider", "billing_date"],
    )
    insurer_lookup = RangePartitionedTable(f"{stream_dir}/visit_insurers", "visit_id")
    insurer_lookup.refresh(
        spark,
        tables_fingerprint(spark, data_dir, ["patients", "visits"]),
        lambda: read_patient_visits(spark, data_dir).select(
            "visit_id", "insurance_provider"
        ),
    )
    metrics = {"day_claims": F.lit(1), "day_rejected": as_flag(is_rejected())}

    def write_batch(bills_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(spark, batch_id):
            return
        with cached(
            bills_df.select(
                "bill_id", "visit_id", "billing_date", *alias_columns(metrics)
            )
        ) as claims_df:
            daily_df = (
                insurer_lookup.attach(claims_df, spread_by="bill_id")
                .unionByName(
                    table.read(bills_df.sparkSession), allowMissingColumns=True
                )
                .groupBy(table.keys)
                .agg(*[F.sum(name).alias(name) for name in metrics])
            )
            table.replace(_with_prior_day_totals(daily_df), batch_id)

    run_stream(
        read_table_stream(spark, data_dir, "billing"), write_batch, stream_dir, every
    )
    return table.read(spark)


def _known_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients").select(
        "patient_id", F.lit(True).alias("patient_known"), "city", "insurance_provider"
    )


def _with_prior_day_totals(daily_df: DataFrame) -> DataFrame:
    running_window = Window.partitionBy("insurance_provider").orderBy("billing_date")
    claims = F.sum("day_claims").over(running_window) - F.col("day_claims")
    rejected = F.sum("day_rejected").over(running_window) - F.col("day_rejected")
    totals_df = daily_df.withColumns(
        {"prior_claim_count": claims, "prior_rejected_count": rejected}
    )
    rate = ratio("prior_rejected_count", "prior_claim_count")
    return totals_df.withColumn("prior_rejection_rate", rate)
