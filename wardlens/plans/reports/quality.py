"""Data quality checks for the store tables and their raw staging tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import sum_or_zero
from wardlens.functions.cells import is_blank, parse_id, starts_negative
from wardlens.operators.encounters import join_patients
from wardlens.operators.reshape import explode_entries, union_all
from wardlens.plans.inputs import read_encounters
from wardlens.sources.schemas import BILLING, VISITS, StoreTable
from wardlens.sources.tables import read_store, read_table


def visits_without_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with no matching billing record."""
    return (
        read_table(spark, data_dir, "visits")
        .join(read_table(spark, data_dir, "billing"), "visit_id", "left_anti")
        .select(
            "visit_id",
            "patient_id",
            "visit_date",
            "department",
            "visit_type",
            "risk_score",
        )
        .orderBy("visit_id")
    )


def billing_without_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing records with no matching visit."""
    return (
        read_table(spark, data_dir, "billing")
        .join(read_table(spark, data_dir, "visits"), "visit_id", "left_anti")
        .select(BILLING.columns)
        .orderBy("bill_id")
    )


def duplicate_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate patient IDs in the raw table, compared as exact, unparsed strings."""
    return (
        read_table(spark, data_dir, "raw_patients")
        .groupBy(F.col("patient_id").alias("raw_patient_id"))
        .agg(F.count("*").alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
        .select(
            "raw_patient_id",
            parse_id("raw_patient_id").alias("patient_id"),
            "duplicate_count",
        )
        .orderBy(F.desc("duplicate_count"), "patient_id", "raw_patient_id")
    )


def invalid_operational_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw rows with a blank or negative ``length_of_stay_hours`` or ``payment_days``."""

    def find_invalid_values(table: StoreTable, field: str) -> DataFrame:
        raw_value = F.col(field)
        return (
            read_table(spark, data_dir, table.raw_name)
            .filter(is_blank(raw_value) | starts_negative(raw_value))
            .select(
                F.lit(table.name).alias("source_table"),
                parse_id(table.key).alias("record_id"),
                F.lit(field).alias("field_name"),
                raw_value.alias("field_value"),
                F.lit(f"Missing or invalid {field}").alias("issue_description"),
            )
        )

    issues = union_all(
        [
            find_invalid_values(VISITS, "length_of_stay_hours"),
            find_invalid_values(BILLING, "payment_days"),
        ]
    )
    # Duplicate or null IDs can skew the sort. An extra sort key spreads those rows across tasks.
    salted_issues = issues.withColumn("input_part", F.spark_partition_id())
    return salted_issues.orderBy("source_table", "record_id", "input_part").drop(
        "input_part"
    )


def missing_insurance_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits by patients who have no insurance provider on record to bill."""
    uninsured = read_table(spark, data_dir, "patients").filter(
        is_blank(F.col("insurance_provider"))
    )
    return (
        join_patients(uninsured, read_table(spark, data_dir, "visits"))
        .select(
            "visit_id",
            "patient_id",
            "city",
            "insurance_provider",
            "department",
            "visit_date",
        )
        .orderBy("visit_id")
    )


def temporal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters with a visit before registration or a bill before the visit.

    If both apply, only the visit before registration is reported.
    """
    visit_before_registration = F.col("visit_date") < F.col("registration_date")
    bill_before_visit = F.col("billing_date") < F.col("visit_date")
    issue = F.when(
        visit_before_registration, "Visit occurs before patient registration"
    ).otherwise("Billing date occurs before visit date")
    return (
        read_encounters(spark, data_dir)
        .filter(visit_before_registration | bill_before_visit)
        .select(
            "visit_id", "patient_id", "registration_date", "visit_date", "billing_date"
        )
        .withColumn("issue_description", issue)
        .orderBy("visit_id")
    )


# Display name and severity of each check, most severe first.
QUALITY_CHECKS = {
    billing_without_visit: (
        "Billing records without visit record",
        "Critical relationship integrity",
    ),
    visits_without_billing: (
        "Visits without billing record",
        "Critical relationship integrity",
    ),
    duplicate_patient_ids: (
        "Duplicate patient_id values in raw source",
        "Primary key integrity",
    ),
    invalid_operational_values: (
        "Missing or invalid length_of_stay_hours/payment_days",
        "Operational data quality",
    ),
    missing_insurance_visits: (
        "Visits linked to missing insurance provider",
        "Revenue analytics completeness",
    ),
    temporal_anomalies: (
        "Temporal anomalies: visit before registration or bill before visit",
        "Business logic consistency",
    ),
}


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue count for each quality check, most severe first."""
    issue_counts = {
        check: check(spark, data_dir).agg(F.count("*")).scalar()
        for check in QUALITY_CHECKS
    }
    return summarize_findings(spark, issue_counts)


def summarize_findings(
    spark: SparkSession, issue_counts: Mapping[Callable, Column | int]
) -> DataFrame:
    """Build the quality summary from per-check issue counts."""
    rows = {
        name: {
            "issue_count": F.lit(issue_counts[check]).cast("bigint"),
            "severity": F.lit(severity),
        }
        for check, (name, severity) in QUALITY_CHECKS.items()
    }
    return spark.range(0, 1, 1, 1).select(explode_entries("quality_check", rows))


def integrity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store table row counts and unmatched row counts using two full outer joins."""
    patients, visits, billing = read_store(spark, data_dir)

    def select_key_with_flag(
        frame: DataFrame, join_key: str, flag_name: str
    ) -> DataFrame:
        return frame.select(join_key, F.lit(True).alias(flag_name))

    patient_counts = (
        select_key_with_flag(patients, "patient_id", "is_patient")
        .join(visits.groupBy("patient_id").count(), "patient_id", "full")
        .agg(
            F.count("is_patient").alias("patients"),
            sum_or_zero("count").alias("visits"),
            sum_or_zero(F.when(F.isnull("is_patient"), F.col("count"))).alias(
                "visits_without_patient"
            ),
        )
    )
    bill_counts = (
        select_key_with_flag(visits, "visit_id", "is_visit")
        .join(select_key_with_flag(billing, "visit_id", "is_bill"), "visit_id", "full")
        .agg(
            F.count("is_bill").alias("billing"),
            F.count_if(F.isnull("is_visit")).alias("billing_without_visit"),
            F.count_if(F.isnull("is_bill")).alias("visits_without_billing"),
        )
    )
    return union_all(
        counts.unpivot([], None, "check_name", "row_count")
        for counts in (patient_counts, bill_counts)
    )
