"""Exact data profiles of the encounters, with approximations for the most expensive ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.dates import billing_date_features, visit_date_features
from wardlens.functions.outcomes import financial_columns
from wardlens.functions.outliers import OUTLIER_FIELDS, outlier_columns
from wardlens.operators import profiles
from wardlens.operators.features import (
    Thresholds,
    encounter_features,
    high_bill_threshold,
)
from wardlens.plans.inputs import (
    read_encounters,
    read_patient_visits,
    materialize_encounters,
)
from wardlens.sources.scratch import distilled, materialize

ESTIMATED_FIELDS = (
    "age",
    "length_of_stay_hours",
    "billed_amount",
    "approved_amount",
    "payment_days",
    "days_since_registration",
    "billing_lag_days",
)
ESTIMATED_PERCENTILES = (10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90, 95, 99)


def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and zero values in the three main reporting fields."""
    return profiles.profile_missing_values(read_encounters(spark, data_dir))


@distilled
def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, dispersion and exact percentiles for 11 numeric model table columns."""
    features = encounter_features(materialize_encounters(spark, data_dir))
    return profiles.describe_fields(
        materialize(features.select(*profiles.DESCRIBED_FIELDS))
    )


def segment_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, risk, rejections, delay and revenue per segment.

    Encounters are segmented by department, visit type, insurer and city.
    """
    return profiles.segment_profiles(read_encounters(spark, data_dir))


@distilled
def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, fences and outlier counts for billed amount, payment days and stay."""
    encounters = materialize_encounters(spark, data_dir, OUTLIER_FIELDS)
    return profiles.outlier_counts(encounters, Thresholds.fit(encounters).fences)


@distilled
def outlier_records_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 encounters with a bill, payment delay or stay outlier, for review."""
    display_columns = ["visit_id", "patient_id", "department", "insurance_provider"]
    encounters = materialize_encounters(
        spark, data_dir, [*display_columns, *OUTLIER_FIELDS]
    )
    return profiles.first_outliers(
        encounters.withColumns(outlier_columns(Thresholds.fit(encounters).fences))
    )


@distilled
def temporal_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters with out-of-order dates, a same-day bill, or a large unapproved bill."""
    return profiles.suspicious_patterns(_flagged_encounters(spark, data_dir))


@distilled
def encounter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize encounter and label counts, missing values, anomalies and revenue in one row."""
    return profiles.overall_profile(_flagged_encounters(spark, data_dir))


def numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles for profiles, outlier fences and drift buckets in a single pass."""
    encounters = read_encounters(spark, data_dir).withColumns(
        visit_date_features() | billing_date_features()
    )
    return profiles.estimate_percentiles(
        encounters, ESTIMATED_FIELDS, ESTIMATED_PERCENTILES
    )


def distinct_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each segment, per month and overall."""
    return profiles.estimate_patients(read_patient_visits(spark, data_dir))


def _flagged_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    date_columns = ["registration_date", "visit_date", "billing_date"]
    outcome_columns = ["approved_amount", "claim_status", "risk_score"]
    encounters = materialize_encounters(
        spark, data_dir, ["age", *date_columns, *OUTLIER_FIELDS, *outcome_columns]
    )
    return encounters.withColumns(
        visit_date_features()
        | billing_date_features()
        | financial_columns(high_bill_threshold(encounters))
    )
