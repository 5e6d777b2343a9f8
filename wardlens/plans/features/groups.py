"""Model table feature groups, each computed independently from only the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.dates import billing_date_features, visit_date_features
from wardlens.functions.outcomes import financial_columns
from wardlens.functions.outliers import OUTLIER_FIELDS, outlier_columns
from wardlens.operators import features
from wardlens.plans.inputs import (
    read_encounters,
    materialize_encounters,
    materialize_patient_visits,
)


def patient_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and prior patient visit counts and mean length of stay per encounter."""
    columns = ["visit_id", "patient_id", "visit_date", "length_of_stay_hours"]
    visits = materialize_patient_visits(spark, data_dir, columns)
    history = features.patient_features(visits)
    return history.select("visit_id", "patient_id", *features.PATIENT_HISTORY)


def insurer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and prior insurer claim counts and rejection rates per encounter."""
    columns = ["insurance_provider", "claim_status", *features.CLAIM_ORDER]
    history = features.insurer_features(
        materialize_encounters(spark, data_dir, columns)
    )
    return history.select("visit_id", "insurance_provider", *features.INSURER_HISTORY)


def department_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join department mean stay, high-risk rate and revenue realization to each encounter."""
    metric_columns = [
        "length_of_stay_hours",
        "risk_score",
        "billed_amount",
        "approved_amount",
    ]
    encounters = materialize_encounters(
        spark, data_dir, ["visit_id", "department", *metric_columns]
    )
    enriched_df = features.with_department_features(
        encounters, features.compute_department_features(encounters)
    )
    return enriched_df.select("visit_id", "department", *features.DEPARTMENT_FEATURES)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age band, date differences, date-order flags and date parts per encounter."""
    return (
        read_encounters(spark, data_dir)
        .withColumns(visit_date_features() | billing_date_features())
        .select("visit_id", "age_band", *features.CALENDAR_FEATURES)
    )


def financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval metrics and missing-value, outcome and high-bill flags per encounter."""
    outcome_columns = ["approved_amount", "claim_status", "risk_score"]
    encounters = materialize_encounters(
        spark, data_dir, ["visit_id", *OUTLIER_FIELDS, *outcome_columns]
    )
    flagged_df = encounters.withColumns(
        financial_columns(features.high_bill_threshold(encounters))
    )
    return flagged_df.select("visit_id", *features.FINANCIAL_FEATURES)


def outlier_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each encounter's bill, payment delay and stay as normal, mild or extreme."""
    encounters = materialize_encounters(spark, data_dir, ["visit_id", *OUTLIER_FIELDS])
    classified_df = encounters.withColumns(
        outlier_columns(features.Thresholds.fit(encounters).fences)
    )
    return classified_df.select("visit_id", *features.OUTLIER_FEATURES)
