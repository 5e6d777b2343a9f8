"""Joins across the patients, visits and billing tables.

An *encounter* is a visit inner-joined to its patient and left-joined to its bill.
A *claim* is an encounter that has a bill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import money_ratio, money_sum, money_sum_or_zero
from wardlens.functions.outcomes import is_high_risk, is_rejected
from wardlens.operators.joins import join_dimension
from wardlens.sources.schemas import BILLING, PATIENTS, VISITS

_JOINED_COLUMNS = list(
    dict.fromkeys([VISITS.key, *PATIENTS.columns, *VISITS.columns, *BILLING.columns])
)


def join_patients(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Join visits to patients, dropping visits with no matching patient."""
    return join_dimension(visits, patients, "patient_id", spread_by="visit_id")


def visit_realization_ratio() -> Column:
    return money_ratio("approved_amount", "billed_amount")


def join_encounters(
    patients: DataFrame, visits: DataFrame, billing: DataFrame
) -> DataFrame:
    """Return one row per encounter, with null billing columns for unbilled encounters."""
    return (
        join_patients(patients, visits)
        .join(billing, "visit_id", "left")
        .select(
            *_JOINED_COLUMNS, visit_realization_ratio().alias("visit_realization_ratio")
        )
    )


def join_claims(
    patients: DataFrame, visits: DataFrame, billing: DataFrame
) -> DataFrame:
    """Return one row per billed encounter."""
    return join_encounters(patients, visits, billing).filter(
        F.col("bill_id").isNotNull()
    )


def insurer_totals(
    patients: DataFrame, visits: DataFrame, billing: DataFrame
) -> DataFrame:
    """Aggregate the counts and sums for all insurer reports, one row per insurer with an encounter.

    Visits are pre-aggregated by patient before the join to patients. This makes the join one-to-one
    regardless of skew, and a plain row count gives the number of distinct patients.
    """
    count_exprs = {
        "visits": F.count("*"),
        "high_risk_visits": F.count_if(is_high_risk()),
        "claims": F.count("bill_id"),
        "rejected_claims": F.count_if(is_rejected()),
        "settled_claims": F.count("payment_days"),
        "payment_days": F.sum("payment_days"),
    }
    amount_exprs = [
        money_sum("billed_amount").alias("billed_amount"),
        money_sum_or_zero("approved_amount").alias("approved_amount"),
    ]
    patient_totals = (
        visits.join(billing, "visit_id", "left")
        .groupBy("patient_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()], *amount_exprs)
    )
    return (
        patient_totals.join(patients, "patient_id")
        .groupBy("insurance_provider")
        .agg(
            F.count("*").alias("patients"),
            F.count_if(F.col("claims") > 0).alias("billed_patients"),
            *[F.sum(name).alias(name) for name in count_exprs],
            *amount_exprs,
        )
    )
