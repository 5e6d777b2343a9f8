"""Predicates for visit risk and claim outcomes, and the features derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import as_flag, money_ratio
from wardlens.sources.schemas import MONEY_TYPE


def is_high_risk() -> Column:
    return F.col("risk_score") == "High"


def is_rejected() -> Column:
    return F.col("claim_status") == "Rejected"


def is_unapproved() -> Column:
    """Check whether the approved amount is zero or null."""
    return F.col("approved_amount").isNull() | (F.col("approved_amount") == 0)


def financial_columns(high_bill_threshold: float | None) -> dict[str, Column]:
    """Build an encounter's approval metrics and its missing-value, outcome and high-bill flags."""
    billed = F.col("billed_amount")
    approved = F.coalesce("approved_amount", F.lit(0))
    is_high_bill = billed.cast("double") >= F.lit(high_bill_threshold)
    return {
        "approved_amount_missing_flag": as_flag(F.isnull("approved_amount")),
        "payment_days_missing_flag": as_flag(F.isnull("payment_days")),
        "length_of_stay_missing_flag": as_flag(F.isnull("length_of_stay_hours")),
        "approved_amount_zero_flag": as_flag(is_unapproved()),
        "approved_amount_zero_or_missing_flag": as_flag(is_unapproved()),
        "approved_to_billed_ratio": money_ratio(approved, billed),
        "revenue_gap_amount": (billed - approved).cast(MONEY_TYPE),
        "claim_rejected_flag": as_flag(is_rejected()),
        "claim_pending_flag": as_flag(F.col("claim_status") == "Pending"),
        "high_risk_flag": as_flag(is_high_risk()),
        "high_billed_amount_flag": as_flag(is_high_bill),
        "high_billed_zero_or_missing_approved_flag": as_flag(
            is_high_bill & is_unapproved()
        ),
    }
