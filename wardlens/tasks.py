"""Targets, input features and target leakage columns for the two prediction tasks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.errors import TargetLeakageError
from wardlens.sources.schemas import CLAIM_LABELS, RISK_LABELS

UNKNOWN_CATEGORY = "Unknown"


@dataclass(frozen=True)
class Task:
    """A three-class classification task. Construction fails if any feature leaks the target."""

    name: str
    purpose: str
    target: str
    labels: tuple[str, ...]
    order_by: tuple[str, ...]
    ids: tuple[str, ...]
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    leaks: tuple[str, ...]

    def __post_init__(self) -> None:
        leaky_cols = [
            name for name in self.inputs if name in (self.target, *self.leaks)
        ]
        if leaky_cols:
            raise TargetLeakageError(
                f"inputs that leak the {self.name} outcome: {', '.join(leaky_cols)}"
            )

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    @property
    def business_class(self) -> str:
        """The label with the highest false-negative cost."""
        return self.labels[-1]

    @property
    def date_column(self) -> str:
        return self.order_by[0]

    def input_columns(self) -> dict[str, Column]:
        """Return feature expressions: categoricals as non-null strings and numerics as doubles."""
        unknown = F.lit(UNKNOWN_CATEGORY)
        return {
            **{
                name: F.coalesce(F.col(name).cast("string"), unknown)
                for name in self.categorical
            },
            **{name: F.col(name).cast("double") for name in self.numeric},
        }


# Categorical features shared by both models.
CATEGORICAL_INPUTS = (
    "gender",
    "city",
    "insurance_provider",
    "department",
    "visit_type",
    "doctor_id",
    "age_band",
)

# Columns that are only available after the insurer responds to the claim.
_SETTLEMENT_COLUMNS = (
    "claim_status",
    "claim_rejected_flag",
    "claim_pending_flag",
    "approved_amount",
    "payment_days",
    "approved_to_billed_ratio",
    "revenue_gap_amount",
    "visit_realization_ratio",
)

# Each task lists its numeric features and the model table columns that would leak its target.
RISK = Task(
    name="risk",
    purpose="Rate a visit Low, Medium or High risk, for triage and staffing.",
    target="risk_score",
    labels=RISK_LABELS,
    order_by=("visit_date", "visit_id"),
    ids=("visit_id",),
    categorical=CATEGORICAL_INPUTS,
    numeric=(
        "age",
        "chronic_flag",
        "length_of_stay_hours",
        "patient_prior_visit_count",
        "patient_prior_avg_los_hours",
        "patient_prior_avg_los_missing_flag",
        "days_since_registration",
        "visit_before_registration_flag",
        "visit_month",
        "visit_quarter",
        "visit_day_of_week",
        "visit_week_of_year",
        "visit_is_weekend",
    ),
    leaks=(
        "risk_score",
        "high_risk_flag",
        *_SETTLEMENT_COLUMNS,
        "department_high_risk_rate",
    ),
)

CLAIM = Task(
    name="claim",
    purpose="Foresee before submission whether a claim will be Paid, Pending or Rejected.",
    target="claim_status",
    labels=CLAIM_LABELS,
    order_by=("billing_date", "bill_id"),
    ids=("bill_id", "visit_id"),
    categorical=CATEGORICAL_INPUTS,
    numeric=(
        "age",
        "chronic_flag",
        "length_of_stay_hours",
        "billed_amount",
        "patient_prior_visit_count",
        "patient_prior_avg_los_hours",
        "patient_prior_avg_los_missing_flag",
        "provider_prior_claim_count",
        "provider_prior_rejection_rate",
        "provider_prior_rejection_missing_flag",
        "days_since_registration",
        "billing_lag_days",
        "visit_before_registration_flag",
        "billing_before_visit_flag",
        "same_day_billing_flag",
        "visit_month",
        "visit_quarter",
        "visit_day_of_week",
        "visit_week_of_year",
        "visit_is_weekend",
        "billing_month",
        "billing_day_of_week",
        "high_billed_amount_flag",
        "billed_amount_outlier_flag",
        "length_of_stay_hours_outlier_flag",
    ),
    leaks=(
        *_SETTLEMENT_COLUMNS,
        "approved_amount_missing_flag",
        "payment_days_missing_flag",
        "approved_amount_zero_flag",
        "approved_amount_zero_or_missing_flag",
        "provider_rejection_rate",
        "provider_rejected_claims",
        "department_revenue_realization_ratio",
    ),
)

TASKS = (RISK, CLAIM)
TASK_NAMES = tuple(task.name for task in TASKS)
BUSINESS_CLASSES = tuple(task.business_class for task in TASKS)


def by_task(expr_fn: Callable[[Task], Column]) -> Column:
    """Return ``expr_fn(task)`` for the task matching each row's ``model_name``, otherwise null."""
    return F.coalesce(
        *[F.when(F.col("model_name") == task.name, expr_fn(task)) for task in TASKS]
    )
