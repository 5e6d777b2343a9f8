"""Build the model table: every encounter with history, calendar, financial and outlier features.

These functions scan their input more than once, so pass a stored or materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import (
    as_flag,
    money_ratio,
    money_sum,
    money_sum_or_zero,
    ratio,
)
from wardlens.functions.dates import billing_date_features, visit_date_features
from wardlens.functions.outcomes import financial_columns, is_high_risk, is_rejected
from wardlens.functions.outliers import OUTLIER_FIELDS, OutlierBounds, outlier_columns
from wardlens.operators.encounters import visit_realization_ratio
from wardlens.operators.joins import join_dimension
from wardlens.operators.ordering import sample_range_boundaries, plan_running_totals
from wardlens.operators.quantiles import Percentiles, as_float, exact_percentiles
from wardlens.session import run_concurrently
from wardlens.sources.scratch import materialize

# Bills at or above this percentile of billed amounts are flagged as high.
HIGH_BILL_PERCENTILE = 95
THRESHOLD_PERCENTILES = (25, 50, 75, HIGH_BILL_PERCENTILE)

# Sort order for insurer history. The last three columns only break ties among unbilled encounters.
CLAIM_ORDER = ("billing_date", "bill_id", "patient_id", "visit_date", "visit_id")

# Window keys for each history: the partition column, followed by the ordering columns.
_PATIENT_KEY = ("patient_id", "visit_date", "visit_id")
_INSURER_KEY = ("insurance_provider", "_unbilled", *CLAIM_ORDER)

# Model table columns, grouped by role and listed in output schema order.
IDENTIFIERS = ("visit_id", "patient_id", "bill_id", "doctor_id")
RECORDED_VALUES = (
    "age",
    "age_band",
    "gender",
    "city",
    "insurance_provider",
    "chronic_flag",
    "registration_date",
    "visit_date",
    "billing_date",
    "department",
    "visit_type",
    "length_of_stay_hours",
    "billed_amount",
    "approved_amount",
    "payment_days",
)
TARGETS = ("risk_score", "claim_status")
PATIENT_HISTORY = (
    "patient_total_visits",
    "patient_avg_los_hours",
    "patient_prior_visit_count",
    "patient_prior_avg_los_hours",
    "patient_prior_avg_los_missing_flag",
)
INSURER_HISTORY = (
    "provider_total_claims",
    "provider_rejected_claims",
    "provider_rejection_rate",
    "provider_prior_claim_count",
    "provider_prior_rejected_count",
    "provider_prior_rejection_rate",
    "provider_prior_rejection_missing_flag",
)
DEPARTMENT_FEATURES = (
    "department_avg_los_hours",
    "department_high_risk_rate",
    "department_revenue_realization_ratio",
)
CALENDAR_FEATURES = (
    "days_since_registration",
    "billing_lag_days",
    "visit_before_registration_flag",
    "billing_before_visit_flag",
    "same_day_billing_flag",
    "visit_year",
    "visit_month",
    "visit_quarter",
    "visit_day_of_week",
    "visit_week_of_year",
    "visit_is_weekend",
    "billing_year",
    "billing_month",
    "billing_day_of_week",
)
FINANCIAL_FEATURES = (
    "approved_amount_missing_flag",
    "payment_days_missing_flag",
    "length_of_stay_missing_flag",
    "approved_amount_zero_flag",
    "approved_amount_zero_or_missing_flag",
    "approved_to_billed_ratio",
    "revenue_gap_amount",
    "claim_rejected_flag",
    "claim_pending_flag",
    "high_risk_flag",
    "high_billed_amount_flag",
    "high_billed_zero_or_missing_approved_flag",
)
OUTLIER_FEATURES = tuple(
    f"{field}_outlier_{kind}"
    for field in OUTLIER_FIELDS
    for kind in ("category", "flag")
)
COLUMNS_BY_ROLE = {
    "identifier": IDENTIFIERS,
    "recorded": RECORDED_VALUES,
    "target": TARGETS,
    "patient_history": PATIENT_HISTORY,
    "insurer_history": INSURER_HISTORY,
    "department": DEPARTMENT_FEATURES,
    "calendar": CALENDAR_FEATURES,
    "financial": FINANCIAL_FEATURES,
    "outlier": OUTLIER_FEATURES,
    "realization": ("visit_realization_ratio",),
}
MODEL_TABLE_COLUMNS = tuple(
    name for names in COLUMNS_BY_ROLE.values() for name in names
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Thresholds:
    """Percentile-based thresholds for row-level features, fitted on a set of encounters."""

    median_stay: float | None
    high_bill: float | None
    fences: Mapping[str, OutlierBounds]

    @classmethod
    def fit(cls, encounters: DataFrame) -> Thresholds:
        return cls.of(
            exact_percentiles(encounters, OUTLIER_FIELDS, THRESHOLD_PERCENTILES)
        )

    @classmethod
    def of(cls, percentiles: Mapping[str, Percentiles]) -> Thresholds:
        return cls(
            median_stay=as_float(percentiles["length_of_stay_hours"][50]),
            high_bill=as_float(percentiles["billed_amount"][HIGH_BILL_PERCENTILE]),
            fences={
                f: OutlierBounds.from_quartiles(percentiles[f][25], percentiles[f][75])
                for f in OUTLIER_FIELDS
            },
        )


def median_stay(visits: DataFrame) -> float | None:
    return _percentile(visits, "length_of_stay_hours", 50)


def high_bill_threshold(encounters: DataFrame) -> float | None:
    return _percentile(encounters, "billed_amount", HIGH_BILL_PERCENTILE)


def _percentile(df: DataFrame, field: str, percent: int) -> float | None:
    return as_float(exact_percentiles(df, [field], [percent])[field][percent])


def rejection_rate(encounters: DataFrame) -> float | None:
    """Return the fraction of all encounters, billed or not, whose claim was rejected."""
    return encounters.agg(F.avg(as_flag(is_rejected()))).first()[0]


def plan_patient_history(visits: DataFrame, cuts: list[str] | None = None) -> Transform:
    """Return a transform that adds each patient's overall and prior visit count and mean stay.

    A first visit has no prior stays to average, so it is flagged and its prior mean is null.
    """
    add_totals = plan_running_totals(
        visits,
        partition_by=_PATIENT_KEY[:1],
        order_by=_PATIENT_KEY[1:],
        sums={"visits": F.lit(1), "hours": F.col("length_of_stay_hours")},
        cuts=cuts,
    )
    return lambda df: add_totals(df).select(
        *df.columns,
        F.col("total_visits").alias("patient_total_visits"),
        ratio("total_hours", "total_visits").alias("patient_avg_los_hours"),
        F.col("prior_visits").alias("patient_prior_visit_count"),
        ratio("prior_hours", "prior_visits").alias("patient_prior_avg_los_hours"),
        as_flag(F.col("prior_visits") == 0).alias("patient_prior_avg_los_missing_flag"),
    )


def plan_insurer_history(
    encounters: DataFrame, cuts: list[str] | None = None
) -> Transform:
    """Return a transform that adds each insurer's overall and prior claim count and rejection rate.

    Claims are in billing order. Unbilled encounters sort last and count as not rejected. An
    insurer's first row is flagged, and its prior rate is null.
    """
    add_totals = plan_running_totals(
        _with_unbilled_flag(encounters),
        partition_by=_INSURER_KEY[:1],
        order_by=_INSURER_KEY[1:],
        sums={"claims": F.lit(1), "rejected": as_flag(is_rejected())},
        cuts=cuts,
    )
    return lambda df: add_totals(_with_unbilled_flag(df)).select(
        *df.columns,
        F.col("total_claims").alias("provider_total_claims"),
        F.col("total_rejected").alias("provider_rejected_claims"),
        ratio("total_rejected", "total_claims").alias("provider_rejection_rate"),
        F.col("prior_claims").alias("provider_prior_claim_count"),
        F.col("prior_rejected").alias("provider_prior_rejected_count"),
        ratio("prior_rejected", "prior_claims").alias("provider_prior_rejection_rate"),
        as_flag(F.col("prior_claims") == 0).alias(
            "provider_prior_rejection_missing_flag"
        ),
    )


def with_insurer_totals(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Set each insurer's overall claim counts and rejection rate from ``reference_df``.

    Insurers missing from ``reference_df`` get counts of 0 and its overall rejection rate.
    """
    # Wrap the join key in a struct to make the join null-safe.
    insurer_key = {"_insurer": F.struct("insurance_provider")}
    totals = materialize(
        reference_df.withColumns(insurer_key)
        .groupBy(*insurer_key)
        .agg(
            F.count("*").alias("_claims"), F.count_if(is_rejected()).alias("_rejected")
        )
    )
    overall_rate = totals.agg(ratio(F.sum("_rejected"), F.sum("_claims"))).first()[0]
    feature_exprs = {
        "provider_total_claims": F.coalesce("_claims", F.lit(0)),
        "provider_rejected_claims": F.coalesce("_rejected", F.lit(0)),
        "provider_rejection_rate": F.coalesce(
            ratio("_rejected", "_claims"), F.lit(overall_rate)
        ),
    }
    joined_df = join_dimension(
        df.withColumns(insurer_key),
        totals,
        "_insurer",
        spread_by="visit_id",
        how="left",
    )
    return joined_df.withColumns(feature_exprs).drop(*totals.columns)


def compute_department_features(encounters: DataFrame) -> DataFrame:
    """Compute each department's mean length of stay, high-risk rate and revenue realization."""
    realization = money_ratio(
        money_sum_or_zero("approved_amount"), money_sum("billed_amount")
    )
    return encounters.groupBy("department").agg(
        F.avg("length_of_stay_hours").alias("department_avg_los_hours"),
        F.avg(as_flag(is_high_risk())).alias("department_high_risk_rate"),
        realization.alias("department_revenue_realization_ratio"),
    )


def with_department_features(
    encounters: DataFrame, department_features: DataFrame
) -> DataFrame:
    """Join the department features, materializing them first so their size is known to the join."""
    return join_dimension(
        encounters,
        materialize(department_features),
        "department",
        spread_by="visit_id",
        how="left",
    )


def patient_features(visits: DataFrame) -> DataFrame:
    """Add patient history features, imputing a first visit's prior mean stay with the median."""
    median_los, add_history = run_concurrently(
        visits.sparkSession,
        [partial(median_stay, visits), partial(plan_patient_history, visits)],
    )
    return _fill_nulls(add_history(visits), patient_prior_avg_los_hours=median_los)


def insurer_features(encounters: DataFrame) -> DataFrame:
    """Add insurer history features, imputing a first claim's prior rate with the overall rate."""
    overall_rate = rejection_rate(encounters)
    add_history = plan_insurer_history(encounters)
    return _fill_nulls(
        add_history(encounters), provider_prior_rejection_rate=overall_rate
    )


def encounter_features(
    encounters: DataFrame,
    reference_df: DataFrame | None = None,
    transform: Transform | None = None,
) -> DataFrame:
    """Add all features except the department features, which no model uses.

    Fill values and thresholds are fitted on ``reference_df``, by default all encounters. Pass any
    join or sort as ``transform``, which runs before the row-level features widen the rows.
    """
    spark = encounters.sparkSession
    fit_df = encounters if reference_df is None else reference_df

    def compute_rate_and_histories() -> tuple[float | None, DataFrame]:
        row_count, overall_rate = fit_df.agg(
            F.count("*"), F.avg(as_flag(is_rejected()))
        ).first()
        row_count = row_count if reference_df is None else encounters.count()
        boundaries = sample_range_boundaries(
            _with_unbilled_flag(encounters), [_PATIENT_KEY, _INSURER_KEY], row_count
        )
        patient_history_df = plan_patient_history(encounters, boundaries[0])(encounters)
        return overall_rate, plan_insurer_history(encounters, boundaries[1])(
            patient_history_df
        )

    thresholds, (overall_rate, history_df) = run_concurrently(
        spark, [partial(Thresholds.fit, fit_df), compute_rate_and_histories]
    )
    return _fill_nulls(
        transform(history_df) if transform else history_df,
        patient_prior_avg_los_hours=thresholds.median_stay,
        provider_prior_rejection_rate=overall_rate,
    ).withColumns(
        visit_date_features()
        | billing_date_features()
        | financial_columns(thresholds.high_bill)
        | outlier_columns(thresholds.fences)
    )


def build_model_table(
    encounters: DataFrame,
    reference_df: DataFrame | None = None,
    in_time_order: bool = False,
) -> DataFrame:
    """Build the 69-column model table, with one row per encounter.

    Fill values, thresholds, department features and insurer totals come from ``reference_df``. It
    defaults to all encounters; pass only the training rows to avoid leakage from later data.
    ``in_time_order`` sorts each partition by the visit's year, date and id.
    """

    def join_aggregates_and_sort(df: DataFrame) -> DataFrame:
        if reference_df is not None:
            df = with_insurer_totals(df, reference_df)
        department_features = compute_department_features(
            encounters if reference_df is None else reference_df
        )
        df = with_department_features(df, department_features)
        sort_keys = visit_date_features()["visit_year"], "visit_date", "visit_id"
        return df.sortWithinPartitions(*sort_keys) if in_time_order else df

    # Recomputing the ratio is cheaper than carrying it through the history shuffles.
    return (
        encounter_features(encounters, reference_df, join_aggregates_and_sort)
        .withColumn("visit_realization_ratio", visit_realization_ratio())
        .select(*MODEL_TABLE_COLUMNS)
    )


def _with_unbilled_flag(encounters: DataFrame) -> DataFrame:
    return encounters.withColumn("_unbilled", F.isnull("bill_id"))


def _fill_nulls(df: DataFrame, **fill_values: float | None) -> DataFrame:
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )
