"""Descriptive statistics for encounters and the model table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import (
    round_half_up,
    money_ratio,
    money_sum_or_zero,
    percent,
    ratio,
    sum_or_zero,
)
from wardlens.functions.outcomes import is_high_risk, is_rejected
from wardlens.functions.outliers import (
    OUTLIER_CATEGORIES,
    OUTLIER_FIELDS,
    OutlierBounds,
    outlier_columns,
)
from wardlens.operators.features import Thresholds
from wardlens.operators.quantiles import Percentiles, as_float, exact_percentiles
from wardlens.operators.reshape import (
    to_struct_array,
    explode_entries,
    melt,
    alias_columns,
)
from wardlens.session import run_concurrently
from wardlens.sources.schemas import CLAIM_LABELS, RISK_LABELS
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import nested_literal, literal_table
from wardlens.tasks import CLAIM, RISK

# The fields that reporting depends on most.
CRITICAL_FIELDS = ("approved_amount", "payment_days", "length_of_stay_hours")

# Columns and percentiles included in the numeric summary.
DESCRIBED_FIELDS = (
    "age",
    "length_of_stay_hours",
    "billed_amount",
    "approved_amount",
    "payment_days",
    "days_since_registration",
    "billing_lag_days",
    "patient_total_visits",
    "patient_prior_visit_count",
    "provider_rejection_rate",
    "provider_prior_rejection_rate",
)
DESCRIBED_PERCENTILES = {"p25": 25, "median": 50, "p75": 75, "p95": 95, "p99": 99}

# Dimensions used to segment encounters.
SEGMENT_COLUMNS = ("department", "visit_type", "insurance_provider", "city")
SEGMENT = ("segment_column", "segment_value")

# Flags counted by the data quality profile, without the "_flag" suffix.
SUSPICIOUS_PATTERNS = (
    "visit_before_registration",
    "billing_before_visit",
    "same_day_billing",
    "high_billed_zero_or_missing_approved",
)

# These give a 0.02% rank error for percentiles and a 0.8% standard error for distinct counts.
PERCENTILE_ACCURACY = 5_000
SKETCH_BITS = 14


def whole_table_profiles(table: DataFrame) -> dict[str, DataFrame]:
    """Compute a model table's global profiles in one scan, with percentiles run concurrently."""
    profile_aggs = {
        "missing_values": _missing_values_agg(CRITICAL_FIELDS),
        "numeric_summary": _moments_agg(DESCRIBED_FIELDS),
        "outlier_summary": _outlier_counts_agg(OUTLIER_FIELDS),
        "suspicious_patterns": _suspicious_patterns_agg(),
        "overall": F.array(F.struct(*_overall_profile_aggs())),
    }
    aggregated_df = table.agg(
        *alias_columns(profile_aggs), _null_counts_agg(table).alias("nulls")
    )
    jobs = partial(materialize, aggregated_df), partial(
        _described_percentiles, table, DESCRIBED_FIELDS
    )
    stats_df, percentiles = run_concurrently(table.sparkSession, jobs)
    profiles = {name: stats_df.select(F.inline(name)) for name in profile_aggs}
    bounds = Thresholds.of(percentiles).fences
    return profiles | {
        "numeric_summary": _with_percentiles(profiles["numeric_summary"], percentiles),
        "outlier_summary": _with_fences(profiles["outlier_summary"], bounds),
        "columns": _column_catalog(table, stats_df.select("nulls")),
    }


def _with_constants(
    report_df: DataFrame,
    after_column: str,
    stats_by_field: Mapping[str, Mapping[str, float | None]],
    digits: int,
) -> DataFrame:
    """Insert rounded, precomputed statistics for each ``field_name`` after ``after_column``."""
    stats = nested_literal(stats_by_field, "map<string, map<string, double>>")[
        F.col("field_name")
    ]
    stat_columns = [
        round_half_up(stats[name], digits).alias(name)
        for name in next(iter(stats_by_field.values()))
    ]
    index = report_df.columns.index(after_column) + 1
    return report_df.select(
        *report_df.columns[:index], *stat_columns, *report_df.columns[index:]
    )


def profile_missing_values(
    encounters_df: DataFrame, fields: Sequence[str] = CRITICAL_FIELDS
) -> DataFrame:
    """Return null, zero and non-null counts for each field."""
    return encounters_df.select(F.inline(_missing_values_agg(fields)))


def _missing_values_agg(fields: Sequence[str]) -> Column:
    aggs = {
        field: {
            "missing_count": F.count_if(F.isnull(field)),
            "missing_pct": percent(F.count_if(F.isnull(field)), F.count("*")),
            "zero_count": F.count_if(F.col(field) == 0),
            "non_missing_count": F.count(field),
        }
        for field in fields
    }
    return to_struct_array("field_name", aggs)


def describe_fields(
    table: DataFrame, fields: Sequence[str] = DESCRIBED_FIELDS
) -> DataFrame:
    """Return each field's count, mean, sample stddev, range and exact percentiles to 4 decimals."""
    moments_df = table.select(F.inline(_moments_agg(fields)))
    return _with_percentiles(moments_df, _described_percentiles(table, fields))


def _described_percentiles(
    table: DataFrame, fields: Sequence[str]
) -> dict[str, Percentiles]:
    return exact_percentiles(table, fields, list(DESCRIBED_PERCENTILES.values()))


def _moments_agg(fields: Sequence[str]) -> Column:
    agg_funcs = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    aggs = {}
    for field in fields:
        value = F.col(field).cast("double")
        aggs[field] = {
            "value_count": F.count(field),
            "missing_count": F.count("*") - F.count(field),
            **{
                name: round_half_up(agg_func(value), 4)
                for name, agg_func in agg_funcs.items()
            },
        }
    return to_struct_array("field_name", aggs)


def _with_percentiles(
    moments_df: DataFrame, percentiles: Mapping[str, Percentiles]
) -> DataFrame:
    stats_by_field = {
        field: {name: as_float(values[p]) for name, p in DESCRIBED_PERCENTILES.items()}
        for field, values in percentiles.items()
    }
    return _with_constants(moments_df, "min", stats_by_field, 4)


def segment_profiles(encounters_df: DataFrame) -> DataFrame:
    """Return volume, risk, rejections, payment delay and revenue per segment, largest first."""
    measure_columns = [
        "length_of_stay_hours",
        "risk_score",
        "claim_status",
        "payment_days",
        "billed_amount",
        "approved_amount",
    ]
    metrics = {
        "avg_los_hours": round_half_up(F.avg("length_of_stay_hours"), 4),
        "high_risk_rate": ratio(F.count_if(is_high_risk()), F.count("*"), 4),
        "rejected_claim_rate": ratio(F.count_if(is_rejected()), F.count("*"), 4),
        "avg_payment_days": round_half_up(F.avg("payment_days"), 4),
        "total_billed_amount": money_sum_or_zero("billed_amount"),
        "total_approved_amount": money_sum_or_zero("approved_amount"),
    }

    def aggregate_by_segment(columns: Sequence[str], *aggs: Column) -> DataFrame:
        grouped = melt(
            encounters_df, SEGMENT_COLUMNS, "string", columns, SEGMENT
        ).groupBy(*SEGMENT)
        # Wrap the join key in a struct to make the join null-safe.
        return grouped.agg(*aggs).withColumn("_segment", F.struct(*SEGMENT))

    # Run the distinct count separately; otherwise every sum would be shuffled once per patient.
    totals_df = aggregate_by_segment(
        measure_columns, F.count("*").alias("visit_count"), *alias_columns(metrics)
    )
    patient_counts_df = aggregate_by_segment(
        ["patient_id"], F.count_distinct("patient_id").alias("patient_count")
    )
    total_visits = F.sum("visit_count").over(Window.partitionBy("segment_column"))
    return (
        totals_df.join(patient_counts_df.drop(*SEGMENT), "_segment")
        .select(*SEGMENT, "visit_count", "patient_count", *metrics)
        .withColumns(
            {
                "visit_pct": ratio("visit_count", total_visits, 4),
                "revenue_realization_ratio": money_ratio(
                    "total_approved_amount", "total_billed_amount", 4
                ),
            }
        )
        .orderBy("segment_column", F.desc("visit_count"), "segment_value")
    )


def outlier_counts(
    encounters_df: DataFrame, bounds: Mapping[str, OutlierBounds]
) -> DataFrame:
    """Return each field's quartiles, outlier bounds and encounter count per outlier category."""
    classified_df = encounters_df.withColumns(outlier_columns(bounds))
    return _with_fences(
        classified_df.select(F.inline(_outlier_counts_agg(list(bounds)))), bounds
    )


def _with_fences(
    counts_df: DataFrame, bounds: Mapping[str, OutlierBounds]
) -> DataFrame:
    return _with_constants(
        counts_df, "field_name", {f: asdict(bounds[f]) for f in bounds}, 6
    )


def _outlier_counts_agg(fields: Sequence[str]) -> Column:
    aggs = {}
    for field in fields:
        category, outlier_count = F.col(f"{field}_outlier_category"), sum_or_zero(
            f"{field}_outlier_flag"
        )
        aggs[field] = {
            **{
                f"{name}_count": F.count_if(category == name)
                for name in ("normal", "missing", *OUTLIER_CATEGORIES)
            },
            "outlier_count": outlier_count,
            "outlier_pct": percent(outlier_count, F.count("*")),
        }
    return to_struct_array("field_name", aggs)


def first_outliers(table: DataFrame, limit: int = 500) -> DataFrame:
    """Return the first ``limit`` outlier rows by visit ID. Requires the outlier features."""
    return (
        table.filter(
            F.greatest(*[f"{field}_outlier_flag" for field in OUTLIER_FIELDS]) == 1
        )
        .select(
            "visit_id",
            "patient_id",
            "department",
            "insurance_provider",
            *OUTLIER_FIELDS,
            *[f"{field}_outlier_category" for field in OUTLIER_FIELDS],
        )
        .orderBy("visit_id")
        .limit(limit)
    )


def suspicious_patterns(table: DataFrame) -> DataFrame:
    """Count the rows flagged for each pattern. Requires the calendar and financial features."""
    return table.select(F.inline(_suspicious_patterns_agg()))


def _suspicious_patterns_agg() -> Column:
    aggs = {
        name: {
            "issue_count": sum_or_zero(f"{name}_flag"),
            "issue_pct": percent(sum_or_zero(f"{name}_flag"), F.count("*")),
        }
        for name in SUSPICIOUS_PATTERNS
    }
    return to_struct_array("quality_check", aggs)


def overall_profile(table: DataFrame) -> DataFrame:
    """Return a one-row summary of row, label, null and anomaly counts and revenue totals.

    Takes the same input as :func:`suspicious_patterns`.
    """
    return table.agg(*_overall_profile_aggs())


def _overall_profile_aggs() -> list[Column]:
    def count_labels(prefix: str, column: str, labels: Sequence[str]) -> list[Column]:
        return [
            F.count_if(F.col(column) == x).alias(f"{prefix}_{x.lower()}")
            for x in labels
        ]

    anomalies = [name for name in SUSPICIOUS_PATTERNS if name != "same_day_billing"]
    billed = money_sum_or_zero("billed_amount")
    approved = money_sum_or_zero("approved_amount")
    return [
        F.count("*").alias("encounter_rows"),
        *count_labels("risk", "risk_score", RISK_LABELS),
        *count_labels("claim", "claim_status", CLAIM_LABELS),
        sum_or_zero("approved_amount_missing_flag").alias(
            "missing_approved_amount_count"
        ),
        sum_or_zero("payment_days_missing_flag").alias("missing_payment_days_count"),
        sum_or_zero("length_of_stay_missing_flag").alias(
            "missing_length_of_stay_count"
        ),
        *[sum_or_zero(f"{name}_flag").alias(f"{name}_count") for name in anomalies],
        billed.alias("total_billed_amount"),
        approved.alias("total_approved_amount"),
        money_ratio(approved, billed, 6).alias("overall_revenue_realization_ratio"),
    ]


def column_profile(table: DataFrame) -> DataFrame:
    """Return each column's position, type, null count and per-model input and leakage flags."""
    return _column_catalog(table, table.agg(_null_counts_agg(table)))


def _null_counts_agg(table: DataFrame) -> Column:
    return F.array(*[F.count("*") - F.count(name) for name in table.columns])


def _column_catalog(table: DataFrame, null_counts_df: DataFrame) -> DataFrame:
    catalog_df = literal_table(
        table.sparkSession,
        (
            {
                "column_name": name,
                "column_no": position,
                "data_type": data_type,
                "risk_input": name in RISK.inputs,
                "claim_input": name in CLAIM.inputs,
                "leaks_risk": name in RISK.leaks,
                "leaks_claim": name in CLAIM.leaks,
            }
            for position, (name, data_type) in enumerate(table.dtypes, start=1)
        ),
        "column_name string, column_no int, data_type string, missing_count bigint, "
        "risk_input boolean, claim_input boolean, leaks_risk boolean, leaks_claim boolean",
    )
    return catalog_df.withColumn(
        "missing_count", F.element_at(null_counts_df.scalar(), F.col("column_no"))
    )


def estimate_percentiles(
    df: DataFrame, fields: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Approximate percentiles in one pass using mergeable sketches.

    Each estimate is a value from the input, with no interpolation.
    """
    probabilities = [p / 100 for p in percentiles]
    aggs = {
        field: {
            "value_count": F.count(field),
            "estimates": F.percentile_approx(
                F.col(field).cast("double"), probabilities, PERCENTILE_ACCURACY
            ),
        }
        for field in fields
    }
    return (
        df.select(explode_entries("field_name", aggs))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .select(
            "field_name",
            "percentile",
            "value_count",
            F.get("estimates", "place").alias("estimate"),
        )
    )


def estimate_patients(visits_df: DataFrame) -> DataFrame:
    """Count visits and estimate distinct patients per segment, by month and for ``all`` months.

    Monthly HyperLogLog sketches are merged for the overall estimate, so visits are scanned once.
    """
    with_month_df = visits_df.withColumn("month", F.trunc("visit_date", "month"))
    periods = F.array(F.col("month").cast("string").substr(1, 7), F.lit("all"))
    return (
        melt(with_month_df, SEGMENT_COLUMNS, "string", ["patient_id", "month"], SEGMENT)
        .groupBy(*SEGMENT, "month")
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        )
        .withColumn("period", F.explode(periods))
        .groupBy(*SEGMENT, "period")
        .agg(
            F.sum("visits").alias("visit_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "patient_estimate"
            ),
        )
    )
