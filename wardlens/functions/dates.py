"""Age band, date difference and calendar features.

The model table and scoring requests share these definitions to prevent training-serving skew.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import as_flag

# Age bands as (label, inclusive upper bound). Higher ages fall into OLDEST_BAND.
AGE_BANDS = (("0-17", 17), ("18-35", 35), ("36-50", 50), ("51-65", 65))
OLDEST_BAND = "66+"

_SATURDAY = 5
_SECONDS_PER_DAY = 86_400


def age_band(age: Column) -> Column:
    bands = [F.when(age <= max_age, band) for band, max_age in AGE_BANDS]
    return F.coalesce(*bands, F.when(age.isNotNull(), OLDEST_BAND))


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(date, F.weekday(date))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def visit_date_features() -> dict[str, Column]:
    """Derive features from ``age``, ``registration_date`` and ``visit_date``. Monday is day 0."""
    tenure_days = F.datediff("visit_date", "registration_date")
    return {
        "age_band": age_band(F.col("age")),
        "days_since_registration": tenure_days,
        "visit_before_registration_flag": as_flag(tenure_days < 0),
        "visit_year": F.year("visit_date"),
        "visit_month": F.month("visit_date"),
        "visit_quarter": F.quarter("visit_date"),
        "visit_day_of_week": F.weekday("visit_date"),
        "visit_week_of_year": F.weekofyear("visit_date"),
        "visit_is_weekend": as_flag(F.weekday("visit_date") >= _SATURDAY),
    }


def billing_date_features() -> dict[str, Column]:
    """Derive features from ``visit_date`` and ``billing_date``. Flags are 0 for unbilled visits."""
    lag_days = F.datediff("billing_date", "visit_date")
    return {
        "billing_lag_days": lag_days,
        "billing_before_visit_flag": as_flag(lag_days < 0),
        "same_day_billing_flag": as_flag(lag_days == 0),
        "billing_year": F.year("billing_date"),
        "billing_month": F.month("billing_date"),
        "billing_day_of_week": F.weekday("billing_date"),
    }
