"""Outlier detection based on the interquartile range (Tukey's fences)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import as_flag

# Fields checked for outliers, and the categories flagged as outliers.
OUTLIER_FIELDS = ("billed_amount", "payment_days", "length_of_stay_hours")
OUTLIER_CATEGORIES = ("mild_low", "mild_high", "extreme_low", "extreme_high")

# Threshold distances below Q1 and above Q3, in multiples of the IQR.
MILD_IQR_MULTIPLIER = Fraction("1.5")
EXTREME_IQR_MULTIPLIER = 3


@dataclass(frozen=True)
class OutlierBounds:
    """A field's quartiles and outlier thresholds; all ``None`` for a field without values."""

    q1: float | None = None
    q3: float | None = None
    iqr: float | None = None
    mild_low_threshold: float | None = None
    mild_high_threshold: float | None = None
    extreme_low_threshold: float | None = None
    extreme_high_threshold: float | None = None

    @classmethod
    def from_quartiles(cls, q1: Fraction | None, q3: Fraction | None) -> OutlierBounds:
        """Compute thresholds with exact fractions, so that boundary values compare equal."""
        if q1 is None or q3 is None:
            return cls()
        mild = MILD_IQR_MULTIPLIER * (q3 - q1)
        extreme = EXTREME_IQR_MULTIPLIER * (q3 - q1)
        return cls(
            *map(
                float,
                (q1, q3, q3 - q1, q1 - mild, q3 + mild, q1 - extreme, q3 + extreme),
            )
        )

    def category(self, field: str) -> Column:
        """Return the outlier category. A value equal to a threshold gets the less severe one."""
        value = F.col(field).cast("double")
        return (
            F.when(value.isNull(), "missing")
            .when(value < F.lit(self.extreme_low_threshold), "extreme_low")
            .when(value > F.lit(self.extreme_high_threshold), "extreme_high")
            .when(value < F.lit(self.mild_low_threshold), "mild_low")
            .when(value > F.lit(self.mild_high_threshold), "mild_high")
            .otherwise("normal")
        )


def outlier_columns(bounds_by_field: Mapping[str, OutlierBounds]) -> dict[str, Column]:
    """Build an outlier category column and a 0/1 flag column for each field."""
    columns = {}
    for field, bounds in bounds_by_field.items():
        category = bounds.category(field)
        columns[f"{field}_outlier_category"] = category
        columns[f"{field}_outlier_flag"] = as_flag(category.isin(*OUTLIER_CATEGORIES))
    return columns
