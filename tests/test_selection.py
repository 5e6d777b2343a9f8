"""Test that histogram-based percentiles and splits match sort-based results."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from wardlens.functions.outliers import OutlierBounds
from wardlens.operators import selection
from wardlens.operators.quantiles import exact_percentiles
from wardlens.operators.splits import MAX_BOUNDARY_ROWS, in_train_split
from wardlens.sources.tables import literal_table

PERCENTILES = [0, 10, 25, 30, 50, 70, 95, 100]


def reference_percentile(values: list[float | None], percent: int) -> Fraction | None:
    sorted_values = sorted(
        Fraction(repr(value)) for value in values if value is not None
    )
    if not sorted_values:
        return None
    rank = Fraction(percent, 100) * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(rank)]
    upper = sorted_values[math.ceil(rank)]
    return lower + (upper - lower) * (rank - math.floor(rank))


@given(
    st.lists(st.none() | st.floats(allow_nan=False, allow_infinity=False), min_size=30)
)
def test_percentiles_match_reference_for_arbitrary_doubles(spark, values):
    close = [
        1.0,
        math.nextafter(1.0, 2),
        1.0000001,
        -0.0,
        0.0,
        5e-324,
        -1.0001,
        -1.0002,
    ]
    rows = [
        {"any": value, "close": close[i % 8], "none": None}
        for i, value in enumerate(values)
    ]
    df = literal_table(spark, rows, "any double, close double, none double")
    assert exact_percentiles(df, df.columns, PERCENTILES) == {
        column: {
            p: reference_percentile([row[column] for row in rows], p)
            for p in PERCENTILES
        }
        for column in df.columns
    }


def test_only_columns_with_unresolved_percentiles_are_rescanned(
    spark, tmp_path, monkeypatch
):
    df = spark.range(101).selectExpr(
        "id % 2 AS settled", f"1 + id / {2**40}D AS crowded"
    )
    df.write.parquet(path := str(tmp_path / "rows"))
    plans, original_holding = [], selection._holding

    def spy_holding(ranges_df, positions):
        plans.append(get_physical_plan(ranges_df))
        return original_holding(ranges_df, positions)

    monkeypatch.setattr(selection, "_holding", spy_holding)
    actual = exact_percentiles(spark.read.parquet(path), df.columns, [50])
    assert (actual["settled"][50], float(actual["crowded"][50])) == (0, 1 + 50 / 2**40)
    assert ["settled#" in plan for plan in plans] == [True, False]


def test_percentiles_with_many_values_in_one_bucket(spark):
    step = 2.0**-50
    value = F.when(F.col("id") == 200_000, 1.0005).otherwise(1 + F.col("id") * step)
    actual = exact_percentiles(
        spark.range(200_001).select(value.alias("x")), ["x"], [10, 50, 100]
    )
    expected = {10: 1 + 20_000 * step, 50: 1 + 100_000 * step, 100: 1.0005}
    assert {p: float(x) for p, x in actual["x"].items()} == expected


@pytest.mark.parametrize("size", [0, 1, 4, 5, 11])
def test_train_split_is_first_80_percent_with_nulls_last(spark, size):
    days = [date(2025, 1, 2), None, date(1969, 12, 31), date(2025, 1, 2), None]
    rows = [
        {"day": days[i % 5], "amount": Decimal(i % 2) / 100, "id": -i}
        for i in range(size)
    ]
    df = literal_table(spark, rows, "day date, amount decimal(18,2), id bigint")
    sorted_rows = sorted(
        rows, key=lambda r: (r["day"] or date.max, r["amount"], r["id"])
    )
    flags = dict(df.select("id", in_train_split(df, df.columns)).collect())
    assert flags == {
        row["id"]: rank < size * 4 // 5 for rank, row in enumerate(sorted_rows)
    }


@pytest.mark.parametrize("day", [date(2025, 1, 1), None])
def test_train_split_when_boundary_day_exceeds_sort_limit(spark, day):
    size, first_id = 5 * MAX_BOUNDARY_ROWS, 2**62
    df = spark.range(first_id, first_id + size).withColumn(
        "day", F.lit(day).cast("date")
    )
    train_stats = (
        df.filter(in_train_split(df, ["day", "id"]))
        .agg(F.count("*"), F.max("id"))
        .first()
    )
    assert tuple(train_stats) == (
        4 * MAX_BOUNDARY_ROWS,
        first_id + 4 * MAX_BOUNDARY_ROWS - 1,
    )


def test_value_on_outlier_bound_gets_less_severe_category(spark):
    bounds = OutlierBounds.from_quartiles(Fraction("0.1"), Fraction("0.3"))
    expected = {
        -0.51: "extreme_low",
        -0.5: "mild_low",
        -0.2: "normal",
        0.6: "normal",
        0.9: "mild_high",
        0.91: "extreme_high",
        None: "missing",
    }
    df = literal_table(spark, [{"x": value} for value in expected], "x double")
    assert dict(df.select("x", bounds.category("x")).collect()) == expected
