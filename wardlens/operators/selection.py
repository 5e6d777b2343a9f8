"""Histogram-based selection of the values at given sort positions, without sorting the data.

The first scan counts rows in narrow logarithmic buckets to locate each target position. Later
scans subdivide only the matching buckets until each holds a single value. Two or three scans are
usually enough, and five suffice for any 64-bit numbers.

Only counts are shuffled, and the number of buckets is independent of the row count, so this is
robust to data size and skew. Materialize the input first if it is expensive to scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardlens.sources.tables import literal_table

# Initial buckets have a relative width of 0.1%. Each later scan splits one into NUM_SUB_BUCKETS.
BUCKETS_PER_LOG_UNIT = 1_024
NUM_SUB_BUCKETS = 65_536

# A bucket with few rows yields few non-empty sub-buckets, so split it as far as precision allows.
_MAX_SUB_BUCKETS = 2**52


class RankBucket(NamedTuple):
    """A histogram bucket and the target positions it contains.

    Covers ``rows`` consecutive rows in one column's sort order, beginning at position ``start``.
    """

    column: int
    total_rows: int
    start: int
    rows: int
    low: float | int | None
    high: float | int | None
    positions: list[int]


def find_rank_buckets(
    df: DataFrame,
    columns: Sequence[Column],
    positions: Callable[[Column], Column],
    *,
    skip_nulls: bool,
    few_rows: int = 1,
) -> list[RankBucket]:
    """Find the buckets that contain the target positions.

    Each bucket has a single distinct value or at most ``few_rows`` rows. ``positions`` maps a
    column's row count to an array of zero-based positions. Nulls are either skipped or sorted last.
    The columns must be all doubles or all integers.
    """
    value = F.col("value")
    values_df = df.select(F.posexplode(F.array(*columns)).alias("column", "value"))
    cast_columns = [
        column.cast(values_df.schema["value"].dataType) for column in columns
    ]
    if skip_nulls:
        values_df = values_df.dropna()

    log_bucket = F.floor(F.log(F.abs(value.cast("double"))) * BUCKETS_PER_LOG_UNIT)
    histogram_df = _count(values_df.groupBy("column", F.signum(value), log_bucket))
    total_rows = F.sum("rows").over(Window.partitionBy("column"))
    buckets = _holding(
        histogram_df.withColumns({"total_rows": total_rows, "base": F.lit(0)}),
        positions,
    )

    resolved: list[RankBucket] = []
    while unresolved := [b for b in buckets if b.low != b.high and b.rows > few_rows]:
        resolved += [b for b in buckets if b not in unresolved]
        buckets = _holding(_count_sub_buckets(df, cast_columns, unresolved), positions)
    return resolved + buckets


def _count(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _count_sub_buckets(
    df: DataFrame, columns: Sequence[Column], buckets: list[RankBucket]
) -> DataFrame:
    """Count rows in each bucket's equal-width sub-buckets, reading only the required columns."""
    column_indices = sorted({bucket.column for bucket in buckets})
    exploded = F.posexplode(F.array(*[columns[i] for i in column_indices])).alias(
        "place", "value"
    )
    values_df = df.select(exploded).select(
        F.get(F.lit(column_indices), "place").alias("column"), "value"
    )
    dtype = dict(values_df.dtypes)["value"]
    buckets_df = literal_table(
        values_df.sparkSession,
        (bucket._asdict() for bucket in buckets),
        f"column int, total_rows bigint, start bigint, rows bigint, low {dtype}, high {dtype}",
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    num_sub_buckets = F.when(
        F.col("rows") > NUM_SUB_BUCKETS, NUM_SUB_BUCKETS
    ).otherwise(_MAX_SUB_BUCKETS)
    sub_bucket = F.floor((value - low) / (high - low) * num_sub_buckets)
    # The broadcast side has at most one row per target position.
    matched_df = values_df.join(F.broadcast(buckets_df), "column").filter(
        value.between(low, high)
    )
    return _count(
        matched_df.groupBy(
            "column", "total_rows", F.col("start").alias("base"), sub_bucket
        )
    )


def _holding(
    ranges: DataFrame, positions: Callable[[Column], Column]
) -> list[RankBucket]:
    """Collect the buckets containing a target position. ``base`` is the parent bucket's offset."""
    cumulative_window = (
        Window.partitionBy("column", "base")
        .orderBy(F.asc_nulls_last("low"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start, row_count = F.col("start"), F.col("rows")
    matched_positions = F.filter(
        positions(F.col("total_rows")), lambda p: (start <= p) & (p < start + row_count)
    )
    buckets_df = (
        ranges.withColumn(
            "start",
            F.col("base") + F.sum(row_count).over(cumulative_window) - row_count,
        )
        .withColumn("positions", matched_positions)
        .filter(F.size("positions") > 0)
    )
    return [
        RankBucket(*row) for row in buckets_df.select(*RankBucket._fields).collect()
    ]
