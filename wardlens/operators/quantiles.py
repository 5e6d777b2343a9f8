"""Exact percentiles for multiple columns at once.

Spark's ``percentile`` merges every distinct value of a column in a single task. This module
instead selects, by rank, only the two values needed to interpolate each percentile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.selection import RankBucket, find_rank_buckets

Percentiles = dict[int, Fraction | None]


def exact_percentiles(
    df: DataFrame, fields: Sequence[str], percentiles: Sequence[int]
) -> dict[str, Percentiles]:
    """Compute each field's percentiles, ignoring nulls. They are ``None`` if it has no values.

    The p-th percentile is linearly interpolated at zero-based position ``p/100 * (n - 1)``. Results
    are exact fractions based on the values' decimal representations, so thresholds derived from
    them have no floating-point error.
    """

    def get_adjacent_positions(n: Column) -> Column:
        positions = F.transform(F.lit(list(percentiles)), lambda p: p * (n - 1) / 100)
        return F.flatten(
            F.transform(positions, lambda pos: F.array(F.floor(pos), F.ceil(pos)))
        )

    columns = [F.col(field).cast("double") for field in fields]
    buckets = find_rank_buckets(df, columns, get_adjacent_positions, skip_nulls=True)
    return {
        field: {
            p: _interpolate([b for b in buckets if b.column == index], p)
            for p in percentiles
        }
        for index, field in enumerate(fields)
    }


def as_float(value: Fraction | None) -> float | None:
    return None if value is None else float(value)


def _interpolate(buckets: list[RankBucket], percentile: int) -> Fraction | None:
    if not buckets:
        return None

    def value_at(position: int) -> Fraction:
        return Fraction(repr(next(b.low for b in buckets if position in b.positions)))

    position = Fraction(percentile * (buckets[0].total_rows - 1), 100)
    lower = value_at(math.floor(position))
    upper = value_at(math.ceil(position))
    return lower + (upper - lower) * (position % 1)
