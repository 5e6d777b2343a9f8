"""Order-based splits, such as a chronological 80/20 train/test split.

Each split finds the boundary row and builds a predicate that compares other rows against it. The
table is neither sorted nor shuffled, and the predicate is pushed down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from wardlens.operators.selection import RankBucket, find_rank_buckets
from wardlens.session import run_concurrently

TRAIN_FRACTION = 0.8

# Once the boundary is narrowed to at most this many candidate rows, sort them directly.
MAX_BOUNDARY_ROWS = 20_000


def early_count(rows: Column) -> Column:
    """Return the size of the training split for a given total row count."""
    return F.floor(rows * TRAIN_FRACTION)


def in_train_split(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Return a predicate that matches the first ``floor(0.8 * n)`` of the DataFrame's n rows."""
    return first_n_condition(df, order_by, early_count)


def first_n_condition(
    df: DataFrame, order_by: Sequence[str], count_func: Callable[[Column], Column]
) -> Column:
    """Return a non-null predicate matching the first ``count_func(n)`` of the DataFrame's n rows.

    The ``order_by`` columns must be dates, amounts or IDs that together uniquely identify a row.
    The ordering is ascending with nulls last. The predicate compares these columns to literals, so
    it can be applied to any DataFrame with the same rows.
    """
    return first_n_conditions(df, [order_by], count_func)[0]


def first_n_conditions(
    df: DataFrame,
    sort_keys: Sequence[Sequence[str]],
    count_func: Callable[[Column], Column],
) -> list[Column]:
    """Build a :func:`first_n_condition` predicate per sort key, sharing the initial full scan."""
    leading_columns = [_to_sortable_integer(df, order_by[0]) for order_by in sort_keys]
    buckets = {
        b.column: b for b in _find_boundary_buckets(df, leading_columns, count_func)
    }
    if not buckets:
        return [F.lit(True) for _ in sort_keys]
    searches = (
        partial(_find_boundary_row, df.select(*key), buckets[i])
        for i, key in enumerate(sort_keys)
    )
    return list(map(_precedes, run_concurrently(df.sparkSession, searches)))


def _precedes(boundary: Row) -> Column:
    condition = F.lit(False)
    for name, value in reversed(boundary.asDict().items()):
        column = F.col(name)
        precedes = (
            column.isNotNull()
            if value is None
            else column.isNotNull() & (column < value)
        )
        condition = precedes | (column.eqNullSafe(value) & condition)
    return condition


def _find_boundary_buckets(
    df: DataFrame, columns: Sequence[Column], position_func: Callable[[Column], Column]
) -> list[RankBucket]:
    return find_rank_buckets(
        df,
        columns,
        lambda n: F.array(position_func(n)),
        skip_nulls=False,
        few_rows=MAX_BOUNDARY_ROWS,
    )


def _find_boundary_row(keys: DataFrame, run: RankBucket, column: int = 0) -> Row:
    """Find the boundary row in a bucket, recursing on the next sort column if too many rows tie."""
    sort_value = _to_sortable_integer(keys, keys.columns[column])
    offset = run.positions[0] - run.start
    in_bucket = (
        sort_value.isNull()
        if run.low is None
        else sort_value.between(run.low, run.high)
    )
    candidates_df = keys.filter(in_bucket)
    if run.rows > MAX_BOUNDARY_ROWS:
        tiebreaker = _to_sortable_integer(keys, keys.columns[column + 1])
        (next_bucket,) = _find_boundary_buckets(
            candidates_df, [tiebreaker], lambda _: F.lit(offset)
        )
        return _find_boundary_row(candidates_df, next_bucket, column + 1)
    return (
        candidates_df.orderBy(*map(F.asc_nulls_last, keys.columns))
        .offset(offset)
        .first()
    )


def _to_sortable_integer(df: DataFrame, name: str) -> Column:
    """Convert a date, amount or ID column to an integer that preserves its sort order."""
    column = F.col(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, DateType):
        return F.unix_date(column)
    if isinstance(data_type, DecimalType):
        return (column * 10**data_type.scale).cast("bigint")
    return column
