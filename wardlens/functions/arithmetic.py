"""Flags, ratios and monetary totals with the null and rounding rules shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"

# Extra decimal places kept when pre-rounding; floating-point error falls beyond them.
_GUARD_DIGITS = 8


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def in_range(value: Column, minimum: float | None, maximum: float | None) -> Column:
    """Check whether a value is within an inclusive range. ``None`` leaves that side unbounded."""
    meets_minimum = F.lit(True) if minimum is None else value >= minimum
    return meets_minimum if maximum is None else meets_minimum & (value <= maximum)


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round half away from zero, correcting for floating-point error near the midpoint."""
    return F.round(F.round(value, digits + _GUARD_DIGITS), digits)


def ratio(
    numerator: Column | str, denominator: Column | str, digits: int | None = None
) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is null or 0."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if digits is None else round_half_up(quotient, digits)


def ratio_or_zero(
    numerator: Column | str, denominator: Column | str, digits: int | None = None
) -> Column:
    return F.coalesce(ratio(numerator, denominator, digits), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded to two decimals, or null if the denominator is 0."""
    return ratio(as_column(numerator) * 100.0, denominator, 2)


def money_ratio(
    numerator: Column | str, denominator: Column | str, digits: int | None = None
) -> Column:
    """Divide two amounts as doubles, since decimal division would lose precision."""
    return ratio(
        as_column(numerator).cast("double"),
        as_column(denominator).cast("double"),
        digits,
    )


def money_sum(amount: Column | str) -> Column:
    """Return the exact decimal sum, or null if there are no non-null amounts."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact decimal sum, or 0 if there are no non-null amounts."""
    return F.coalesce(money_sum(amount), F.lit(0).cast(MONEY_TOTAL_TYPE))


def sum_or_zero(count: Column | str) -> Column:
    """Return the sum of counts, or 0 if there are no non-null counts."""
    return F.coalesce(F.sum(count), F.lit(0))
