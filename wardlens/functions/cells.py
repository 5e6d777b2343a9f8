"""Parse typed values from raw input strings.

Spark's casts are more lenient than the input format: they accept ``1e3``, ``NaN``, ``2025-1-5``
and tabs around a number. Each parser therefore validates the format before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The code points with Unicode's White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Trimming is slow, so unpadded values skip it."""
    whitespace = F.lit(WHITE_SPACE)
    is_padded = whitespace.contains(text.substr(1, 1)) | whitespace.contains(
        text.substr(-1, 1)
    )
    return F.when(is_padded, F.btrim(text, whitespace)).otherwise(text)


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(cell: Column) -> Column:
    """Check whether a cell is null, empty or only spaces."""
    return cell.isNull() | (F.trim(cell) == "")


def starts_negative(cell: Column) -> Column:
    """Check whether a cell starts with a negative number: ``-0.5`` or ``-3h``, but not ``-0``."""
    return cell.rlike(r"\A *-0*(\.0*)?[1-9]")


def parse_finite_double(text: Column) -> Column:
    """Parse a double, returning null unless it is finite. Negative zero is normalized to zero."""
    value = text.try_cast("double")
    return F.when(F.abs(value) < math.inf, value + 0.0)


def parse_cell(cell: Column | str, data_type: str) -> Column:
    """Trim spaces and cast a cell, returning null if it is blank, malformed or out of range.

    Integer types truncate the fraction; decimal types round half away from zero.
    """
    text = F.trim(cell)
    if data_type == "string":
        return null_if_empty(text)
    if data_type == "date":
        return F.when(full_match(text, DATE_PATTERN), text.try_cast("date"))
    if data_type == "double":
        number = parse_finite_double(text)
    elif data_type in ("int", "bigint"):
        number = F.substring_index(text, ".", 1).try_cast(data_type)
    else:
        number = text.try_cast(data_type)
    return F.when(full_match(text, NUMBER_PATTERN), number)


def parse_id(cell: Column | str) -> Column:
    """Parse an ID as a bigint, so that ``7``, ``007`` and ``7.0`` compare equal."""
    return parse_cell(cell, "bigint")
