"""Strict JSON parsing with Spark's built-in parser."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.cells import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    parse_finite_double,
    full_match,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_INTEGER_TYPE = "decimal(38,0)"

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Regex fragments for ISO 8601 time components and the optional time zone suffix.
_HOUR = r"([01][0-9]|2[0-3])"
_SIXTIETH = r"[0-5][0-9]"
_FRACTION = r"[.,][0-9]+"
_TIMEZONE_PATTERN = f"(Z|[+-]{_HOUR}(:?{_SIXTIETH})?)"

# Timestamps require minutes. Times that are only validated may omit trailing units or colons.
_TIME_PATTERN = f"[T ]{_HOUR}:{_SIXTIETH}(:{_SIXTIETH}({_FRACTION})?)?"
_LENIENT_TIME_PATTERN = (
    f"T{_HOUR}((:{_SIXTIETH}){{1,2}}|({_SIXTIETH}){{0,2}})({_FRACTION})?"
)
_DATE_OR_TIMESTAMP_PATTERN = (
    f"{DATE_PATTERN}(({_TIME_PATTERN}|{_LENIENT_TIME_PATTERN}){_TIMEZONE_PATTERN}?)?"
)


def is_one_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array, followed by a sentinel object containing the text's hash. The sentinel is
    parsed as the second element only if exactly one object precedes it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    items = F.from_json(
        wrapped_json, "array<struct<_seal: string>>", STRICT_JSON_OPTIONS
    )

    def is_valid_item(item: Column, index: Column) -> Column:
        return F.when(index == 0, item.isNotNull()).otherwise(item["_seal"] == sentinel)

    return F.transform(items, is_valid_item).eqNullSafe(F.lit([True, True]))


def parse_json_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields for :class:`JsonField`; null unless the text is one JSON object.

    Fields are parsed as strings for their value and as variants for their JSON type, which
    distinguishes ``7`` from ``"7"``. Duplicate keys use the last value. Other fields are ignored.
    """
    parsed_structs = [
        F.from_json(
            text,
            ", ".join(f"{name} {dtype}" for name in field_names),
            STRICT_JSON_OPTIONS,
        ).alias(dtype)
        for dtype in ("string", "variant")
    ]
    return F.when(is_one_object(text), F.struct(*parsed_structs))


@dataclass(frozen=True)
class JsonField:
    """A parsed JSON field. Typed accessors return null if it is missing or has the wrong type."""

    parsed_column: str
    name: str

    @property
    def content(self) -> Column:
        return F.col(f"{self.parsed_column}.string.{self.name}")

    @property
    def variant(self) -> Column:
        return F.col(f"{self.parsed_column}.variant.{self.name}")

    def is_absent(self) -> Column:
        """Check whether the field is missing or JSON null."""
        return self.content.isNull()

    def text(self) -> Column:
        return F.when(self._is_quoted(), self.content)

    def number(self) -> Column:
        """Parse a JSON number or a quoted plain decimal as a double."""
        is_number = ~self._is_quoted() | full_match(self.content, NUMBER_PATTERN)
        return F.when(is_number, parse_finite_double(self.content))

    def whole_number(self) -> Column:
        """Like :meth:`number`, but exact, and null unless it is an integer: 7, "7.0" or 7e2."""
        is_integer = full_match(self.content, r"[+-]?[0-9]+(\.0+)?") | (
            ~self._is_quoted() & (self.content.try_cast("double") % 1 == 0)
        )
        return F.when(is_integer, self.content.try_cast(JSON_INTEGER_TYPE))

    def number_under(self, key: Column) -> Column:
        """Return the JSON number at ``key`` in an object field, using the last duplicate key."""
        text = F.when(~self._is_quoted().eqNullSafe(True), self.content)
        # Prefix every string with "#" so that quoted numbers fail the cast to double.
        prefixed = F.regexp_replace(text, _JSON_STRING_PATTERN, '"#$1"')
        entries = F.map_entries(
            F.from_json(prefixed, "map<string, string>", STRICT_JSON_OPTIONS)
        )
        matches = F.filter(
            entries, lambda entry: entry["key"] == F.concat(F.lit("#"), key)
        )
        return F.try_element_at(matches, F.lit(-1))["value"].try_cast("double")

    def _is_quoted(self) -> Column:
        return F.schema_of_variant(self.variant) == "STRING"


def day_as_written(text: Column) -> Column:
    """Parse the date part of an ISO 8601 string. Any time and zone are validated but ignored."""
    return F.when(
        full_match(text, _DATE_OR_TIMESTAMP_PATTERN),
        text.substr(1, 10).try_cast("date"),
    )


def instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC regardless of the session time zone."""
    with_timezone = (
        F.when(
            full_match(text, f"{DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}"), text
        )
        .when(
            full_match(text, f"{DATE_PATTERN}{_TIME_PATTERN}"),
            F.concat(text, F.lit("Z")),
        )
        .when(full_match(text, DATE_PATTERN), F.concat(text, F.lit("T00:00Z")))
    )
    # Spark requires seconds before a time zone, and a period before fractional seconds.
    with_seconds = F.regexp_replace(with_timezone, r"\A(.{16})(?!:)", "$1:00")
    return F.replace(with_seconds, F.lit(","), F.lit(".")).try_cast("timestamp")
