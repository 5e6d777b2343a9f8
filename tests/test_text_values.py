"""Test cell and JSON parsing. All malformed inputs here are synthetic."""

import json
import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import configured, collect_rows
from wardlens.functions.cells import parse_cell, starts_negative, strip
from wardlens.functions.json_values import (
    JsonField,
    day_as_written,
    instant,
    is_one_object,
    parse_json_object,
)
from wardlens.sources.tables import literal_table

PARSE_CASES = {
    "bigint": {
        " 007 ": 7,
        "+7.9": 7,
        "-0.9": 0,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.": None,
        ".7": None,
        "1e3": None,
        "7\n": None,
        "\t7": None,
        "\N{FULLWIDTH DIGIT SEVEN}": None,
        "": None,
        None: None,
    },
    "int": {"2147483647.9": 2**31 - 1, "2147483648": None},
    "double": {
        "-0": 0.0,
        "1.50": 1.5,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        "9" * 400: None,
    },
    "decimal(18,2)": {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.00" + "4" * 60: Decimal(0),
        "9" * 16 + ".995": None,
        "1,000": None,
    },
    "date": {
        "2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "2025-02-29": None,
        "2025-1-5": None,
        "0000-01-01": None,
        "2025-01-05 10:00": None,
    },
    "string": {"  a  b ": "a  b", "\ta": "\ta", "   ": None},
}


def evaluate_expression(spark, expr_fn, texts) -> dict:
    df = literal_table(spark, [{"text": text} for text in texts], "text string")
    rows = collect_rows(df.select("text", expr_fn(F.col("text")).alias("value")))
    return {row["text"]: row["value"] for row in rows}


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_cells_are_parsed_strictly(spark, data_type):
    expected = PARSE_CASES[data_type]
    assert (
        evaluate_expression(spark, lambda cell: parse_cell(cell, data_type), expected)
        == expected
    )


def test_detects_negative_number_prefix(spark):
    expected = {
        " -3h": True,
        "-0.05": True,
        "-0": False,
        "-0.0 1": False,
        "-": False,
        "3-1": False,
    }
    assert evaluate_expression(spark, starts_negative, expected) == expected


def test_strip_trims_unicode_whitespace(spark):
    texts = [
        "",
        " ",
        "a b",
        "\ta\n",
        "\xa0a\N{IDEOGRAPHIC SPACE}",
        "\xe0",
        "\N{ZERO WIDTH SPACE}",
    ]
    assert evaluate_expression(spark, strip, texts) == {
        text: text.strip() for text in texts
    }


def reference_is_json_object(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_is_one_object_matches_python_on_fuzzed_json(spark):
    rng = random.Random(1)
    seeds = [
        '{"a": [1, {"b": null}], "c": "x\\n", "_seal": -0.5e3}',
        '{"a":true,"a":{}}',
        "{}",
    ]
    tokens = [*"{}[]\",:\\ \t0'", "", "NaN", "{}", ",{}", "//", '"_seal":', "tru"]
    texts = set(seeds)
    while len(texts) < 6_000:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randrange(3) :]
            )
        texts.add(text)
    assert evaluate_expression(spark, is_one_object, texts) == {
        t: reference_is_json_object(t) for t in texts
    }


def test_field_accessors_respect_json_types(spark):
    expected = {
        "7": (None, 7.0, 7),
        '"7.0"': ("7.0", 7.0, 7),
        "7e2": (None, 700.0, 700),
        '"7e2"': ("7e2", None, None),
        "7.5": (None, 7.5, None),
        "6000000001.0": (None, 6000000001.0, 6000000001),
        str(2**53 + 1): (None, 2.0**53, 2**53 + 1),
        "1e400": (None, None, None),
        '"\\u0037"': ("7", 7.0, 7),
        '1, "x": "last"': ("last", None, None),
        '1, "x": null': (None, None, None),
        '{"k": 1, "k": 2}': (None, None, None),
        "true": (None, None, None),
        "[7]": (None, None, None),
    }
    df = literal_table(spark, [{"sent": text} for text in expected], "sent string")
    parsed_df = df.withColumn(
        "parsed", parse_json_object(F.format_string('{"x": %s}', "sent"), ["x"])
    )
    field = JsonField("parsed", "x")
    rows = parsed_df.select(
        "sent", field.text(), field.number(), field.whole_number()
    ).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == expected


def test_timestamp_parsing_ignores_session_time_zone(spark):
    noon = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)
    expected = {
        "2025-07-01T12:00:00.000001+00:00": noon.replace(microsecond=1),
        "2025-07-01T12:00:00,5Z": noon.replace(microsecond=500_000),
        "2025-07-01T07:00-05:00": noon,
        "2025-07-01T17:30:00+0530": noon,
        "2025-07-01T12:00:00": noon,
        "2025-07-01": noon.replace(hour=0),
        "2025-02-30T12:00:00Z": None,
        "2025": None,
        "now": None,
    }
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate_expression(spark, instant, expected) == expected


def test_date_parsing_accepts_valid_iso_time_suffixes(spark):
    valid = [
        "",
        "T10",
        "T10Z",
        "T10:30:00,5Z",
        "T10:30.25",
        "T1030",
        "T103000+0530",
        " 23:59-05",
    ]
    invalid = ["T", "T1", "T25", "T10:3", "T10:3000", "T10:30:00,", "T10:30Q", " 10"]
    expected = {f"2025-03-03{suffix}": date(2025, 3, 3) for suffix in valid}
    expected |= {f"2025-03-03{suffix}": None for suffix in invalid}
    assert evaluate_expression(spark, day_as_written, expected) == expected


def test_nested_number_lookup_handles_duplicate_keys(spark):
    expected = {
        '{"a": 0.5, "b": 1, "b": 2}': 0.5,
        '{"a": 0.5, "a": 1}': 1.0,
        '{"b": {"k": 1, "k": 2}, "a": 2e-1}': 0.2,
        '{"a": 0.5, "a": null}': None,
        '{"a": "0.5"}': None,
        '{"A": 0.5}': None,
        '"{\\"a\\": 0.5}"': None,
        '[{"a": 0.5}]': None,
    }
    df = literal_table(spark, [{"sent": text} for text in expected], "sent string")
    parsed_df = df.withColumn(
        "parsed", parse_json_object(F.format_string('{"x": %s}', "sent"), ["x"])
    )
    result_df = parsed_df.select(
        "sent", JsonField("parsed", "x").number_under(F.lit("a"))
    )
    assert dict(result_df.collect()) == expected
