"""Test helpers for building small tables and comparing results with reference SQL queries."""

from __future__ import annotations

import csv
import io
import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import cache
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.fitting import ForestSpec
from wardlens.sources.schemas import COLUMN_TYPES
from wardlens.statements import statements

# For testing jobs that use random forests. The default forest spec is tested separately.
SMALL_FORESTS = (ForestSpec(2, 1, 5), ForestSpec(20, 6, 3), ForestSpec(6, 3, 5))

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


# All people, places and amounts in these builders are synthetic test data.
def patient(patient_id: int, **changes) -> dict:
    return {
        "patient_id": patient_id,
        "age": 40,
        "gender": "F",
        "city": "Northby",
        "insurance_provider": "Acorn",
        "chronic_flag": 0,
        "registration_date": date(2020, 1, 1),
    } | changes


def make_visit(visit_id: int, patient_id: int, **changes) -> dict:
    return {
        "visit_id": visit_id,
        "patient_id": patient_id,
        "visit_date": date(2025, 3, 3),
        "department": "Heart",
        "visit_type": "OPD",
        "length_of_stay_hours": 4.0,
        "risk_score": "Low",
        "doctor_id": 7,
    } | changes


def make_bill(bill_id: int, visit_id: int, **changes) -> dict:
    return {
        "bill_id": bill_id,
        "visit_id": visit_id,
        "billed_amount": Decimal("100.00"),
        "approved_amount": Decimal("80.00"),
        "claim_status": "Paid",
        "payment_days": 10,
        "billing_date": date(2025, 3, 5),
    } | changes


def make_prediction(
    prediction_id: int, visit_id: int, label: str, scored_at: datetime
) -> dict:
    return {
        "prediction_id": prediction_id,
        "visit_id": visit_id,
        "model_name": "risk",
        "algorithm": "random_forest",
        "prediction": label,
        "scored_at": scored_at,
    }


def make_release(release_id: int, model_name: str, **changes) -> dict:
    return {
        "release_id": release_id,
        "model_version": f"{model_name}-{release_id}",
        "model_name": model_name,
        "algorithm": "random_forest",
        "selected_at": datetime(2025, 1, 1),
        "baseline_recall": 0.5,
    } | changes


def make_signoff(signoff_id: int, release_id: int, subject: str, **changes) -> dict:
    return {
        "signoff_id": signoff_id,
        "release_id": release_id,
        "subject": subject,
        "approved": True,
        "signed_at": datetime(2025, 6, 1),
    } | changes


def as_text(row: dict, **cells) -> dict:
    """Convert non-null values to strings, as in raw input, and apply the overrides in `cells`."""
    return {
        name: None if value is None else str(value) for name, value in row.items()
    } | cells


def append_rows(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet part file to each named table and return the data directory path."""
    for name, rows in tables.items():
        schema = pa.schema(
            {c: _ARROW_TYPES[dtype] for c, dtype in COLUMN_TYPES[name].items()}
        )
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{uuid.uuid4().hex}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)
    return str(folder)


def read_table_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_csv_rows(path: str | Path) -> list[dict]:
    """Read rows from a CSV file, or from a directory of part files in filename order."""
    path, rows = Path(path), []
    for part_file in sorted(path.glob("part-*")) if path.is_dir() else [path]:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_file(path: str | Path) -> dict:
    return json.loads(Path(path).read_text("utf-8"))


def read_log_records(folder: str | Path) -> list[dict]:
    part_files = Path(folder).rglob("part-*")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text("utf-8").splitlines()
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = collect_rows(df)
    rows_by_key = {
        tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def balanced_accuracy(rows: list[dict]) -> float:
    correct_by_label = defaultdict(list)
    for row in rows:
        correct_by_label[row["label"]].append(row["prediction"] == row["label"])
    return fmean(map(fmean, correct_by_label.values()))


def run_reference_sql(query_name: str, data_dir: str | Path) -> list[dict]:
    """Run the named reference SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in COLUMN_TYPES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{source}')")
        result = conn.execute(_cached_statements()[query_name])
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _normalize_and_sort_rows(actual), _normalize_and_sort_rows(expected)
    ):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns}: {actual_row} instead of {expected_row}"


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE coalescing disabled."""
    with configured(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(sizes) / sum(sizes)


_cached_statements = cache(statements)


def _normalize_and_sort_rows(rows: list[dict]) -> list[dict]:
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    def sort_key(row: dict) -> list[str]:
        return [f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row.values()]

    return sorted(
        ({name: to_naive_utc(v) for name, v in row.items()} for row in rows),
        key=sort_key,
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return type(actual) is type(expected) and actual == expected
