"""Readers and writers for source CSV files, CSV reports and JSON Lines logs."""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import MissingInputError, SchemaError
from wardlens.operators.sizing import repartition_unsplittable_input
from wardlens.sources import files
from wardlens.sources.schemas import MALFORMED_ROW, StoreTable, get_schema_ddl
from wardlens.sources.tables import overwrite_writer

# RFC 4180: header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a directory of CSV part files, each with a header. Part numbers follow row order."""
    overwrite_writer(frame).options(**CSV_DIALECT).csv(path)


def write_csv_document(
    spark: SparkSession, path: str, records: Sequence[Mapping[str, Any]]
) -> None:
    """Write a small set of records, such as a manifest, as a single CSV file."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(records[0]) if records else [], lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(records)
    files.write_text(spark, path, buffer.getvalue())


def read_delivered_csv(
    spark: SparkSession, delivery_dir: str, table: StoreTable, single_line: bool = False
) -> DataFrame:
    """Read a source CSV file or directory of part files, keeping all fields as raw strings.

    Unquoted empty fields become null and quoted ones become empty strings. Rows with the wrong
    number of fields also keep their raw text in ``malformed_row``. The first file's header is
    validated up front, and the others as they are read.

    Fields may contain newlines, which makes files unsplittable: one task parses each file, then
    the rows are repartitioned. Set ``single_line`` to allow split reads when the source guarantees
    one line per record.
    """
    path = f"{delivery_dir}/{table.source_file}"
    if not files.exists(spark, path):
        raise MissingInputError(
            f"the delivery in {delivery_dir} has no {table.source_file}"
        )
    # Spark reads fields equal to nullValue as null, so use a sentinel that won't occur in the data.
    options = {
        **CSV_DIALECT,
        "multiLine": not single_line,
        "nullValue": uuid.uuid4().hex,
    }
    header = spark.read.options(**options).csv(path).columns
    if header != table.columns:
        raise SchemaError(
            f"{path} must start with the header {','.join(table.columns)}"
        )
    reader = spark.read.schema(
        f"{get_schema_ddl(table.raw_name)}, {MALFORMED_ROW} string"
    )
    options |= {"enforceSchema": False, "columnNameOfCorruptRecord": MALFORMED_ROW}
    raw_rows = reader.options(**options).csv(path)
    return raw_rows if single_line else repartition_unsplittable_input(raw_rows)


def write_log_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line_text`` column as a directory of JSON Lines files."""
    overwrite_writer(lines.select("line_text")).text(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a log file, or a log directory recursively, into a ``line_text`` column."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line_text")
