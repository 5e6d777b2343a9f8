"""Parquet table I/O. Each table is a file or directory at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wardlens.errors import MissingInputError, SchemaError
from wardlens.session import releasing_shuffles
from wardlens.sources import files
from wardlens.sources.schemas import COLUMN_TYPES, STORE_TABLES, get_schema_ddl

STORE_TABLE_NAMES = tuple(table.name for table in STORE_TABLES)

# For tables as large as the full store. Compresses IDs and amounts better than Spark's default.
HIGH_COMPRESSION_CODEC = "zstd"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    if not is_complete(spark, data_dir):
        raise MissingInputError(
            f"the last load into {data_dir} didn't finish; run it again"
        )
    missing = [
        name for name in names if not files.exists(spark, table_path(data_dir, name))
    ]
    if missing:
        raise MissingInputError(
            f"missing input table in {data_dir}: {', '.join(missing)}"
        )


def is_complete(spark: SparkSession, data_dir: str) -> bool:
    """Return False if a rewrite of the directory's tables is in progress or was interrupted."""
    return files.read_json(spark, f"{data_dir}/_state.json").get("complete", True)


@contextmanager
def rewriting(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Mark a data directory as incomplete so new reads fail until the block succeeds."""
    files.write_json(spark, f"{data_dir}/_state.json", {"complete": False})
    yield
    files.write_json(spark, f"{data_dir}/_state.json", {"complete": True})


def tables_fingerprint(
    spark: SparkSession, data_dir: str, names: Sequence[str] = STORE_TABLE_NAMES
) -> str:
    """Return a fingerprint of the tables' files, used to decide whether outputs can be reused."""
    require_tables(spark, data_dir, names)
    return files.fingerprint_paths(
        spark, [table_path(data_dir, name) for name in names]
    )


def require_columns(frame: DataFrame, columns: Iterable[str], source: str) -> None:
    actual_columns = set(frame.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"missing column in {source}: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema. Raise if it or a column is missing."""
    require_tables(spark, data_dir, [name])
    frame = spark.read.parquet(table_path(data_dir, name))
    expected_types = COLUMN_TYPES[name]
    require_columns(frame, expected_types, name)
    if frame.dtypes == list(expected_types.items()):
        return frame
    return frame.select(
        [F.col(column).cast(data_type) for column, data_type in expected_types.items()]
    )


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table doesn't exist."""
    if files.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return literal_table(spark, [], get_schema_ddl(name))


def read_store(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the patients, visits and billing tables, in that order."""
    return [read_table(spark, data_dir, table.name) for table in STORE_TABLES]


def read_folders(spark: SparkSession, paths: Iterable[str], schema: str) -> DataFrame:
    """Read the given Parquet directories, skipping missing ones. No other directory is listed."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if not existing_paths:
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*existing_paths)


def overwrite_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a full-overwrite writer that emits ``_SUCCESS``, regardless of session config."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return frame.write.mode("overwrite").options(**options)


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Iterable[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite a Parquet output table and read it back."""
    with releasing_shuffles(frame.sparkSession):
        overwrite_writer(frame).partitionBy(*partition_by).parquet(
            path, compression=compression
        )
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def nested_literal(value: Any, data_type: ArrayType | str) -> Column:
    """Build a nested literal from a single JSON string, avoiding a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as a rule list or manifest, without using a Python worker."""
    rows = nested_literal(list(records), ArrayType(StructType.fromDDL(schema)))
    return spark.range(0, 1, 1, 1).select(F.inline(rows))


def to_records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary as dicts for JSON output. Its size must not grow with the input data."""
    return [row.asDict(recursive=True) for row in summary.collect()]
