"""Small-file I/O and existence checks for any Hadoop-compatible file system.

Tables always use Spark's readers and writers. This module handles the accompanying metadata:
registries, summaries and completion markers.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_EDIT_LOCK = threading.RLock()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass local checksums, which would make a file unreadable after a manual edit.
    return (fs.getRaw() if fs.getScheme() == "file" else fs), hadoop_path


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string with second precision."""
    return datetime.now(timezone.utc).isoformat(timespec="seconds")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def fingerprint_paths(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint for detecting changes to data files at or under ``paths``.

    Only file paths, sizes and modification times are hashed. File contents are not read.
    """
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    file_hash = F.xxhash64("path", "length", "modificationTime")
    file_count, digest = listing.agg(F.count("*"), F.hex(F.bit_xor(file_hash))).first()
    return f"{file_count}-{digest}"


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or saved model to ``target``, which must not already exist."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        False,
        hadoop_conf,
    )


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted on application exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` that is deleted when the block exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write to a temporary file and rename it into place so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_path, rename_options)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON document, or return an empty dict if the file doesn't exist."""
    return json.loads(read_text(spark, path)) if exists(spark, path) else {}


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    write_text(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n",
    )


@contextmanager
def edit_json(spark: SparkSession, path: str) -> Iterator[dict[str, Any]]:
    """Read, modify and write a JSON document. A lock serializes edits within one application."""
    with _EDIT_LOCK:
        document = read_json(spark, path)
        yield document
        write_json(spark, path, document)
