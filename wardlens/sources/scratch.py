"""Materialization and caching of intermediate results reused across job steps."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import WardlensError
from wardlens.session import releasing_shuffles
from wardlens.sources import files
from wardlens.sources.tables import HIGH_COMPRESSION_CODEC

# Stored as a Spark local property so that threads started by a job inherit it.
_JOB_SCRATCH_PROPERTY = "wardlens.scratch"


def shared_folder(spark: SparkSession) -> str:
    """The library's folder inside ``spark.checkpoint.dir``, which every executor can reach."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or _fallback_folder(
        spark
    )
    return f"{checkpoint_dir.rstrip('/')}/wardlens"


def _fallback_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise WardlensError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table in the shared directory and read it back.

    Unlike a cache, the table survives executor loss. Downstream steps benefit from column pruning
    and accurate size statistics. The table is deleted on application exit, or earlier by
    :func:`releases_scratch`.
    """
    spark = frame.sparkSession
    return _write(frame, scratch_table_path(spark))


def scratch_table_path(spark: SparkSession) -> str:
    """Create an empty scratch directory with the same lifetime as a materialized table."""
    return files.make_temporary_folder(spark, _scratch_folder(spark))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = scratch_table_path(spark)
    with scratch_scope(spark):
        return _write(build(), path)


def distilled(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to materialize its result as a single partition.

    Uses :func:`materialize_with_cleanup` so a small result doesn't retain large scratch tables.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_with_cleanup(
            spark, lambda: query(spark, *args, **kwargs).coalesce(1)
        )

    return wrapper


def releases_scratch(job: Callable) -> Callable:
    """Decorate a job to delete its scratch tables on exit. Its result must not depend on them."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block when it exits."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_JOB_SCRATCH_PROPERTY)
    with files.temporary_folder(spark, _scratch_folder(spark)) as scratch_dir:
        sc.setLocalProperty(_JOB_SCRATCH_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_JOB_SCRATCH_PROPERTY, previous_dir)


def _write(frame: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(frame.sparkSession):
        frame.write.mode("append").parquet(path, compression=HIGH_COMPRESSION_CODEC)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _scratch_folder(spark: SparkSession) -> str:
    return (
        spark.sparkContext.getLocalProperty(_JOB_SCRATCH_PROPERTY)
        or f"{shared_folder(spark)}/scratch"
    )


@contextmanager
def cached(frame: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed.

    If ``eager``, populate the cache up front so plans in the block get accurate size statistics.
    """
    frame.persist()
    try:
        if eager:
            frame.count()
        yield frame
    finally:
        frame.unpersist()
