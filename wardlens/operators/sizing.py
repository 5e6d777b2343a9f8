"""Broadcast and repartitioning decisions based on Spark's DataFrame size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlens.session import cores

# Minimum and target input size per task, in compressed bytes.
MIN_TASK_BYTES = 2**17
FULL_TASK_BYTES = 2**22


def estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Spark reads a small file in a single task, even when other cores are idle. An input that is
    large enough to use every core is returned unchanged.
    """
    size_bytes = estimated_bytes(df)
    num_cores = cores(df.sparkSession)
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * FULL_TASK_BYTES
        else df
    )


def repartition_unsplittable_input(df: DataFrame) -> DataFrame:
    """Repartition unsplittable input when there are too few files for its total size."""
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    min_partitions = min(cores(spark), size_bytes // MIN_TASK_BYTES)
    num_partitions = max(
        min_partitions, size_bytes // spark._jconf.filesMaxPartitionBytes()
    )
    return (
        df.repartition(num_partitions) if len(df.inputFiles()) < num_partitions else df
    )
