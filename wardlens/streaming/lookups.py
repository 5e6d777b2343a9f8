"""Lookup tables for streams, partitioned so that a micro-batch reads only the ranges it needs."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.joins import join_dimension
from wardlens.sources import files
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.tables import read_folders, write_table

RANGE_ROWS = 250_000
MAX_RANGES = 32_768


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table range-partitioned by an id column and sorted by it within each partition.

    New rows mostly reference recent ids, so a batch reads few partitions regardless of table size.
    ``_ranges.json`` is written last and records the range boundaries and the source fingerprint.
    """

    path: str
    key: str

    def refresh(
        self, spark: SparkSession, source: str, rows: Callable[[], DataFrame]
    ) -> None:
        """Rebuild the table from ``rows()`` unless the ``source`` fingerprint is unchanged."""
        if self._layout(spark).get("source") == source:
            return
        with scratch_scope(spark):
            source_df = materialize(rows())
            num_ranges = min(math.ceil(source_df.count() / RANGE_ROWS), MAX_RANGES)
            probs = [i / num_ranges for i in range(1, num_ranges)]
            quantiles = (
                source_df.approxQuantile(self.key, probs, 0.25 / num_ranges)
                if probs
                else []
            )
            cuts = sorted(set(quantiles))
            partitioned_df = self._with_range(source_df, cuts).repartition("range")
            write_table(
                partitioned_df.sortWithinPartitions("range", self.key),
                self.path,
                ["range"],
            )
        metadata = {"source": source, "schema": source_df.schema.toDDL(), "cuts": cuts}
        files.write_json(spark, f"{self.path}/_ranges.json", metadata)

    def near(self, batch: DataFrame) -> DataFrame:
        """Read only the range partitions that cover the batch's keys."""
        metadata = self._layout(batch.sparkSession)
        range_rows = (
            self._with_range(batch, metadata["cuts"])
            .select("range")
            .distinct()
            .collect()
        )
        partition_dirs = [f"{self.path}/range={range_id}" for (range_id,) in range_rows]
        return read_folders(batch.sparkSession, partition_dirs, metadata["schema"])

    def attach(
        self, batch: DataFrame, *, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join a batch to the lookup table on ``key``. The batch should be cached."""
        return join_dimension(
            batch, self.near(batch), self.key, spread_by=spread_by, how=how
        )

    def _layout(self, spark: SparkSession) -> dict:
        return files.read_json(spark, f"{self.path}/_ranges.json")

    def _with_range(self, rows: DataFrame, cuts: list[float]) -> DataFrame:
        # Bucketizer requires at least two buckets, so add one below every possible id.
        splits = [-math.inf, -(2.0**64), *cuts, math.inf]
        binned_df = Bucketizer(
            splits=splits, inputCol=self.key, outputCol="range"
        ).transform(rows)
        return binned_df.withColumn("range", binned_df["range"].cast("int"))
