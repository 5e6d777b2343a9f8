"""Idempotent Parquet sinks that tolerate micro-batch replays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.operators.sizing import fits_broadcast
from wardlens.sources import files
from wardlens.sources.tables import literal_table, read_folders, write_table


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with one partition per micro-batch."""

    path: str
    schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_folders(spark, [self.path], self.schema).drop("batch")

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return the committed rows."""
        spark = rows.sparkSession
        batch_dir = f"{self.path}/batch={batch_id}"
        if files.is_committed(spark, batch_dir):
            return spark.read.schema(self.schema).parquet(batch_dir)
        return write_table(
            rows.select(StructType.fromDDL(self.schema).names), batch_dir
        )


@dataclass(frozen=True)
class DeduplicationStore:
    """Rows a stream has already processed, partitioned by the date column named in ``day``.

    Duplicates share the same date, so a batch lists and reads only the partitions for its dates.
    A replayed batch is recorded twice, which does not affect deduplication.
    """

    path: str
    day: str

    def remember(self, rows: DataFrame, batch_id: int) -> None:
        tagged_df = rows.withColumns(
            {"batch": F.lit(batch_id).cast("long"), "day": self._day_number}
        )
        tagged_df.hint("rebalance", "day").write.partitionBy("day").mode(
            "append"
        ).parquet(self.path)

    def on_days_of(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Read the rows recorded by earlier batches for the dates in ``rows``."""
        days = rows.agg(F.collect_set(self._day_number)).first()[0]
        schema = f"{rows.schema.toNullable().toDDL()}, batch bigint"
        history_df = read_folders(
            rows.sparkSession, (f"{self.path}/day={day}" for day in days), schema
        )
        return history_df.filter(F.col("batch") < batch_id).drop("batch")

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``rows`` within the batch and against earlier batches.

        The input should be cached and must not contain nulls.
        """
        history_df = self.on_days_of(rows, batch_id)
        if fits_broadcast(rows):
            history_df = history_df.join(F.broadcast(rows), rows.columns, "left_semi")
        # Unlike an anti join, groupBy combines duplicates map-side, before the shuffle.
        return (
            rows.withColumn("is_new", F.lit(True))
            .unionByName(history_df.withColumn("is_new", F.lit(False)))
            .groupBy(rows.columns)
            .agg(F.every("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )

    @property
    def _day_number(self) -> Column:
        return F.unix_date(self.day)


@dataclass(frozen=True)
class SummaryTable:
    """A table of daily aggregates, updated atomically by each micro-batch.

    Each new version is written to the inactive blue/green directory, then ``current.json`` is
    updated with that directory and the batch id. An interruption at any point leaves a consistent
    table, with the batch either fully applied or not applied at all.
    """

    path: str
    schema: str
    keys: list[str]

    def read(self, spark: SparkSession) -> DataFrame:
        current = self._current(spark)
        if not current:
            return literal_table(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(
            f"{self.path}/{current['folder']}"
        )

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        return self._current(spark).get("batch_id", -1) >= batch_id

    def upserted(self, updates_df: DataFrame) -> DataFrame:
        """Return the table with ``updates_df`` upserted, using only the columns of ``updates_df``.

        Key matching is null-safe, and ``updates_df`` is evaluated exactly once, as required for a
        micro-batch from a stateful query.
        """
        values = F.struct(
            *[name for name in updates_df.columns if name not in self.keys]
        )
        existing_df = self.read(updates_df.sparkSession).select(updates_df.columns)
        return (
            updates_df.withColumn("is_new", F.lit(True))
            .unionByName(existing_df.withColumn("is_new", F.lit(False)))
            .groupBy(self.keys)
            .agg(F.max_by(values, "is_new").alias("latest"))
            .select(*self.keys, "latest.*")
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        target_dir = "green" if self._current(spark).get("folder") == "blue" else "blue"
        write_table(df, f"{self.path}/{target_dir}")
        files.write_json(
            spark, self._pointer, {"folder": target_dir, "batch_id": batch_id}
        )

    @property
    def _pointer(self) -> str:
        return f"{self.path}/current.json"

    def _current(self, spark: SparkSession) -> dict:
        return files.read_json(spark, self._pointer)
