"""Data quality checks that run on a raw delivery before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.cells import parse_id
from wardlens.operators.constraints import count_faults, type_rows
from wardlens.operators.reshape import explode_entries, union_all
from wardlens.sources.schemas import BILLING, PATIENTS, STORE_TABLES, VISITS, StoreTable
from wardlens.sources.tables import read_table


def patient_rows_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw patient rows to the schema and list the fields that violate a constraint."""
    return _read_typed_table(spark, data_dir, PATIENTS)


def visit_rows_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw visit rows to the schema and list the fields that violate a constraint."""
    return _read_typed_table(spark, data_dir, VISITS)


def bill_rows_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw billing rows to the schema and list the fields that violate a constraint."""
    return _read_typed_table(spark, data_dir, BILLING)


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and out-of-range values per column, to report to the sender."""
    return union_all(
        count_faults(read_table(spark, data_dir, table.raw_name), table)
        for table in STORE_TABLES
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key values that appear in more than one raw row.

    ``distinct_rows`` is 1 for harmless exact duplicates and greater than 1 for conflicting rows.
    """

    def find_duplicates(table: StoreTable) -> DataFrame:
        keys = {key: {"key_value": parse_id(key)} for key in table.unique_keys}
        return (
            read_table(spark, data_dir, table.raw_name)
            .groupBy(table.columns)
            .count()
            .select(
                F.lit(table.name).alias("table_name"),
                explode_entries("key_column", keys),
                "count",
            )
            .dropna(subset="key_value")
            .groupBy("table_name", "key_column", "key_value")
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .filter(F.col("row_count") > 1)
        )

    return union_all(map(find_duplicates, STORE_TABLES))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient and visit foreign keys that have no parent row in the delivery."""

    def count_by_id(table: StoreTable, key: str) -> DataFrame:
        ids = read_table(spark, data_dir, table.raw_name).select(
            parse_id(key).alias("missing_id")
        )
        return ids.groupBy("missing_id").agg(F.count("missing_id").alias("child_rows"))

    def find_orphans(child: StoreTable) -> DataFrame:
        foreign_key = child.parent.key
        return (
            count_by_id(child, foreign_key)
            .filter(F.col("child_rows") > 0)
            .join(count_by_id(child.parent, foreign_key), "missing_id", "left_anti")
            .select(F.lit(child.name).alias("child_table"), "missing_id", "child_rows")
        )

    return union_all(map(find_orphans, (VISITS, BILLING)))


def _read_typed_table(
    spark: SparkSession, data_dir: str, table: StoreTable
) -> DataFrame:
    return type_rows(read_table(spark, data_dir, table.raw_name), table).drop("raw")
