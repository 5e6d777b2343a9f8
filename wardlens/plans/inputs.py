"""Joined views of the store tables, used as inputs by most queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.encounters import join_claims, join_encounters, join_patients
from wardlens.operators.sizing import repartition_small_input
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import read_store, read_table


def read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_encounters(*read_store(spark, data_dir))


def read_patient_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join patients and visits, for queries that don't need the billing table."""
    patients = read_table(spark, data_dir, "patients")
    return join_patients(patients, read_table(spark, data_dir, "visits"))


def materialize_encounters(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = ("*",)
) -> DataFrame:
    """Materialize the joined encounters, for queries that scan them multiple times."""
    patients, visits, billing = read_store(spark, data_dir)
    return materialize(
        join_encounters(patients, repartition_small_input(visits), billing).select(
            *columns
        )
    )


def materialize_patient_visits(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = ("*",)
) -> DataFrame:
    """Materialize the join of patients and visits, without billing data."""
    patients, visits = (
        read_table(spark, data_dir, name) for name in ("patients", "visits")
    )
    return materialize(
        join_patients(patients, repartition_small_input(visits)).select(*columns)
    )


def materialize_claims(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    """Materialize only the encounters that have a billing record."""
    patients, visits, billing = read_store(spark, data_dir)
    return materialize(
        join_claims(patients, repartition_small_input(visits), billing).select(*columns)
    )
