"""Patient flow, length of stay and risk reports by department, doctor and city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import (
    round_half_up,
    money_ratio,
    money_sum,
    money_sum_or_zero,
    percent,
    ratio,
    sum_or_zero,
)
from wardlens.functions.outcomes import is_high_risk
from wardlens.plans.inputs import read_encounters
from wardlens.sources.tables import read_table


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base reporting view: visits joined to patients and left-joined to billing."""
    return read_encounters(spark, data_dir)


def department_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, length of stay, risk and revenue KPIs per department, busiest first."""
    billed = money_sum("billed_amount")
    approved = money_sum_or_zero("approved_amount")
    return (
        read_encounters(spark, data_dir)
        .groupBy("department")
        .agg(
            *_workload_aggs(),
            billed.alias("total_billed_amount"),
            approved.alias("total_approved_amount"),
            money_ratio(approved, billed, 4).alias("revenue_realization_ratio"),
        )
        .orderBy(F.desc("total_visits"), "department")
    )


def department_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, length of stay and risk per department, including orphaned visits."""
    return (
        read_table(spark, data_dir, "visits")
        .groupBy("department")
        .agg(*_workload_aggs())
    )


def top_departments_by_volume(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the top ``size`` departments by visit count."""
    return (
        department_workload(spark, data_dir)
        .select("department", "total_visits")
        .orderBy(F.desc("total_visits"), "department")
        .limit(size)
    )


def top_departments_by_stay(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the top ``size`` departments by average length of stay."""
    return (
        department_workload(spark, data_dir)
        .select("department", "total_visits", "avg_length_of_stay_hours")
        .orderBy(
            F.desc("avg_length_of_stay_hours"), F.desc("total_visits"), "department"
        )
        .limit(size)
    )


def high_risk_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of high-risk visits per department, in descending order."""
    return (
        department_workload(spark, data_dir)
        .select("department", "total_visits", "high_risk_visits", "high_risk_visit_pct")
        .orderBy(F.desc("high_risk_visit_pct"), F.desc("total_visits"), "department")
    )


def top_doctors_by_high_risk(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the top ``size`` doctors by high-risk visit count."""
    return (
        read_table(spark, data_dir, "visits")
        .filter(is_high_risk())
        .groupBy("doctor_id")
        .agg(F.count("*").alias("high_risk_visits"))
        .orderBy(F.desc("high_risk_visits"), "doctor_id")
        .limit(size)
    )


def city_patient_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patients, visits and visits per patient by city, including patients with no visits."""
    visits_per_patient = (
        read_table(spark, data_dir, "visits").groupBy("patient_id").count()
    )
    return (
        read_table(spark, data_dir, "patients")
        .join(visits_per_patient, "patient_id", "left")
        .groupBy("city")
        .agg(
            F.count("*").alias("total_patients"),
            sum_or_zero("count").alias("total_visits"),
        )
        .withColumn(
            "avg_visits_per_patient", ratio("total_visits", "total_patients", 2)
        )
        .orderBy(F.desc("avg_visits_per_patient"), F.desc("total_visits"), "city")
    )


def _workload_aggs() -> list[Column]:
    visit_count = F.count("*")
    high_risk_count = F.count_if(is_high_risk())
    return [
        visit_count.alias("total_visits"),
        round_half_up(F.avg("length_of_stay_hours"), 2).alias(
            "avg_length_of_stay_hours"
        ),
        high_risk_count.alias("high_risk_visits"),
        percent(high_risk_count, visit_count).alias("high_risk_visit_pct"),
    ]
