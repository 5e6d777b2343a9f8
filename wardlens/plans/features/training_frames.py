"""Training DataFrames for each task, with time-based splits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import ratio
from wardlens.functions.dates import visit_date_features
from wardlens.models.frames import (
    TRAIN,
    label_distribution,
    labelled_rows,
    filter_split,
    build_training_frame,
)
from wardlens.operators.features import (
    encounter_features,
    patient_features,
    with_department_features,
    with_insurer_totals,
)
from wardlens.operators.ordering import with_rank
from wardlens.operators.reshape import explode_entries, union_all
from wardlens.operators.splits import early_count
from wardlens.plans.inputs import (
    materialize_claims,
    materialize_encounters,
    materialize_patient_visits,
)
from wardlens.session import run_concurrently
from wardlens.tasks import CLAIM, RISK, TASKS, UNKNOWN_CATEGORY, Task

_ORDER_COLUMNS = (*RISK.order_by, *CLAIM.order_by)


def risk_training_frame(
    spark: SparkSession, data_dir: str, task: Task = RISK
) -> DataFrame:
    """Return each encounter's risk label, time split and 20 features, none using billing data."""
    history = patient_features(materialize_patient_visits(spark, data_dir))
    return build_training_frame(history.withColumns(visit_date_features()), task)


def claim_training_frame(
    spark: SparkSession, data_dir: str, task: Task = CLAIM
) -> DataFrame:
    """Return each claim's outcome, time split and 32 features, all known before adjudication."""
    return build_training_frame(
        encounter_features(materialize_encounters(spark, data_dir)), task
    )


def claim_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim interaction features from insurer rejection history and department means.

    The aggregates use only the training split, to prevent leakage from test rows.
    """
    metrics = {"billed": "billed_amount", "stay": "length_of_stay_hours"}
    input_columns = ["visit_id", "insurance_provider", "department", *metrics.values()]
    source_df = materialize_claims(
        spark, data_dir, [*CLAIM.order_by, CLAIM.target, *input_columns]
    )
    claims = (
        labelled_rows(source_df, CLAIM)
        .fillna(UNKNOWN_CATEGORY, "insurance_provider")
        .withColumn("billed_amount", F.col("billed_amount").cast("double"))
    )
    train_df = filter_split(claims, TRAIN)
    means = train_df.groupBy("department").agg(
        *[F.avg(c).alias(name) for name, c in metrics.items()]
    )
    expected_rejected_amount = F.col("billed_amount") * F.col("provider_rejection_rate")
    return with_department_features(
        with_insurer_totals(claims, train_df), means
    ).select(
        "bill_id",
        "split",
        "provider_total_claims",
        "provider_rejected_claims",
        "provider_rejection_rate",
        expected_rejected_amount.alias("expected_rejected_amount"),
        *[
            ratio(c, name).alias(f"{name}_to_department_ratio")
            for name, c in metrics.items()
        ],
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each task's encounters by time and assign them to fit, validation and test splits.

    The test split is the latest 20% of rows, and validation is the latest 20% of the remainder.
    """
    sort_keys = {
        task.name: {
            "sort_date": F.col(task.date_column),
            "sort_id": F.col(task.order_by[-1]),
        }
        for task in TASKS
    }
    encounters = (
        materialize_encounters(spark, data_dir, _ORDER_COLUMNS)
        .select("visit_id", explode_entries("model_name", sort_keys))
        .dropna()
    )
    rank = F.col("rank")
    train_count = early_count(F.col("total_rows"))
    split = (
        F.when(rank <= early_count(train_count), "fit")
        .when(rank <= train_count, "validation")
        .otherwise("test")
    )
    return with_rank(
        encounters, order_by=["sort_date", "sort_id"], partition_by=["model_name"]
    ).select(
        "model_name",
        "visit_id",
        "sort_date",
        rank.alias("time_rank"),
        split.alias("split"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's label distribution and balanced class weights, overall and per split."""
    encounters = materialize_encounters(
        spark, data_dir, [*_ORDER_COLUMNS, *(task.target for task in TASKS)]
    )

    def compute_distribution(task: Task) -> DataFrame:
        distribution = label_distribution(labelled_rows(encounters, task))
        return distribution.select(F.lit(task.name).alias("model_name"), "*")

    return union_all(
        run_concurrently(spark, (partial(compute_distribution, task) for task in TASKS))
    )
