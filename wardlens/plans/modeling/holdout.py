"""Holdout predictions and explanations for a single model fitted on the training split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.classifier import Classifier
from wardlens.models.encoding import describe_encoding, fit_encoder
from wardlens.models.fitting import (
    BASELINE,
    STANDARD_FOREST,
    ForestSpec,
    ModelSpec,
    fit,
)
from wardlens.models.frames import TEST, TRAIN, filter_split, build_training_frame
from wardlens.models.registry import with_batch_scoring
from wardlens.operators.features import encounter_features
from wardlens.operators.ordering import with_rank
from wardlens.plans.features.training_frames import (
    claim_training_frame,
    risk_training_frame,
)
from wardlens.plans.inputs import materialize_encounters
from wardlens.sources.scratch import materialize
from wardlens.tasks import CLAIM, RISK


def claim_input_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the claim encoder fitted on training data, with each encoded feature's test mean.

    Scaled features have a training mean of 0, so a test mean far from 0 indicates drift.
    """
    df = materialize(claim_training_frame(spark, data_dir))
    return describe_encoding(
        fit_encoder(filter_split(df, TRAIN), CLAIM), filter_split(df, TEST)
    )


def risk_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict visit risk on the test split with a class-balanced logistic regression."""
    df = materialize(risk_training_frame(spark, data_dir))
    return _predict_test_split(fit(filter_split(df, TRAIN), RISK, BASELINE), df)


def risk_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic risk model's top 30 coefficients by magnitude."""
    train_df = materialize(filter_split(risk_training_frame(spark, data_dir), TRAIN))
    return fit(train_df, RISK, BASELINE).strongest_coefficients(spark)


def claim_forest_predictions(
    spark: SparkSession, data_dir: str, forest: ForestSpec = STANDARD_FOREST
) -> DataFrame:
    """Predict claim outcomes on the test split with a class-balanced random forest."""
    df = materialize(claim_training_frame(spark, data_dir))
    classifier = fit(filter_split(df, TRAIN), CLAIM, forest)
    return _predict_test_split(with_batch_scoring(spark, classifier), df)


def claim_forest_importance(
    spark: SparkSession, data_dir: str, forest: ForestSpec = STANDARD_FOREST
) -> DataFrame:
    """Return the claim random forest's top 40 encoded features by importance."""
    train_df = materialize(filter_split(claim_training_frame(spark, data_dir), TRAIN))
    return fit(train_df, CLAIM, forest).importances(spark)


def claim_review_queue(
    spark: SparkSession, data_dir: str, recipe: ModelSpec = BASELINE
) -> DataFrame:
    """Rank each insurer's latest claims (the test split) by priority for finance review.

    Predicted rejections sort first, then high bills, then by descending rejection probability.
    """
    features = encounter_features(materialize_encounters(spark, data_dir))
    features_with_amount = features.withColumn("exact_amount", F.col("billed_amount"))
    df = materialize(
        build_training_frame(features_with_amount, CLAIM, keep=["exact_amount"])
    )
    classifier = fit(filter_split(df, TRAIN), CLAIM, recipe)
    claims = materialize(
        classifier.predict(filter_split(df, TEST)).select(
            "bill_id",
            "insurance_provider",
            F.col("exact_amount").alias("billed_amount"),
            F.col("high_billed_amount_flag").cast("int"),
            F.get("probabilities", CLAIM.labels.index(CLAIM.business_class)).alias(
                "p_rejected"
            ),
            (F.col("prediction") == CLAIM.business_class).alias("needs_review"),
        )
    )
    sort_keys = {
        "_can_wait": ~F.col("needs_review"),
        "_is_small": F.col("high_billed_amount_flag") == 0,
        "_doubt": -F.col("p_rejected"),
    }
    queue = with_rank(
        claims.withColumns(sort_keys),
        order_by=[*sort_keys, "bill_id"],
        partition_by=["insurance_provider"],
    )
    return queue.select(*claims.columns, F.col("rank").alias("queue_position"))


def _predict_test_split(classifier: Classifier, df: DataFrame) -> DataFrame:
    task = classifier.task
    probabilities = [
        F.get("probabilities", index).alias(f"p_{label.lower()}")
        for index, label in enumerate(task.labels)
    ]
    predictions = classifier.predict(filter_split(df, TEST))
    return predictions.select(*task.ids, "label", "prediction", *probabilities)
