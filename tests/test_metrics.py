"""Tests for classification metrics, model selection and recall gaps, using known examples."""

import pytest

from tests.support import collect_rows
from wardlens.operators import metrics
from wardlens.sources.tables import literal_table
from wardlens.tasks import RISK


def make_risk_confusion_counts(spark, matrix):
    predictions = [
        {"model_name": "risk", "label": label, "prediction": prediction}
        for label, row in zip(RISK.labels, matrix)
        for prediction, count in zip(RISK.labels, row)
        for _ in range(count)
    ]
    predictions_df = literal_table(
        spark, predictions, "model_name string, label string, prediction string"
    )
    return metrics.confusion_counts(predictions_df, ["model_name"])


def test_classification_report_for_known_confusion_matrix(spark):
    matrix = [[905, 831, 743], [525, 517, 455], [353, 362, 309]]
    counts_df = make_risk_confusion_counts(spark, matrix)
    assert [
        list(row[2:]) for row in metrics.confusion_matrix(counts_df, RISK).collect()
    ] == matrix
    assert [row[1:] for row in metrics.classification_report(counts_df).collect()] == [
        ("Low", 0.507572, 0.365067, 0.424683, 2479),
        ("Medium", 0.302339, 0.345357, 0.32242, 1497),
        ("High", 0.205043, 0.301758, 0.244172, 1024),
        ("macro_avg", 0.338318, 0.337394, 0.330425, 5000),
        ("weighted_avg", 0.384167, 0.3462, 0.357097, 5000),
    ]


def test_absent_label_lowers_macro_scores_but_not_balanced_accuracy(spark):
    (row,) = collect_rows(
        metrics.summary_metrics(
            make_risk_confusion_counts(spark, [[3, 0, 0], [0, 1, 0], [0, 0, 0]])
        )
    )
    assert (row["balanced_accuracy"], row["macro_f1"], row["business_recall"]) == (
        1,
        0.666667,
        0,
    )


@pytest.mark.parametrize(
    ("forest_f1", "forest_recall", "expected"),
    [
        (0.34, 0.4, metrics.LOGISTIC),
        (0.340001, 0.4, metrics.FOREST),
        (0.34, 0.5, metrics.FOREST),
        (0.33, 0.5, metrics.FOREST),
        (0.329999, 0.9, metrics.LOGISTIC),
    ],
)
def test_selects_algorithm_by_macro_f1_and_recall(
    spark, forest_f1, forest_recall, expected
):
    results = [
        (metrics.LOGISTIC, 0.33, 0.5),
        (metrics.FOREST, forest_f1, forest_recall),
    ]
    metrics_df = literal_table(
        spark,
        (
            {
                "model_name": "risk",
                "algorithm": name,
                "macro_f1": f1,
                "business_recall": recall,
            }
            for name, f1, recall in results
        ),
        "model_name string, algorithm string, macro_f1 double, business_recall double",
    )
    assert metrics.choose_algorithm(metrics_df).first().selected_algorithm == expected


def test_recall_gaps_breaks_ties_by_segment_size_then_name(spark):
    segments = [
        ("a", 5, 0.2),
        ("b", 9, 0.2),
        ("d", 7, 0.9),
        ("c", 7, 0.9),
        ("e", 99, None),
    ]
    fairness_df = spark.createDataFrame(
        [("city", *segment) for segment in segments],
        "segment_column string, segment_value string, row_count bigint, business_recall double",
    )
    assert tuple(metrics.recall_gaps(fairness_df, []).first()) == (
        "city",
        "b",
        0.2,
        "c",
        0.9,
        0.7,
        4,
    )
