"""Classification and fairness metrics.

Predictions are aggregated once into a 3x3 confusion matrix per model. Every metric is derived
from those counts, so adding a metric does not rerun model scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import as_flag, round_half_up, ratio, ratio_or_zero
from wardlens.operators.reshape import explode_entries, melt, alias_columns
from wardlens.tasks import UNKNOWN_CATEGORY, Task, by_task

LOGISTIC = "logistic_regression"
FOREST = "random_forest"

# Patient attributes used to segment the fairness metrics.
FAIRNESS_SEGMENTS = ("gender", "city", "insurance_provider")

OVERALL_SCORES = (
    "accuracy",
    "balanced_accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_f1",
)
DIGITS = 6

# The random forest must lead by more than this in macro F1 to outweigh a lower business recall.
MACRO_F1_MARGIN = 0.01
SELECTION_RULE = (
    "The higher test macro F1 wins, the forest on a tie. But a forest that leads by at most "
    f"{MACRO_F1_MARGIN} loses to a logistic model that finds more of the business class."
)

# Labels are referenced by index in the task's label list; the last is the business class.
_LABEL_INDICES = range(3)
_BUSINESS_LABEL_INDEX = _LABEL_INDICES[-1]
_CONFUSION_COLUMNS = {
    (a, p): f"actual_{a}_predicted_{p}" for a in _LABEL_INDICES for p in _LABEL_INDICES
}


def confusion_counts(predictions_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one row of nine confusion matrix counts per group.

    ``group_keys`` must include ``model_name``. Rows whose ``label`` or ``prediction`` is not a
    valid label for the task are not counted.
    """
    labels = by_task(lambda task: F.lit(list(task.labels)))
    actual = F.array_position(labels, F.col("label")) - 1
    predicted = F.array_position(labels, F.col("prediction")) - 1
    cell_index = F.when(
        (actual >= 0) & (predicted >= 0), actual * len(_LABEL_INDICES) + predicted
    )
    counts = {
        name: F.count_if(F.col("cell") == i)
        for i, name in enumerate(_CONFUSION_COLUMNS.values())
    }
    # Filter after aggregating: predicate pushdown would make an earlier filter rescore every row.
    return (
        predictions_df.select(*group_keys, cell_index.alias("cell"))
        .groupBy(*group_keys)
        .agg(*alias_columns(counts))
        .filter(F.greatest(*counts) > 0)
    )


def confusion_rows(counts_df: DataFrame) -> DataFrame:
    """Unpivot the counts into nine rows per model, one per (actual, predicted) label pair."""
    label_names = [_label(i) for i in _LABEL_INDICES]
    cells = [
        F.struct(
            label_names[actual].alias("actual_label"),
            label_names[predicted].alias("predicted_label"),
            F.col(count_column).alias("case_count"),
        )
        for (actual, predicted), count_column in _CONFUSION_COLUMNS.items()
    ]
    return counts_df.select(*_group_keys(counts_df), F.inline(F.array(*cells)))


def confusion_matrix(counts_df: DataFrame, task: Task) -> DataFrame:
    """Return a task's confusion matrices with actual labels as rows and predictions as columns."""
    matrix = {
        actual: {
            f"predicted_{predicted}": F.col(_CONFUSION_COLUMNS[a, p])
            for p, predicted in enumerate(task.labels)
        }
        for a, actual in enumerate(task.labels)
    }
    return counts_df.select(
        *_group_keys(counts_df), explode_entries("actual_label", matrix)
    )


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per label, plus macro and weighted averages."""
    scorers = {"precision": _precision, "recall": _recall, "f1_score": _f1}

    def build_row(
        name: Column, combine: Callable[[Callable], Column], support: Column
    ) -> Column:
        values = {column: combine(score) for column, score in scorers.items()}
        return F.struct(
            name.alias("class_label"), *alias_columns(values), support.alias("support")
        )

    rows = [
        *[
            build_row(_label(i), lambda score, i=i: score(i), _support(i))
            for i in _LABEL_INDICES
        ],
        build_row(F.lit("macro_avg"), _macro_average, _case_count()),
        build_row(F.lit("weighted_avg"), _weighted_average, _case_count()),
    ]
    return (
        _with_marginal_totals(counts_df)
        .select(*_group_keys(counts_df), F.inline(F.array(*rows)))
        .withColumns({column: round_half_up(column, DIGITS) for column in scorers})
    )


def summary_metrics(counts_df: DataFrame) -> DataFrame:
    """Return one row of summary metrics per model. Undefined precision, recall or F1 is 0."""
    num_observed_labels = sum(as_flag(_support(i) > 0) for i in _LABEL_INDICES)
    metrics = {
        "accuracy": ratio(
            sum(_true_positives(i) for i in _LABEL_INDICES), _case_count()
        ),
        "balanced_accuracy": ratio(
            sum(_recall(i) for i in _LABEL_INDICES), num_observed_labels
        ),
        "macro_precision": _macro_average(_precision),
        "macro_recall": _macro_average(_recall),
        "macro_f1": _macro_average(_f1),
        "weighted_f1": _weighted_average(_f1),
        "business_recall": _recall(_BUSINESS_LABEL_INDEX),
        "prediction_business_class_rate": ratio(
            _predicted_count(_BUSINESS_LABEL_INDEX), _case_count()
        ),
        "actual_business_class_rate": ratio(
            _support(_BUSINESS_LABEL_INDEX), _case_count()
        ),
    }
    return _with_marginal_totals(counts_df).select(
        *_group_keys(counts_df),
        _case_count(),
        _label(_BUSINESS_LABEL_INDEX).alias("business_class"),
        _support(_BUSINESS_LABEL_INDEX).alias("business_support"),
        *[round_half_up(value, DIGITS).alias(name) for name, value in metrics.items()],
    )


def business_recall_or_null() -> Column:
    """Return business recall, or null rather than 0 when the business class has no support."""
    return F.when(F.col("business_support") > 0, F.col("business_recall")).alias(
        "business_recall"
    )


def segment_fairness(predictions_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each model's accuracy and business-class metrics by gender, city and insurer."""
    segment_keys = ("segment_column", "segment_value")
    melted_df = melt(
        predictions_df,
        FAIRNESS_SEGMENTS,
        "string",
        [*group_keys, "label", "prediction"],
        segment_keys,
    )
    filled_df = melted_df.fillna(UNKNOWN_CATEGORY, "segment_value")
    return summary_metrics(
        confusion_counts(filled_df, [*group_keys, *segment_keys])
    ).select(
        *group_keys,
        *segment_keys,
        F.col("case_count").alias("row_count"),
        "accuracy",
        "business_class",
        F.col("business_support").alias("business_class_support"),
        business_recall_or_null(),
        "prediction_business_class_rate",
        "actual_business_class_rate",
    )


def recall_gaps(fairness_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the segments with the lowest and highest business recall per segment column.

    Ties are broken by row count descending, then by segment name.
    """
    recall = F.col("business_recall")

    def first_segment_by(sort_key: Column) -> Column:
        return F.min_by(
            "segment_value", F.struct(sort_key, -F.col("row_count"), "segment_value")
        )

    return (
        fairness_df.filter(recall.isNotNull())
        .groupBy(*group_keys, "segment_column")
        .agg(
            first_segment_by(recall).alias("min_recall_segment"),
            F.min(recall).alias("min_business_recall"),
            first_segment_by(-recall).alias("max_recall_segment"),
            F.max(recall).alias("max_business_recall"),
            round_half_up(F.max(recall) - F.min(recall), DIGITS).alias(
                "business_recall_gap"
            ),
            F.count("*").alias("segments_evaluated"),
        )
    )


def choose_algorithm(metrics_df: DataFrame) -> DataFrame:
    """Select logistic regression or random forest for each task that has metrics for both.

    The model with the higher macro F1 is selected, with ties going to the random forest. However,
    if the forest leads by at most ``MACRO_F1_MARGIN``, logistic regression is selected when its
    business recall is higher.
    """
    aggs = {
        f"{prefix}_{metric}": F.max(
            F.when(F.col("algorithm") == algorithm, F.col(metric))
        )
        for metric in ("macro_f1", "business_recall")
        for prefix, algorithm in (("logistic", LOGISTIC), ("forest", FOREST))
    }
    forest_lead = round_half_up(
        F.col("forest_macro_f1") - F.col("logistic_macro_f1"), DIGITS
    )
    logistic_has_higher_recall = F.col("logistic_business_recall") > F.col(
        "forest_business_recall"
    )
    prefer_logistic = (forest_lead < 0) | (
        (forest_lead <= MACRO_F1_MARGIN) & logistic_has_higher_recall
    )
    return (
        metrics_df.groupBy("model_name")
        .agg(*alias_columns(aggs))
        .dropna()
        .withColumn(
            "selected_algorithm", F.when(prefer_logistic, LOGISTIC).otherwise(FOREST)
        )
    )


def explain_choice(choice: Mapping[str, Any]) -> str:
    """Explain a :func:`choose_algorithm` result row, citing the deciding rule and metrics."""

    def format_comparison(metric: str) -> str:
        return f"{choice[f'forest_{metric}']} against {choice[f'logistic_{metric}']}"

    f1_text = f"The forest's macro F1 is {format_comparison('macro_f1')}"
    if choice["selected_algorithm"] == FOREST:
        return f"{f1_text}, and its business-class recall {format_comparison('business_recall')}, so it wins."
    if choice["forest_macro_f1"] < choice["logistic_macro_f1"]:
        return f"{f1_text}, so the logistic model wins."
    recall_text = format_comparison("business_recall")
    return f"{f1_text}, too close to outweigh a business-class recall of {recall_text}."


def _group_keys(counts_df: DataFrame) -> list[str]:
    return [
        name for name in counts_df.columns if name not in _CONFUSION_COLUMNS.values()
    ]


def _with_marginal_totals(counts_df: DataFrame) -> DataFrame:
    def sum_columns(columns: list[str]) -> Column:
        return F.expr(" + ".join(columns))

    return counts_df.withColumns(
        {
            "case_count": sum_columns(list(_CONFUSION_COLUMNS.values())),
            **{
                f"actual_{a}": sum_columns(
                    [_CONFUSION_COLUMNS[a, p] for p in _LABEL_INDICES]
                )
                for a in _LABEL_INDICES
            },
            **{
                f"predicted_{p}": sum_columns(
                    [_CONFUSION_COLUMNS[a, p] for a in _LABEL_INDICES]
                )
                for p in _LABEL_INDICES
            },
        }
    )


def _label(index: int) -> Column:
    return by_task(lambda task: F.lit(task.labels[index]))


def _case_count() -> Column:
    return F.col("case_count")


def _true_positives(label: int) -> Column:
    return F.col(_CONFUSION_COLUMNS[label, label])


def _support(label: int) -> Column:
    return F.col(f"actual_{label}")


def _predicted_count(label: int) -> Column:
    return F.col(f"predicted_{label}")


def _precision(label: int) -> Column:
    return ratio_or_zero(_true_positives(label), _predicted_count(label))


def _recall(label: int) -> Column:
    return ratio_or_zero(_true_positives(label), _support(label))


def _f1(label: int) -> Column:
    return ratio_or_zero(
        2 * _true_positives(label), _support(label) + _predicted_count(label)
    )


def _macro_average(score: Callable[[int], Column]) -> Column:
    return sum(score(label) for label in _LABEL_INDICES) / len(_LABEL_INDICES)


def _weighted_average(score: Callable[[int], Column]) -> Column:
    return ratio(
        sum(score(label) * _support(label) for label in _LABEL_INDICES), _case_count()
    )
