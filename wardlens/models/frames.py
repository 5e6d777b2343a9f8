"""Build a task's labelled DataFrames with a chronological train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arithmetic import percent
from wardlens.operators.reshape import alias_columns
from wardlens.operators.splits import in_train_split
from wardlens.sources.tables import require_columns
from wardlens.tasks import Task

TRAIN, TEST = "train", "test"


def labelled_rows(df: DataFrame, task: Task) -> DataFrame:
    """Drop rows with a null target or ordering column, then add ``label`` and ``split``.

    The earliest 80% of rows form the training split, so models are always evaluated on later data.
    """
    required_cols = [task.target, *task.order_by]
    require_columns(df, required_cols, "the model table")
    valid_df = df.filter(F.least(*[F.isnotnull(name) for name in required_cols]))
    split = F.when(in_train_split(valid_df, task.order_by), TRAIN).otherwise(TEST)
    return valid_df.withColumns({"split": split, "label": F.col(task.target)})


def build_training_frame(
    df: DataFrame, task: Task, keep: Sequence[str] = ()
) -> DataFrame:
    """Select IDs, split, label, model inputs and the ``keep`` columns, excluding other targets."""
    require_columns(df, [*task.ids, *task.inputs, *keep], "the model table")
    input_cols = alias_columns(task.input_columns())
    return labelled_rows(df, task).select(
        *task.ids, "split", "label", *input_cols, *keep
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)


def label_distribution(df: DataFrame) -> DataFrame:
    """Return each label's count, percentage and class weight, per split and overall (``all``)."""
    split_window = Window.partitionBy("split")
    split_size = F.sum("row_count").over(split_window)
    num_labels = F.count("*").over(split_window)
    return (
        df.cube("split", F.col("label").alias("class_label"))
        .agg(F.count("*").alias("row_count"))
        .dropna(subset="class_label")
        .fillna("all", "split")
        .withColumns(
            {
                "pct": percent("row_count", split_size),
                "class_weight": split_size / (F.col("row_count") * num_labels),
            }
        )
    )
