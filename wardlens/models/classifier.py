"""Predictions, feature importances and coefficients for a fitted classifier."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.encoding import (
    category_sizes,
    compact_input_columns,
    encode_compact_inputs,
)
from wardlens.models.flat_forest import build_forest_scorer
from wardlens.operators.metrics import FOREST
from wardlens.sources.tables import literal_table, require_columns
from wardlens.tasks import Task


@dataclass(frozen=True)
class Classifier:
    """A task's encoder and model in one Spark ML pipeline. A version is assigned on save.

    A saved forest also exposes a ``nodes`` DataFrame, which makes scoring several times faster.
    """

    task: Task
    algorithm: str
    pipeline: PipelineModel
    encoded_names: tuple[str, ...]
    version: str | None = None
    nodes: DataFrame | None = None

    @property
    def model(self) -> ProbabilisticClassificationModel:
        """The classification model in the final pipeline stage."""
        return self.pipeline.stages[-1]

    @cached_property
    def _forest_scorer(self) -> Callable[..., Column]:
        sizes = category_sizes(self.pipeline)
        return build_forest_scorer(
            self.nodes, len(self.task.numeric), sizes, self.model.getMaxDepth()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, in task label order, and the most likely label as ``prediction``.

        Input columns are returned as transformed by ``Task.input_columns``.
        """
        require_columns(df, self.task.inputs, "the rows to score")
        input_df = df.withColumns(self.task.input_columns())
        if self.nodes is None:
            scored_df = self.pipeline.transform(input_df)
            probabilities = vector_to_array(F.col(self.model.getProbabilityCol()))
        else:
            scored_df = encode_compact_inputs(input_df, self.pipeline)
            probabilities = self._forest_scorer(*compact_input_columns(self.task))
        argmax_pos = F.array_position(
            "probabilities", F.array_max("probabilities")
        ).cast("int")
        return scored_df.select(
            *df.columns, probabilities.alias("probabilities")
        ).withColumn(
            "prediction", F.element_at(F.lit(list(self.task.labels)), argmax_pos)
        )

    def importances(self, spark: SparkSession, size: int = 40) -> DataFrame:
        """Return a forest's top ``size`` encoded features by impurity-based importance."""
        importances = self.model.featureImportances.toArray().tolist()
        ranked = sorted(
            zip(self.encoded_names, importances), key=lambda entry: -entry[1]
        )[:size]
        return literal_table(
            spark,
            (
                {
                    "importance_rank": rank,
                    "encoded_name": name,
                    "importance": importance,
                }
                for rank, (name, importance) in enumerate(ranked, start=1)
            ),
            "importance_rank int, encoded_name string, importance double",
        )

    def coefficients(self) -> dict[str, dict[str, float]]:
        """Return logistic regression coefficients keyed by label and encoded feature."""
        rows = zip(self.task.labels, self.model.coefficientMatrix.toArray().tolist())
        return {label: dict(zip(self.encoded_names, row)) for label, row in rows}

    def strongest_coefficients(
        self, spark: SparkSession, size: int = 30, max_per_label: int = 15
    ) -> DataFrame:
        """Return the top ``size`` coefficients by magnitude, up to ``max_per_label`` per label."""

        def top_by_magnitude(entries: list[tuple], limit: int) -> list[tuple]:
            return sorted(entries, key=lambda entry: -abs(entry[-1]))[:limit]

        candidates = [
            (label, name, round(weight, 8))
            for label, weights in self.coefficients().items()
            for name, weight in top_by_magnitude(list(weights.items()), max_per_label)
        ]
        return literal_table(
            spark,
            (
                {
                    "coefficient_rank": rank,
                    "class_label": label,
                    "encoded_name": name,
                    "coefficient": weight,
                    "abs_coefficient": abs(weight),
                }
                for rank, (label, name, weight) in enumerate(
                    top_by_magnitude(candidates, size), start=1
                )
            ),
            "coefficient_rank int, class_label string, encoded_name string, "
            "coefficient double, abs_coefficient double",
        )

    def leading_inputs(self, spark: SparkSession) -> DataFrame:
        """Return the top importances for a forest, or the top coefficients for a logistic model."""
        if self.algorithm == FOREST:
            return self.importances(spark, size=20)
        return self.strongest_coefficients(spark)
