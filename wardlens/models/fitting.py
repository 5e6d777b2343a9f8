"""Fit class-balanced logistic regression and random forest models."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.errors import MissingInputError
from wardlens.models.classifier import Classifier
from wardlens.models.encoding import (
    FEATURES,
    Encoder,
    category_sizes,
    category_values,
    compact_input_columns,
    fit_encoder,
    scaled_input_columns,
    encode_compact_inputs,
)
from wardlens.models.forest_files import create_stored_forest
from wardlens.models.growing import ForestTrainingConfig, compute_bin_edges, grow_trees
from wardlens.models.newton import minimize_log_loss
from wardlens.operators.metrics import FOREST, LOGISTIC
from wardlens.session import cores
from wardlens.sources.scratch import cached
from wardlens.tasks import Task

SEED = 42

# Each training pass sends statistics from every partition, so avoid tiny partitions. The partition
# count is derived only from the row count, because it affects a forest's bootstrap samples.
MIN_PARTITION_ROWS = 4_000
MAX_PARTITION_ROWS = 200_000
SMALL_FIT_PARTITIONS = 8
TARGET_ROWS_PER_CORE = 50_000

# Node count grows with the training set, and every scoring task must hold all nodes in memory.
MAX_FOREST_ROWS = 1_000_000
FOREST_TASK_MEGABYTES = 64

# Spark ML rescans the data for each group of nodes that fits in FOREST_TASK_MEGABYTES, and node
# count grows with row count. Above this threshold, train with one scan per tree level instead.
MAX_SPARK_ML_FOREST_ROWS = 20_000

# With 32 bins, Spark ML treats categorical features with at least this many values as ordered.
ORDERED_ARITY = 6

# Weights are rounded to multiples of this so sums are exact regardless of task completion order.
WEIGHT_STEP = 2**-24
_SAMPLING_BUCKETS = 2**40

# A Newton step uses the eigenbasis of a matrix whose size is quadratic in the feature count.
MAX_ROTATED_INPUTS = 2_048

_COLUMN_PARAMS = {
    "labelCol": "_label",
    "weightCol": "_weight",
    "probabilityCol": "_probability",
    "rawPredictionCol": "",
    "predictionCol": "",
}


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, class-weighted training data that can be reused across models."""

    task: Task
    encoder: Encoder
    labelled: DataFrame
    label_sizes: Sequence[int]
    rows: DataFrame

    @property
    def row_count(self) -> int:
        return sum(self.label_sizes)

    @property
    def fits_at_once(self) -> int:
        """The number of models to fit concurrently.

        Small fits leave cores idle and should overlap; large ones would compete for memory.
        """
        return max(
            1, cores(self.rows.sparkSession) * TARGET_ROWS_PER_CORE // self.row_count
        )

    @cached_property
    def compact_rows(self) -> DataFrame:
        """The compact input columns, label index and hash of each row."""
        return encode_compact_inputs(self.labelled, self.encoder.pipeline).select(
            *compact_input_columns(self.task),
            _label_index(self.task).alias("_label"),
            F.xxhash64(*self.task.ids, *self.task.categorical).alias("_hash"),
        )

    @cached_property
    def edges(self) -> list[np.ndarray]:
        """The candidate split thresholds for each numeric input, shared by all forests."""
        return compute_bin_edges(self.compact_rows, len(self.task.numeric))

    def classifier(self, algorithm: str, model: Transformer) -> Classifier:
        pipeline = PipelineModel([*self.encoder.pipeline.stages, model])
        return Classifier(self.task, algorithm, pipeline, self.encoder.names)

    @contextmanager
    def at_most(self, max_rows: int) -> Iterator[TrainingSet]:
        """Yield this training set, downsampled by hash to about ``max_rows`` if it is larger.

        All classes share the same row cap, so rare ones are kept in full. Weights are recomputed.
        """
        if self.row_count <= max_rows:
            yield self
            return
        class_cap = _compute_size_cap(self.label_sizes, max_rows)
        thresholds = [
            _SAMPLING_BUCKETS * class_cap / max(count, 1) for count in self.label_sizes
        ]
        bucket = F.pmod(
            F.xxhash64(F.lit(SEED), *self.task.ids), F.lit(_SAMPLING_BUCKETS)
        )
        sample_df = self.labelled.filter(
            bucket < F.get(F.lit(thresholds), _label_index(self.task))
        )
        label_counts = _count_rows_per_label(sample_df, self.task)
        with cached(
            _encode_training_rows(sample_df, self.task, self.encoder, label_counts),
            eager=False,
        ) as encoded_df:
            yield replace(
                self, labelled=sample_df, label_sizes=label_counts, rows=encoded_df
            )


@contextmanager
def training_set(rows: DataFrame, task: Task) -> Iterator[TrainingSet]:
    """Yield an encoded, cached training set with balanced class weights."""
    labelled_df = rows.filter(F.col("label").isin(*task.labels))
    label_counts = _count_rows_per_label(labelled_df, task)
    encoder = fit_encoder(labelled_df, task)
    with cached(
        _encode_training_rows(labelled_df, task, encoder, label_counts), eager=False
    ) as encoded_df:
        yield TrainingSet(task, encoder, labelled_df, label_counts, encoded_df)


@dataclass(frozen=True)
class LogisticSpec:
    """Multinomial logistic regression with weighted log loss and an L2 penalty of ``||w||^2 / 2``.

    One-hot and calendar features are strongly correlated, so L-BFGS needs hundreds of passes over
    a cached copy of the data to converge. Newton's method reaches the same optimum in under ten
    scans without that copy. L-BFGS is the fallback when there are too many encoded features.
    """

    max_iterations: int = 2000

    def fit(self, data: TrainingSet) -> Classifier:
        estimator = LogisticRegression(
            featuresCol=FEATURES,
            family="multinomial",
            regParam=1 / data.row_count,
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-10,
            **_COLUMN_PARAMS,
        )
        if len(data.encoder.names) > MAX_ROTATED_INPUTS:
            return data.classifier(LOGISTIC, estimator.fit(data.rows))
        pipeline = data.encoder.pipeline
        label_counts = data.label_sizes
        category_cols = [F.col(name).cast("string") for name in data.task.categorical]
        train_df = encode_compact_inputs(data.labelled, pipeline).select(
            *scaled_input_columns(data.task),
            *category_cols,
            *_label_and_weight(data.task, label_counts),
        )
        optimum = minimize_log_loss(
            train_df, category_values(pipeline), label_counts, self.max_iterations
        )
        return data.classifier(LOGISTIC, _build_logistic_model(estimator, optimum))


@dataclass(frozen=True)
class ForestSpec:
    """Random forest hyperparameters: number of trees, maximum depth and minimum rows per leaf.

    Training is capped at about ``max_rows`` rows; see :meth:`TrainingSet.at_most`. The encoder is
    still fitted on the full dataset. Training is deterministic across sessions.
    """

    trees: int
    depth: int
    leaf_rows: int
    max_rows: int = MAX_FOREST_ROWS

    def fit(self, data: TrainingSet) -> Classifier:
        estimator = RandomForestClassifier(
            featuresCol=FEATURES,
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_rows,
            seed=SEED,
            cacheNodeIds=True,
            maxMemoryInMB=FOREST_TASK_MEGABYTES,
            **_COLUMN_PARAMS,
        )
        with data.at_most(self.max_rows) as sample:
            if sample.row_count > MAX_SPARK_ML_FOREST_ROWS:
                return self._fit_by_level(sample, estimator)
            return data.classifier(
                FOREST, estimator.fit(_with_ordered_indicators(sample))
            )

    def _fit_by_level(
        self, data: TrainingSet, estimator: RandomForestClassifier
    ) -> Classifier:
        train_df = data.compact_rows
        sizes = category_sizes(data.encoder.pipeline)
        weights = np.array(_label_weights(data.label_sizes))
        config = ForestTrainingConfig(
            self.trees, self.depth, self.leaf_rows, SEED, weights, data.edges, sizes
        )
        trees = grow_trees(
            train_df, config, math.ceil(data.row_count / MAX_PARTITION_ROWS)
        )
        model = create_stored_forest(train_df.sparkSession, estimator, config, trees)
        return replace(data.classifier(FOREST, model), nodes=model.nodes)


ModelSpec = LogisticSpec | ForestSpec

BASELINE = LogisticSpec()

# Candidates for hyperparameter tuning, and the default used without tuning.
FOREST_CANDIDATES = (
    ForestSpec(120, 10, 5),
    ForestSpec(160, 14, 3),
    ForestSpec(200, 20, 5),
)
STANDARD_FOREST = ForestSpec(160, 14, 3)


def fit(rows: DataFrame, task: Task, spec: ModelSpec) -> Classifier:
    """Fit an encoder and a single model on a training DataFrame."""
    with training_set(rows, task) as data:
        return spec.fit(data)


def get_model_spec(classifier: Classifier) -> ModelSpec:
    """Return a fitted classifier's hyperparameters for use in retraining."""
    model = classifier.model
    if classifier.algorithm == LOGISTIC:
        return LogisticSpec(model.getMaxIter())
    return ForestSpec(
        model.getNumTrees, model.getMaxDepth(), model.getMinInstancesPerNode()
    )


def _label_index(task: Task) -> Column:
    return (F.array_position(F.lit(list(task.labels)), F.col("label")) - 1).cast("int")


def _count_rows_per_label(labelled: DataFrame, task: Task) -> tuple[int, ...]:
    counts = labelled.agg(
        *[F.count_if(F.col("label") == label) for label in task.labels]
    ).first()
    if not sum(counts):
        raise MissingInputError(
            f"there are no labelled rows to fit the {task.name} model to"
        )
    return tuple(counts)


def _compute_size_cap(sizes: Sequence[int], total: int) -> float:
    """Return the per-class cap at which the capped sizes sum to ``total``."""
    sorted_sizes = sorted(sizes)
    return max(
        (total - sum(sorted_sizes[:i])) / (len(sizes) - i) for i in range(len(sizes))
    )


def _encode_training_rows(
    labelled: DataFrame, task: Task, encoder: Encoder, label_counts: Sequence[int]
) -> DataFrame:
    """Return features, labels and weights with deterministic partitioning and row order.

    Bootstrap sampling depends on row position, so this makes forests reproducible and lets a lost
    partition be recomputed with the same samples. Sorting similar rows together improves CPU cache
    locality, because they traverse the same branches.
    """
    row_count = sum(label_counts)
    min_partitions = min(SMALL_FIT_PARTITIONS, row_count // MIN_PARTITION_ROWS)
    num_partitions = max(min_partitions, math.ceil(row_count / MAX_PARTITION_ROWS))

    partitioned_df = labelled.repartition(num_partitions, *task.ids)
    sorted_df = partitioned_df.sortWithinPartitions(*task.categorical, *task.ids)
    return encoder.pipeline.transform(sorted_df).select(
        FEATURES, *_label_and_weight(task, label_counts)
    )


def _label_weights(label_counts: Sequence[int]) -> list[float]:
    row_count = sum(label_counts)
    labels_present = sum(map(bool, label_counts))
    weights = [
        row_count / (labels_present * count) if count else 0.0 for count in label_counts
    ]
    return [round(weight / WEIGHT_STEP) * WEIGHT_STEP for weight in weights]


def _label_and_weight(task: Task, label_counts: Sequence[int]) -> list[Column]:
    # List all labels in the metadata so each gets a probability, even if absent from the data.
    metadata = {"ml_attr": {"type": "nominal", "vals": list(task.labels)}}
    return [
        _label_index(task)
        .cast("double")
        .alias(_COLUMN_PARAMS["labelCol"], metadata=metadata),
        F.get(F.lit(_label_weights(label_counts)), _label_index(task)).alias(
            _COLUMN_PARAMS["weightCol"]
        ),
    ]


def _with_ordered_indicators(data: TrainingSet) -> DataFrame:
    """Set metadata so Spark ML treats one-hot indicators as ordered categorical features.

    Continuous features get their split candidates from a sample, which misses rare indicators.
    Binary categorical features always get a candidate, but use a slow subset search. Padding the
    arity with unused values makes Spark use ordered splits; 0 vs. 1 is still the only one possible.
    """
    arity = min(ORDERED_ARITY, data.row_count)
    indicator_indices = range(len(data.encoder.scalings), len(data.encoder.names))
    nominal = [
        {"idx": index, "num_vals": arity} for index in indicator_indices if arity > 1
    ]
    metadata = {
        "ml_attr": {"attrs": {"nominal": nominal}, "num_attrs": len(data.encoder.names)}
    }
    return data.rows.withMetadata(FEATURES, metadata)


def _build_logistic_model(
    estimator: LogisticRegression, optimum: np.ndarray
) -> LogisticRegressionModel:
    """Build a model from intercepts and coefficients, which only the JVM constructor accepts."""
    intercepts = DenseVector(optimum[:, 0].tolist())
    weights = optimum[:, 1:]
    matrix = DenseMatrix(*weights.shape, weights.ravel(), isTransposed=True)
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    java_model = estimator._new_java_obj(
        java_class, estimator.uid, matrix, intercepts, len(weights), True
    )
    return estimator._copyValues(LogisticRegressionModel(java_model))
