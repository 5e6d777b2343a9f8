"""Read and write forests in Spark ML's persistence format, which loads without this library.

Spark ML materializes all nodes in one JVM to read or write a forest. Here they stay in a DataFrame.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import SparseVector
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.models.growing import ForestTrainingConfig, TreeLevel
from wardlens.session import cores, run_concurrently
from wardlens.sources.scratch import scratch_table_path

_NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, feature int, threshold double"
)


class StoredForest(Transformer):
    """A file-backed forest that mirrors the accessors of a loaded Spark ML model."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__()
        self.path = path
        self.metadata = DefaultParamsReader.loadMetadata(path, spark)
        self.uid = self.metadata["uid"]
        self.nodes = spark.read.parquet(f"{path}/data")

    @property
    def getNumTrees(self) -> int:
        return self.metadata["numTrees"]

    def getMaxDepth(self) -> int:
        return self.metadata["paramMap"]["maxDepth"]

    def getMinInstancesPerNode(self) -> int:
        return self.metadata["paramMap"]["minInstancesPerNode"]

    def getSeed(self) -> int:
        return self.metadata["paramMap"]["seed"]

    @property
    def featureImportances(self) -> SparseVector:
        """Each feature's impurity decrease, normalized per tree and averaged across trees."""
        weight = F.aggregate("impurityStats", F.lit(0.0), lambda acc, x: acc + x)
        importances = dict(
            self.nodes.select("treeID", "nodeData.*")
            .filter(F.col("gain") > 0)
            .groupBy("treeID", F.col("split.featureIndex").alias("feature"))
            .agg(F.sum(F.col("gain") * weight).alias("fall"))
            .withColumn(
                "share",
                F.col("fall") / F.sum("fall").over(Window.partitionBy("treeID")),
            )
            .groupBy("feature")
            .sum("share")
            .collect()
        )
        total = sum(importances.values())
        return SparseVector(
            self.metadata["numFeatures"], {k: v / total for k, v in importances.items()}
        )

    def save(self, path: str) -> None:
        trees_df = self.nodes.sparkSession.read.parquet(f"{self.path}/treesMetadata")
        _write_forest(path, self.metadata, trees_df, self.nodes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return RandomForestClassificationModel.load(self.path).transform(dataset)


def save_forest_pipeline(
    spark: SparkSession, pipeline: PipelineModel, path: str
) -> None:
    """Save an encoder and its Spark ML forest or ``StoredForest`` in ``PipelineModel`` format."""
    uids = [stage.uid for stage in pipeline.stages]
    _write_metadata(
        spark,
        path,
        _build_metadata(spark, "PipelineModel", pipeline.uid, stageUids=uids),
    )
    stages_with_paths = zip(pipeline.stages, _stage_paths(path, uids))
    run_concurrently(
        spark,
        (partial(stage.save, stage_path) for stage, stage_path in stages_with_paths),
    )


def load_forest_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the saved encoder stages, followed by the forest as a :class:`StoredForest`."""
    uids = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"]
    *encoder_paths, forest_path = _stage_paths(path, uids)
    loaders = [
        partial(DefaultParamsReader.loadParamsInstance, p, spark) for p in encoder_paths
    ]
    return PipelineModel(
        run_concurrently(spark, [*loaders, partial(StoredForest, spark, forest_path)])
    )


def create_stored_forest(
    spark: SparkSession,
    estimator: RandomForestClassifier,
    config: ForestTrainingConfig,
    trees: Sequence[Sequence[TreeLevel]],
) -> StoredForest:
    """Write the trees and estimator params to a scratch directory and return the stored forest."""
    path = scratch_table_path(spark)
    uid = estimator.uid
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    dimensions = {
        "numFeatures": config.width,
        "numClasses": len(config.weights),
        "numTrees": len(trees),
    }
    forest_metadata = _build_metadata(
        spark, "classification.RandomForestClassificationModel", uid, **params
    )
    tree_metadata = _build_metadata(
        spark, "classification.DecisionTreeClassificationModel", uid
    )
    trees_df = spark.range(len(trees), numPartitions=1).select(
        F.col("id").cast("int").alias("treeID"),
        F.lit(json.dumps(tree_metadata)).alias("metadata"),
        F.lit(1.0).alias("weights"),
    )
    _write_forest(
        path,
        forest_metadata | dimensions,
        trees_df,
        _build_node_table(spark, config, trees),
    )
    return StoredForest(spark, path)


def _stage_paths(path: str, uids: Sequence[str]) -> list[str]:
    return [f"{path}/stages/{index}_{uid}" for index, uid in enumerate(uids)]


def _build_metadata(spark: SparkSession, kind: str, uid: str, **params: object) -> dict:
    return {
        "class": f"org.apache.spark.ml.{kind}",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": uid,
        "paramMap": params,
        "defaultParamMap": {},
    }


def _write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    metadata_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(metadata)))
    metadata_df.write.text(f"{path}/metadata")


def _write_forest(
    path: str, metadata: dict, trees_df: DataFrame, nodes_df: DataFrame
) -> None:
    writers = [
        partial(_write_metadata, nodes_df.sparkSession, path, metadata),
        partial(trees_df.write.parquet, f"{path}/treesMetadata"),
        partial(nodes_df.write.parquet, f"{path}/data"),
    ]
    run_concurrently(nodes_df.sparkSession, writers)


def _build_node_table(
    spark: SparkSession,
    config: ForestTrainingConfig,
    trees: Sequence[Sequence[TreeLevel]],
) -> DataFrame:
    """Return one row per node. Each tree is sent as an Arrow stream and deserialized in a task."""
    serialized = [
        (_serialize_batch(_build_node_batch(config, tree_id, levels)),)
        for tree_id, levels in enumerate(trees)
    ]
    streams_df = spark.sparkContext.parallelize(serialized, cores(spark)).toDF(
        "tree binary"
    )
    nodes_df = streams_df.mapInArrow(
        lambda batches: (
            pa.ipc.open_stream(tree.as_py()).read_next_batch()
            for batch in batches
            for tree in batch["tree"]
        ),
        _NODE_SCHEMA,
    )
    split_values = F.slice(F.array("threshold"), 1, (F.col("feature") >= 0).cast("int"))
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        split_values.alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(*nodes_df.columns[1:-2], split.alias("split"))
    return nodes_df.select("treeID", node.alias("nodeData"))


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _build_node_batch(
    config: ForestTrainingConfig, tree_id: int, levels: Sequence[TreeLevel]
) -> pa.RecordBatch:
    """Build a record batch of a tree's nodes in breadth-first order.

    As in Spark ML, sibling leaves that predict the same label are pruned.
    """
    counts = np.vstack([levels[0].counts, *(level.children for level in levels)])
    weights = counts * config.weights
    label = weights.argmax(axis=1)
    left, feature = np.full((2, len(counts)), -1, np.int32)
    gain, threshold = np.zeros((2, len(counts)))
    edges = np.concatenate([*config.edges, [0.5]])
    edge_offsets = np.cumsum([0, *map(len, config.edges)])

    open_nodes = np.zeros(1, np.intp)
    next_id = 1
    parents_by_level = []
    for level in levels:
        parents = open_nodes[level.nodes]
        left[parents] = next_id + 2 * np.arange(len(parents))
        feature[parents], gain[parents] = level.features, level.gains
        # One-hot features come after the numeric ones, so they clip to the last edge (0.5).
        edge_indices = edge_offsets.take(level.features, mode="clip") + level.bins
        threshold[parents] = edges.take(edge_indices, mode="clip")
        open_nodes = next_id + np.flatnonzero(level.is_open)
        next_id = next_id + 2 * len(parents)
        parents_by_level.append(parents)

    keep_mask = np.ones(len(counts), bool)
    for parents in reversed(parents_by_level):
        siblings = np.stack([left[parents], left[parents] + 1])
        can_prune = (left[siblings] < 0).all(axis=0) & (
            label[siblings[0]] == label[siblings[1]]
        )
        left[parents[can_prune]], keep_mask[siblings[:, can_prune]] = -1, False

    ids = keep_mask.cumsum(dtype=np.int32) - 1
    is_leaf = left < 0
    totals = weights.sum(axis=1, keepdims=True)
    probabilities = weights / np.where(totals == 0, 1, totals)
    offsets = np.arange(len(counts) + 1, dtype=np.int32) * counts.shape[1]
    columns = {
        "treeID": np.full_like(ids, tree_id),
        "id": ids,
        "prediction": label.astype(float),
        "impurity": 1 - np.square(probabilities).sum(axis=1),
        "impurityStats": pa.ListArray.from_arrays(offsets, weights.ravel()),
        "rawCount": counts.sum(axis=1),
        "gain": np.where(is_leaf, -1, gain),
        "leftChild": np.where(is_leaf, -1, ids[left]),
        "rightChild": np.where(is_leaf, -1, ids[left] + 1),
        "feature": np.where(is_leaf, -1, feature),
        "threshold": threshold,
    }
    return pa.record_batch(columns).filter(keep_mask)
