"""Vectorized batch scoring for a saved Spark ML random forest.

Spark ML serializes a forest as millions of objects, requiring deserialization in every task and
pointer chasing for every row. Here the nodes are broadcast as arrays once per worker, and each tree
scores a whole batch while it is in the CPU cache. The probabilities match Spark ML's.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Score rows in chunks whose split outcomes (one byte per row and split) fit in the CPU cache.
SLAB_OUTCOMES = 2**21
MIN_CHUNK_ROWS = 1_024


def build_forest_scorer(
    nodes_df: DataFrame, num_numeric: int, category_sizes: Sequence[int], depth: int
) -> Callable[..., Column]:
    """Build a UDF that maps compact inputs (numeric, then categorical) to class probabilities."""
    sc = nodes_df.sparkSession.sparkContext
    broadcast_forest = sc.broadcast(
        _flatten_forest(nodes_df, num_numeric, category_sizes)
    )

    def predict_probabilities(*inputs: pa.Array) -> pa.Array:
        values = np.stack([array.to_numpy() for array in inputs])
        if np.isnan(values).any():
            raise ValueError("a model input is NaN")
        votes = _sum_tree_probabilities(values, depth, *broadcast_forest.value)
        votes /= votes.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(len(votes) + 1) * votes.shape[1], votes.ravel()
        )

    return F.arrow_udf(predict_probabilities, "array<double>")


def _sum_tree_probabilities(
    values: np.ndarray,
    depth: int,
    predicates: Sequence[tuple[int, float, float]],
    roots: np.ndarray,
    offsets: np.ndarray,
    children: np.ndarray,
    shares: np.ndarray,
) -> np.ndarray:
    """Sum each row's class probabilities over all trees. ``values`` has shape (inputs, rows)."""
    outcomes = np.empty((len(predicates), _rows_per_chunk(len(predicates))), np.uint8)
    votes = np.zeros((values.shape[1], shares.shape[1]))
    for start in range(0, len(votes), outcomes.shape[1]):
        chunk = values[:, start : start + outcomes.shape[1]]
        row_indices = np.arange(chunk.shape[1])
        for outcome, (column, low, high) in zip(outcomes, predicates):
            outcome[: len(row_indices)] = (low < chunk[column]) & (
                chunk[column] <= high
            )
        for root in roots:
            node = np.full(len(row_indices), root)
            for _ in range(depth):
                # All indices are in range, and wrap mode is cheaper than bounds checking.
                node += outcomes.take(
                    offsets.take(node, mode="wrap") + row_indices, mode="wrap"
                )
                node = children.take(node, mode="wrap")
            votes[start : start + len(row_indices)] += shares.take(node >> 1, axis=0)
    return votes


def _rows_per_chunk(num_predicates: int) -> int:
    return max(MIN_CHUNK_ROWS, SLAB_OUTCOMES // num_predicates)


def _flatten_forest(
    nodes_df: DataFrame, num_numeric: int, category_sizes: Sequence[int]
) -> tuple:
    """Flatten a forest into deduplicated split predicates and node arrays.

    Each predicate checks ``low < value <= high`` on one compact input. A node has two slots, for
    its false and true children, and is indexed by the first. Its offset marks the start of its
    predicate's outcomes for a chunk. Leaves point to themselves.
    """
    split_values = F.col("split.leftCategoriesOrThreshold")
    is_categorical = F.col("split.numCategories") > 0
    table = (
        nodes_df.select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "impurityStats",
            F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
            F.coalesce(F.get(split_values, 0), F.lit(0.0)).alias("threshold"),
            (is_categorical & F.array_contains(split_values, 1.0)).alias(
                "set_goes_left"
            ),
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    weights = (
        table["impurityStats"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
    )
    _, node_ids, left, right, feature, threshold, set_goes_left = (
        array.to_numpy() for array in table.drop_columns("impurityStats").columns
    )
    child_ids = np.where(set_goes_left, [right, left], [left, right])
    children = np.arange(len(node_ids)) + np.where(left < 0, 0, child_ids - node_ids)

    thresholds, rank = np.unique(
        np.where(feature < num_numeric, threshold, 0), return_inverse=True
    )
    splits, split_ids = np.unique(
        feature.astype(np.int64) * len(thresholds) + rank, return_inverse=True
    )
    feature = splits // len(thresholds)
    threshold = thresholds[splits % len(thresholds)]
    offsets = np.repeat(split_ids * _rows_per_chunk(len(splits)), 2)

    widths = [*[1] * num_numeric, *category_sizes]
    column = np.repeat(np.arange(len(widths)), widths)[feature]
    category_index = np.concatenate([np.arange(width) for width in widths])[feature]
    low = np.where(feature < num_numeric, threshold, category_index - 1)
    high = np.where(feature < num_numeric, np.inf, category_index)
    totals = weights.sum(axis=1, keepdims=True)
    probabilities = weights / np.where(totals == 0, 1, totals)
    predicates = list(zip(column.tolist(), low.tolist(), high.tolist()))
    return (
        predicates,
        2 * np.flatnonzero(node_ids == 0),
        offsets,
        2 * children.T.ravel(),
        probabilities,
    )
