"""Multinomial logistic regression by Newton's method, using statistics aggregated by Spark.

Each pass scans the rows without one-hot encoding them and sums the loss, gradient and Hessian.
No per-row state is kept between passes, so memory and disk usage don't grow with the row count.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop after a step whose predicted decrease in total loss is below this.
TOLERANCE = 1e-6

# Relative differences below this are floating-point noise.
ROUNDING_TOLERANCE = 1e-13

# A label with no rows has no finite optimal intercept. This makes its probability effectively zero.
ABSENT_LABEL_INTERCEPT = -40.0

# Adjacent categorical features are aggregated as one bundle, up to this many value combinations.
MAX_COMBINATIONS = 2_048


def minimize_log_loss(
    df: DataFrame,
    categories: Sequence[list[str]],
    label_counts: Sequence[int],
    max_passes: int,
) -> np.ndarray:
    """Fit each label's intercept and coefficients, constrained to sum to 0 across labels.

    The objective is the weighted log loss plus an L2 penalty of half the squared coefficients.
    ``df`` has the numeric features, one string column per entry in ``categories``, the label index
    and the weight, in that order. Listed values are one-hot encoded; others encode as all zeros.
    """
    num_labels = len(label_counts)
    width = 1 + len(df.columns[:-2]) - len(categories) + sum(map(len, categories))
    contrasts = np.linalg.eigh(np.eye(num_labels) - 1 / num_labels)[1][:, 1:]
    pair_contrasts = [np.outer(a - b, a - b) for a, b in combinations(contrasts, 2)]
    is_penalized = np.arange(width) > 0

    intercepts = np.where(label_counts, 0.0, ABSENT_LABEL_INTERCEPT)
    best = np.outer(intercepts - intercepts.mean(), ~is_penalized)
    best_loss, step = np.inf, np.zeros_like(best)
    for _ in range(max_passes):
        candidate = best - step
        loss, gradient, gram_matrices = _aggregate_loss_terms(df, categories, candidate)
        loss += np.square(candidate * is_penalized).sum() / 2
        if loss > best_loss * (1 + ROUNDING_TOLERANCE):
            step /= 2
            continue
        gradient += candidate * is_penalized
        hessian = sum(map(np.kron, pair_contrasts, gram_matrices))
        hessian[np.diag_indices_from(hessian)] += np.tile(is_penalized, num_labels - 1)
        step = contrasts @ _solve_newton_step(contrasts.T @ gradient, hessian)
        best, best_loss = candidate, loss
        if np.vdot(gradient, step) / 2 < TOLERANCE:
            return best - step
    return best


def _solve_newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve for the Newton step with the Hessian's pseudoinverse, ignoring near-zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    eigenvalues[eigenvalues <= eigenvalues[-1] * ROUNDING_TOLERANCE] = np.inf
    return (eigenvectors @ (gradient.ravel() @ eigenvectors / eigenvalues)).reshape(
        gradient.shape
    )


def _aggregate_loss_terms(
    df: DataFrame, categories: Sequence[list[str]], coefficients: np.ndarray
) -> tuple[float, np.ndarray, list[np.ndarray]]:
    """Compute the loss, its gradient, and a weighted Gram matrix for each pair of labels."""
    num_labels, width = coefficients.shape
    buffer_size = 1 + num_labels * width + num_labels * (num_labels - 1) // 2 * width**2

    def unpack_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        loss, gradient, gram_matrices = np.split(sums, [1, 1 + num_labels * width])
        return (
            loss,
            gradient.reshape(num_labels, width),
            gram_matrices.reshape(-1, width, width),
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buffer_size)
        vocabularies = [pa.array(values, pa.string()) for values in categories]
        category_sizes = list(map(len, vocabularies))
        categorical_slice = slice(-2 - len(vocabularies), -2)
        for batch in batches:
            columns = batch.columns
            columns[categorical_slice] = [
                pc.index_in(string_column, values).fill_null(len(values))
                for string_column, values in zip(
                    columns[categorical_slice], vocabularies
                )
            ]
            _accumulate_batch(
                [column.to_numpy() for column in columns],
                category_sizes,
                coefficients,
                *unpack_sums(sums),
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            [nonzero_indices, sums[nonzero_indices]], names=["place", "value"]
        )

    partial_sums = df.mapInArrow(aggregate_partition, "place bigint, value double")
    aggregated = (
        partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    totals = np.zeros(buffer_size)
    totals[aggregated["place"].to_numpy()] = aggregated["value"].to_numpy()
    loss, gradient, gram_matrices = unpack_sums(totals)
    return (
        loss.item(),
        gradient,
        [np.triu(upper) + np.triu(upper, 1).T for upper in gram_matrices],
    )


def _accumulate_batch(
    columns: list[np.ndarray],
    category_sizes: Sequence[int],
    coefficients: np.ndarray,
    loss: np.ndarray,
    gradient: np.ndarray,
    gram_matrices: np.ndarray,
) -> None:
    """Add a batch to the sums in place. Only the upper triangles of the Gram matrices are valid."""
    *inputs, label, weight = columns
    numeric_features = np.stack(
        [np.ones(len(label)), *inputs[: len(inputs) - len(category_sizes)]]
    )
    numeric_slice = slice(len(numeric_features))
    spans = [
        slice(*bounds)
        for bounds in pairwise(
            accumulate(category_sizes, initial=len(numeric_features))
        )
    ]
    category_indices = [
        index.astype(np.intp) for index in inputs[len(numeric_features) - 1 :]
    ]
    categories = list(zip(category_indices, category_sizes, spans))
    bundles = _bundle_categories(categories)

    logits = coefficients[:, numeric_slice] @ numeric_features
    for index, _, span in categories:
        logits += np.pad(coefficients[:, span], [(0, 0), (0, 1)]).take(index, axis=1)
    logits -= logits.max(axis=0)
    log_probs = logits - np.log(np.exp(logits).sum(axis=0))
    probs = np.exp(log_probs)
    one_hot_labels = np.arange(len(logits))[:, None] == label
    loss -= (log_probs * one_hot_labels * weight).sum()

    def add_weighted_feature_sums(out: np.ndarray, factors: np.ndarray) -> None:
        out[:, numeric_slice] += factors @ numeric_features.T
        for combined_index, shape, bundle_spans in bundles:
            cell_sums = np.array(
                [
                    np.bincount(combined_index, factor, math.prod(shape))
                    for factor in factors
                ]
            )
            for axis, span in enumerate(bundle_spans):
                by_value = cell_sums.reshape(
                    len(factors), math.prod(shape[:axis]), shape[axis], -1
                )
                out[:, span] += np.einsum("fbva->fv", by_value)[:, :-1]

    add_weighted_feature_sums(gradient, (probs - one_hot_labels) * weight)
    hessian_weights = [
        prob_a * prob_b * weight for prob_a, prob_b in combinations(probs, 2)
    ]
    for gram, hessian_weight in zip(gram_matrices, hessian_weights):
        add_weighted_feature_sums(
            gram[numeric_slice], numeric_features * hessian_weight
        )
        # A one-hot feature equals its square, so its diagonal entry matches the intercept row.
        for span in spans:
            np.fill_diagonal(gram[span, span], gram[0, span])
    for (a, a_size, a_span), (b, b_size, b_span) in combinations(categories, 2):
        pair_index = a * (b_size + 1) + b
        for gram, hessian_weight in zip(gram_matrices, hessian_weights):
            crosstab = np.bincount(
                pair_index, hessian_weight, (a_size + 1) * (b_size + 1)
            )
            gram[a_span, b_span] += crosstab.reshape(a_size + 1, -1)[:-1, :-1]


def _bundle_categories(
    categories: Sequence[tuple[np.ndarray, int, slice]],
) -> list[tuple]:
    """Bundle adjacent categorical features as (combined index per row, shape, column slices)."""
    bundles = []
    for index, size, span in categories:
        can_merge = (
            bundles and math.prod(bundles[-1][1]) * (size + 1) <= MAX_COMBINATIONS
        )
        combined_index, shape, spans = bundles.pop() if can_merge else (0, (), ())
        bundles.append(
            (combined_index * (size + 1) + index, (*shape, size + 1), (*spans, span))
        )
    return bundles
