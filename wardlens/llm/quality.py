"""A document quality classifier trained with weak supervision instead of manual labels.

Labeling functions (:mod:`wardlens.llm.labellers`) vote on every document, and a label model
(:mod:`wardlens.llm.label_model`) turns the votes into a probability of being good. Those soft
labels train a logistic regression on hashed word features, which also scores texts where the
labeling functions abstain or disagree. Only vote counts and a bounded sample reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.label_model import LabelModel, fit_label_model
from wardlens.llm.labellers import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    WordFeatures,
    word_traits,
)
from wardlens.llm.logistic import SparseRows, fit_logistic_regression, sigmoid
from wardlens.llm.rows import text_bytes
from wardlens.llm.words import iter_text_chunks, splitmix64_mix
from wardlens.operators.sizing import repartition_small_input
from wardlens.sources.scratch import materialize, scratch_scope

FEATURE_BITS = 16
MAX_TRAINING_DOCS = 20_000

# Added to each text's word count so that a few words have only a small effect on its score.
_SMOOTHING_WORDS = 20

_L2_PENALTY = 1e-5
_SAMPLE_HASH_RANGE = 2**40
_SAMPLE_BLOCKS = 8


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the weights of the linear scorer trained on its soft labels."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the probability that the full text is good. Null or blank texts score 0."""
        weights = self.weights
        intercept = self.label_model.prior_log_odds

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for traits in map(word_traits, iter_text_chunks(texts)):
                word_counts, (text_indices, feature_indices) = (
                    traits.words.counts,
                    _extract_hashed_features(traits),
                )
                weight_sums = np.bincount(
                    text_indices, weights[feature_indices], len(word_counts)
                )
                log_odds = intercept + weight_sums / (word_counts + _SMOOTHING_WORDS)
                scores.append(sigmoid(log_odds) * (word_counts > 0))
            return pa.array(np.concatenate(scores))

        return quality_score(text_bytes(column))


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_docs: int = MAX_TRAINING_DOCS,
    seed: int = 42,
) -> QualityModel:
    """Estimate labeling function accuracies on all documents, then fit the scorer to soft labels.

    The scorer is trained on a seeded hash sample of up to roughly ``max_training_docs`` distinct
    texts, so a heavily duplicated text counts once. Null and blank texts are excluded. With no
    training signal, such as on empty input, every non-blank text is classified as good.
    """
    texts_df = repartition_small_input(docs.select(text_bytes().alias("text")))
    vote_counts = sorted(
        texts_df.mapInArrow(
            partial(_apply_labeling_functions, labellers), "votes array<tinyint>"
        )
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.array([votes for votes, _ in vote_counts]).reshape(-1, len(labellers))
    counts = np.array([count for _, count in vote_counts], float)
    label_model = fit_label_model(patterns, counts)

    sample_fraction = min(1.0, max_training_docs / max(counts.sum(), 1))
    examples_df = (
        texts_df.withColumn(
            "draw", F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(_SAMPLE_HASH_RANGE))
        )
        .filter(F.col("draw") < int(sample_fraction * _SAMPLE_HASH_RANGE))
        .distinct()
        .mapInArrow(
            partial(_build_training_examples, labellers, label_model),
            "draw long, posterior double, features array<int>, shares array<float>",
        )
    )
    with scratch_scope(docs.sparkSession):
        return QualityModel(
            label_model, _fit_scorer(materialize(examples_df), label_model)
        )


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` and a ``keep`` flag for each input row.

    If no ``model`` is given, one is trained on ``docs``. The threshold is inclusive. Null or blank
    texts score 0. Texts are never truncated, duplicate rows get the same score, ``doc_id`` may be
    null, and empty input gives an empty result.
    """
    score = (model or train_quality_model(docs)).score()
    scored_df = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", score.alias("quality_score")
    )
    return scored_df.withColumn("keep", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``keep``, with all their columns."""
    return docs.filter((model or train_quality_model(docs)).score() >= threshold)


def _extract_hashed_features(traits: WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature index of every hashed feature occurrence.

    A word's features are the word itself, each of its flags, and the combination of all its flags.
    The individual flags generalize to types of junk not seen in training. A feature's value in a
    text is the smoothed fraction of words that have it.
    """
    flags = traits.flags()
    text_indices = traits.words.owners
    bitmasks = sum(flag.astype(np.uint16) << bit for bit, flag in enumerate(flags))
    hash_lookup = splitmix64_mix(
        np.arange(2 ** len(flags) + len(flags), dtype=np.uint64)
    )
    text_indices_by_flag = [text_indices[flag] for flag in flags]
    flag_hashes = np.repeat(
        hash_lookup[-len(flags) :], [len(indices) for indices in text_indices_by_flag]
    )
    hashes = np.concatenate([traits.words.hashes, hash_lookup[bitmasks], flag_hashes])
    feature_indices = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    return (
        np.concatenate([text_indices, text_indices, *text_indices_by_flag]),
        feature_indices,
    )


def _build_vote_matrix(
    labellers: Sequence[LabelingFunction], traits: WordFeatures
) -> np.ndarray:
    return np.column_stack([labeller.votes(traits) for labeller in labellers])


def _apply_labeling_functions(
    labellers: Sequence[LabelingFunction], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for traits in map(word_traits, iter_text_chunks(batch["text"])):
            votes = _build_vote_matrix(labellers, traits).tolist()
            yield pa.record_batch({"votes": pa.array(votes, pa.list_(pa.int8()))})


def _build_training_examples(
    labellers: Sequence[LabelingFunction],
    label_model: LabelModel,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the soft label and sparse feature vector of each non-blank text."""
    for batch in batches:
        row_offset = 0
        for traits in map(word_traits, iter_text_chunks(batch["text"])):
            word_counts, (text_indices, feature_indices) = (
                traits.words.counts,
                _extract_hashed_features(traits),
            )
            packed_keys, occurrences = np.unique(
                (text_indices << FEATURE_BITS) + feature_indices, return_counts=True
            )
            text_indices, feature_indices = np.divmod(packed_keys, 2**FEATURE_BITS)
            offsets = np.searchsorted(
                text_indices, np.arange(len(word_counts) + 1)
            ).astype(np.int32)
            frequencies = (
                occurrences / (word_counts[text_indices] + _SMOOTHING_WORDS)
            ).astype(np.float32)
            yield pa.record_batch(
                {
                    "draw": batch["draw"].slice(row_offset, len(word_counts)),
                    "posterior": label_model.posterior(
                        _build_vote_matrix(labellers, traits)
                    ),
                    "features": pa.ListArray.from_arrays(
                        offsets, feature_indices.astype(np.int32)
                    ),
                    "shares": pa.ListArray.from_arrays(offsets, frequencies),
                }
            ).filter(word_counts > 0)
            row_offset += len(word_counts)


def _fit_scorer(examples_df: DataFrame, label_model: LabelModel) -> np.ndarray:
    """Collect the materialized sample in blocks and fit the scorer's weights.

    The rows in each block, and their order, are independent of how the sample is partitioned.
    """

    def collect_block(index: int) -> SparseRows:
        block = (
            examples_df.filter(F.col("draw") % _SAMPLE_BLOCKS == index)
            .toArrow()
            .sort_by("draw")
        )
        return SparseRows(
            labels=block["posterior"].to_numpy(),
            lengths=pc.list_value_length(block["features"]).to_numpy(),
            columns=pc.list_flatten(block["features"]).to_numpy(),
            values=pc.list_flatten(block["shares"]).to_numpy(),
        )

    blocks = [collect_block(index) for index in range(_SAMPLE_BLOCKS)]
    weights = fit_logistic_regression(
        blocks, 2**FEATURE_BITS, label_model.prior_log_odds, _L2_PENALTY
    )
    return weights.astype(np.float32)
