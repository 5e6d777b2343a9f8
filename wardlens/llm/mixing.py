"""Weighted source mixing, by sampling whole documents to fit each source's token budget.

Each source is repeated for as many full epochs as its target allows. To fill the remaining budget,
its documents are counted by exact length, :mod:`wardlens.llm.knapsack` decides how many of each
length to sample, and a seeded ordering selects them. Each quota task receives only one source's
length histogram, never its documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.knapsack import sample_to_budget
from wardlens.llm.rows import (
    WORD_PATTERN,
    pack_keyed_rows,
    row_key,
    materialize_and_release,
    text_or_empty,
)
from wardlens.operators.joins import join_dimension
from wardlens.operators.ordering import with_rank
from wardlens.operators.sizing import repartition_small_input
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import literal_table


@dataclass(frozen=True)
class MixConfig:
    """Source weights and token budget for a data mix.

    ``weights`` maps sources to weights; ``None`` is the key for a null source, and unlisted sources
    have weight 0. A sequence is instead assigned round-robin to the sources in code point order,
    nulls last. The total budget is ``budget_share`` times the corpus token count. Each target is
    capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_repeats < 1
        ):
            raise ValueError(
                "a mix needs weights and a budget of at least 0, and repeats of 1"
            )


def plan_mix(
    docs: DataFrame, mix: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Compute how many times to sample each row of ``doc_id``, ``text`` and ``source``.

    Returns one row per input row: ``doc_id``, ``size``, its source's ``source_size`` and
    ``target``, the tokens ``taken`` from it, its ``copies`` and its ``source``. The size is the
    word count of the full text, unless ``tokens`` provides a different count.

    Null or blank texts have size 0 and are never sampled. A null source is treated like any other.
    Rows of equal size are ordered by a hash of the seed, id and text, so results are deterministic.
    Duplicate rows count separately, ``doc_id`` may be null, and empty input gives an empty result.
    """
    plan_df = materialize_and_release(
        docs.sparkSession, partial(_build_sampling_plan, docs, mix, tokens)
    )
    sampled_tokens = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_tokens, "copies", "source"
    )


def apply_mix(
    docs: DataFrame, mix: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each row, with all its columns, as many times as :func:`plan_mix` samples it."""

    def select_sampled_keys() -> DataFrame:
        plan_df = _build_sampling_plan(docs, mix, tokens).filter(F.col("copies") > 0)
        return plan_df.select("key", "copies")

    sampled_keys_df = materialize_and_release(docs.sparkSession, select_sampled_keys)
    sampled_df = (
        pack_keyed_rows(docs, "source")
        .dropDuplicates(["key"])
        .join(sampled_keys_df, "key")
    )
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _build_sampling_plan(
    docs: DataFrame, mix: MixConfig, tokens: Column | None
) -> DataFrame:
    token_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    doc_sizes_df = materialize(
        repartition_small_input(docs).select(
            row_key("source").alias("key"),
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.greatest(token_count.cast("long"), F.lit(0)).alias("size"),
        )
    ).withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    )

    group_keys = ["source_key", "size"]
    length_counts_df = materialize(doc_sizes_df.groupBy(*group_keys, "source").count())
    sources_df = _with_token_targets(
        _compute_source_weights(length_counts_df, mix), mix
    )
    quotas_df = materialize(
        join_dimension(length_counts_df, sources_df, "source_key", spread_by="size")
        .groupBy("source_key")
        .applyInArrow(
            lambda length_counts: _compute_source_quotas(length_counts, mix.seed),
            "source_key string, size long, source_size long, target double, epochs int, extra long",
        )
    )

    hashed_df = doc_sizes_df.withColumn("draw", F.xxhash64(F.lit(mix.seed), "key"))
    ranked_df = with_rank(hashed_df, partition_by=group_keys, order_by=["draw"])
    copies = F.col("epochs") + (F.col("rank") <= F.col("extra")).cast("int")
    return join_dimension(ranked_df, quotas_df, group_keys, spread_by="draw").select(
        "key",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def _compute_source_weights(length_counts_df: DataFrame, mix: MixConfig) -> DataFrame:
    """Return each source's ``source_key`` (which sorts null last), ``source_size`` and ``weight``."""
    sources_df = length_counts_df.groupBy("source_key", "source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    if isinstance(mix.weights, Mapping):
        records = [
            {"name": name, "weight": weight} for name, weight in mix.weights.items()
        ]
        weights_df = literal_table(
            sources_df.sparkSession, records, "name string, weight double"
        )
        weighted_sources_df = sources_df.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
    else:
        weight_array = F.lit([float(weight) for weight in mix.weights])
        weight_index = ((F.col("rank") - 1) % len(mix.weights)).cast("int")
        ranked_df = with_rank(materialize(sources_df), order_by=["source_key"])
        weighted_sources_df = ranked_df.withColumn(
            "weight", F.get(weight_array, weight_index)
        )
    return materialize(
        weighted_sources_df.select("source_key", "source_size", "weight").fillna(0.0)
    )


def _with_token_targets(sources_df: DataFrame, mix: MixConfig) -> DataFrame:
    """Add ``target`` by raising the tokens per unit of weight until no more sources hit their cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * mix.max_repeats
    token_rate = 0.0
    while True:
        is_capped = cap <= weight * token_rate
        total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        next_rate = (
            (total_tokens * mix.budget_share - capped_tokens) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if next_rate <= token_rate:
            return sources_df.withColumn(
                "target", F.least(cap.cast("double"), weight * token_rate)
            )
        token_rate = next_rate


def _compute_source_quotas(length_counts: pa.Table, seed: int) -> pa.Table:
    """Compute the full ``epochs`` and number of ``extra`` rows to sample per length in one source."""
    table = length_counts.sort_by("size")
    lengths = table["size"].to_numpy()
    counts = table["count"].to_numpy()
    source = table.slice(0, 1).to_pylist()[0]
    has_words = lengths > 0
    epochs = np.zeros(len(table), np.int32)
    extra = np.zeros(len(table), np.int64)
    if has_words.any():
        epochs[has_words], remaining_budget = divmod(
            round(source["target"]), source["source_size"]
        )
        rng = np.random.default_rng(
            xxhash.xxh3_64_intdigest(f"{seed}{source['source_key']}")
        )
        extra[has_words] = sample_to_budget(
            lengths[has_words], counts[has_words], remaining_budget, rng
        )
    quotas = table.select(["source_key", "size", "source_size", "target"])
    return quotas.append_column("epochs", [epochs]).append_column("extra", [extra])
