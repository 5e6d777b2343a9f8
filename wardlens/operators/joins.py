"""A many-to-one join that handles skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.sizing import fits_broadcast
from wardlens.session import shuffle_partitions

# Sample one row in SKEW_SAMPLE_STRIDE to estimate key counts; affects partitioning, never results.
SKEW_SAMPLE_STRIDE = 128
MIN_HOT_ROWS = 1_024

# A key outside the 1,000 most frequent has under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
SALTS_PER_PARTITION = 8


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a dimension table with an ``inner`` or ``left`` join.

    A dimension within the broadcast threshold is broadcast. If only the facts fit, their keys are
    broadcast to prefilter the dimension. Otherwise both sides are shuffled: fact rows with a hot
    key, such as the shared walk-in patient, are salted by a hash of ``spread_by``, a column that
    identifies fact rows, and only the hot keys' dimension rows are replicated.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)
    if fits_broadcast(facts):
        filtered_dimension = dimension.join(
            F.broadcast(facts.select(join_keys)), join_keys, "left_semi"
        )
        return facts.join(filtered_dimension, join_keys, how)

    hot_keys = F.broadcast(_find_hot_keys(facts, join_keys, spread_by))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_facts = facts.join(hot_keys, join_keys, "left").select(
        *facts.columns, F.pmod(F.hash(spread_by), num_salts).alias("_salt")
    )
    salted_dimension = dimension.join(hot_keys, join_keys, "left").select(
        *dimension.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    return salted_facts.join(salted_dimension, [*join_keys, "_salt"], how).drop("_salt")


def _find_hot_keys(facts: DataFrame, join_keys: list[str], spread_by: str) -> DataFrame:
    """Return the most frequent join keys and the number of salt buckets for each.

    Hash-based sampling and a total ordering make the result deterministic, so both sides of the
    join see the same keys even if it is recomputed.
    """
    max_salts = SALTS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    num_salts = F.least(F.ceil(F.col("_rows") / MIN_HOT_ROWS), F.lit(max_salts))
    return (
        facts.filter(F.xxhash64(spread_by).bitwiseAND(SKEW_SAMPLE_STRIDE - 1) == 0)
        .groupBy(join_keys)
        .agg((F.count("*") * SKEW_SAMPLE_STRIDE).alias("_rows"))
        .filter(F.col("_rows") > MIN_HOT_ROWS)
        .orderBy(F.desc("_rows"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, num_salts.cast("int").alias("_salts"))
    )
