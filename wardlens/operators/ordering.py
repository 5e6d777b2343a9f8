"""Exact ranks and running totals without sorting a large group in a single task.

A standard window sends each group, or the whole table if unpartitioned, to a single task. This
module range-partitions rows by sort key (group columns, then order columns) into blocks of similar
size. Windows run within each block, and a group that spans a boundary is adjusted with the totals
from its other blocks.

The range boundaries (``cuts``) are full sort keys, so skewed groups, skewed dates and repeated
amounts can all be split. Boundaries are fixed up front, which makes block assignment deterministic:
results are exact for any boundaries, and retried tasks produce the same output. Each boundary
belongs to one group, so at most two groups per block exchange totals, regardless of data size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType

from wardlens.functions.arithmetic import as_flag
from wardlens.operators.reshape import alias_columns
from wardlens.session import shuffle_partitions

# Several blocks per task balance the load. Boundaries are literals in the query plan, so the
# number of blocks is also limited by the row count.
BLOCKS_PER_PARTITION = 16
MIN_BLOCK_ROWS = 50_000
MIN_BLOCKS, MAX_BLOCKS = 100, 32_768

# Rows a task can sort in memory. More partitions are used if the session's default is too low.
FULL_TASK_ROWS = BLOCKS_PER_PARTITION * MIN_BLOCK_ROWS

# Keys sampled per boundary. Oversampling and keeping every eighth key evens out block sizes.
SAMPLES_PER_BOUNDARY = 8

_BLOCK_JOIN_KEYS = ["_block", "_cut_group"]
_FULL_PRECISION_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def running_totals(
    df: DataFrame,
    *,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add ``prior_<name>`` and ``total_<name>`` columns for each expression in ``sums``.

    These sum the expression over the group's preceding rows (0 for the first row) and over the
    whole group. The ordering is ascending with nulls first and must be unique within each group.
    The input is scanned several times, so materialize it first if it is expensive to compute.
    """
    transform = plan_running_totals(
        df, order_by=order_by, partition_by=partition_by, sums=sums
    )
    return transform(df)


def plan_running_totals(
    source_df: DataFrame,
    *,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    sums: Mapping[str, Column],
    cuts: list[str] | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Build a :func:`running_totals` transform for any DataFrame with the rows of ``source_df``.

    Only ``source_df`` is scanned for boundaries and block totals, so transforms can be chained
    without recomputing earlier ones. Pass ``cuts`` to reuse boundaries from
    :func:`sample_range_boundaries`.
    """
    if cuts is None:
        (cuts,) = sample_range_boundaries(
            source_df, [[*partition_by, *order_by]], source_df.count()
        )
    block_totals_df = _totals_across_blocks(
        _assign_blocks(source_df, cuts, order_by, partition_by), sums
    )
    preceding_window, full_window = _window_frames(
        Window.partitionBy(*partition_by, "_block").orderBy(*order_by)
    )
    block_sums, totals = {}, {}
    for name, value in sums.items():
        block_sums[f"_earlier_{name}"] = F.sum(value).over(preceding_window)
        block_sums[f"_within_{name}"] = F.sum(value).over(full_window)
        block_offset = _coalesce_zero(F.col(f"_before_{name}"))
        totals[f"prior_{name}"] = block_offset + _coalesce_zero(
            F.col(f"_earlier_{name}")
        )
        totals[f"total_{name}"] = F.coalesce(f"_overall_{name}", f"_within_{name}")

    def add_totals(df: DataFrame) -> DataFrame:
        blocks_df = _assign_blocks(df, cuts, order_by, partition_by)
        if (num_partitions := len(cuts) // BLOCKS_PER_PARTITION) > shuffle_partitions(
            df.sparkSession
        ):
            blocks_df = blocks_df.repartition(num_partitions, *partition_by, "_block")
        # The broadcast side has at most three rows per block. Join it after the window to keep
        # its columns out of the shuffle.
        joined_df = blocks_df.withColumns(block_sums).join(
            F.broadcast(block_totals_df), _BLOCK_JOIN_KEYS, "left"
        )
        return joined_df.select(*df.columns, *alias_columns(totals))

    return add_totals


def with_rank(
    df: DataFrame, *, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` (the one-based row number in the group) and ``total_rows`` (the group size)."""
    counts_df = running_totals(
        df, order_by=order_by, partition_by=partition_by, sums={"rows": F.lit(1)}
    )
    return counts_df.withColumn("rank", F.col("prior_rows") + 1).drop("prior_rows")


def tile(rank: Column, total_rows: Column, num_tiles: int) -> Column:
    """Compute SQL NTILE from a rank: equal-sized buckets, with the remainder in the first ones."""
    size = F.floor(total_rows / num_tiles)
    remainder = total_rows % num_tiles
    in_larger_bucket = rank <= remainder * (size + 1)
    bucket = F.when(in_larger_bucket, rank / (size + 1)).otherwise(
        (rank - remainder) / size
    )
    return F.ceil(bucket).cast("int")


def with_blocks(df: DataFrame, order_by: Sequence[str], block_rows: int) -> DataFrame:
    """Add ``_block``, a range partition ID that increases with the sort order.

    The number of blocks is bounded. ``block_rows`` is the target minimum number of rows per block.
    """
    (cuts,) = sample_range_boundaries(df, [order_by], df.count(), block_rows)
    return _assign_blocks(df, cuts, order_by, ()).drop("_cut_group")


def sample_range_boundaries(
    df: DataFrame,
    sort_keys: Sequence[Sequence[str]],
    rows: int,
    block_rows: int = MIN_BLOCK_ROWS,
) -> list[list[str]]:
    """Sample evenly spaced range boundaries for each sort key in a single scan.

    Boundaries are returned as JSON strings, up to roughly ``MAX_BLOCKS`` per sort key.
    """
    num_partitions = max(shuffle_partitions(df.sparkSession), rows // FULL_TASK_ROWS)
    target_blocks = min(
        MAX_BLOCKS, BLOCKS_PER_PARTITION * num_partitions, rows // block_rows
    )
    stride = 1 + rows // (max(MIN_BLOCKS, target_blocks) * SAMPLES_PER_BOUNDARY)

    def collect_boundaries(key: Column) -> Column:
        is_sampled = F.shiftrightunsigned(F.xxhash64(key), 1) < (2**63 - 1) // stride
        sorted_keys = F.sort_array(F.collect_set(F.when(is_sampled, key)))
        boundaries = F.filter(
            sorted_keys, lambda _, i: (i + 1) % SAMPLES_PER_BOUNDARY == 0
        )
        return F.transform(
            boundaries,
            lambda boundary: F.to_json(boundary, _FULL_PRECISION_JSON_OPTIONS),
        )

    return list(
        df.agg(
            *[collect_boundaries(F.struct(*columns)) for columns in sort_keys]
        ).first()
    )


def _assign_blocks(
    df: DataFrame, cuts: list[str], order_by: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Add ``_block`` and ``_cut_group`` (the group ID if the group has a boundary, else 0)."""
    keyed_df = df.withColumns(
        {"_key": F.struct(*partition_by, *order_by), "_block": F.lit(0)}
    )
    key, block = F.col("_key"), F.col("_block")
    key_type = keyed_df.schema["_key"].dataType

    # Unroll the binary search to one step per projection so it stays within whole-stage codegen.
    for level in reversed(range(len(cuts).bit_length())):
        midpoints = _constant_array(cuts[2**level - 1 :: 2 ** (level + 1)], key_type)
        in_upper_half = as_flag(F.get(midpoints, block) <= key)
        keyed_df = keyed_df.withColumn(
            "_block", F.shiftleft(block, 1).bitwiseOR(in_upper_half)
        )

    # A group that spans blocks contains the lower or upper boundary of each of those blocks.
    group_keys = [
        tuple(map(json.loads(boundary).get, partition_by)) for boundary in cuts
    ]
    id_by_group = {
        group: str(group_id) for group_id, group in enumerate(group_keys, start=1)
    }
    group_ids = _constant_array(
        [id_by_group[group] for group in group_keys], IntegerType()
    )
    boundaries = _constant_array(cuts, key_type)

    def match_group_id(index: Column) -> Column:
        matches = [
            F.get(boundaries[name], index).eqNullSafe(F.col(name))
            for name in partition_by
        ]
        return F.when(reduce(and_, matches, F.lit(True)), F.get(group_ids, index))

    boundary_group_id = F.coalesce(
        match_group_id(block - 1), match_group_id(block), F.lit(0)
    )
    return keyed_df.select(*df.columns, block, boundary_group_id.alias("_cut_group"))


def _constant_array(json_items: list[str], item_type: DataType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(json_items)}]"),
        ArrayType(item_type),
        _FULL_PRECISION_JSON_OPTIONS,
    )


def _totals_across_blocks(
    blocks_df: DataFrame, sums: Mapping[str, Column]
) -> DataFrame:
    """Compute each group's totals over its preceding blocks and over all of its blocks.

    Totals are null for groups without a boundary, since each of those fits in a single block.
    """
    has_boundary = F.col("_cut_group") > 0
    preceding_window, full_window = _window_frames(
        Window.partitionBy("_cut_group").orderBy("_block")
    )
    block_sums, group_sums = {}, {}
    for name, value in sums.items():
        block_sums[f"_within_{name}"] = F.sum(value)
        total = F.sum(f"_within_{name}")
        group_sums[f"_before_{name}"] = F.when(
            has_boundary, total.over(preceding_window)
        )
        group_sums[f"_overall_{name}"] = F.when(has_boundary, total.over(full_window))
    return (
        blocks_df.groupBy(_BLOCK_JOIN_KEYS)
        .agg(*alias_columns(block_sums))
        .select(*_BLOCK_JOIN_KEYS, *alias_columns(group_sums))
    )


def _window_frames(window: WindowSpec) -> tuple[WindowSpec, WindowSpec]:
    """Return window frames for the preceding rows and for the entire partition."""
    start = Window.unboundedPreceding
    return window.rowsBetween(start, -1), window.rowsBetween(
        start, Window.unboundedFollowing
    )


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
