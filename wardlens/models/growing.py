"""Level-wise random forest training from label histograms aggregated across Spark partitions.

Each partition builds histograms over a block of rows for the candidate splits of the open (still
splittable) nodes. The histograms are shuffled by tree and summed, and only each node's best split
is collected to the driver. All one-hot features of a categorical column are counted in one pass,
and a tree's out-of-bag rows are skipped.

Every block has a fixed cost per open node, regardless of its row count. Extra cores are therefore
used by replicating the blocks and dividing the trees among them, not by making blocks smaller.

Bootstrap counts are derived from each row's hash and all counts are integers, so the forest doesn't
depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from wardlens.session import cores

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in Spark ML: the maximum bins per numeric feature, and the sample size for finding bin edges.
MAX_BINS = 32
BIN_SAMPLE_ROWS = 10_000

# Above this histogram size, a task aggregates only the requested cells instead of a dense array.
MAX_DENSE_CELLS = 2**24

# Impurity decreases below this are floating-point noise.
MIN_INFO_GAIN = 1e-13

_POISSON_THRESHOLDS = np.cumsum([2**64 / math.e / math.factorial(n) for n in range(12)])


class TreeLevel(NamedTuple):
    """The splits at one depth of a tree. ``nodes`` are their indices among ``size`` open nodes.

    ``counts`` holds the label counts of the open nodes. ``children`` holds those of the left and
    then the right child of each split, and ``is_open`` marks the children that can be split further.
    """

    size: int
    counts: np.ndarray
    nodes: np.ndarray
    features: np.ndarray
    bins: np.ndarray
    gains: np.ndarray
    children: np.ndarray
    is_open: np.ndarray


@dataclass(frozen=True)
class ForestTrainingConfig:
    """Forest hyperparameters, class weights, numeric bin edges and categorical cardinalities."""

    trees: int
    depth: int
    leaf_rows: int
    seed: int
    weights: np.ndarray
    edges: Sequence[np.ndarray]
    category_sizes: Sequence[int]

    @property
    def width(self) -> int:
        return len(self.edges) + sum(self.category_sizes)

    @property
    def bin_counts(self) -> np.ndarray:
        return np.array([*map(len, self.edges), *self.category_sizes]) + 1

    def layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each encoded feature's input column, bin offset and number of candidate splits."""
        widths = np.array([*[1] * len(self.edges), *self.category_sizes])
        num_splits = np.ones(self.width, np.intp)
        num_splits[: len(self.edges)] = list(map(len, self.edges))
        return *_expand_group_indices(widths), num_splits


def compute_bin_edges(rows: DataFrame, num_numeric: int) -> list[np.ndarray]:
    """Compute quantile bin edges for the leading numeric columns. The last column is a row hash."""
    sample_df = (
        rows.orderBy(rows.columns[-1])
        .limit(BIN_SAMPLE_ROWS)
        .select(rows.columns[:num_numeric])
    )
    edges = []
    for column in sample_df.toArrow().columns:
        values, counts = np.unique(column.to_numpy(), return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > MAX_BINS:
            target_ranks = np.arange(1, MAX_BINS)[:, None] * len(column) / MAX_BINS
            midpoints = midpoints[
                np.abs(counts.cumsum()[:-1] - target_ranks).argmin(axis=1)
            ]
        edges.append(np.unique(midpoints))
    return edges


def grow_trees(
    rows: DataFrame, growth: ForestTrainingConfig, min_blocks: int
) -> list[list[TreeLevel]]:
    """Train the forest and return each tree's levels.

    ``rows`` has the input columns (not one-hot encoded), the label index and a row hash.
    """
    sc = rows.sparkSession.sparkContext
    trees: list[list[TreeLevel]] = [[] for _ in range(growth.trees)]
    state_rdd = _partition_training_rows(rows, growth, min_blocks)
    cached_rdds = []
    num_partitions = state_rdd.getNumPartitions()
    try:
        for depth in range(max(growth.depth, 1)):
            cached_rdds.append(state_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            histograms = state_rdd.mapPartitions(
                partial(_compute_histograms, growth, depth)
            ).groupByKey(num_partitions)
            levels = dict(
                histograms.map(partial(_best_splits, growth, depth)).collect()
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for tree, level in levels.items():
                trees[tree].append(level)
            routes = {
                tree: _build_routing_tables(growth, lvl)
                for tree, lvl in levels.items()
                if lvl.is_open.any()
            }
            if not routes:
                break
            state_rdd = state_rdd.mapPartitions(
                partial(_route_to_children, sc.broadcast(routes))
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _partition_training_rows(
    rows: DataFrame, growth: ForestTrainingConfig, min_blocks: int
) -> RDD:
    """Build one partition per row block and tree shard, with rows assigned to the root nodes."""
    num_cores = cores(rows.sparkSession)
    num_shards = min(growth.trees, max(1, num_cores // min_blocks))
    num_partitions = num_shards * max(min_blocks, num_cores // num_shards)

    def replicate_batches(
        partition_id: int, batches: Iterable[Row]
    ) -> Iterator[tuple[int, Row]]:
        first_partition = partition_id - partition_id % num_shards
        return (
            (first_partition + shard, batch)
            for batch in batches
            for shard in range(num_shards)
        )

    def init_partition(
        partition_id: int, keyed_batches: Iterable[tuple[int, Row]]
    ) -> Iterator:
        return _init_partition_state(
            growth,
            (batch for _, batch in keyed_batches),
            slice(partition_id % num_shards, None, num_shards),
        )

    return (
        rows.repartition(num_partitions)
        .mapInArrow(partial(_bin_batches, growth), "codes binary, hashes binary")
        .rdd.mapPartitionsWithIndex(replicate_batches)
        .partitionBy(num_partitions, int)
        .mapPartitionsWithIndex(init_partition)
    )


def _expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and offset within it, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (sizes.cumsum() - sizes).take(
        group_ids
    )


def _code_type(growth: ForestTrainingConfig) -> np.dtype:
    return np.min_scalar_type(growth.bin_counts.max() * len(growth.weights))


def _bin_batches(
    growth: ForestTrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each batch as a matrix of (bin, label) codes: one row per input, then the labels."""
    for batch in batches:
        *inputs, label, hashes = (column.to_numpy() for column in batch.columns)
        if any(np.isnan(values).any() for values in inputs):
            raise ValueError("a model input is NaN")
        inputs[: len(growth.edges)] = map(np.searchsorted, growth.edges, list(inputs))
        codes = np.stack([*inputs, np.zeros_like(label)]) * len(growth.weights) + label
        packed = [[codes.astype(_code_type(growth)).tobytes()], [hashes.tobytes()]]
        yield pa.record_batch(packed, names=["codes", "hashes"])


def _init_partition_state(
    growth: ForestTrainingConfig,
    batches: Iterable[Row],
    tree_shard: slice = slice(None),
) -> Iterator:
    """Yield the partition's code matrix, then the initial state of each tree in ``tree_shard``.

    A state is (tree index, bootstrap count per row, node per sampled row, number of open nodes).
    """
    if not (batches := list(batches)):
        return
    num_fields = len(growth.bin_counts) + 1
    dtype = _code_type(growth)
    yield np.hstack(
        [np.frombuffer(batch.codes, dtype).reshape(num_fields, -1) for batch in batches]
    )
    hashes = np.concatenate(
        [np.frombuffer(batch.hashes, np.uint64) for batch in batches]
    )
    salts = np.random.default_rng(growth.seed).integers(
        2**64, size=growth.trees, dtype=np.uint64
    )
    for tree, salt in list(enumerate(salts))[tree_shard]:
        mixed = (hashes ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        bootstrap_counts = np.searchsorted(
            _POISSON_THRESHOLDS.astype(np.uint64), mixed
        ).astype(np.uint8)
        yield tree, bootstrap_counts, np.zeros(
            np.count_nonzero(bootstrap_counts), np.uint8
        ), 1


def _sample_split_candidates(
    growth: ForestTrainingConfig, tree: int, depth: int, nodes: int
) -> tuple[np.ndarray, ...]:
    """Sample a subset of the encoded features for each node.

    Return the features, each candidate split's slot (flat index) in that array, and its bin.
    """
    subset_size = (
        math.ceil(math.sqrt(growth.width)) if growth.trees > 1 else growth.width
    )
    upper_bounds = np.arange(growth.width - subset_size, growth.width)
    uniforms = np.random.default_rng([growth.seed, tree, depth + 1]).random(
        (subset_size, nodes)
    )
    sampled = (uniforms * (upper_bounds[:, None] + 1)).astype(np.intp)
    # Floyd's algorithm for sampling without replacement.
    for i, upper_bound in enumerate(upper_bounds):
        sampled[i, (sampled[:i] == sampled[i]).any(axis=0)] = upper_bound
    features = np.sort(sampled.T)
    _, first_bin, num_splits = growth.layout()
    feature_slots, offsets = _expand_group_indices(num_splits.take(features.ravel()))
    return (
        features,
        feature_slots,
        first_bin.take(features.ravel()).take(feature_slots) + offsets,
    )


def _compute_histograms(
    growth: ForestTrainingConfig, depth: int, placed: Iterator
) -> Iterator[tuple]:
    """For each tree, yield the partition's label counts per node and per candidate bin."""
    codes = next(placed, None)
    num_labels = len(growth.weights)
    feature_to_column = growth.layout()[0]
    cells_per_column = growth.bin_counts * num_labels
    for tree, bootstrap_counts, node_ids, num_nodes in placed:
        features, feature_slots, bins = _sample_split_candidates(
            growth, tree, depth, num_nodes
        )

        # Each node has one histogram per distinct input column it sampled, and fills one per pass.
        columns = feature_to_column.take(features)
        is_new_column = np.diff(columns, prepend=-1) > 0
        hist_columns = columns[is_new_column]
        num_passes = is_new_column.sum(axis=1)
        code_offsets = hist_columns * codes.shape[1]
        hist_sizes = cells_per_column.take(hist_columns)
        hist_offsets = num_nodes * num_labels + hist_sizes.cumsum() - hist_sizes

        rows, node_ids, rows_per_pass = _sort_rows_by_passes(
            np.flatnonzero(bootstrap_counts > 0), node_ids, num_passes
        )
        first_hist, weights = _take_wrapped(
            num_passes.cumsum() - num_passes, node_ids
        ), _take_wrapped(bootstrap_counts, rows).astype(np.int32)
        cell_ids = np.empty(len(rows) + rows_per_pass.sum(), np.intp)
        label_cells, *cells_by_pass = np.split(
            cell_ids, len(rows) + rows_per_pass.cumsum() - rows_per_pass
        )
        np.add(node_ids * num_labels, _take_wrapped(codes[-1], rows), out=label_cells)
        for pass_index, buffer in enumerate(cells_by_pass):
            _take_wrapped(code_offsets[pass_index:], first_hist[: len(buffer)], buffer)
            buffer += rows[: len(buffer)]
            row_codes = _take_wrapped(codes, buffer)
            _take_wrapped(hist_offsets[pass_index:], first_hist[: len(buffer)], buffer)
            buffer += row_codes
        weights = np.concatenate(
            [weights, *(weights[:count] for count in rows_per_pass)]
        )

        bin_offsets = (
            hist_offsets.take(is_new_column.cumsum() - 1).take(feature_slots)
            + bins * num_labels
        )
        first_cells = np.concatenate([np.arange(num_nodes) * num_labels, bin_offsets])
        requested_cells = np.stack(
            [first_cells + label for label in range(num_labels)], axis=1
        )
        counts = _sum_by_cell(
            requested_cells,
            cell_ids,
            weights,
            num_nodes * num_labels + hist_sizes.sum(),
        )
        is_nonzero = counts > 0
        yield tree, (
            num_nodes,
            np.packbits(is_nonzero),
            _take_wrapped(counts, np.flatnonzero(is_nonzero)),
        )


def _sort_rows_by_passes(
    rows: np.ndarray, node_ids: np.ndarray, turns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort rows and their node ids by the node's pass count (``turns``), descending.

    Also return the number of leading rows that each pass processes.
    """
    node_ids = node_ids.astype(np.intp)
    max_passes = turns.max()
    skipped_passes = _take_wrapped(
        (max_passes - turns).astype(np.min_scalar_type(max_passes)), node_ids
    )
    order = skipped_passes.argsort(kind="stable")
    rows_per_pass = _take_wrapped(skipped_passes, order).searchsorted(
        np.arange(max_passes, 0, -1).astype(skipped_passes.dtype)
    )
    return _take_wrapped(rows, order), _take_wrapped(node_ids, order), rows_per_pass


def _take_wrapped(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    # All indices are in range, and wrapping is cheaper than bounds checking.
    return values.take(indices, out=out, mode="wrap")


def _sum_by_cell(
    requested_cells: np.ndarray,
    cell_ids: np.ndarray,
    weights: np.ndarray,
    num_cells: int,
) -> np.ndarray:
    """Sum ``weights`` for each of ``requested_cells``, which must be in ascending order."""
    if num_cells <= MAX_DENSE_CELLS:
        sums = np.zeros(num_cells, weights.dtype)
        np.add.at(sums, cell_ids, weights)
        return _take_wrapped(sums, requested_cells)
    positions = np.searchsorted(requested_cells.ravel(), cell_ids)
    is_requested = np.append(requested_cells, -1).take(positions) == cell_ids
    sums = np.bincount(
        positions[is_requested], weights[is_requested], requested_cells.size
    )
    return sums.astype(weights.dtype).reshape(requested_cells.shape)


def _best_splits(
    growth: ForestTrainingConfig, depth: int, group: tuple[int, Iterable]
) -> tuple[int, TreeLevel]:
    """Select each node's split with the highest weighted Gini gain, taking the first on a tie."""
    tree, partial_histograms = group
    num_nodes = next(iter(partial_histograms))[0]
    num_labels = len(growth.weights)
    features, feature_slots, bins = _sample_split_candidates(
        growth, tree, depth, num_nodes
    )
    sums = np.zeros((num_nodes + len(feature_slots)) * num_labels, np.int64)
    for _, nonzero_bitmap, counts in partial_histograms:
        sums[np.flatnonzero(np.unpackbits(nonzero_bitmap).view(bool))] += counts
    totals, counts = np.split(
        np.ascontiguousarray(sums.reshape(-1, num_labels).T), [num_nodes], axis=1
    )

    node_ids = feature_slots // features.shape[1]
    feature_ids = features.ravel().take(feature_slots)
    is_numeric = feature_ids < len(growth.edges)
    running_totals = counts.cumsum(axis=1)
    cumulative_counts = running_totals - (running_totals - counts).take(
        np.arange(len(feature_slots)) - bins * is_numeric, axis=1
    )
    parent = totals.take(node_ids, axis=1)
    left = np.where(is_numeric, cumulative_counts, parent - counts)
    right = parent - left

    def weighted_purity(rows: np.ndarray) -> np.ndarray:
        weighted_counts = rows * growth.weights[:, None]
        return np.square(weighted_counts).sum(axis=0) / weighted_counts.sum(axis=0)

    min_child_size = np.minimum(left.sum(axis=0), right.sum(axis=0))
    valid = np.flatnonzero(
        (min_child_size >= growth.leaf_rows) & (depth < growth.depth)
    )
    node_ids, (left, right, parent) = node_ids[valid], (
        hist.take(valid, 1) for hist in (left, right, parent)
    )
    parent_weight = (parent * growth.weights[:, None]).sum(axis=0)
    gain = (
        weighted_purity(left) + weighted_purity(right) - weighted_purity(parent)
    ) / parent_weight
    max_gain = np.full(num_nodes, MIN_INFO_GAIN)
    np.maximum.at(max_gain, node_ids, gain)
    tied = np.flatnonzero(gain == max_gain[node_ids])
    split_nodes, first_indices = np.unique(node_ids[tied], return_index=True)
    best = tied[first_indices]

    children = np.vstack([left[:, best], right[:, best]]).T.reshape(-1, num_labels)
    child_sizes = children.sum(axis=1)
    is_open = (child_sizes >= 2 * growth.leaf_rows) & (
        children.max(axis=1) < child_sizes
    )
    is_open &= depth + 1 < growth.depth
    selected_splits = feature_ids[valid[best]], bins[valid[best]], gain[best]
    return tree, TreeLevel(
        num_nodes, totals.T, split_nodes, *selected_splits, children, is_open
    )


def _build_routing_tables(
    growth: ForestTrainingConfig, level: TreeLevel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each open node's split condition and child indices (-1 where no child is open).

    A condition is an input column and the range of codes routed to the right child.
    """
    is_numeric = level.features < len(growth.edges)
    num_labels = len(growth.weights)
    range_start = level.bins + is_numeric
    range_size = np.where(is_numeric, MAX_BINS, 1)
    conditions = np.zeros((3, level.size), np.int32)
    conditions[:, level.nodes] = (
        growth.layout()[0][level.features],
        range_start * num_labels,
        range_size * num_labels,
    )
    children = np.full((level.size, 2), -1, np.int32)
    children[level.nodes] = np.where(
        level.is_open, level.is_open.cumsum() - 1, -1
    ).reshape(-1, 2)
    return conditions, children


def _route_to_children(routes: Broadcast, placed: Iterator) -> Iterator:
    """Route the partition's rows to their child nodes. Each tree drops rows that reach a leaf."""
    if (codes := next(placed, None)) is None:
        return
    yield codes
    for tree, bootstrap_counts, node_ids, _ in placed:
        if tree not in routes.value:
            continue
        (column, range_start, range_size), children = routes.value[tree]
        rows = np.flatnonzero(bootstrap_counts > 0)
        node_ids = node_ids.astype(np.intp)
        row_codes = _take_wrapped(
            codes,
            _take_wrapped(column.astype(np.intp) * codes.shape[1], node_ids) + rows,
        )
        offsets = row_codes - _take_wrapped(range_start, node_ids)
        node_ids = _take_wrapped(
            children,
            2 * node_ids
            + ((offsets >= 0) & (offsets < _take_wrapped(range_size, node_ids))),
        )
        bootstrap_counts = bootstrap_counts.copy()
        num_nodes = int(children.max()) + 1
        bootstrap_counts[rows[node_ids < 0]] = 0
        yield tree, bootstrap_counts, node_ids[node_ids >= 0].astype(
            np.min_scalar_type(num_nodes)
        ), num_nodes
