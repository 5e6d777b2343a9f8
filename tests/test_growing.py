"""Tests for level-wise random forest training against exhaustive split search and Spark ML scoring."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Row

from tests.support import collect_rows
from wardlens.models import fitting, growing
from wardlens.models.fitting import ForestSpec, fit, get_model_spec, training_set
from wardlens.models.registry import ModelRegistry
from wardlens.session import cores
from wardlens.tasks import RISK, Task

TOY_TASK = Task(
    "risk",
    "",
    "label",
    RISK.labels,
    ("id",),
    ("id",),
    ("ward",),
    ("hours", "fixed"),
    (),
)


def test_large_forest_trains_level_wise_and_is_spark_ml_compatible(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("too many scans")
    )
    df = spark.range(60_000).selectExpr(
        "id",
        "if(id % 7 = 3, 'High', if(id % 20 > 12, 'Medium', 'Low')) AS label",
        "string(id % 7) AS ward",
        "double(id % 20) AS hours",
        "1D AS fixed",
    )
    fitted = fit(df, TOY_TASK, ForestSpec(30, 6, 3))
    registry = ModelRegistry(spark, str(tmp_path))
    loaded = registry.load(TOY_TASK.name, registry.save(fitted).version)
    assert (get_model_spec(loaded), loaded.model.getSeed()) == (
        ForestSpec(30, 6, 3),
        fitting.SEED,
    )

    sample_df = df.filter("id < 140")
    predictions = collect_rows(fitted.predict(sample_df))
    pipeline_model = PipelineModel.load(f"{tmp_path}/{loaded.version}/pipeline")
    spark_ml_predictions = pipeline_model.transform(sample_df).collect()
    assert predictions == collect_rows(loaded.predict(sample_df))
    assert [r["probabilities"] for r in predictions] == [
        list(r["_probability"]) for r in spark_ml_predictions
    ]
    assert all(row["prediction"] == row["label"] for row in predictions)
    expected = pipeline_model.stages[-1].featureImportances.toArray()
    assert fitted.model.featureImportances.toArray() == pytest.approx(
        expected, abs=1e-12
    )
    top_features = {
        row["encoded_name"] for row in collect_rows(loaded.importances(spark, 2))
    }
    assert top_features == {"hours", "ward=3"}


@pytest.mark.parametrize("partitions", [1, 5])
def test_splits_maximize_gain_over_sampled_features_for_any_partitioning(
    spark, partitions
):
    rng = np.random.default_rng(0)
    n_rows = 900
    cardinalities = [3, 6]
    numeric_features = rng.normal(size=(3, n_rows)).round(1) * [[1], [1], [0]]
    category_indices = [rng.integers(size + 1, size=n_rows) for size in cardinalities]
    labels = (
        rng.integers(2, size=n_rows) + (numeric_features[0] > 0) * category_indices[1]
    ) % 3
    hashes = rng.integers(-(2**63), 2**63, size=n_rows)
    columns = [*numeric_features, *category_indices, labels, hashes]
    df = spark.createDataFrame(list(zip(*(column.tolist() for column in columns))))
    bin_edges = growing.compute_bin_edges(df, 3)
    class_weights = np.array([0.7, 1.1, 2.3])
    config = growing.ForestTrainingConfig(
        4, 5, 6, 42, class_weights, bin_edges, cardinalities
    )
    assert 20 < len(bin_edges[0]) < growing.MAX_BINS and not len(bin_edges[2])

    right_masks = [
        values > thresholds[:, None]
        for values, thresholds in zip(numeric_features, bin_edges)
    ]
    right_masks += [
        [indices == category]
        for indices, size in zip(category_indices, cardinalities)
        for category in range(size)
    ]
    _, *roots = growing._init_partition_state(
        config, [Row(codes=bytes(6 * n_rows), hashes=hashes.tobytes())]
    )

    def weighted_gini(counts: np.ndarray) -> float:
        class_totals = np.bincount(labels, counts, 3) * class_weights
        return class_totals.sum() - np.square(class_totals).sum() / class_totals.sum()

    def split_gain(counts: np.ndarray, right_mask: np.ndarray) -> float:
        if min(counts[right_mask].sum(), counts[~right_mask].sum()) < config.leaf_rows:
            return 0
        impurity_decrease = (
            weighted_gini(counts)
            - weighted_gini(counts * right_mask)
            - weighted_gini(counts * ~right_mask)
        )
        return impurity_decrease / (counts @ class_weights[labels])

    for (tree, bootstrap_counts, *_), levels in zip(
        roots, growing.grow_trees(df, config, partitions)
    ):
        assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
            (1, 1), abs=0.2
        )
        assert len(levels) == config.depth
        counts_by_node = [bootstrap_counts]
        for depth, level in enumerate(levels):
            sampled_features = growing._sample_split_candidates(
                config, tree, depth, len(counts_by_node)
            )[0]
            assert all(len(set(features)) == 4 for features in sampled_features)
            best_gains = [
                max(
                    split_gain(counts, right_mask)
                    for feature in features
                    for right_mask in right_masks[feature]
                )
                for counts, features in zip(counts_by_node, sampled_features)
            ]
            expected_gains = {
                node: gain for node, gain in enumerate(best_gains) if gain > 1e-12
            }
            assert dict(zip(level.nodes, level.gains)) == pytest.approx(expected_gains)

            selected_splits = zip(level.nodes, level.features, level.bins)
            splits = [
                (counts_by_node[n], right_masks[f][bin_index if f < 3 else 0])
                for n, f, bin_index in selected_splits
            ]
            assert [split_gain(*split) for split in splits] == pytest.approx(
                level.gains
            )
            children = [
                counts * mask
                for counts, right_mask in splits
                for mask in (~right_mask, right_mask)
            ]
            assert [
                list(np.bincount(labels, child, 3)) for child in children
            ] == level.children.tolist()
            counts_by_node = [
                child
                for child in children
                if child.sum() >= 12 and len(set(labels[child > 0])) > 1
            ]


def make_noisy_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "id",
        "array('Low', 'Medium', 'High')[pmod(hash(id), 3)] AS label",
        "string(id % 7) AS ward",
        "double(id % 50) AS hours",
        "1D AS fixed",
    )


@pytest.mark.parametrize("count", [25_000, 100_000])
def test_single_block_input_is_aggregated_in_one_task_per_tree(
    spark, monkeypatch, count
):
    original_best_splits = growing._best_splits

    def checked_best_splits(config, depth, group):
        if len(group[1]) > 1:
            raise ValueError("a tree's nodes were counted in several tasks")
        return original_best_splits(config, depth, group)

    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("too many scans")
    )
    monkeypatch.setattr(growing, "_best_splits", checked_best_splits)
    n_trees = 2 * cores(spark)
    assert (
        fit(
            make_noisy_df(spark, count), TOY_TASK, ForestSpec(n_trees, 2, 3)
        ).model.getNumTrees
        == n_trees
    )


def test_forest_is_independent_of_partitioning_and_core_count(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_SPARK_ML_FOREST_ROWS", 0)
    with training_set(make_noisy_df(spark, 900), TOY_TASK) as training_data:

        def fit_and_collect_nodes(n_cores: int, max_partition_rows: int) -> list[Row]:
            monkeypatch.setattr(growing, "cores", lambda _: n_cores)
            monkeypatch.setattr(fitting, "MAX_PARTITION_ROWS", max_partition_rows)
            return (
                ForestSpec(5, 4, 3)
                .fit(training_data)
                .nodes.sort("treeID", "nodeData.id")
                .collect()
            )

        single_core_nodes = fit_and_collect_nodes(1, 900)
        assert len(single_core_nodes) > 20
        assert (
            fit_and_collect_nodes(7, 450)
            == fit_and_collect_nodes(12, 900)
            == single_core_nodes
        )


def test_sum_by_cell_handles_high_cardinality_categories():
    cell_ids = np.array([0, 5, 5, 7, 2**40, 2**41])
    weights = np.arange(1.0, 7)
    requested_cells = np.array([[4, 5], [2**40, 2**40 + 1]])
    assert growing._sum_by_cell(
        requested_cells, cell_ids, weights, 2**42
    ).tolist() == [[0, 5], [5, 0]]
    assert not growing._sum_by_cell(requested_cells[:0], cell_ids, weights, 2**42).size
