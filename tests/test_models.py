"""Test fitted models against an exact reference solution and holdout data."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import configured, get_physical_plan, collect_rows, run_reference_sql
from wardlens.models import fitting, flat_forest, newton
from wardlens.models.encoding import FEATURES, fit_encoder
from wardlens.models.fitting import BASELINE, ForestSpec, fit, get_model_spec
from wardlens.models.registry import ModelRegistry
from wardlens.operators.metrics import confusion_counts
from wardlens.plans.modeling import holdout
from wardlens.sources.tables import literal_table
from wardlens.tasks import CLAIM, RISK, Task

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
TOY_SCHEMA = "id bigint, label string, ward string, hours double, fixed double"


@pytest.fixture(scope="module")
def optimum(small_data) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Compute the exact risk coefficients and test probabilities using Newton's method."""
    pdf = pd.DataFrame(run_reference_sql("risk_training_frame", small_data)).set_index(
        "visit_id"
    )
    is_train = pdf.split == "train"
    numeric = pdf[list(RISK.numeric)]
    one_hot = pd.get_dummies(pdf[list(RISK.categorical)], prefix_sep="=", dtype=float)
    scaled = (numeric - numeric[is_train].mean()) / numeric[is_train].std(ddof=0)
    design = scaled.join(one_hot.loc[:, one_hot[is_train].any()]).assign(intercept=1.0)

    x = design[is_train].to_numpy()
    y = pd.get_dummies(pdf.label[is_train], dtype=float)[list(RISK.labels)].to_numpy()
    weight = y @ (len(y) / (3 * y.sum(axis=0)))
    penalty = np.tile(np.where(design.columns == "intercept", 1e-9, 1.0), 3)
    beta = np.zeros((3, x.shape[1]))

    def predict_proba(features: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(features @ beta.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(12):
        p = predict_proba(x)
        gradient = ((p - y).T * weight @ x).ravel() + penalty * beta.ravel()
        hessian = [
            [x.T * (weight * p[:, a] * ((a == b) - p[:, b])) @ x for b in range(3)]
            for a in range(3)
        ]
        beta -= np.linalg.solve(np.block(hessian) + np.diag(penalty), gradient).reshape(
            3, -1
        )
    coefficients = pd.DataFrame(beta, RISK.labels, design.columns).drop(
        columns="intercept"
    )
    return coefficients, pd.DataFrame(
        predict_proba(design[~is_train].to_numpy()), pdf.index[~is_train]
    )


def test_claim_holdout_scoring_uses_one_arrow_udf(spark, small_data):
    scored_df = holdout.claim_forest_predictions(spark, small_data, ForestSpec(2, 2, 1))
    assert len(re.findall(r"\) ArrowEvalPython", get_physical_plan(scored_df))) == 1


def test_forest_importance_ranks_billed_amount_and_rejection_rate_in_top_ten(
    spark, small_data
):
    rows = collect_rows(holdout.claim_forest_importance(spark, small_data))
    scores = [row["importance"] for row in rows]
    assert (
        len(rows) == 40
        and scores == sorted(scores, reverse=True)
        and 0.5 < sum(scores) <= 1
    )
    top_features = {row["encoded_name"] for row in rows[:10]}
    assert {"billed_amount", "provider_prior_rejection_rate"} <= top_features


def test_encoder_imputes_scales_and_ignores_unseen_categories(spark):
    train_values = [("", 1.0), ("a.`b'", 1.0), ("", None), ("", 1.0), ("", 6.0)]
    train_rows = [
        {"ward": ward, "hours": hours, "fixed": -0.1} for ward, hours in train_values
    ]
    encoder = fit_encoder(literal_table(spark, train_rows, TOY_SCHEMA), TOY_TASK)
    test_rows = [{"ward": "new", "hours": None, "fixed": 0.9}, train_rows[-1]]
    encoded_df = encoder.pipeline.transform(literal_table(spark, test_rows, TOY_SCHEMA))
    vectors = [
        row[0]
        for row in encoded_df.select(vector_to_array(encoded_df[FEATURES])).collect()
    ]
    assert encoder.names == ("hours", "fixed", "ward=", "ward=a.`b'")
    assert np.allclose(vectors, [[-0.5, 1, 0, 0], [2, 0, 1, 0]])


def test_string_indexer_is_fitted_on_distinct_values(spark, monkeypatch):
    row_counts, original_fit = [], StringIndexer.fit

    def spy_fit(indexer, df):
        row_counts.append(df.count())
        return original_fit(indexer, df)

    monkeypatch.setattr(StringIndexer, "fit", spy_fit)
    encoder = fit_encoder(
        make_toy_df(spark, 500, "'Low'", "string(nullif(id % 3, 1))"), TOY_TASK
    )
    assert (encoder.names, row_counts) == (("hours", "fixed", "ward=0", "ward=2"), [2])


def test_scaling_stats_for_many_features_use_whole_stage_codegen(
    spark, monkeypatch, capsys
):
    exprs = [
        f"double(id * {n}) AS {name}" for n, name in enumerate(CLAIM.numeric, start=1)
    ]
    df = spark.range(3).selectExpr(
        *exprs, *(f"'a' AS {name}" for name in CLAIM.categorical)
    )
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df), "collect", lambda self: self.explain() or original_collect(self)
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        scalings = fit_encoder(df, CLAIM).scalings
    agg_nodes = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "partial_stddev" in line
    ]
    assert agg_nodes and all("*(" in node for node in agg_nodes)
    assert tuple(scalings) == CLAIM.numeric
    for n, scaling in enumerate(scalings.values(), start=1):
        assert (scaling.center, scaling.scale) == pytest.approx(
            (n, n * np.std([0, 1, 2]))
        )


def test_rotation_does_not_change_the_logistic_model(spark, monkeypatch):
    rows = [
        {
            "id": n,
            "label": RISK.labels[n * n % 7 % 3],
            "ward": "abc"[n % 3],
            "hours": n % 7,
        }
        for n in range(90)
    ]
    df = literal_table(spark, rows, TOY_SCHEMA)
    rotated = fit(df, TOY_TASK, BASELINE)
    monkeypatch.setattr(fitting, "MAX_ROTATED_INPUTS", 0)
    unrotated = fit(df, TOY_TASK, BASELINE)
    assert len(unrotated.pipeline.stages) == len(rotated.pipeline.stages)
    assert unrotated.coefficients() != rotated.coefficients()
    for label, coefficients in unrotated.coefficients().items():
        assert rotated.coefficients()[label] == pytest.approx(coefficients, abs=1e-4)


@pytest.mark.parametrize("recipe", [BASELINE, ForestSpec(5, 3, 1)])
def test_save_and_load_preserves_predictions_with_unseen_label(spark, tmp_path, recipe):
    rows = [
        {
            "id": n,
            "label": RISK.labels[n % 2],
            "ward": "ab"[n % 2],
            "hours": n % 2,
            "fixed": 1,
        }
        for n in range(40)
    ]
    df = literal_table(spark, rows, TOY_SCHEMA)
    registry = ModelRegistry(spark, str(tmp_path))
    fitted = registry.save(fit(df, TOY_TASK, recipe))
    loaded = registry.load(TOY_TASK.name, fitted.version)

    predictions = collect_rows(loaded.predict(df))
    assert predictions == collect_rows(fitted.predict(df))
    assert all(
        r["prediction"] == r["label"] and len(r["probabilities"]) == 3
        for r in predictions
    )
    assert (loaded.task, get_model_spec(loaded)) == (TOY_TASK, recipe)
    assert registry.selected_version(TOY_TASK.name) is None

    scored_df = loaded.predict(df).withColumn("model_name", F.lit(TOY_TASK.name))
    confusion_plan = get_physical_plan(confusion_counts(scored_df, ["model_name"]))
    assert confusion_plan.count("UDF(") == get_physical_plan(scored_df).count("UDF(")


def make_toy_df(spark, count: int, label_expr: str, ward_expr: str = "'common'"):
    df = spark.range(count).selectExpr(
        "id", label_expr, ward_expr, "double(hash(id) % 50)", "1D"
    )
    return df.toDF("id", "label", "ward", "hours", "fixed")


def test_logistic_fit_does_not_cache_training_data(spark):
    def get_cached_rdd_ids() -> set[int]:
        return {info.id() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    df = make_toy_df(
        spark, 3_000, "if(id % 3 = 0, 'High', 'Low')", "string(nullif(id % 6, 5))"
    )
    cached_before = get_cached_rdd_ids()
    with fitting.training_set(df, TOY_TASK) as data:
        classifier = BASELINE.fit(data)
        assert get_cached_rdd_ids() <= cached_before
    assert classifier.predict(df).where("prediction != label").isEmpty()


def test_low_cardinality_features_share_bincount_calls(monkeypatch):
    rng = np.random.default_rng(0)
    sizes = [2, 20, 15, 100, 5]
    num_rows = 500
    numeric = rng.normal(size=(20, num_rows))
    indexes = [rng.integers(size + 1, size=num_rows) for size in sizes]
    one_hot = [np.arange(size)[:, None] == index for size, index in zip(sizes, indexes)]
    x = np.vstack([np.ones(num_rows), numeric, *one_hot])
    label = rng.integers(3, size=num_rows)
    weight = rng.random(num_rows)
    calls, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or original_bincount(*args)
    )

    gradient = np.zeros((3, len(x)))
    products = np.zeros((3, len(x), len(x)))
    columns = [*numeric, *indexes, label, weight]
    newton._accumulate_batch(
        columns, sizes, gradient.copy(), np.zeros(1), gradient, products
    )
    assert np.allclose(gradient, (1 / 3 - np.eye(3)[:, label]) * weight @ x.T)
    assert np.allclose(np.triu(products), np.triu(x * weight / 9 @ x.T))
    assert len(calls) == 2 * (3 + 3 * 21) + 3 * 10


def test_logistic_solver_input_has_no_udf(spark, monkeypatch):
    plans = []

    def spy_minimize_log_loss(train_df, *args):
        plans.append(get_physical_plan(train_df))
        return newton.minimize_log_loss(train_df, *args)

    monkeypatch.setattr(fitting, "minimize_log_loss", spy_minimize_log_loss)
    ward_expr = "elt(1 + int(id) % 4, 'a=b', 'a', '', null)"
    df = make_toy_df(spark, 400, "if(id % 4 = 0, 'High', 'Low')", ward_expr)
    assert (
        fit(df, TOY_TASK, BASELINE).predict(df).where("prediction != label").isEmpty()
    )
    assert "UDF(" not in plans[0]


def test_default_forest_hyperparameters_and_seed(spark):
    assert fitting.FOREST_CANDIDATES == (
        ForestSpec(120, 10, 5),
        ForestSpec(160, 14, 3),
        ForestSpec(200, 20, 5),
    )
    classifier = fit(make_toy_df(spark, 20, "'Low'"), TOY_TASK, fitting.STANDARD_FOREST)
    assert (get_model_spec(classifier), classifier.model.getSeed()) == (
        ForestSpec(160, 14, 3),
        42,
    )


def test_saved_forest_batch_scoring_matches_spark_ml(spark, tmp_path):
    label_expr = (
        "elt(1 + pmod(int(id) % 9 + hash(id, 1) % 2, 3), 'Low', 'Medium', 'High')"
    )
    df = make_toy_df(spark, 2_000, label_expr, "string(nullif(id % 9, 8))")
    fitted = fit(df.where("id % 9 != 4"), TOY_TASK, ForestSpec(7, 8, 2))
    registry = ModelRegistry(spark, str(tmp_path))
    scored_df = registry.load(TOY_TASK.name, registry.save(fitted).version).predict(df)
    assert len(re.findall(r"\) ArrowEvalPython", get_physical_plan(scored_df))) == 1
    assert collect_rows(scored_df) == collect_rows(fitted.predict(df))


def test_saved_forest_works_without_loading_jvm_model(spark, tmp_path, monkeypatch):
    df = make_toy_df(
        spark, 500, "if(hash(id, 1) % 3 = 0, 'High', 'Low')", "string(id % 9)"
    )
    registry = ModelRegistry(spark, str(tmp_path))
    saved = registry.save(fit(df, TOY_TASK, ForestSpec(5, 4, 2)))
    for model_cls in (PipelineModel, RandomForestClassificationModel):
        monkeypatch.setattr(
            model_cls, "load", lambda _: pytest.fail("the trees are built")
        )
    loaded = registry.load(TOY_TASK.name, saved.version)
    assert collect_rows(loaded.predict(df)) == collect_rows(saved.predict(df))
    expected = saved.model.featureImportances.toArray()
    assert loaded.model.featureImportances.toArray() == pytest.approx(
        expected, abs=1e-12
    )


def test_flat_forest_deduplicates_splits_and_is_chunk_size_invariant(
    spark, tmp_path, monkeypatch
):
    df = make_toy_df(
        spark, 2_000, "if(hash(id, 1) % 3 = 0, 'High', 'Low')", "string(id % 9)"
    )
    nodes_df = (
        ModelRegistry(spark, str(tmp_path))
        .save(fit(df, TOY_TASK, ForestSpec(7, 8, 2)))
        .nodes
    )
    values = np.stack([np.linspace(-2, 2, 2_500), np.arange(2_500) % 10])
    splits, *arrays = flat_forest._flatten_forest(nodes_df, 2, [9])
    assert len(set(splits)) == len(splits) < nodes_df.count() / 4

    unchunked = flat_forest._sum_tree_probabilities(
        values[[0, 0, 1]], 8, splits, *arrays
    )
    monkeypatch.setattr(flat_forest, "SLAB_OUTCOMES", 0)
    chunked = flat_forest._sum_tree_probabilities(
        values[[0, 0, 1]], 8, *flat_forest._flatten_forest(nodes_df, 2, [9])
    )
    assert np.array_equal(chunked, unchunked) and np.allclose(unchunked.sum(axis=1), 7)


def test_forest_is_deterministic_across_parallelism_settings(spark, monkeypatch):
    df = make_toy_df(
        spark, 13_000, "if(hash(id, 1) % 3 = 0, 'High', 'Low')", "string(id % 9)"
    )

    def fit_and_predict(cores: int, partitions: int) -> list[dict]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with configured(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            classifier = fit(df.repartition(partitions), TOY_TASK, ForestSpec(8, 5, 3))
        return collect_rows(classifier.predict(df.where("id < 300")))

    assert fit_and_predict(cores=2, partitions=1) == fit_and_predict(
        cores=16, partitions=11
    )


def test_forest_splits_on_rare_categories_in_large_dataset(spark):
    label_expr = "if(id < 60, 'High', 'Low')"
    ward_expr = "if(id < 60, string(id % 10), '')"
    df = make_toy_df(spark, 150_000, label_expr, ward_expr)
    classifier = fit(
        df.withColumn("hours", F.lit(1.0)), TOY_TASK, ForestSpec(10, 12, 3)
    )
    used = {
        r["encoded_name"]
        for r in collect_rows(classifier.importances(spark))
        if r["importance"]
    }
    assert len(used & {f"ward={n}" for n in range(10)}) >= 9


def test_downsampling_preserves_minority_class_and_recomputes_weights(spark):
    df = make_toy_df(
        spark, 9_000, "if(id < 100, 'High', if(id < 3000, 'Medium', 'Low'))"
    )
    with fitting.training_set(df, TOY_TASK) as data, data.at_most(2_100) as sampled:
        low, medium, high = sampled.label_sizes
        weights = [
            row[1] for row in sampled.rows.groupBy("_label").sum("_weight").collect()
        ]
        assert (low, medium) == pytest.approx((1_000, 1_000), rel=0.1) and high == 100
        assert weights == pytest.approx([sampled.row_count / 3] * 3)
        assert (
            ForestSpec(2, 2, 1, max_rows=2_100).fit(data).predict(df).count() == 9_000
        )
