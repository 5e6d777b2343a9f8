"""Tests for the weakly supervised quality classifier, using known accuracies and held-out labels."""

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, generate_prose, count_by_columns
from tests.support import collect_by_key, collect_rows, read_table_rows
from wardlens.llm.label_model import fit_label_model
from wardlens.llm.logistic import SparseRows, fit_logistic_regression, sigmoid
from wardlens.llm.quality import drop_low_quality, score_quality, train_quality_model
from wardlens.llm.queries import document_quality
from wardlens.llm.rows import read_corpus_table


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return train_quality_model(read_corpus_table(spark, medium_data, "documents"))


def test_expectation_maximisation_recovers_known_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.55, 0.99])
    accuracy_on_bad = np.array([0.6, 0.9, 0.7, 0.5, 0.4])
    true_labels = np.where(rng.random((200_000, 1)) < 0.75, 1, -1)
    is_correct = rng.random((len(true_labels), 5)) < np.where(
        true_labels == 1, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )

    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.75, abs=0.01)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.015)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).random((300, 3))
    true_weights = np.array([2.0, -3.0, 0.5])
    blocks = [
        SparseRows(
            sigmoid(chunk @ true_weights + 1),
            np.full(100, 3),
            np.arange(300) % 3,
            chunk.ravel(),
        )
        for chunk in np.split(features, 3)
    ]
    fitted_weights = fit_logistic_regression(blocks, width=3, offset=1, penalty=1e-9)
    assert fitted_weights == pytest.approx(true_weights, abs=1e-3)


def test_predictions_agree_with_held_out_labels(spark, medium_data):
    predictions = collect_by_key(document_quality(spark, medium_data), "doc_id")
    labels = read_table_rows(medium_data, "labels")
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        keep_flags = [
            predictions[row["doc_id"]]["keep"]
            for row in labels
            if row["quality"] == quality
        ]
        assert keep_flags.count(bool(quality)) >= min_recall * len(keep_flags)


def test_training_on_capped_sample_is_independent_of_partitioning(
    spark, medium_data, model
):
    docs_df = read_corpus_table(spark, medium_data, "documents")
    repartitioned_dfs = docs_df.repartition(1), docs_df.repartition(5)
    first_model, second_model = (
        train_quality_model(df, max_training_docs=300) for df in repartitioned_dfs
    )
    assert np.array_equal(first_model.weights, second_model.weights)
    assert np.count_nonzero(first_model.weights) < np.count_nonzero(model.weights)
    assert first_model.label_model.good_share == model.label_model.good_share


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    # Synthetic spam, including a long text that only turns into spam after a clean prefix.
    spam_texts = [
        "BUY!! NOW!! " * 40,
        "again " * 80,
        generate_prose(5_000, 1) + " $$$ ###" * 100_000,
    ]
    rows = [
        (1, generate_prose(80, 0)),
        (1, generate_prose(80, 0)),
        (None, generate_prose(150_000, 2)),
        (2, "Thank you."),
    ]
    docs_df = make_documents_df(
        spark, [*rows, *enumerate([*spam_texts, None, "", " \n"], start=10)]
    )

    scores = collect_rows(score_quality(docs_df, model))
    assert [row["keep"] for row in scores if (row["doc_id"] or 0) < 10] == [True] * 4
    assert [row["quality_score"] for row in scores if (row["doc_id"] or 0) > 12] == [
        0.0
    ] * 3
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert count_by_columns(filtered_df, "doc_id") == {(1,): 2, (None,): 1, (2,): 1}
    assert drop_low_quality(docs_df, model, threshold=0.0).count() == docs_df.count()


@pytest.mark.parametrize("texts", [[], [None, ""], [generate_prose(50, 0)]])
def test_training_handles_empty_or_minimal_input(spark, texts):
    prediction_counts = count_by_columns(
        score_quality(make_documents_df(spark, enumerate(texts))), "doc_id", "keep"
    )
    assert set(prediction_counts) == {
        (doc_id, bool(text)) for doc_id, text in enumerate(texts)
    }
