"""Test GRU gradients against finite differences and language identification on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from accountloom.llm import jobs
from accountloom.llm.gru import (
    PADDING,
    Network,
    compute_gradient,
    predict_label_probabilities,
)
from accountloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from accountloom.sources.raw import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    collect_by_doc_id,
    documents,
)
from tests.support import to_multiset, read_rows


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_language_model(
        add_duplicates_and_conflicting_columns(
            read_table(spark, small_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def prose(small_dir):
    """Return the longest sample text for each language."""
    rows = sorted(read_rows(small_dir, "documents"), key=lambda row: len(row["text"]))
    return {row["lang"]: row["text"] for row in rows}


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(5 * weights.astype(float) for weights in Network.random(3, 2, rng))
    )
    segments = np.array([[1, 2, 1, 7, 2], [2, 7, 7, PADDING, PADDING]])
    labels = np.array([0, 1])

    def compute_loss(perturbed_network):
        true_label_probs = predict_label_probabilities(perturbed_network, segments)[
            :, labels, [0, 1]
        ]
        return -np.log(true_label_probs[segments.T != PADDING]).mean()

    for name, gradient in compute_gradient(network, segments, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    rows = collect_by_doc_id(jobs.language_predictions(spark, medium_dir))
    is_correct = [
        row.lang_pred == true_labels[doc_id]
        for doc_id, row in rows.items()
        if row.held_out
    ]
    assert rows.keys() == true_labels.keys() and len(is_correct) > 200
    assert np.mean(is_correct) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_prediction_reflects_entire_text(model, prose):
    mixed_text = prose["de"][:3000] + prose["fr"][:3000] * 400
    probabilities = dict(
        zip(model.languages, model.probabilities(pa.array([mixed_text]))[0])
    )
    assert probabilities["fr"] > 0.9 and probabilities["de"] > 0.001


def test_handles_edge_cases_and_duplicate_rows(spark, model):
    docs_df = add_duplicates_and_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    rows = identify_languages(docs_df, model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_filter_drops_low_score_rows_and_preserves_others(spark, model, prose):
    multilingual_text = " ".join(text[:1500] for text in prose.values())
    docs_df = add_duplicates_and_conflicting_columns(
        documents(spark, [prose["en"], prose["es"], None, "12 + 3", multilingual_text])
    )
    assert to_multiset(filter_by_language_score(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id < 2")
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, ["some text"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert (
        identify_languages(docs_df, fit_language_model(docs_df)).first().lang_pred
        == "und"
    )
