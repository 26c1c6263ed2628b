"""Tests that the positive-unlabelled (PU) classifier detects held-out low-quality text, using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import quality_classifier as classifier
from skyledger.llm.columns import deterministic_uniform
from skyledger.llm.text_features import FEATURE_COUNT, extract_text_features
from tests.llm.corpus import (
    documents,
    create_documents_with_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_values

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.replace(" ", " | "),
    lambda text: "\n".join([text[:60]] * 12),
)


@pytest.mark.parametrize(("junk_every", "max_fit_rows"), [(3, 20_000), (7, 300)])
def test_detects_held_out_low_quality_text_and_estimates_prior(
    spark, junk_every, max_fit_rows
):
    texts = [generate_text(seed, 60 + seed % 200) for seed in range(1500)]
    texts = [
        text if seed % junk_every else TEXT_CORRUPTIONS[seed % 4](text)
        for seed, text in enumerate(texts)
    ]
    features_df = classifier.extract_document_features(documents(spark, *texts))
    unlabelled_df = features_df.filter("doc_id >= 300")
    positive_df = unlabelled_df.filter(f"doc_id % {junk_every} != 0 AND doc_id < 800")
    model = classifier.fit_quality_model(positive_df, unlabelled_df, max_fit_rows)
    scores = collect_rows(
        classifier.score_quality(features_df.filter("doc_id < 300"), model)
    )
    assert (
        np.mean(
            [(score >= 0.5) == bool(doc_id % junk_every) for doc_id, score in scores]
        )
        >= 0.98
    )
    assert model.prior == pytest.approx(1 - 1 / junk_every, abs=0.06)


def test_model_learns_rare_negatives_missed_by_sampling(spark):
    def make_features(rare_ids):
        conditions = [
            "id % 3 = 0",
            f"id IN ({rare_ids})",
            *["false"] * (FEATURE_COUNT - 2),
        ]
        features_sql = ", ".join(f"float({condition})" for condition in conditions)
        return spark.range(3000).selectExpr(
            "id AS doc_id", f"array({features_sql}) AS features"
        )

    # Rare negatives have a dedicated feature, and IDs that hash above the sampling threshold.
    unsampled_df = (
        make_features("id")
        .filter("doc_id % 3 = 1")
        .filter(deterministic_uniform("doc_id", "features") > 0.9)
    )
    corpus_df = make_features(
        ", ".join(map(str, collect_values(unsampled_df, "doc_id")))
    )
    model = classifier.fit_quality_model(
        corpus_df.filter("doc_id % 3 = 2"), corpus_df, max_fit_rows=300
    )
    rare_negative_df = corpus_df.filter("features[1] = 1")
    positive_df = corpus_df.filter("doc_id % 3 = 2")
    assert (
        max(collect_values(classifier.score_quality(rare_negative_df, model), "score"))
        < 0.5
    )
    assert (
        min(collect_values(classifier.score_quality(positive_df, model), "score")) > 0.5
    )


@pytest.mark.parametrize("weight", [-1.0, 3.0])
def test_non_negative_risk_gradient_matches_finite_difference(weight):
    def compute_risk(weight):
        positive_score, unlabelled_score = (
            1 / (1 + np.exp(-feature * weight)) for feature in (1, -2)
        )
        return 0.9 * (1 - positive_score) + max(
            0, unlabelled_score - 0.9 * positive_score
        )

    gradient = classifier.non_negative_risk_gradient(
        np.array([[1.0]]), np.array([[-2.0]]), np.array([weight]), 0.9
    )
    assert gradient == pytest.approx(
        [(compute_risk(weight + 1e-6) - compute_risk(weight - 1e-6)) / 2e-6]
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        generate_text(1, 50),
        None,
        "same\nsame\n",
        "",
        "same",
        "\n\n",
        generate_text(1, 50),
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), FEATURE_COUNT)
        and not batch_features[[1, 3]].any()
    )
    assert np.array_equal(
        batch_features,
        np.vstack(
            [extract_text_features(pa.array([text], pa.string())) for text in texts]
        ),
    )


def test_scores_every_edge_case_row(spark):
    features_df = classifier.extract_document_features(
        with_conflicting_columns(
            create_documents_with_ids(spark, make_edge_case_rows())
        )
    )
    model = classifier.fit_quality_model(features_df.filter("doc_id = 4"), features_df)
    scores = collect_rows(classifier.score_quality(features_df, model))
    assert sorted((doc_id for doc_id, _ in scores), key=str) == sorted(
        (row[0] for row in make_edge_case_rows()), key=str
    )
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[0] == dict(scores)[1]
    )


def test_scores_default_to_half_without_positive_examples(spark):
    features_df, empty_df = (
        classifier.extract_document_features(documents(spark, *texts))
        for texts in (["a b", None], [])
    )
    model = classifier.fit_quality_model(empty_df, features_df)
    assert collect_values(classifier.score_quality(features_df, model), "score") == [
        0.5,
        0.5,
    ]
    assert classifier.score_quality(empty_df, model).isEmpty()
