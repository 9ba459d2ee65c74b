"""Tests for the positive-unlabelled (PU) quality classifier, using synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from tarnflow.llm.quality import (
    fit_quality,
    risk_gradient,
    materialize_styles,
    compute_style_features,
)
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_low_quality_text,
    make_prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_tuples


def make_mixed_quality_docs(start: int, n_docs: int) -> list:
    """Generate rows that are 70% high quality, with the quality label stored in `doc_id`."""
    labelled_seeds = [(n % 10 < 7, n) for n in range(start, start + n_docs)]
    return [
        (
            int(is_good),
            make_prose(n, 40 + n % 90) if is_good else make_low_quality_text(n),
            "",
        )
        for is_good, n in labelled_seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    trusted_df = make_documents_df(
        spark, [row for row in make_mixed_quality_docs(5000, 700) if row[0]]
    )
    return fit_quality(
        trusted_df,
        materialize_styles(
            make_documents_df(spark, make_mixed_quality_docs(0, 1500) + EDGE_CASE_DOCS)
        ),
    )


def test_estimates_class_prior_without_negative_labels(model):
    assert model.prior == pytest.approx(0.7, abs=0.06)


def test_classifies_unseen_documents(spark, model):
    scored_df = model.score(
        make_documents_df(spark, make_mixed_quality_docs(9000, 300))
    )
    assert all(
        (score >= 0.3) == label
        for label, score in collect_tuples(scored_df.select("doc_id", "score"))
    )
    assert "Exchange" not in get_executed_plan(scored_df)


@pytest.mark.parametrize("prior", [0.2, 0.99])
def test_non_negative_risk_gradient_matches_finite_differences(prior):
    rng = np.random.default_rng(0)
    positive = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.ones(3)

    def compute_risk_terms(w: np.ndarray) -> tuple[float, float]:
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-features @ w)))
            for features in (positive, unlabelled)
        )
        return prior * (1 - positive_mean), unlabelled_mean - prior * positive_mean

    is_overfitted = compute_risk_terms(weights)[1] < 0
    assert is_overfitted == (prior > 0.9)

    def objective(w: np.ndarray) -> float:
        return (
            -compute_risk_terms(w)[1] if is_overfitted else sum(compute_risk_terms(w))
        )

    numerical_gradient = [
        (objective(weights + 1e-6 * axis) - objective(weights)) / 1e-6
        for axis in np.eye(3)
    ]
    assert risk_gradient(weights, positive, unlabelled, prior) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_style_features_are_independent_of_batching():
    texts = [text or "" for _, text, _ in EDGE_CASE_DOCS] + [
        make_low_quality_text(1),
        make_low_quality_text(1),
    ]
    batched = np.column_stack([*compute_style_features(pa.array(texts)).values()])
    unbatched = [
        np.hstack([*compute_style_features(pa.array([text])).values()])
        for text in texts
    ]
    assert (
        np.array_equal(batched, unbatched) and 0 <= batched.min() <= batched.max() <= 1
    )


def test_scores_edge_case_rows_and_rejects_blank_text(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS), "score"
    )
    scores = collect_tuples(model.score(docs_df).select("doc_id", "score"))
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (-1, -2, -3)] == [0, 0, 0]
    filtered_df = model.keep_good(docs_df, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(filtered_df)


def test_non_blank_text_gets_neutral_score_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality(empty_df, materialize_styles(empty_df))
    assert model.score(empty_df).isEmpty()
    scored_df = model.score(make_documents_df(spark, EDGE_CASE_DOCS[2:4]))
    assert sorted(collect_tuples(scored_df.select("score"))) == [(0,), (0.5,)]
