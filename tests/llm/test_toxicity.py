"""Tests for the toxicity scorer on held-out text, using synthetic toxic examples."""

import numpy as np
import pyarrow as pa
import pytest

from tarnflow.llm.corpus import get_labelled_texts
from tarnflow.llm.lexicon import NUM_FOLDS, Lexicon, normalize_words
from tarnflow.llm.toxicity import dense_features, fit_toxicity
from tests.llm.texts import (
    INSULTS,
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, get_executed_plan, collect_tuples

EXAMPLE_SCHEMA = "text string, label int"


def make_toxic_text(seed: object) -> str:
    return replace_random_words(make_prose(seed), seed, 3, INSULTS)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_toxic_text(n), 1) if n % 6 == 0 else (make_prose(n), 0)
        for n in range(600)
    ]
    return fit_toxicity(
        frame(spark, [*rows, (None, 0), ("unlabelled", None)], EXAMPLE_SCHEMA)
    )


def test_normalizes_obfuscated_words():
    normalized, is_obfuscated = normalize_words(
        pa.array(["Dunce!", "dunc3", "d.u.n.c.e", "duuuunce", "2024"])
    )
    assert normalized.to_pylist() == ["dunce"] * 4 + ["2024"]
    assert is_obfuscated.tolist() == [False, True, True, True, False]


def test_features_do_not_cross_document_boundaries():
    lexicon = Lexicon(["oaf"], np.full((1, NUM_FOLDS + 1), 9.0))
    texts = pa.array(["fine you", "oaf a b c d e f g YOU 0af!", "", "oaf"])
    features = dense_features(texts, np.zeros(4, int), lexicon)
    assert features["hits_6"].tolist() == [0, 2, 0, 1]
    assert features["density_6"].tolist() == [0, 0.2, 0, 1]
    assert features["hits_near_second_person"].tolist() == [0, 1, 0, 0]
    assert features["obfuscated_hits"].tolist() == [0, 1, 0, 0]


def test_classifies_unseen_documents_including_obfuscated_and_long_text(spark, model):
    assert set(INSULTS) <= set(model.lexicon.terms)
    toxic_texts = [make_toxic_text(("new", n)) for n in range(40)]
    toxic_texts += [
        make_toxic_text("leet").replace("o", "0"),
        f"{make_prose('long', 30_000)} {make_toxic_text('tail')}",
    ]
    clean_texts = [make_prose(("new", n), 5 + 9 * n) for n in range(100)]
    rows = [(int(text in toxic_texts), text, "") for text in toxic_texts + clean_texts]
    scored_df = model.score(make_documents_df(spark, rows))
    assert all(
        (score >= 0.7) == label
        for label, score in collect_tuples(scored_df.select("doc_id", "score"))
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_scores_and_preserves_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCS, (1, make_toxic_text(1), "a")]),
        "score",
    )
    filtered_df = model.keep_clean(docs_df, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text", "source"), EDGE_CASE_DOCS)
    assert_conflicting_columns_preserved(model.score(docs_df))
    assert model.score(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(("rows", "score"), [([], 0.0), ([("a", 1), ("b", 1)], 1.0)])
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, rows, score):
    scored_df = fit_toxicity(frame(spark, rows, EXAMPLE_SCHEMA)).score(
        make_documents_df(spark, EDGE_CASE_DOCS[:4])
    )
    assert set(collect_tuples(scored_df.select("score"))) == {(score,)}


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs_df = make_documents_df(spark, [(n, str(n), "") for n in range(300)])
    rows = [(n % 300, n % 2) for n in range(600)] + [(None, 1), (5, None)]
    labels_df = frame(spark, rows, "doc_id bigint, toxic int")
    sample_df = get_labelled_texts(docs_df, labels_df, "toxic", max_labels=50)
    assert sample_df.count() == 50
    assert_same_rows(
        sample_df,
        get_labelled_texts(docs_df, labels_df.repartition(3), "toxic", max_labels=50),
    )
