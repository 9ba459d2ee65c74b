"""Test bottom-k sketch estimates against exact values from the full shingle sets."""

import pytest
from pyspark.sql.functions import col, length

from tarnflow.llm import fingerprints
from tarnflow.llm.fingerprints import build_sketch, with_fingerprints
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_prose,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, get_executed_plan, collect_tuples

PAIR_SCHEMA = "a string, b string"


@pytest.mark.parametrize(("n_words", "error"), [(60, 1e-12), (3000, 0.15)])
def test_estimates_are_exact_for_short_texts_and_close_for_long_ones(
    spark, n_words, error
):
    text = make_prose(1, n_words)
    candidates = [
        text,
        make_prose(2, n_words),
        replace_random_words(text, 3, n_words // 20),
        text[: len(text) // 2],
    ]
    pairs_df = frame(
        spark, [(candidate, text) for candidate in candidates], PAIR_SCHEMA
    )
    sketch_a, sketch_b = col("part"), col("whole")
    estimates_df = pairs_df.withColumns(
        {"part": build_sketch("a"), "whole": build_sketch("b")}
    ).select(
        "a",
        fingerprints.estimate_jaccard(sketch_a, sketch_b),
        fingerprints.estimate_containment(sketch_a, sketch_b),
        fingerprints.estimate_distinct_shingles(sketch_a),
    )
    for candidate, jaccard, containment, distinct_count in collect_tuples(estimates_df):
        a, b = get_shingles(candidate), get_shingles(text)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=error)
        assert containment == pytest.approx(len(a & b) / len(a), abs=error)
        assert distinct_count == pytest.approx(len(a), rel=2 * error)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = make_prose(4, 2000).split()
    chunks = [
        ("book", " ".join(words[start : start + 504])) for start in range(0, 2000, 500)
    ]
    texts_df = frame(
        spark, [*chunks, (None, " ".join(words)), ("blank", None)], PAIR_SCHEMA
    )
    merged = dict(
        collect_tuples(
            fingerprints.merge_sketches_by_key(
                texts_df.withColumn("sketch", build_sketch("b")), ["a"]
            )
        )
    )
    assert merged["book"] == merged[None] and len(merged["book"]) == 128
    assert merged["blank"] == []


def test_fingerprints_round_trip_for_edge_cases(spark):
    fingerprints_df = with_fingerprints(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCS), "sketch")
    )
    decoded_sketch = fingerprints.from_fingerprint("fingerprint")
    checks_df = fingerprints_df.select(
        length("fingerprint"),
        decoded_sketch == col("sketch"),
        fingerprints.estimate_jaccard("sketch", "sketch"),
    )
    expected = [
        (16 * min(len(get_shingles(text)), 128), True, 1.0)
        for _, text, _ in EDGE_CASE_DOCS
    ]
    assert_same_rows(checks_df, expected)
    assert_conflicting_columns_preserved(fingerprints_df)
    assert "Exchange" not in get_executed_plan(
        fingerprints_df
    ) and "Python" not in get_executed_plan(fingerprints_df)
    assert with_fingerprints(make_documents_df(spark, [])).isEmpty()
