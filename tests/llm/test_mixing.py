"""Test mixing targets against exact fractions and verify the guarantees of pivotal rounding."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tarnflow.llm.mixing import assign_cyclic_weights, mix, plan_mix, settle_in_pairs
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples

SOURCE_WEIGHTS = {"": 1, "a": 2, "b": 3, "hot": 1, "é": 2, None: 3}
ROWS = [
    (n, make_prose(n, 1 + n % 150), "é" if n % 4 == 0 else "hot") for n in range(800)
] + EDGE_CASE_DOCS


def compute_exact_targets(sizes: dict) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        per_weight = Fraction(
            remaining,
            sum(SOURCE_WEIGHTS[source] for source in sizes if source not in capped),
        )
        targets = {
            s: 3 * sizes[s] if s in capped else SOURCE_WEIGHTS[s] * per_weight
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def weights(spark):
    return frame(spark, list(SOURCE_WEIGHTS.items()), "source string, weight int")


@pytest.fixture(scope="module")
def plan(spark, weights):
    return plan_mix(
        with_conflicting_columns(make_documents_df(spark, ROWS), "size"),
        weights,
        fan_in=10,
    ).collect()


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    weights_df = assign_cyclic_weights(make_documents_df(spark, ROWS), (1, 2, 3))
    assert dict(collect_tuples(weights_df)) == SOURCE_WEIGHTS


def test_pivotal_rounding_preserves_total_and_expected_values():
    rng = random.Random(0)
    masses = [9.0, 1.0, 4.0, 4.0, 2.0]
    means = Counter()
    for _ in range(4000):
        entries = [
            {
                "id": n,
                "mass": mass,
                "held": 0.3 * mass,
                "draw": rng.random(),
                "open": True,
            }
            for n, mass in enumerate(masses)
        ]
        *rounded, residual = settle_in_pairs(iter(entries))
        assert residual["open"] and all(
            entry["held"] in (0, entry["mass"]) for entry in rounded
        )
        assert sum(entry["held"] for entry in (*rounded, residual)) == pytest.approx(
            0.3 * sum(masses)
        )
        means.update(
            {
                entry["id"]: entry["held"] / entry["mass"] / 4000
                for entry in (*rounded, residual)
            }
        )
    assert list(means.values()) == pytest.approx([0.3] * 5, abs=0.025)


def test_each_source_is_within_half_a_document_of_its_target(plan):
    assert len(plan) == len(ROWS)
    assert all(row.size == len((row.text or "").encode().split()) for row in plan)
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in SOURCE_WEIGHTS
    }
    for source, target in compute_exact_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in plan
    )


def test_mix_matches_plan_regardless_of_input_partitioning(spark, weights, plan):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS[::-1]).repartition(3), "copies"
    )
    mixed_df = mix(docs_df, weights, fan_in=10)
    assert mixed_df.columns == docs_df.columns
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert_same_rows(mixed_df.select("doc_id", "source"), expected)
    assert_conflicting_columns_preserved(mixed_df)


def test_mix_is_empty_without_documents_or_weights(spark):
    empty_docs_df = make_documents_df(spark, [])
    empty_weights_df = assign_cyclic_weights(empty_docs_df, (1,))
    assert mix(empty_docs_df, empty_weights_df).isEmpty()
    assert mix(make_documents_df(spark, ROWS[:2]), empty_weights_df).isEmpty()
