"""Validate top-k vector search against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tarnflow.llm.search import BlockIndex, quantize, top_k
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_same_rows, frame, get_executed_plan

VECTOR_SCHEMA = "vec_id bigint, terms array<bigint>"
INT64_MAX = 2**63 - 1


def brute_force_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scores = (
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        top_matches = sorted(
            (-max(-INT64_MAX, min(score, INT64_MAX)), vec_id)
            for score, vec_id in scores
        )[:k]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, start=1)
        ]
    return expected


def test_tiled_search_is_exact_with_ties_and_skew(spark):
    rng = random.Random(0)
    rows = [
        (n, [2, -1, 0, 1] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(4)])
        for n in range(-400, 800)
    ]
    rows += [(901, [9]), (901, [9]), (1000, []), (1040, [0, 0, 0, 0, 5])]
    vectors_df = with_conflicting_columns(
        frame(spark, [*rows, (None, [1]), (80_000, None)], VECTOR_SCHEMA), "score"
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 40 = 0"),
        vectors_df,
        7,
        segment_rows=400,
        batch_rows=20,
    )
    assert_same_rows(
        result_df, brute_force_top_k([row for row in rows if row[0] % 40 == 0], rows, 7)
    )
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


@pytest.mark.parametrize("size", [2**29, 2**62])
def test_search_is_exact_with_large_components_and_fewer_than_k_candidates(spark, size):
    rows = [(1, [size + 1, 1]), (2, [size + 1, 2]), (3, [size + 1, 3]), (4, [-1, 0])]
    vectors_df = frame(spark, rows, VECTOR_SCHEMA)
    assert_same_rows(
        top_k(vectors_df, vectors_df, 20), brute_force_top_k(rows, rows, 20)
    )


def test_prunes_blocks_with_low_upper_bound():
    noise = np.random.default_rng(0).integers(3, size=(4096, 16))
    vectors = 50 * np.repeat(np.eye(16), 256, axis=0) + noise
    index = BlockIndex(np.arange(4096), vectors)
    _, _, scores = index.search(np.array([-1]), vectors[:1], 10)
    assert scores.tolist() == sorted(vectors @ vectors[0], reverse=True)[:10]
    assert index.blocks_scored <= 256 / 32


@pytest.mark.parametrize("every", [1, 3])
def test_avoids_ranking_all_duplicate_vectors(every):
    vectors = np.random.default_rng(0).integers(-3, 4, size=(6000, 8))
    vectors[::every] = 5
    index = BlockIndex(np.arange(6000), vectors)
    _, ids, _ = index.search(np.array([0]), vectors[:1], 10)
    assert ids.tolist() == [every * n for n in range(1, 11)]
    assert index.rows_ranked < 200


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [None, [None], [math.nan], [1.0, -math.inf]]
    rows = [
        (1, [0.5, -0.001]),
        (None, [1.0]),
        *((2, vector) for vector in invalid_vectors),
    ]
    vectors_df = quantize(
        frame(spark, rows, "vec_id bigint, embedding array<float>"), 64
    )
    assert_same_rows(vectors_df, [(1, [32, -1])])
    empty_df = vectors_df.filter(lit(False))
    assert (
        top_k(vectors_df, empty_df, 3).isEmpty()
        and top_k(empty_df, vectors_df, 3).isEmpty()
    )
