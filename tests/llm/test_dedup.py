"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tarnflow.llm.dedup import drop_near_duplicates, find_near_duplicate_groups
from tarnflow.llm.minhash import CirculantMinHash, compute_num_bands, iter_shingle_sets
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_prose,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows: list, threshold_pct: int) -> list[tuple]:
    shingle_sets = [get_shingles(text) for _, text, _ in rows]
    groups = list(range(len(rows)))
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            overlap = len(a & b)
            if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                groups = [
                    groups[j] if group == groups[i] else group for group in groups
                ]
    member_ids = [
        [row[0] for row, g in zip(rows, groups) if g == group] for group in groups
    ]
    min_ids = [min(set(members) - {None}, default=None) for members in member_ids]
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def make_edge_case_corpus() -> list:
    """Build exact, near and chained duplicates, shared boilerplate, and a pair at the threshold."""
    base = make_prose("base", 150)
    chain_words = make_prose("chain", 400).split()
    boilerplate = make_prose("legal", 130)
    unique_words = [f"w{n}" for n in range(104)]
    texts = [base] * 150 + [base.upper().replace(" ", "\n ")]
    texts += [replace_random_words(base, n, 1 + n % 4) for n in range(120)]
    texts += [
        replace_random_words(replace_random_words(base, "branch", 3), n, 1)
        for n in range(15)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    texts += [f"{boilerplate} {make_prose(n // 2, 25)} end{n}" for n in range(60)]
    texts += [" ".join(unique_words[:length]) for length in (104, 89, 76)] + [
        "a b",
        "A  B",
        "a b c",
    ]
    return [
        (1000 - index, text, "") for index, text in enumerate(texts)
    ] + EDGE_CASE_DOCS


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for _, text, _ in EDGE_CASE_DOCS] + [
        "a b c d",
        "a b c d e",
        "a " * 9,
        "É é",
    ]
    assert list(map(len, iter_shingle_sets(pa.array(texts), 5))) == [
        len(get_shingles(t)) for t in texts
    ]


def test_minhash_signatures_use_two_permutations_and_estimate_jaccard():
    hasher = CirculantMinHash(1000)
    values = np.arange(1000)
    size = len(hasher.second)
    expected = [
        hasher.second[(hasher.first[values] + k) % size].min() for k in range(1000)
    ]
    assert hasher.signature(values).tolist() == expected
    estimated_jaccard = np.mean(
        hasher.signature(values[:900]) == hasher.signature(values[100:])
    )
    assert estimated_jaccard == pytest.approx(0.8, abs=0.04)
    assert (1 - 0.8**5) ** compute_num_bands(0.8) <= 1e-6 and compute_num_bands(1) == 1


def test_groups_match_brute_force_when_large_buckets_are_split_into_blocks(shuffling):
    rows = make_edge_case_corpus()
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(shuffling, rows)), 85, block_places=8
    )
    assert_same_rows(
        groups_df.select("doc_id", "n_shingles", "component_id"),
        brute_force_dedup(rows, 85),
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (n, replace_random_words(make_prose(n % 5, 200), n, 1), "") for n in range(20)
    ] + EDGE_CASE_DOCS
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "text_key"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert sorted(deduped_df.columns) == sorted(docs_df.columns)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "source"), [*rows[:5], *set(EDGE_CASE_DOCS)]
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
