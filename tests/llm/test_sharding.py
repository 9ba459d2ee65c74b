"""Tests for shard balancing, assignment stability and row numbering."""

from collections import Counter, defaultdict

import pytest

from tarnflow.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance,
    with_positions,
    write_shards,
)
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

HOT_KEY_TEXT = make_prose("hot", 20)
ROWS = [
    (n, HOT_KEY_TEXT if n % 3 == 0 else make_prose(n // 2, n % 40), "")
    for n in range(4500)
]


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "map"))


def compute_skew_ratio(assigned_df) -> float:
    shard_bytes = Counter()
    for shard, text in collect_tuples(assigned_df.select("shard", "text")):
        shard_bytes[shard] += len((text or "").encode()) + 1
    return max(shard_bytes.values()) / min(shard_bytes.values())


def test_balances_shards_by_bytes_and_splits_only_hot_key(spark, store):
    docs_df = make_documents_df(spark, ROWS)
    assigned_df = assign_shards(docs_df, rebalance(docs_df, store, 16))
    assert compute_skew_ratio(assigned_df) < 1.02
    shards_by_text = defaultdict(set)
    for shard, text in collect_tuples(assigned_df.select("shard", "text")):
        shards_by_text[text].add(shard)
    assert shards_by_text.pop(HOT_KEY_TEXT) == set(range(16)) and set(
        map(len, shards_by_text.values())
    ) == {1}
    assert "Exchange" not in get_executed_plan(
        assigned_df
    ) and "Python" not in get_executed_plan(assigned_df)


def test_adding_shard_moves_few_slots_and_retains_previous_version(
    spark, store, tmp_path
):
    docs_df = make_documents_df(spark, ROWS)
    initial_map = rebalance(docs_df, store, 8)
    assert rebalance(docs_df, store, 8) == initial_map and store.versions() == [1]
    (tmp_path / "map" / "version=2").mkdir()

    expanded_map = rebalance(docs_df, store, 9)
    reassignments = [
        new for old, new in zip(initial_map.shards, expanded_map.shards) if old != new
    ]
    assert len(reassignments) < 0.15 * len(initial_map.shards)
    assert compute_skew_ratio(assign_shards(docs_df, expanded_map)) < 1.02
    assert (store.versions(), store.load(1), store.load()) == (
        [1, 3],
        initial_map,
        expanded_map,
    )
    assert set(rebalance(docs_df, store, 3).shards) == {0, 1, 2}


def test_edge_case_rows_get_contiguous_positions_and_can_be_written(
    spark, store, tmp_path
):
    rows = EDGE_CASE_DOCS + ROWS[:300]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "shard", "position"
    )
    numbered_df = with_positions(assign_shards(docs_df, rebalance(docs_df, store, 4)))
    positions = collect_tuples(numbered_df.select("shard", "position"))
    row_counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in sorted(row_counts) for n in range(row_counts[shard])
    ]
    assert_conflicting_columns_preserved(numbered_df)

    write_shards(
        numbered_df.select("doc_id", "text", "source", "shard"),
        str(tmp_path / "shards"),
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")).drop("shard"), rows)


def test_empty_input_produces_uniform_slot_map(spark, store):
    empty_df = make_documents_df(spark, [])
    slot_map = rebalance(empty_df, store, 16)
    assert set(Counter(slot_map.shards).values()) == {256}
    assert with_positions(assign_shards(empty_df, slot_map)).isEmpty()
