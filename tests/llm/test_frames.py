"""Test `lookup_join` with a lookup table that exceeds the broadcast threshold."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tarnflow.llm.frames import lookup_join
from tests.support import assert_same_rows, frame, get_executed_plan, collect_tuples


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_shuffles_large_table_and_salts_hot_key(shuffling, how):
    keys = ["hot"] * 900 + [f"k{n}" for n in range(98)] + ["unknown", None]
    skewed_df = frame(
        shuffling, [(key, n) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [
        (key, count, key.upper()) for key, count in Counter(keys[:-2]).items()
    ]
    lookup_df = frame(shuffling, lookup_rows, "key string, uses bigint, value string")

    joined_df = lookup_join(skewed_df, lookup_df, "key", "n", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df.drop("uses"), "key", how))
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert (
        max(Counter(collect_tuples(joined_df.select(spark_partition_id()))).values())
        < 450
    )
