"""Test the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sort_array

from tarnflow.functions.times import HOUR, MINUTE
from tarnflow.operators import timeseries
from tarnflow.operators.components import with_component
from tarnflow.operators.groups import with_group_totals
from tarnflow.operators.itemsets import frequent_itemsets
from tarnflow.operators.ordered import with_range_blocks, number_runs, running_totals
from tarnflow.operators.percentiles import exact_percentiles, with_median
from tarnflow.operators.records import json_objects
from tarnflow.operators.similarity import nearest_sets
from tarnflow.operators.smoothing import with_smoothed
from tests.support import (
    assert_same_rows,
    frame,
    get_executed_plan,
    collect_tuples,
    parse_utc,
)

SKEWED_KEYS = ["hot"] * 8 + ["a", "b"]
SERIES_SCHEMA = "key string, at timestamp, value double"


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return {key: sorted(members) for key, members in groups.items()}


def make_random_series(seed):
    """Generate series spanning the Unix epoch with bursts, bucket-edge points and multi-day gaps."""
    rng = random.Random(seed)
    start = parse_utc("1969-12-31T20:00")
    steps = (0.25, 61.5, 300, 3600, 3600.25, 90000)
    points = {
        (rng.choice(SKEWED_KEYS), rng.choice(steps) * rng.randrange(60))
        for _ in range(450)
    }
    return [
        (key, start + timedelta(seconds=seconds), rng.uniform(-5, 5))
        for key, seconds in sorted(points)
    ]


def test_previous_rows_and_durations_cross_bucket_boundaries(spark):
    rows = make_random_series(1)
    expected_previous, expected_durations = [], []
    for key, points in group_by_key(rows).items():
        for prev_point, (ts, _), next_point in zip(
            [(None, None), *points], points, [*points[1:], None]
        ):
            expected_previous.append((key, ts, *prev_point))
            gap_micros = (
                (next_point[0] - ts) // timedelta(microseconds=1)
                if next_point
                else HOUR
            )
            expected_durations.append((key, ts, min(gap_micros, 5 * MINUTE)))
    series_df = frame(spark, rows, SERIES_SCHEMA)
    actual = timeseries.with_previous(series_df, ["key"], "at", HOUR)
    assert_same_rows(
        actual.select("key", "at", "previous.*").toDF(*"abcd"), expected_previous
    )
    actual = timeseries.with_duration(series_df, ["key"], "at", 5 * MINUTE, HOUR)
    assert_same_rows(actual.select("key", "at", "duration"), expected_durations)


def test_trailing_sums_keep_precision_with_outlier_outside_window(spark):
    rows = make_random_series(2)
    rows[40] = (*rows[40][:2], 1e30)
    expected = []
    for key, points in group_by_key(rows).items():
        for prev_point, (ts, _) in zip([(None, None), *points], points):
            window_values = [
                value
                for point_ts, value in points
                if ts - timedelta(hours=1) < point_ts <= ts
            ]
            expected.append(
                (key, ts, len(window_values), sum(window_values), prev_point[1])
            )
    actual = timeseries.with_trailing(
        frame(spark, rows, SERIES_SCHEMA), ["key"], "at", "value", HOUR
    )
    columns = ["key", "at", "trailing_count", "trailing_sum", "previous.value"]
    assert_same_rows(actual.select(*columns), expected)


def test_as_of_join_matches_latest_row_within_tolerance(spark):
    left = make_random_series(3)
    right = make_random_series(4)[::2]
    expected = []
    for key, ts, _ in left:
        earliest = ts - timedelta(hours=1)
        candidates = [
            value
            for right_ts, value in group_by_key(right)[key]
            if earliest <= right_ts <= ts
        ]
        expected.append((key, ts, candidates[-1] if candidates else None))
    input_dfs = [frame(spark, rows, SERIES_SCHEMA) for rows in (left, right)]
    actual = timeseries.as_of_join(*input_dfs, ["key"], "at", HOUR)
    assert_same_rows(actual.select("key", "at", "matched.value"), expected)


def test_running_totals_split_hot_key_across_blocks(spark):
    rng = random.Random(5)
    rows = [(rng.choice(SKEWED_KEYS), step, rng.randint(-9, 9)) for step in range(3000)]
    blocks_df = with_range_blocks(
        frame(spark, rows, "key string, step int, n bigint"), ["key", "step"]
    )
    assert (
        max(Counter(collect_tuples(blocks_df.select("block"))).values()) < len(rows) / 3
    )

    expected = []
    for key, members in group_by_key(rows).items():
        sums = list(accumulate(n for _, n in members))
        expected += [
            (key, step, total, sums[-1]) for (step, _), total in zip(members, sums)
        ]
    actual = running_totals(blocks_df, ["key"], ["step"], ["n"])
    assert_same_rows(actual.select("key", "step", "n_so_far", "n_overall"), expected)


def test_run_numbers_are_consistent_across_blocks(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice(SKEWED_KEYS), step, 0 if 500 < step < 2500 else rng.randrange(2))
        for step in range(3000)
    ]
    expected = []
    for key, members in group_by_key(rows).items():
        for run, (value, steps) in enumerate(
            groupby(members, key=lambda m: m[1]), start=1
        ):
            steps = list(steps)
            expected.append((key, run, value, len(steps), steps[0][0]))
    segments_df = number_runs(
        frame(spark, rows, "key string, step int, v int"), "key", ["step"], "v"
    )
    assert segments_df.count() > len(expected)
    runs_df = segments_df.groupBy("key", "run", "v").agg(
        F.sum("n_rows"), F.min("start")
    )
    assert_same_rows(runs_df, expected)


def test_percentiles_match_numpy(spark):
    rng = random.Random(7)
    values = [0.0, -0.0, 5e-324, -5e-324, 1e-300, 1e9, -1e9, *[7.0] * 300]
    values += [rng.gauss(3, 10) for _ in range(700)]
    rows = [(rng.choice([*SKEWED_KEYS, None]), value) for value in values]
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0)]
    groups = {key: np.ravel(members) for key, members in group_by_key(rows).items()}
    df = frame(spark, rows, "key string, v double")

    quantiles = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "most": 1.0}
    expected = [
        (
            key,
            len(group),
            float(group.mean()),
            *np.quantile(group, [*quantiles.values()]).tolist(),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["key"], "v", quantiles), expected)
    medians = [
        (key, n, p50) for key, n, _, _, _, p50, *_ in expected for _ in range(n) if key
    ]
    assert_same_rows(with_median(df.dropna(), ["key"], "v").drop("v"), medians)


@pytest.mark.parametrize("alpha", [0.3, 0.99])
def test_exponential_smoothing_matches_recurrence_across_blocks(spark, alpha):
    rng = random.Random(8)
    rows = [
        (rng.choice(SKEWED_KEYS), day, rng.uniform(-100, 1000)) for day in range(3000)
    ]
    expected = []
    for key, members in group_by_key(rows).items():
        levels = accumulate(
            (v for _, v in members), lambda acc, v: alpha * v + (1 - alpha) * acc
        )
        expected += [(key, *member, level) for member, level in zip(members, levels)]
    df = frame(spark, rows, "key string, day int, v double")
    assert_same_rows(with_smoothed(df, ["key"], "day", "v", alpha), expected)


def test_group_totals_are_added_to_every_row(spark):
    rows = [(SKEWED_KEYS[n % len(SKEWED_KEYS)], n) for n in range(200)]
    groups = group_by_key(rows)
    df = frame(spark, rows, "key string, id int")
    actual = with_group_totals(
        df, ["key"], "id", {"size": lit(1)}, {"least": col("id")}
    )
    assert_same_rows(
        actual, [(key, n, len(groups[key]), groups[key][0][0]) for key, n in rows]
    )


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = list(range(300))
    star = list(range(1000, 1400))
    random.Random(9).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((leaf, star[-1]) for leaf in star)]
    edges += [(2000, 2001), (2001, 2000), (2002, 2002), (2003, None)]
    groups = [chain, star, [2000, 2001], [2002], [2003], [2004]]
    nodes_df = frame(spark, [(node,) for group in groups for node in group], "node int")
    labelled_df = with_component(nodes_df, "node", frame(spark, edges, "x int, y int"))
    components = group_by_key(
        collect_tuples(labelled_df.select("component", "node"))
    ).values()
    assert sorted([node for (node,) in group] for group in components) == list(
        map(sorted, groups)
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(10)
    baskets = [(rng.sample("abcdefg", rng.randrange(6)), 1) for _ in range(60)]
    baskets += [(list("abcx"), 5), (list("yz"), 4), (list("az"), 1)]
    counts = Counter()
    for items, n in baskets:
        for size in range(1, len(items) + 1):
            counts.update(dict.fromkeys(combinations(sorted(items), size), n))
    actual = frequent_itemsets(
        frame(spark, baskets, "items array<string>, n bigint"), min_count=5
    )
    expected = [(list(items), n) for items, n in counts.items() if n >= 5]
    assert_same_rows(actual.select(sort_array("items"), "n"), expected)


def test_nearest_sets_handles_many_identical_sets(spark):
    rows = [(f"crowd-{n:03}", ["a", "b"]) for n in range(500)]
    rows += [("near", ["a", "b", "c"]), ("x1", ["x"]), ("x2", ["x"])]
    rows += [("alone", ["z"]), ("none", [])]
    matches = group_by_key(
        collect_tuples(
            nearest_sets(frame(spark, rows, "id string, members array<string>"), 2)
        )
    )
    assert matches["crowd-000"] == [(1, "crowd-001", 1.0), (2, "crowd-002", 1.0)]
    assert matches["crowd-499"] == [(1, "crowd-000", 1.0), (2, "crowd-001", 1.0)]
    assert matches["near"] == [(1, "crowd-000", 2 / 3), (2, "crowd-001", 2 / 3)]
    assert matches["x1"] == [(1, "x2", 1.0)]
    assert len(matches) == 503


def test_nearest_sets_falls_back_to_low_similarity_matches(spark):
    rows = [(str(n), [*(f"{n}-{i:02}" for i in range(40)), "shared"]) for n in range(4)]
    matches_df = nearest_sets(frame(spark, rows, "id string, members array<string>"), 5)
    expected = [
        (left, right, 1 / 81) for left in "0123" for right in "0123" if left != right
    ]
    assert_same_rows(matches_df.drop("place"), expected)


def test_nearest_sets_with_many_tags_is_exact_given_enough_candidates(spark):
    rng = random.Random(11)
    tags = [f"t{n}" for n in range(400)]
    weights = [1 / (n + 3) for n in range(400)]
    sets = [set(rng.choices(tags, weights, k=8)) for _ in range(250)]
    df = frame(spark, [*enumerate(map(sorted, sets))], "id int, members array<string>")
    exact_score = sum(
        sum(sorted(len(a & b) / len(a | b) for b in sets if b is not a)[-5:])
        for a in sets
    )
    approx_score, exhaustive_score = (
        nearest_sets(df, 5, per_subset=n).agg(F.sum("similarity")).first()[0]
        for n in (0, 250)
    )
    assert (
        0.9 * exact_score
        <= approx_score
        <= exhaustive_score
        == pytest.approx(exact_score)
    )


def test_nearest_sets_does_not_broadcast(spark):
    rows = [*enumerate(map(list, combinations("abcdefgh", 4)))]
    matches_df = nearest_sets(frame(spark, rows, "id int, members array<string>"), 2)
    assert "Broadcast" not in get_executed_plan(matches_df)
    assert [row.similarity for row in matches_df.collect()] == [3 / 5] * (2 * len(rows))
    assert "Broadcast" not in get_executed_plan(matches_df)


def test_filtered_payload_is_parsed_once(spark):
    df = spark.range(3).select(col("id").cast("string").alias("payload"))
    parsed_df = (
        json_objects(df).filter(F.size("fields") > 1).select("fields.a", "fields.b")
    )
    assert get_executed_plan(parsed_df).count("from_json") == 1
