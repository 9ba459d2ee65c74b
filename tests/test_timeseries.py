"""Tests for time series operators: shuffle volume and correctness when skewed days are split."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from tarnflow.functions.times import HOUR, MINUTE
from tarnflow.operators import timeseries
from tests.support import (
    assert_same_rows,
    frame,
    count_shuffled_rows,
    collect_tuples,
    parse_utc,
)

SCANS = {
    "trailing": lambda df: timeseries.with_trailing(
        df, ["key"], "at", "value", HOUR
    ).select("key", "at", "trailing_count", "trailing_sum", "previous.value"),
    "duration": lambda df: timeseries.with_duration(
        df, ["key"], "at", MINUTE, HOUR
    ).select("key", "at", "duration"),
    "as_of": lambda df: timeseries.as_of_join(
        df, df.filter("value > 0"), ["key"], "at", HOUR
    ).select("key", "at", "matched.value"),
}


def brute_force_scans(rows, key, at):
    points = sorted((time, value) for row_key, time, value in rows if row_key == key)
    window_start = at - timedelta(hours=1)
    window_values = [value for time, value in points if window_start < time <= at]
    previous_values = [None, *(value for time, value in points if time < at)]
    offsets_micros = [
        (time - at) // timedelta(microseconds=1) for time, _ in points if time > at
    ]
    matches = [
        None,
        *(value for time, value in points if window_start <= time <= at and value > 0),
    ]
    return {
        "trailing": (len(window_values), sum(window_values), previous_values[-1]),
        "duration": (min([MINUTE, *offsets_micros]),),
        "as_of": (matches[-1],),
    }


def make_regular_series(spark, n_rows, step_micros):
    return spark.range(n_rows).select(
        lit("a").alias("key"),
        timestamp_micros(col("id") * step_micros).alias("at"),
        (col("id") % 2 - 0.5).alias("value"),
    )


@pytest.mark.parametrize("scan", SCANS)
def test_sparse_series_does_not_shuffle_per_row_summaries(spark, scan):
    result = SCANS[scan](make_regular_series(spark, 2000, 5 * MINUTE))
    assert len(result.collect()) == 2000
    assert (
        2000
        <= count_shuffled_rows(result._jdf.queryExecution().executedPlan())
        < 2.5 * 2000
    )


@pytest.mark.parametrize("scan", SCANS)
def test_scans_match_brute_force_across_skewed_and_sparse_days(
    spark, monkeypatch, scan
):
    monkeypatch.setattr(timeseries, "_CROWDED_ROWS", 60)
    rng, rows = random.Random(1), []
    row_counts = {"1969-12-30": 4, "1970-01-01": 150, "1970-01-02": 10, "1970-01-09": 4}
    for key in ("a", None):
        timestamps = {
            parse_utc(f"{day}T00:00")
            + timedelta(minutes=30 * rng.randint(-5, 5), seconds=rng.randint(-6, 6) / 4)
            for day, n_rows in row_counts.items()
            for _ in range(n_rows)
        }
        rows += [(key, at, rng.uniform(-5, 5)) for at in sorted(timestamps)]
    expected = [
        (key, at, *brute_force_scans(rows, key, at)[scan]) for key, at, _ in rows
    ]
    series_df = frame(spark, rows, "key string, at timestamp, value double")
    assert_same_rows(SCANS[scan](series_df), expected)


def test_skewed_hour_is_distributed_across_partitions(spark):
    result = SCANS["trailing"](make_regular_series(spark, 300_000, 10_000))
    is_mismatch = col("trailing_count") != unix_micros("at") / 10_000 + 1
    partition_stats = collect_tuples(
        result.groupBy(spark_partition_id()).agg(count("*"), count_if(is_mismatch))
    )
    _, partition_sizes, mismatch_counts = zip(*partition_stats)
    assert sum(partition_sizes) == 300_000 and not any(mismatch_counts)
    assert max(partition_sizes) < 2 * 300_000 / spark.sparkContext.defaultParallelism


def test_trailing_sums_shuffle_extra_rows_only_at_day_boundaries(spark):
    result = SCANS["trailing"](make_regular_series(spark, 2000, 5 * MINUTE))
    assert len(result.collect()) == 2000
    assert count_shuffled_rows(result._jdf.queryExecution().executedPlan()) < 1.1 * 2000


@pytest.mark.parametrize("hours", [1, 7, 30])
def test_trailing_sums_cross_day_boundaries_with_unaligned_windows(
    spark, monkeypatch, hours
):
    monkeypatch.setattr(timeseries, "_CROWDED_ROWS", 100)
    minutes = [*range(0, 4000, 50), *range(4000, 5000, 5), 5700, 5800, 20_000, 20_160]
    timestamps = [parse_utc("1969-12-30T00:00") + timedelta(minutes=n) for n in minutes]
    rows, expected = [], []
    for n, at in enumerate(timestamps):
        window_values = [
            float(k)
            for k in range(n + 1)
            if at - timestamps[k] < timedelta(hours=hours)
        ]
        for key in ("a", None):
            rows.append((key, at, float(n)))
            expected.append(
                (
                    key,
                    at,
                    len(window_values),
                    sum(window_values),
                    n - 1.0 if n else None,
                )
            )
    series_df = frame(
        spark, [*rows, ("a", None, 1.0)], "key string, at timestamp, value double"
    )
    result = timeseries.with_trailing(series_df, ["key"], "at", "value", hours * HOUR)
    columns = ["key", "at", "trailing_count", "trailing_sum", "previous.value"]
    assert_same_rows(result.select(*columns), expected)
