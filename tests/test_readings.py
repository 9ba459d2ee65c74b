"""Test shuffle behavior of the clean-readings jobs and that series density does not affect results."""

from collections import Counter
from datetime import date, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tarnflow.energy import quality, readings
from tarnflow.energy.series import compute_rolling_hour_stats
from tarnflow.expected_sql import load_expected_sql
from tarnflow.functions.times import HOUR, floor_time
from tarnflow.sources.tables import SCHEMAS, read_table, table_path
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    frame,
    count_shuffled_rows,
    collect_tuples,
    parse_utc,
)

RAW_SCHEMA = SCHEMAS["raw_readings"]
ARRIVAL_DATE = date(2026, 1, 20)


def series(tipo, values, seconds=300, first_id=0):
    """Build synthetic raw readings spaced `seconds` apart."""
    start = parse_utc("2026-01-01T00:00")
    step = timedelta(seconds=seconds)
    return [
        (first_id + n, tipo, valor, (start + n * step).isoformat(), 0.5, ARRIVAL_DATE)
        for n, valor in enumerate(values)
    ]


def get_shuffle_row_count(df):
    df.collect()
    return count_shuffled_rows(df._jdf.queryExecution().executedPlan())


def get_partition_sizes(df):
    return [n for _, n in collect_tuples(df.groupBy(spark_partition_id()).count())]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write synthetic readings with borderline spikes, revisions, duplicates and malformed rows."""
    values_by_series = {
        "just-over": [10.0, 10.0, 15.000001],
        "just-under": [10.0, 10.0, 15.0],
        "negative": [-10.0, -10.0, -15.5, -10.0],
        "around-zero": [-1.0, 0.0, 1.0],
        "zero": [0.0, -0.0, 0.0],
        "too-few": [1.0, 100.0, None, float("nan"), float("inf")],
        "corrected": [99.0, 10.0, 10.0],
        "": [10.0, 10.0, 4.0],
        None: [10.0, 10.0, 99.0],
    }
    rows = [
        row
        for n, item in enumerate(values_by_series.items())
        for row in series(*item, first_id=10 * n)
    ]
    rows += [
        (
            -1,
            "corrected",
            10.0,
            "2025-12-31T19:00:00-05:00",
            None,
            ARRIVAL_DATE + timedelta(days=1),
        ),
        (-2, "just-under", 10.0, "2026-01-01T01:05:00.000+01:00", None, ARRIVAL_DATE),
        (-3, "zero", 7.0, None, 0.5, ARRIVAL_DATE),
        (-4, "zero", 7.0, "2026-01-01 00:20", 0.5, ARRIVAL_DATE),
        (-5, "negative", 7.0, "2026-01-01T00:00:00Z", 0.5, None),
    ]
    data_dir = str(tmp_path_factory.mktemp("odd"))
    pq.write_table(
        make_arrow_table(rows * 2, RAW_SCHEMA), table_path(data_dir, "raw_readings")
    )
    return data_dir


@pytest.fixture(params=[0, 6, 1000], ids=["all-dense", "some-dense", "none-dense"])
def any_density(request, monkeypatch):
    monkeypatch.setattr(readings, "_DENSE_ROWS", request.param)


def capture_spike_median_input(raw_df):
    with mock.patch.object(
        quality, "with_median", wraps=quality.with_median
    ) as mock_with_median:
        spikes_df = quality.detect_spikes(raw_df)
    return mock_with_median.call_args.args[0], spikes_df


def test_spike_detection_prunes_stable_hours_after_first_shuffle(spark):
    values = [500.0 if n == 30 else 100.0 + n % 7 for n in range(1200)]
    candidates_df, spikes_df = capture_spike_median_input(
        frame(spark, series("a", values), RAW_SCHEMA)
    )
    assert collect_tuples(spikes_df.select("record_id")) == [(30,)]
    assert candidates_df.count() == 12
    assert get_shuffle_row_count(candidates_df) == 1200


def test_spike_detection_splits_dense_hour_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(readings, "_DENSE_ROWS", 1000)
    values = [500.0 if n == 30 else 100.0 + n % 7 for n in range(3000)]
    candidates_df, spikes_df = capture_spike_median_input(
        frame(spark, series("a", values, seconds=1), RAW_SCHEMA)
    )
    assert collect_tuples(spikes_df.select("record_id")) == [(30,)]
    assert max(get_partition_sizes(candidates_df)) < 1000


def test_spike_detection_handles_edge_cases(spark, odd_dir, any_density):
    raw_df = read_table(spark, odd_dir, "raw_readings")
    assert_matches_sql(
        quality.detect_spikes(raw_df), odd_dir, load_expected_sql("energy_spikes")
    )


def test_spike_detection_handles_empty_input(spark):
    assert quality.detect_spikes(frame(spark, [], RAW_SCHEMA)).collect() == []


def capture_writer_input(raw_df, lake):
    original_write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as mock_write:
        readings.write_clean_readings(raw_df, lake)
    (partitioned_write,) = (
        call for call in mock_write.call_args_list if "partitionBy" in call.kwargs
    )
    return partitioned_write.args[0]._df


def test_sparse_readings_are_deduplicated_and_written_with_one_shuffle(spark, lake):
    rows = series("a", [1.0] * 2400, seconds=1800)
    written_df = capture_writer_input(frame(spark, rows * 2, RAW_SCHEMA), lake)
    assert get_shuffle_row_count(written_df) == 2 * 2400
    assert len(list_data_files(lake.processed("clean_readings"))) < 50 + len(
        get_partition_sizes(written_df)
    )


def test_deduplication_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(readings, "_TASK_ROWS", 50)
    rows = series("a", [1.0] * 400 * spark.sparkContext.defaultParallelism)
    assert (
        max(
            get_partition_sizes(
                readings.deduplicate_readings(frame(spark, rows, RAW_SCHEMA))
            )
        )
        < 2 * 50
    )


def test_series_with_heavily_duplicated_reading_is_dense(spark, monkeypatch):
    monkeypatch.setattr(readings, "_DENSE_ROWS", 300)
    rows = series("long", [1.0] * 1000) + series(
        "resent", [1.0] * 301, seconds=0, first_id=1000
    )
    raw_df = frame(spark, rows, RAW_SCHEMA)
    split_dfs = readings.split_by_density(raw_df, readings.series_sizes(raw_df))
    counts = [collect_tuples(df.groupBy("tipo").count()) for df in split_dfs]
    assert counts == [[("long", 1000)], [("resent", 301)]]


def test_write_clean_readings_handles_edge_cases(spark, odd_dir, lake, any_density):
    clean_df = readings.write_clean_readings(
        read_table(spark, odd_dir, "raw_readings"), lake
    )
    assert_matches_sql(clean_df, odd_dir, load_expected_sql("energy_latest_readings"))


def test_deduplication_counts_distinct_versions_and_normalizes_negative_zero(
    spark, any_density
):
    # Simulate corrupt data: rows with the same ID but different values.
    rows = [
        (1, "a", -0.0, "2026-01-01T00:00:00Z", percentage, ARRIVAL_DATE)
        for percentage in (None, -0.0) * 2
    ]
    (row,) = readings.deduplicate_readings(frame(spark, rows, RAW_SCHEMA)).collect()
    assert (row.n_versions, str(row.valor), str(row.porcentaje)) == (2, "0.0", "0.0")


def test_write_clean_readings_handles_empty_input(spark, lake):
    assert (
        readings.write_clean_readings(frame(spark, [], RAW_SCHEMA), lake).collect()
        == []
    )


def test_rolling_hour_stats_colocate_hours_only_for_sparse_series(spark, monkeypatch):
    monkeypatch.setattr(readings, "_DENSE_ROWS", 1000)
    rows = series("sparse", [1.0] * 1200) + series(
        "dense", [1.0] * 3000, 1, first_id=1200
    )
    with mock.patch("tarnflow.energy.series.with_trailing") as mock_with_trailing:
        compute_rolling_hour_stats(frame(spark, rows, RAW_SCHEMA))
    hour = floor_time("reading_at", HOUR)
    hour_partitions_df = mock_with_trailing.call_args.args[0].select(
        "tipo", hour, spark_partition_id()
    )
    hour_partition_counts = Counter(
        tipo for tipo, _, _ in set(collect_tuples(hour_partitions_df))
    )
    assert hour_partition_counts["sparse"] == 100 and hour_partition_counts["dense"] > 1


def test_rolling_hour_stats_handle_edge_cases(spark, odd_dir, any_density):
    raw_df = read_table(spark, odd_dir, "raw_readings")
    assert_matches_sql(
        compute_rolling_hour_stats(raw_df),
        odd_dir,
        load_expected_sql("energy_rolling_hour"),
    )


def test_rolling_hour_stats_handle_empty_input(spark):
    assert compute_rolling_hour_stats(frame(spark, [], RAW_SCHEMA)).collect() == []
