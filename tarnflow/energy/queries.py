"""Demand analysis queries over the `raw_readings` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnflow.energy import load, models, planning, quality, readings, refresh, series
from tarnflow.lake import Lake
from tarnflow.sources.tables import read_for_parsing, read_table

SECOND_LOAD_FROM = date(2026, 4, 1)


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "raw_readings")


def energy_daily_refresh(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Build the daily rollup in two incremental loads, with each group's status after the second.

    Late readings are merged into their own day's partition without a full rewrite. The first load
    contains the rows that arrived before `second_load_from`; the second contains the rest.
    """
    raw_df = read_table(spark, data_dir, "raw_readings")
    path = Lake.scratch(spark).processed(refresh.TABLE)
    is_first_load = col("processing_date") < second_load_from
    refresh.apply_load(raw_df.filter(is_first_load), path, "first")
    refresh.apply_load(raw_df.filter(~is_first_load), path, "second")
    return refresh.read_refreshed(spark, path, "second")


def energy_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean table, with one value per series and timestamp.

    Redeliveries, resends and corrections are deduplicated once for all downstream consumers,
    keeping the version that arrived last.
    """
    return readings.write_clean_readings(
        _read_raw_readings(spark, data_dir), Lake.scratch(spark)
    )


def energy_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing and malformed readings per series.

    The rollups include every raw row, so this report shows how reliable each series' totals are.
    """
    return quality.count_quality_issues(_read_raw_readings(spark, data_dir))


def energy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges that need a backfill.

    A gap is more than five minutes between consecutive usable readings of a series. Daylight
    saving time (DST) transitions do not count as gaps.
    """
    return quality.find_gaps(_read_raw_readings(spark, data_dir))


def energy_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's arrival lag distribution, to show when its rollup becomes reliable."""
    return quality.compute_arrival_lags(_read_raw_readings(spark, data_dir))


def energy_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dropouts, sign errors and spikes.

    A reading is flagged if it deviates from the hourly median by more than 50% and the hour has
    at least three readings. Values superseded by a correction are ignored.
    """
    return quality.detect_spikes(_read_raw_readings(spark, data_dir))


def energy_five_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to a five-minute grid and fill short gaps.

    This aligns the series for comparison. Gaps of up to an hour are interpolated; longer gaps are
    left unfilled.
    """
    return series.resample_to_grid(_read_raw_readings(spark, data_dir))


def energy_rolling_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and ramp rate for each reading.

    The trailing 60-minute mean shows the demand level, and the change per minute shows how fast
    supply must respond.
    """
    return series.compute_rolling_hour_stats(_read_raw_readings(spark, data_dir))


def energy_daily_mwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date energy in MWh.

    Summing MW overstates a series that reports more often, so each reading is weighted by its
    duration, capped at five minutes.
    """
    return series.compute_daily_energy(_read_raw_readings(spark, data_dir))


def energy_smoothed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially smoothed baseline for each measured hour from earlier days.

    The most recent day has a 30% weight, so the baseline tracks seasonality while anomalous hours
    still stand out.
    """
    return series.compute_hourly_baselines(_read_raw_readings(spark, data_dir))


def energy_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak, trough and load factor.

    Capacity is sized for the peak, and the load factor (mean / peak) measures its utilization.
    """
    return load.compute_daily_peaks(_read_raw_readings(spark, data_dir))


def energy_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly load profile of each series.

    The 10th to 90th percentile band per weekday and local hour gives the normal demand range.
    """
    return load.compute_weekly_profile(_read_raw_readings(spark, data_dir))


def energy_coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's contribution to the monthly system peak.

    Zones peak at different hours, so a zone's demand at the system peak differs from its own peak.
    The national series is excluded because it is already the total.
    """
    return load.compute_coincident_peaks(_read_raw_readings(spark, data_dir))


def approx_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate points on each series' monthly load-duration curve.

    The estimates separate base load from rare peaks without sorting a month of readings.
    """
    return load.estimate_load_duration(_read_raw_readings(spark, data_dir))


def energy_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for the forecast and the schedule.

    MAE, RMSE and MAPE per zone show which of the two is more reliable.
    """
    return planning.compute_forecast_errors(_read_raw_readings(spark, data_dir))


def energy_schedule_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each measured reading to the schedule in effect at its timestamp.

    The live feed reports between schedule points, so an equi-join on timestamp would miss most
    readings. A schedule point is valid for at most one hour.
    """
    return planning.join_schedule_asof(_read_raw_readings(spark, data_dir))


def energy_forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration for each zone's forecast.

    A slope other than 1 or an intercept other than 0 indicates systematic bias. The RMSE before
    and after calibration shows the benefit of removing it.
    """
    return planning.fit_forecast_calibration(_read_raw_readings(spark, data_dir))


def energy_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last hours of each measured series and return predictions with actuals.

    Those hours and the published plans are withheld from the model to prevent data leakage.
    """
    return models.forecast_last_hours(_read_raw_readings(spark, data_dir))


def energy_load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the measured days by load shape.

    Each day is normalized by its own mean, so zones of any size share the same four clusters.
    """
    return models.cluster_load_shapes(_read_raw_readings(spark, data_dir))
