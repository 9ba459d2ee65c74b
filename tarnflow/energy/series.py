"""Time series transforms: resampling, rolling means, energy totals and smoothed baselines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from tarnflow.energy.readings import (
    MEASURED,
    READING_INTERVAL,
    is_kind,
    latest_readings,
    local_day,
    local_hour,
    series_sizes,
    split_by_density,
)
from tarnflow.energy.rollups import period_key
from tarnflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    micros_between,
)
from tarnflow.operators.smoothing import with_smoothed
from tarnflow.operators.timeseries import with_duration, with_previous, with_trailing


def resample_to_grid(raw_df: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Average demand per five-minute slot, interpolating between slots at most `max_gap` apart."""
    slots_df = (
        latest_readings(raw_df)
        .groupBy(floor_time("reading_at", READING_INTERVAL).alias("slot_start"), "tipo")
        .agg(count("*").alias("n_readings"), avg("valor").alias("valor"))
    )
    gap = micros_between("previous.slot_start", "slot_start")
    n_steps = when(gap <= max_gap, (gap / READING_INTERVAL).cast("bigint")).otherwise(1)
    offset = col("steps_back")
    interpolated = (
        col("valor") + (col("previous.valor") - col("valor")) * offset / n_steps
    )
    return (
        with_previous(slots_df, ["tipo"], "slot_start", DAY)
        .withColumn("steps_back", explode(sequence(lit(0), n_steps - 1)))
        .select(
            "tipo",
            timestamp_micros(
                unix_micros("slot_start") - offset * READING_INTERVAL
            ).alias("slot_start"),
            when(offset == 0, col("n_readings")).otherwise(0).alias("n_readings"),
            when(offset == 0, col("valor")).otherwise(interpolated).alias("valor"),
        )
    )


def compute_rolling_hour_stats(raw_df: DataFrame) -> DataFrame:
    """Compute each reading's trailing one-hour mean and ramp rate since the previous reading."""
    sparse_df, dense_df = split_by_density(raw_df, series_sizes(raw_df))
    # Readings within an hour are similar, so colocating them improves shuffle compression.
    readings_df = latest_readings(sparse_df, by_hour=True).drop("hour")
    readings_df = readings_df.unionByName(latest_readings(dense_df)).drop("record_id")
    elapsed_minutes = micros_between("previous.reading_at", "reading_at") / MINUTE
    return with_trailing(readings_df, ["tipo"], "reading_at", "valor", HOUR).select(
        "tipo",
        "reading_at",
        "valor",
        col("trailing_count").alias("n_in_hour"),
        (col("trailing_sum") / col("trailing_count")).alias("mean_in_hour"),
        ((col("valor") - col("previous.valor")) / elapsed_minutes).alias(
            "ramp_per_minute"
        ),
    )


def compute_daily_energy(raw_df: DataFrame) -> DataFrame:
    """Compute daily and month-to-date MWh per series.

    Each reading is weighted by the time until the next, capped at one reading interval, so
    high-frequency feeds are not overcounted.
    """
    readings_df = latest_readings(raw_df, local_day())
    durations_df = with_duration(
        readings_df, ["tipo"], "reading_at", READING_INTERVAL, HOUR
    )
    daily_df = durations_df.groupBy("tipo", "fecha").agg(
        (F.sum("duration") / SECOND).alias("covered_seconds"),
        F.sum(col("valor") * (col("duration") / HOUR)).alias("mwh"),
    )
    mtd_window = Window.partitionBy("tipo", period_key("fecha", "month")).orderBy(
        "fecha"
    )
    return daily_df.withColumn("month_to_date_mwh", F.sum("mwh").over(mtd_window))


def compute_hourly_baselines(raw_df: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Compute the hourly mean and baseline of each measured series.

    The baseline is the exponentially smoothed mean of the same local hour on all earlier days.
    """
    keys = ["tipo", "local_hour"]
    hourly_df = (
        latest_readings(raw_df.filter(is_kind(MEASURED)), local_day(), local_hour())
        .groupBy("tipo", "fecha", "local_hour")
        .agg(avg("valor").alias("mean_valor"))
    )
    baseline = lag("smoothed").over(Window.partitionBy(*keys).orderBy("fecha"))
    smoothed_df = with_smoothed(hourly_df, keys, "fecha", "mean_valor", alpha)
    return smoothed_df.withColumn("baseline", baseline).drop("smoothed")
