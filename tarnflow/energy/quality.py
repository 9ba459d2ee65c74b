"""Data quality checks for demand: duplicates, invalid values, gaps, late arrivals and spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from tarnflow.energy.readings import (
    READING_INTERVAL,
    latest_readings,
    local_day,
    series_sizes,
    split_by_density,
    usable_readings,
    with_reading_timestamp,
)
from tarnflow.functions.numbers import is_finite
from tarnflow.functions.times import DAY, HOUR, SECOND, floor_time, micros_between
from tarnflow.operators.percentiles import with_median
from tarnflow.operators.timeseries import with_previous


def count_quality_issues(raw_df: DataFrame) -> DataFrame:
    """Count duplicate, resent and malformed records per series, by type of issue."""
    has_value = is_finite("valor").eqNullSafe(True)
    reading_at = col("reading_at")
    flags = {
        "n_no_value": ~has_value,
        "n_not_positive": has_value & (col("valor") <= 0),
        "n_bad_share": ~col("porcentaje").between(0, 1).eqNullSafe(True),
    }
    records_df = (
        with_reading_timestamp(raw_df)
        .withColumns(flags)
        .groupBy("record_id", "tipo", "reading_at", *flags)
        .agg(F.count("*").alias("n_rows"))
    )
    timestamp_counts_df = records_df.groupBy("reading_at", "tipo").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_records"),
        *(count_if(name).alias(name) for name in flags),
    )
    n_records = col("n_records")
    timestamp_issues = {
        "n_bad_time": when(reading_at.isNull(), n_records),
        "n_off_grid": when(unix_micros(reading_at) % READING_INTERVAL != 0, n_records),
        "n_resent": when(reading_at.isNotNull(), n_records - 1),
    }
    return timestamp_counts_df.groupBy("tipo").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_records", *flags)),
        *(
            zeroifnull(F.sum(count)).alias(name)
            for name, count in timestamp_issues.items()
        ),
    )


def find_gaps(raw_df: DataFrame) -> DataFrame:
    """Find consecutive timestamps in a series that are more than one reading interval apart.

    A one-interval bucket cannot contain a gap, so only its first and last timestamps are needed
    and resent readings do not have to be deduplicated.
    """
    buckets_df = (
        usable_readings(raw_df)
        .groupBy(floor_time("reading_at", READING_INTERVAL), "tipo")
        .agg(F.min("reading_at").alias("first"), F.max("reading_at").alias("last"))
        .select("tipo", "first", "last")
    )
    gap_micros = micros_between("previous.last", "first")
    return (
        with_previous(buckets_df, ["tipo"], "first", DAY)
        .filter(gap_micros > READING_INTERVAL)
        .select(
            "tipo",
            col("previous.last").alias("gap_start"),
            col("first").alias("gap_end"),
            (gap_micros / SECOND).alias("gap_seconds"),
            (ceil(gap_micros / READING_INTERVAL) - 1).alias("missing_steps"),
        )
    )


def compute_arrival_lags(raw_df: DataFrame) -> DataFrame:
    """Count records by reading date and arrival lag in days, with the cumulative share arrived."""
    lag_days = datediff("processing_date", col("fecha").try_cast("date")).alias(
        "lag_days"
    )
    records_df = (
        with_reading_timestamp(raw_df)
        .filter(col("reading_at").isNotNull())
        .select("*", local_day())
        .select("record_id", "fecha", lag_days, "tipo")
        .distinct()
    )
    lag_counts_df = records_df.groupBy("fecha", "lag_days").agg(
        F.count("*").alias("n_records"), count_distinct("tipo").alias("n_series")
    )
    day_window = Window.partitionBy("fecha")
    share = F.sum("n_records").over(day_window.orderBy("lag_days")) / F.sum(
        "n_records"
    ).over(day_window)
    return lag_counts_df.withColumn("share_arrived", share)


def detect_spikes(
    raw_df: DataFrame, tolerance: float = 0.5, min_readings: int = 3
) -> DataFrame:
    """Find readings whose relative deviation from the median exceeds `tolerance`.

    The median is computed per series and UTC hour.
    """
    sparse_df, dense_df = split_by_density(raw_df, series_sizes(raw_df))
    candidates_df = _filter_spike_candidates(
        latest_readings(sparse_df, by_hour=True), tolerance
    )
    readings_df = candidates_df.unionByName(
        latest_readings(dense_df).withColumn("hour", floor_time("reading_at", HOUR))
    )
    is_outlier = F.abs(col("valor") - col("median")) > tolerance * F.abs("median")
    return (
        with_median(readings_df, ["hour", "tipo"], "valor")
        .filter((col("n_values") >= min_readings) & is_outlier)
        .select(
            "tipo",
            "reading_at",
            "record_id",
            "valor",
            col("median").alias("hour_median"),
        )
    )


def _filter_spike_candidates(readings_df: DataFrame, tolerance: float) -> DataFrame:
    """Keep readings from hours whose value range is wide enough to contain a spike.

    The median lies in [min, max], so no value deviates from it by more than max - min, and its
    magnitude is at least that interval's distance from zero.
    """
    hour_window = Window.partitionBy("hour", "tipo")
    low, high = col("low"), col("high")
    return (
        readings_df.withColumns(
            {
                "low": F.min("valor").over(hour_window),
                "high": F.max("valor").over(hour_window),
            }
        )
        .filter(high - low > tolerance * greatest(low, -high, lit(0.0)))
        .drop("low", "high")
    )
