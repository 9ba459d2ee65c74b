"""Load analysis: peak demand, weekly profiles and load-duration percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tarnflow.energy.readings import (
    MEASURED,
    is_kind,
    latest_readings,
    local_day,
    local_hour,
    local_weekday,
    zone,
)
from tarnflow.energy.rollups import period_key
from tarnflow.functions.numbers import is_finite
from tarnflow.functions.times import HOUR, floor_time, utc_date
from tarnflow.operators.percentiles import exact_percentiles
from tarnflow.storage import materialize

# This zone's series is already the sum of all other zones.
NATIONAL_ZONE = "Nacional"

_LOAD_DURATION_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_daily_peaks(raw_df: DataFrame) -> DataFrame:
    """Compute each series' daily peak and trough, their first timestamps, and the load factor."""
    daily_stats = (
        latest_readings(raw_df, local_day())
        .groupBy("tipo", "fecha")
        .agg(
            count("*").alias("n_readings"),
            F.max("valor").alias("peak"),
            F.min(struct(-col("valor"), "reading_at"))["reading_at"].alias("peak_at"),
            F.min("valor").alias("trough"),
            F.min(struct("valor", "reading_at"))["reading_at"].alias("trough_at"),
            avg("valor").alias("mean_valor"),
        )
    )
    peak = col("peak")
    return daily_stats.withColumn(
        "load_factor", when(peak > 0, col("mean_valor") / peak)
    )


def compute_weekly_profile(raw_df: DataFrame) -> DataFrame:
    """Compute each series' mean and exact percentiles by local weekday and hour."""
    profile = exact_percentiles(
        latest_readings(raw_df, local_weekday(), local_hour()),
        ["tipo", "weekday", "local_hour"],
        "valor",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )
    return profile.withColumnsRenamed({"n_values": "n_readings", "mean": "mean_valor"})


def compute_coincident_peaks(raw_df: DataFrame) -> DataFrame:
    """Find the system-wide peak hour per UTC month and each zone's share of that load."""
    regional_df = raw_df.filter(
        is_kind(MEASURED) & (col("tipo") != f"{MEASURED}:{NATIONAL_ZONE}")
    )
    zone_loads = (
        latest_readings(regional_df)
        .groupBy(floor_time("reading_at", HOUR).alias("hour"), zone())
        .agg(avg("valor").alias("load"))
        .withColumn("utc_month", period_key(utc_date("hour").cast("string"), "month"))
    )
    zone_loads = materialize(zone_loads, "zone-loads")
    monthly_peaks = (
        zone_loads.groupBy("utc_month", "hour")
        .agg(F.sum("load").alias("load"))
        .groupBy("utc_month")
        .agg(
            F.min(struct(-col("load"), "hour"))["hour"].alias("peak_hour"),
            F.max("load").alias("system_load"),
        )
    )
    load_at_peak = F.max(when(col("hour") == col("peak_hour"), col("load")))
    # Safe to broadcast at any data volume: four-digit years allow at most 120,000 monthly peaks.
    return (
        zone_loads.join(broadcast(monthly_peaks), "utc_month")
        .groupBy("utc_month", "zone", "peak_hour", "system_load")
        .agg(
            load_at_peak.alias("zone_load"),
            try_divide(load_at_peak, "system_load").alias("share"),
            F.max("load").alias("own_peak"),
        )
        .filter(col("zone_load").isNotNull())
    )


def estimate_load_duration(raw_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate load percentiles per month and series using a quantile sketch."""
    percentiles = percentile_approx(
        "valor", list(_LOAD_DURATION_PERCENTILES.values()), int(1 / rank_error)
    )
    return (
        raw_df.filter(is_finite("valor"))
        .groupBy(period_key("timestamp_origen", "month").alias("fecha"), "tipo")
        .agg(
            count("*").alias("n_rows"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_LOAD_DURATION_PERCENTILES)
            ),
        )
    )
