"""Energy demand tables updated incrementally from the message stream.

Readings can arrive days early or weeks late, so these jobs set no watermark and never drop late
data. Each is a streaming aggregation, which partially aggregates a hot key's messages before the
shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, current_timestamp, window

from tarnflow.energy.messages import READING_FIELDS, parse_reading_messages
from tarnflow.energy.readings import FORECAST, MEASURED, pivot_series, usable_readings
from tarnflow.energy.rollups import daily_subtotals, mean_percentage
from tarnflow.lake import Lake
from tarnflow.streaming.tables import (
    LiveTable,
    start_append_stream,
    start_upsert_stream,
)


def daily_demand(
    messages: DataFrame, lake: Lake, continuous: bool = False
) -> LiveTable:
    """Maintain the daily rollup without waiting for the raw zone and the nightly job."""
    daily_totals = daily_subtotals(parse_reading_messages(messages)).select(
        "fecha",
        "tipo",
        col("n_rows").alias("n_messages"),
        "valor_total",
        mean_percentage(),
    )
    return start_upsert_stream(
        daily_totals, ["fecha", "tipo"], lake, "live_energy_daily", continuous
    )


def distinct_readings(
    messages: DataFrame, lake: Lake, continuous: bool = False
) -> LiveTable:
    """Deduplicate readings, emitting each when first seen. Corrections count as new readings.

    `dropDuplicates` would shuffle every duplicate of a frequently resent reading to one task. Here
    duplicates are pre-aggregated, and a reading is new if it has appeared in only one micro-batch.
    """
    new_readings = (
        parse_reading_messages(messages)
        .dropna(subset=["tipo", "timestamp_origen"])
        .withColumn("batch_time", current_timestamp())
        .groupBy(*READING_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("tipo", "timestamp_origen", "valor", "porcentaje")
    )
    return start_append_stream(new_readings, lake, "distinct_readings", continuous)


def sliding_hour(
    messages: DataFrame, lake: Lake, continuous: bool = False
) -> LiveTable:
    """Compute mean, min and max per series over 1-hour event-time windows sliding by 15 minutes."""
    window_stats = (
        usable_readings(parse_reading_messages(messages))
        .groupBy("tipo", window("reading_at", "60 minutes", "15 minutes"))
        .agg(
            count("*").alias("n_messages"),
            avg("valor").alias("mean_valor"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    return start_upsert_stream(
        window_stats, ["window_start", "tipo"], lake, "live_sliding_hour", continuous
    )


def forecast_deviation(
    messages: DataFrame, lake: Lake, continuous: bool = False
) -> LiveTable:
    """Compute the latest measured minus the latest forecast demand per zone and timestamp.

    A stream-stream join would emit a row for every pair of resent messages; this keeps one per key.
    """
    series_types = {"real_valor": MEASURED, "forecast_valor": FORECAST}
    readings = usable_readings(parse_reading_messages(messages))
    deviations = (
        pivot_series(readings, series_types, ["arrived_at", "record_id"])
        .select(
            "zone",
            "reading_at",
            *(col(name)["valor"].alias(name) for name in series_types)
        )
        .withColumn("deviation", col("real_valor") - col("forecast_valor"))
        .filter(col("deviation").isNotNull())
    )
    return start_upsert_stream(
        deviations, ["reading_at", "zone"], lake, "live_forecast_deviation", continuous
    )
