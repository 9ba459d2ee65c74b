"""Stream throughput and session metrics, independent of the payload schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    octet_length,
)

from tarnflow.functions.times import DAY, MINUTE, floor_time, micros_between
from tarnflow.lake import Lake
from tarnflow.operators.records import with_fields
from tarnflow.streaming.tables import LiveTable, start_upsert_stream

SESSION_GAP = 15 * MINUTE

_WEEK = 7 * DAY


def throughput(
    streams: Mapping[str, DataFrame], lake: Lake, continuous: bool = False
) -> LiveTable:
    """Count messages, bytes and malformed payloads per stream and arrival minute."""
    metric_dfs = [
        with_fields(messages).select(
            lit(name).alias("stream_name"),
            floor_time("arrived_at", MINUTE).alias("minute_start"),
            coalesce(octet_length("payload"), lit(0)).cast("bigint").alias("size"),
            isnotnull("fields").alias("readable"),
        )
        for name, messages in streams.items()
    ]
    keys = ["stream_name", "minute_start"]
    minute_stats = (
        reduce(DataFrame.unionByName, metric_dfs)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_messages"),
            F.sum("size").alias("payload_bytes"),
            F.max("size").alias("max_bytes"),
            count_if(~col("readable")).alias("n_bad_json"),
        )
    )
    return start_upsert_stream(minute_stats, keys, lake, "live_throughput", continuous)


def feed_sessions(
    messages: DataFrame, lake: Lake, continuous: bool = False, gap: int = SESSION_GAP
) -> LiveTable:
    """Sessionize messages by key, allowing at most `gap` microseconds between arrivals.

    Spark's `session_window` shuffles all rows for a key to one task and drops late messages.
    Instead, this stream keeps one aggregate per key and time bucket of length `gap`. Messages in
    a bucket always share a session, so sessions can be derived from the aggregates alone, and a
    late message can still merge two sessions.
    """
    buckets = messages.groupBy(
        "partition_key", floor_time("arrived_at", gap).alias("slot")
    ).agg(
        F.min("arrived_at").alias("session_start"),
        F.max("arrived_at").alias("session_end"),
        count("*").alias("n_messages"),
    )
    bucket_table = start_upsert_stream(
        buckets, ["slot", "partition_key"], lake, "live_feed_slots", continuous
    )

    def read_sessions() -> DataFrame:
        buckets_with_week = bucket_table.read().withColumn(
            "week", floor_time("slot", _WEEK)
        )
        weekly_sessions = _merge_intervals(
            buckets_with_week, ["partition_key", "week"], gap
        )
        return _merge_intervals(weekly_sessions, ["partition_key"], gap)

    return LiveTable(bucket_table.query, read_sessions)


def _merge_intervals(intervals: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Merge disjoint intervals that are at most `gap` apart within each group."""
    window_spec = Window.partitionBy(*keys).orderBy("session_start")
    idle_micros = micros_between(lag("session_end").over(window_spec), "session_start")
    return (
        intervals.withColumn("starts_anew", idle_micros > gap)
        .withColumn("session", count_if("starts_anew").over(window_spec))
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_messages").alias("n_messages"),
        )
        .drop("session")
    )
