"""Health reports for the message streams and the error zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    struct,
)

from tarnflow.functions.payloads import json_type
from tarnflow.functions.times import MINUTE, floor_time, utc_date
from tarnflow.operators.records import decode_records, json_objects, with_fields
from tarnflow.storage import materialize


def error_zone_summary(failures: DataFrame) -> DataFrame:
    """Count failures, and how many a replay could parse, per stream, error folder and UTC day."""
    keys = ["stream_name", "error_folder", utc_date("arrived_at").alias("arrival_date")]
    parsed = with_fields(decode_records(failures)).select(
        *keys, "record_id", "attempts", isnotnull("fields").alias("readable")
    )
    return parsed.groupBy("stream_name", "error_folder", "arrival_date").agg(
        count("*").alias("n_failures"),
        count_distinct("record_id").alias("n_records"),
        F.max("attempts").alias("max_attempts"),
        count_if("readable").alias("n_readable"),
    )


def field_history(messages: DataFrame) -> DataFrame:
    """Report the frequency and first/last occurrence of each top-level field and JSON type.

    `share` is relative to the messages that are JSON objects. These are counted in the same pass,
    using their first field, to avoid parsing each payload twice.
    """
    fields = json_objects(messages).select(
        "arrived_at", posexplode_outer("fields").alias("index", "field_name", "value")
    )
    field_type = replace(json_type(col("value")), lit("integer"), lit("number"))
    field_stats = fields.groupBy("field_name", field_type.alias("json_type")).agg(
        count("*").alias("n_messages"),
        count_if(coalesce("index", lit(0)) == 0).alias("n_objects"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    field_stats = materialize(field_stats, "fields")
    share = col("n_messages") / field_stats.agg(F.sum("n_objects")).scalar()
    return field_stats.filter(col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "n_messages",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def key_load(messages: DataFrame) -> DataFrame:
    """Report the message count, bytes, share of the stream and peak minute per partition key."""
    minute = floor_time("arrived_at", MINUTE).alias("minute")
    minute_stats = messages.groupBy("partition_key", minute).agg(
        count("*").alias("n"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("size"),
    )
    key_stats = minute_stats.groupBy("partition_key").agg(
        F.sum("n").alias("n_messages"),
        F.sum("size").alias("payload_bytes"),
        F.min(struct(-col("n"), "minute"))["minute"].alias("peak_minute"),
        F.max("n").alias("peak_messages"),
    )
    share = col("n_messages") / messages.agg(count("*")).scalar()
    return key_stats.withColumn("share", share).select(
        "partition_key",
        "n_messages",
        "share",
        "payload_bytes",
        "peak_minute",
        "peak_messages",
    )
