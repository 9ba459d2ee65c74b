"""Apply a feed's transform to batches of encoded records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, posexplode, when

from tarnflow.feed import Feed
from tarnflow.functions.encoding import encode_base64
from tarnflow.operators.records import decode_records

# Per-record transform result statuses.
OK = "Ok"
FAILED = "ProcessingFailed"


def unpack_batches(batches: DataFrame) -> DataFrame:
    """Explode `records` into one decoded row per record, with a 1-based `record_no`."""
    records = batches.select("*", posexplode("records").alias("record_no", "record"))
    return decode_records(
        records.select(
            "batch_id",
            (col("record_no") + 1).alias("record_no"),
            "stream_name",
            col("invoked_at").alias("arrived_at"),
            "record.record_id",
            "record.data",
        )
    )


def encode_line(line: Column) -> Column:
    """Append a newline to a JSON line and base64-encode it."""
    return encode_base64(concat(line, lit("\n")))


def encode_records(transformed: DataFrame, *extra_cols: str) -> DataFrame:
    """Build each record's response: its new line in base64, or its original `data` on failure."""
    error = coalesce("decode_error", "error_type")
    encoded = encode_line(col("line"))
    return transformed.select(
        "batch_id",
        "record_no",
        "record_id",
        when(error.isNull(), OK).otherwise(FAILED).alias("result"),
        error.alias("error_type"),
        *(when(error.isNull(), col(name)).alias(name) for name in extra_cols),
        when(error.isNull(), encoded).otherwise(col("data")).alias("data"),
    )


def transform_batches(batches: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Decode, transform and re-encode each record in the feed's batches independently.

    The result includes the partition key and any `extra_cols` added by the transform.
    """
    records = unpack_batches(batches.filter(col("stream_name") == feed.name))
    return encode_records(feed.transform(records), feed.partition, *extra_cols)
