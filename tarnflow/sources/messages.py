"""Keyed message streams, stored as folders of Parquet files.

Jobs depend only on the four columns of `MESSAGE_SCHEMA`, so a message broker source can replace
a folder with a single `select`.
"""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.sources.folders import RECURSIVE_LOOKUP, read_folder, stream_folder

MESSAGE_COLUMNS = ["record_id", "partition_key", "arrived_at", "payload"]
MESSAGE_SCHEMA = (
    "record_id bigint, partition_key string, arrived_at timestamp, payload string"
)


def stream_messages(
    spark: SparkSession, location: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the messages at `location`, including those published later."""
    return stream_folder(
        spark, location, "parquet", MESSAGE_SCHEMA, RECURSIVE_LOOKUP, batch_bytes
    )


def read_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read the messages published so far, with the source file and position of each."""
    schema = f"{MESSAGE_SCHEMA}, source_id string, position array<int>"
    return read_folder(spark, location, "parquet", schema, RECURSIVE_LOOKUP)
