"""Quarantine rejected records in the error zone as JSON lines, with one folder per error type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace

from tarnflow.functions.payloads import LOSSLESS_JSON, to_object
from tarnflow.lake import ERROR_ZONE, Lake
from tarnflow.sinks.staging import append_lines
from tarnflow.sources.folders import read_folder

_REJECTED_MESSAGE_SCHEMA = (
    "stream_name string, record_id bigint, error_type string, partition_key string, "
    "arrived_at timestamp, payload string, stage string, source_id string, position array<int>"
)


def error_folder() -> Column:
    """Return the folder for a record's `error_type`, relative to the lake root."""
    return concat(lit(f"{ERROR_ZONE}/"), regexp_replace("error_type", r"[^\w-]", "_"))


def error_line(stream_name: str, stage: str, columns: list[str]) -> Column:
    """Build a JSON line from a message's stream, stage, error type and unmodified `columns`."""
    metadata_columns = [
        lit(stream_name).alias("stream_name"),
        lit(stage).alias("stage"),
    ]
    return to_object(*metadata_columns, "error_type", *columns)


def quarantine(
    messages: DataFrame, lake: Lake, stream_name: str, stage: str, staging_dir: str
) -> None:
    """Append messages with an `error_type` to the error zone, exactly once per `staging_dir`."""
    columns = [name for name in messages.columns if name != "error_type"]
    lines = messages.filter(col("error_type").isNotNull()).select(
        error_folder().alias("folder"),
        error_line(stream_name, stage, columns).alias("line"),
    )
    append_lines(lines, lake.root, staging_dir)


def read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all quarantined messages, each with the `stage` that rejected it."""
    options = {**LOSSLESS_JSON, "recursiveFileLookup": "true"}
    return read_folder(
        spark, lake.error_zone, "json", _REJECTED_MESSAGE_SCHEMA, options
    )
