"""Readers for a feed's records in the raw zone."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, left, lit, regexp_extract
from pyspark.sql.types import StructType

from tarnflow.feed import Feed, typed_fields
from tarnflow.functions.binding import let
from tarnflow.functions.folders import exact_column
from tarnflow.functions.payloads import allow_duplicate_keys, as_bigint, parse_object
from tarnflow.lake import Lake
from tarnflow.operators.records import json_objects
from tarnflow.sources.folders import LF_LINES, read_folder, with_exact_key
from tarnflow.sources.tables import SCHEMAS


def read_raw_lines(
    spark: SparkSession, feed: Feed, lake: Lake, file_prefix: str = ""
) -> DataFrame:
    """Read each landed `line` unparsed, with the partition value from its folder name.

    If `file_prefix` is set, only files whose names start with it are read.
    """
    schema = f"line string, {feed.partition} string"
    options = {**LF_LINES, "pathGlobFilter": f"{file_prefix}*"}
    return read_folder(spark, lake.raw(feed.table), "text", schema, options)


def read_raw(
    spark: SparkSession, feed: Feed, lake: Lake, file_prefix: str = ""
) -> DataFrame:
    """Read landed records with `record_id`, the partition column and the feed's typed fields."""
    field_types = {"record_id": "bigint", **feed.fields}
    records = parse_typed_records(
        read_raw_lines(spark, feed, lake, file_prefix), field_types, feed.partition
    )
    return records.select("record_id", *records.drop("record_id").columns)


def parse_typed_records(
    lines: DataFrame, field_types: Mapping[str, str], key: str
) -> DataFrame:
    """Parse each `line` that is a JSON object using `field_types`, keeping the partition `key`."""
    data_field_types = {
        name: data_type for name, data_type in field_types.items() if name != key
    }
    fields = typed_fields({exact_column(key): "string", **data_field_types})
    return with_exact_key(json_objects(lines, "line").select(key, *fields), key)


def read_landed_ids(spark: SparkSession, feed: Feed, lake: Lake) -> DataFrame:
    """Read each landed `record_id`. Delivered lines start with it, so they skip JSON parsing."""
    allow_duplicate_keys(spark)
    line = col("line")
    leading_id = regexp_extract(left(line, lit(40)), r'\A\{"record_id":(-?\d++)[,}]', 1)
    parsed_id = let(parse_object(line)["record_id"], as_bigint)
    record_id = coalesce(leading_id.try_cast("bigint"), parsed_id)
    return read_raw_lines(spark, feed, lake).select(record_id.alias("record_id"))


def raw_export(spark: SparkSession, feed: Feed, lake: Lake) -> DataFrame:
    """Return landed records cast to the `raw_<table>` schema used by the analyses."""
    schema = StructType.fromDDL(SCHEMAS[f"raw_{feed.table}"])
    typed_columns = [col(field.name).try_cast(field.dataType) for field in schema]
    return read_raw(spark, feed, lake).select(*typed_columns).toDF(*schema.names)
