"""Decode records and parse their JSON payloads without failing on malformed input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tarnflow.functions.encoding import decode_base64, decode_utf8
from tarnflow.functions.payloads import (
    allow_duplicate_keys,
    is_oversized_object,
    parse_object,
)
from tarnflow.operators.evaluation import with_column_no_pushdown

BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
BAD_VALUE = "bad_value"
# A well-formed object with a field name or number that exceeds the parser's length limits.
OVERSIZED_JSON = "oversized_json"


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the base64 `data` column into `payload` text, setting `decode_error` on failure."""
    content = col("content")
    error = when(content.isNull(), BAD_BASE64).when(col("payload").isNull(), BAD_UTF8)
    return (
        with_column_no_pushdown(records, "content", decode_base64(col("data")))
        .withColumn("payload", decode_utf8(content))
        .withColumn("decode_error", error)
        .drop("content")
    )


def with_fields(df: DataFrame, json_col: str = "payload") -> DataFrame:
    """Add `fields`, the JSON object parsed from `json_col`, or null if there is no valid object."""
    allow_duplicate_keys(df.sparkSession)
    return with_column_no_pushdown(df, "fields", parse_object(col(json_col)))


def json_error(json_col: str = "payload") -> Column:
    """Return the error type if `with_fields` parsed no object from `json_col`, otherwise null."""
    reason = when(is_oversized_object(col(json_col)), OVERSIZED_JSON).otherwise(
        BAD_JSON
    )
    return when(col("fields").isNull(), reason)


def json_objects(df: DataFrame, json_col: str = "payload") -> DataFrame:
    """Return the rows where `json_col` is a single JSON object, with its parsed `fields`."""
    return with_fields(df, json_col).filter(col("fields").isNotNull())
