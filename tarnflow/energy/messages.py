"""Convert downloaded demand documents to messages, and messages to raw-zone lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode_outer, try_variant_get, when

from tarnflow.feed import typed_fields
from tarnflow.functions.json_text import strip_line_breaks
from tarnflow.functions.payloads import as_double, as_string, to_object
from tarnflow.functions.times import utc_date
from tarnflow.operators.records import json_error, json_objects, with_fields

# Reading schema: series title, demand in MW, local timestamp string, source-reported percentage.
READING_FIELDS = {
    "tipo": "string",
    "valor": "double",
    "timestamp_origen": "string",
    "porcentaje": "double",
}

# Schema of a document's `included` array. Leaf values remain variants until they are validated.
_SERIES_SCHEMA = """array<struct<attributes: struct<
    title: variant,
    values: array<struct<value: variant, datetime: variant, percentage: variant>>
>>>"""


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add an `all_series` array to each document, with malformed parts set to null.

    If `body` is not a single JSON object, retain it and set `error_type`; otherwise null it out.
    """
    is_malformed = col("fields").isNull()
    included = try_variant_get(col("fields")["included"], "$", _SERIES_SCHEMA)
    parsed_cols = {
        "body": when(is_malformed, col("body")),
        "error_type": json_error("body"),
        "all_series": included["attributes"],
    }
    return with_fields(documents, "body").withColumns(parsed_cols).drop("fields")


def flatten_series(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per reading, with 1-based `series_no` and `value_no`.

    Invalid fields become null. An unparseable document yields a single row with its `error_type`.
    """
    document_cols = ["source_id", "error_type", "body"]
    return (
        parse_documents(documents)
        .select(
            *document_cols, posexplode_outer("all_series").alias("series_no", "series")
        )
        .select(
            *document_cols,
            "series_no",
            as_string(col("series.title")).alias("tipo"),
            "series.values",
        )
        .select("*", posexplode_outer("values").alias("value_no", "reading"))
        .filter(col("value_no").isNotNull() | col("error_type").isNotNull())
        .select(
            *document_cols,
            (col("series_no") + 1).alias("series_no"),
            (col("value_no") + 1).alias("value_no"),
            "tipo",
            as_double(col("reading.value")).alias("valor"),
            as_string(col("reading.datetime")).alias("timestamp_origen"),
            as_double(col("reading.percentage")).alias("porcentaje"),
        )
    )


def documents_to_messages(documents: DataFrame) -> DataFrame:
    """Build one message per reading, keyed by series; reject unparseable documents entirely."""
    is_valid = col("error_type").isNull()
    return flatten_series(documents).select(
        "source_id",
        when(is_valid, array("series_no", "value_no")).alias("position"),
        col("tipo").alias("partition_key"),
        when(is_valid, to_object(*READING_FIELDS))
        .otherwise(col("body"))
        .alias("payload"),
        "error_type",
    )


def processing_date(arrived_at: Column | str) -> Column:
    """Return a reading's raw-zone partition value: its UTC arrival date, not its event date."""
    return utc_date(arrived_at).cast("string")


def key_by_arrival(messages: DataFrame) -> DataFrame:
    """Prepare messages for delivery, passing any JSON object through, keyed by arrival date."""
    delivery_cols = {
        "error_type": json_error(),
        "processing_date": processing_date("arrived_at"),
        "line": strip_line_breaks(col("payload")),
    }
    return with_fields(messages).withColumns(delivery_cols)


def parse_reading_messages(messages: DataFrame) -> DataFrame:
    """Parse messages that are JSON objects into typed readings with record id and arrival time."""
    return json_objects(messages).select(
        "record_id", "arrived_at", *typed_fields(READING_FIELDS)
    )
