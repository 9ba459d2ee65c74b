"""Read, validate and normalize records from uploaded catalog files."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    when,
)

from tarnflow.functions.numbers import is_finite, parse_decimal, parse_integer
from tarnflow.functions.payloads import to_object
from tarnflow.functions.text import LIST_SEPARATOR
from tarnflow.operators.records import BAD_VALUE
from tarnflow.sources.csv_files import split_records, with_cells
from tarnflow.sources.files import read_first_records

# Catalog file columns, in their default order.
CATALOG_COLUMNS = (
    "appid",
    "name",
    "release_year",
    "release_date",
    "genres",
    "categories",
    "price",
    "recommendations",
    "developer",
    "publisher",
)

# Record limit for a trial ingest, and the fallback routing key for games without genres.
INGEST_LIMIT = 2_000
UNKNOWN_GENRE = "Unknown"


def read_catalog_records(files: DataFrame, limit: int | None = None) -> DataFrame:
    """Read data records as strings, optionally only the first `limit` by file and position."""
    split_fn = partial(split_records, columns=CATALOG_COLUMNS)
    records = (
        split_fn(files)
        if limit is None
        else read_first_records(files, split_fn, "row_no", limit)
    )
    return with_cells(records, CATALOG_COLUMNS)


def _parse_numeric_columns() -> dict[str, Column]:
    """Parse `price` and `recommendations`, mapping empty values to zero and invalid ones to null."""
    price = col("price")
    rec_count = col("recommendations")
    return {
        "price": when(price == "", 0.0).otherwise(parse_decimal(price)),
        "recommendations": when(rec_count == "", 0).otherwise(parse_integer(rec_count)),
    }


def normalize_games(records: DataFrame) -> DataFrame:
    """Fill missing or null catalog columns with empty strings, then parse the numeric columns."""
    filled_columns = {
        name: coalesce(name, lit("")) if name in records.columns else lit("")
        for name in CATALOG_COLUMNS
    }
    return records.withColumns(filled_columns).withColumns(_parse_numeric_columns())


def routing_key(genres: Column) -> Column:
    """Return the first genre unmodified, or `UNKNOWN_GENRE` if `genres` is null or empty."""
    first_genre = substring_index(genres, LIST_SEPARATOR, 1)
    return when(genres != "", first_genre).otherwise(UNKNOWN_GENRE)


def files_to_messages(files: DataFrame) -> DataFrame:
    return records_to_messages(read_catalog_records(files))


def _build_payload() -> Column:
    """Build the JSON payload, keeping overflowed prices numeric where Spark writes "Infinity"."""
    payload = to_object(*CATALOG_COLUMNS)
    patched_payload = regexp_replace(
        payload, ',"price":"(-?)Infinity"', r',"price":$1\1e999'
    )
    return when(is_finite("price"), payload).otherwise(patched_payload)


def records_to_messages(records: DataFrame) -> DataFrame:
    """Build one message per record. Invalid numbers flag an error and preserve the raw values."""
    present_columns = [name for name in CATALOG_COLUMNS if name in records.columns]
    with_raw_values = records.withColumn("cells", struct(*present_columns))
    is_valid = col("price").isNotNull() & col("recommendations").isNotNull()
    return normalize_games(with_raw_values).select(
        "source_id",
        array("row_no").alias("position"),
        routing_key(col("genres")).alias("partition_key"),
        when(is_valid, _build_payload()).otherwise(to_json("cells")).alias("payload"),
        when(~is_valid, BAD_VALUE).alias("error_type"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's record counts by validation result and its missing header columns."""
    records = split_records(files, CATALOG_COLUMNS, keep_empty=True)
    invalid_price = col("price").isNull()
    invalid_rec_count = ~invalid_price & col("recommendations").isNull()
    missing_columns = [
        when(col("places")[index].isNull(), name)
        for index, name in enumerate(CATALOG_COLUMNS)
    ]
    return (
        normalize_games(with_cells(records, CATALOG_COLUMNS))
        .groupBy("source_id", "places")
        .agg(
            count("row_no").alias("n_records"),
            (count("row_no") - count_if(invalid_price | invalid_rec_count)).alias(
                "n_sent"
            ),
            count_if(invalid_price).alias("n_bad_price"),
            count_if(invalid_rec_count).alias("n_bad_recommendations"),
            count_if(col("n_cells") < col("header_size")).alias("n_short"),
            count_if(col("n_cells") > col("header_size")).alias("n_long"),
        )
        .withColumn("missing_columns", concat_ws(",", *missing_columns))
        .drop("places")
    )
