"""Validate and enrich game messages before they are written to the raw zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

from tarnflow.feed import typed_fields
from tarnflow.functions import payloads
from tarnflow.functions.json_text import edit_object, strip_line_breaks
from tarnflow.functions.times import utc_iso_text
from tarnflow.games.files import CATALOG_COLUMNS
from tarnflow.games.tiers import POPULARITY_TIERS, PRICE_TIERS
from tarnflow.operators.records import BAD_VALUE, json_error, with_fields

# Raw zone partition value for games whose year is missing, null, empty or numeric zero.
UNKNOWN_YEAR = "unknown"

_ENRICHMENT_COLUMNS = ("processing_timestamp", "price_category", "popularity")

GAME_FIELDS = {
    **dict.fromkeys((*CATALOG_COLUMNS, *_ENRICHMENT_COLUMNS), "text"),
    "price": "double",
    "recommendations": "bigint",
}


def validate_games(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parse `payload_col` and add the numeric columns, their tiers and `error_type`.

    A missing numeric field becomes null and is tiered as zero. A field that is present must be
    valid; otherwise an explicit null or 'Free' would be misclassified as a free game.
    """
    price = col("fields")["price"]
    rec_count = col("fields")["recommendations"]
    # Fall back to double so that counts that overflow bigint still get a tier.
    numeric_rec_count = coalesce(
        col("recommendations"),
        when(payloads.is_number(rec_count), rec_count.try_cast("double")),
    )
    invalid_price = price.isNotNull() & col("price").isNull()
    invalid_rec_count = rec_count.isNotNull() & numeric_rec_count.isNull()
    error_type = json_error(payload_col).when(
        invalid_price | invalid_rec_count, BAD_VALUE
    )
    numeric_fields = struct(*typed_fields(GAME_FIELDS, "price", "recommendations"))
    return (
        with_fields(df, payload_col)
        .select("*", inline(array(numeric_fields)))
        .withColumns(
            {
                "price_category": PRICE_TIERS.of("price"),
                "popularity": POPULARITY_TIERS.of(numeric_rec_count),
                "error_type": error_type,
            }
        )
    )


def parse_valid_games(messages: DataFrame, *text_fields: str) -> DataFrame:
    """Return messages that pass `validate_games`, with their numeric fields and `text_fields`."""
    valid_games = validate_games(messages).filter(col("error_type").isNull())
    fields = typed_fields(GAME_FIELDS, *text_fields)
    return valid_games.select(
        "record_id", "arrived_at", "price", "recommendations", *fields
    )


def release_year_key(year: Column) -> Column:
    """Derive the raw zone partition value from the `release_year` variant."""
    is_zero = payloads.is_number(year) & (year.try_cast("double") == 0)
    year_text = payloads.as_text(year)
    return when(~is_zero & (year_text != ""), year_text).otherwise(UNKNOWN_YEAR)


def enrich_games(messages: DataFrame) -> DataFrame:
    """Add both tiers, the arrival timestamp and the release year partition key for delivery.

    `release_year` is dropped from the JSON line because it is stored in the partition path;
    keeping both would create a duplicate column.
    """
    json_line = edit_object(
        strip_line_breaks(col("payload")),
        put={name: col(name) for name in _ENRICHMENT_COLUMNS},
        drop=["release_year"],
    )
    derived_columns = {
        "processing_timestamp": utc_iso_text("arrived_at"),
        "release_year": release_year_key(col("fields")["release_year"]),
    }
    return (
        validate_games(messages)
        .withColumns(derived_columns)
        .withColumn("line", when(col("error_type").isNull(), json_line))
    )
