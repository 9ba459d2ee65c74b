"""Lenient transforms for replaying slightly malformed records.

Each repairs the payload before passing it to a strict transform, so recovered records are
validated, enriched and partitioned exactly like normally delivered records.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    is_variant_null,
    length,
    regexp_extract,
    substr,
    translate,
    when,
)

from tarnflow.feed import Feed, Transform
from tarnflow.functions.binding import let
from tarnflow.functions.json_text import (
    edit_object,
    extract_leading_object,
    strip_line_breaks,
)
from tarnflow.functions.numbers import parse_decimal, parse_integer
from tarnflow.functions.payloads import as_string
from tarnflow.operators.evaluation import with_column_no_pushdown
from tarnflow.operators.records import with_fields

_SPACE = r"[ \t\r\n]*+"
_JSON_ARRAY = rf"(?s)\A{_SPACE}\[(.*)\]{_SPACE}\z"
_WITH_FRACTION = r"\A *+(?=[+-]?\.?\d)([+-]?)(\d*+)\.\d*+ *+\z"


def with_repairs(feed: Feed, *repairs: Transform) -> Feed:
    """Return a copy of `feed` that applies `repairs`, in order, before its transform."""

    def transform(messages: DataFrame) -> DataFrame:
        for repair in repairs:
            messages = repair(messages)
        return feed.transform(messages)

    return replace(feed, transform=transform)


def unwrap_objects(messages: DataFrame) -> DataFrame:
    """Unwrap JSON objects from single-element arrays, and strip trailing text after an object.

    Trailing text with another opening brace is preserved, since it may be a second record.
    """
    payload = col("payload")

    def keep_if_only_object(obj: Column) -> Column:
        return when(~substr(payload, length(obj) + 1).contains("{"), obj)

    array_body = when(
        payload.rlike(_JSON_ARRAY), regexp_extract(payload, _JSON_ARRAY, 1)
    )
    unwrapped = coalesce(
        array_body, let(extract_leading_object(payload), keep_if_only_object), payload
    )
    return with_column_no_pushdown(messages, "payload", unwrapped)


def mend_game_numbers(messages: DataFrame) -> DataFrame:
    """Default null or empty numbers to 0, fix decimal commas in prices and truncate counts."""

    def parse_price(text: Column) -> Column:
        return when(text.contains(","), parse_decimal(translate(text, ",", ".")))

    def parse_count(text: Column) -> Column:
        int_part = concat_ws(
            "0", *(regexp_extract(text, _WITH_FRACTION, n) for n in (1, 2))
        )
        return when(text.rlike(_WITH_FRACTION), parse_integer(int_part))

    def repair_field(
        df: DataFrame, name: str, parse: Callable[[Column], Column]
    ) -> DataFrame:
        raw_value = col("fields")[name]
        payload = col("payload")
        is_blank = is_variant_null(raw_value) | (as_string(raw_value) == "")
        number = when(is_blank, 0).otherwise(parse(as_string(raw_value)))
        edited = when(
            number.isNotNull(), edit_object(strip_line_breaks(payload), {name: number})
        )
        return with_column_no_pushdown(df, "payload", edited.otherwise(payload))

    price_repaired = repair_field(with_fields(messages), "price", parse_price)
    return repair_field(price_repaired, "recommendations", parse_count).drop("fields")
