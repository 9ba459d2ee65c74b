"""Strict parsing and typed field access for schemaless JSON payloads.

A payload is parsed into a map from field name to variant. Unlike a fixed struct, this preserves
unknown fields and distinguishes missing fields from nulls, and "5" from 5.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    octet_length,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from tarnflow.functions.binding import let
from tarnflow.functions.json_text import STRING_PATTERN
from tarnflow.functions.numbers import parse_integer, parse_numeric

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Maps a variant's SQL type prefix to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "integer",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}

# Spark's parser rejects keys over 50,000 characters and numbers over 1,000 digits.
# Replacing each match with its capture groups empties long keys and truncates long numbers.
_MAX_DIGITS = 1_000
_LONG_TOKEN_PATTERN = rf'(")(?=[^"]{{200}})(?:[^"\\]++|\\.)*+(")(?=\s*+:)|({STRING_PATTERN})|(\d{{200}})\d++'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in nested objects, as JSON permits, for the whole session.

    Spark reads this setting at execution time, so it must remain set after the query is built.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """Parse the top-level fields of `text`; return null unless it is exactly one RFC 8259 object.

    Spark stops after the first JSON value and ignores trailing content. To detect this, the text
    is wrapped in an array, followed by a sentinel containing its hash. If the sentinel is parsed
    as the second element, there was no trailing content.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"seal":'), checksum.cast("string"), lit("}]")
    )
    return let(
        from_json(wrapped, "array<map<string,variant>>", STRICT_JSON),
        lambda items: when(
            get(items, 1)["seal"].try_cast("bigint") == checksum,
            _deduplicate_keys(items[0]),
        ),
    )


def _deduplicate_keys(fields: Column) -> Column:
    keys = map_keys(fields)
    last_entries = F.filter(
        reverse(map_entries(fields)),
        lambda entry, index: array_position(reverse(keys), entry["key"]) == index + 1,
    )
    has_unique_keys = size(array_distinct(keys)) == size(fields)
    return when(has_unique_keys, fields).otherwise(map_from_entries(last_entries))


def is_object(text: Column) -> Column:
    return parse_object(text).isNotNull()


def is_oversized_object(text: Column) -> Column:
    """Check whether unparseable `text` would parse with shorter keys and numbers."""
    truncated = regexp_replace(text, _LONG_TOKEN_PATTERN, "$1$2$3$4")
    return (octet_length(text) > _MAX_DIGITS) & let(truncated, is_object)


def _type_tag(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)


def json_type(value: Column) -> Column:
    """Return the JSON type name; 'integer' means a 64-bit number with no fraction or exponent."""
    type_map = create_map(*(lit(item) for pair in _JSON_TYPES.items() for item in pair))
    return type_map[_type_tag(value)]


def is_number(value: Column) -> Column:
    return _type_tag(value).isin("BIG", "DEC", "DOU")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(_type_tag(value) == "STR", value.try_cast("string"))


def as_text(value: Column) -> Column:
    """Cast any value to a string; 2023 becomes '2023' and 2023.0 becomes '2023.0'.

    Variants preserve 38 digits but drop trailing zeros. An integral decimal that fits in a
    64-bit integer must therefore have had a fractional part in the source.
    """
    text = value.try_cast("string")
    is_integral_decimal = (_type_tag(value) == "DEC") & parse_integer(text).isNotNull()
    return when(is_integral_decimal, concat(text, lit(".0"))).otherwise(text)


def as_double(value: Column) -> Column:
    """Cast a number or numeric string to double; return null otherwise."""
    parsed = parse_numeric(value.try_cast("string"))
    return when(is_number(value), value.try_cast("double")).otherwise(parsed)


def as_bigint(value: Column) -> Column:
    """Cast a number (truncated toward zero) or integer string to bigint; return null otherwise."""
    parsed = parse_integer(value.try_cast("string"))
    return when(is_number(value), value.try_cast("bigint")).otherwise(parsed)


def to_object(*columns: Column | str) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return to_json(struct(*columns), LOSSLESS_JSON)
