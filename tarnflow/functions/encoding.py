"""Base64 encoding for record payloads: standard alphabet, padded, without line breaks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    lit,
    octet_length,
    replace,
    try_validate_utf8,
    unbase64,
    when,
)


def decode_base64(data: Column) -> Column:
    """Decode base64 to bytes, or return null if it is malformed.

    Validation is explicit because Spark's own check tolerates spaces and missing padding.
    """
    is_valid = data.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (octet_length(data) % 4 == 0)
    return when(is_valid, unbase64(data))


def decode_utf8(content: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(content.cast("string"))


def encode_base64(text: Column) -> Column:
    """Encode the text's UTF-8 bytes as base64, removing the line breaks that Spark inserts."""
    return replace(base64(text.cast("binary")), lit("\r\n"))
