"""Strict parsing of numeric strings.

A plain cast is too permissive for validation, as it accepts '1d', 'inf' and hexadecimal.
These parsers ignore surrounding spaces and return null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_DECIMAL_LITERAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

DECIMAL_PATTERN = rf"\A *+{_DECIMAL_LITERAL_PATTERN} *+\z"
NUMERIC_PATTERN = rf"\A *+(?:{_DECIMAL_LITERAL_PATTERN}|NaN) *+\z"
INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign, fraction and exponent as a double."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_numeric(text: Column) -> Column:
    """Parse a decimal string or 'NaN' as a double."""
    return when(text.rlike(NUMERIC_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer. Decimal strings such as '5.0' return null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_finite(col: Column | str) -> Column:
    """Return false for infinity and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(col) < float("inf")


def finite(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(col_name), F.col(col_name))
