"""Encode partition values as directory names.

Spark writes '' and null to the same partition and reads both back as null, and a very long value
or a control character fails the write. Such values get a placeholder label as their directory
name, and the original value is stored in a separate column in the data files.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    replace,
    translate,
    try_url_decode,
    when,
    xxhash64,
)

NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"
PLACEHOLDER_PREFIX = "__"
EMPTY_LABEL = "__EMPTY__"

# Leaves room for the table and key names within the 255-byte file name limit.
_MAX_LABEL_BYTES = 200

# Printable characters that Hive-style paths percent-encode. '%' is first to avoid double escaping.
_RESERVED_CHARS = "%\"#'*/:=?[\\]^{"


def exact_column(key: str) -> str:
    """Return the name of the column that holds the original `key` for placeholder partitions."""
    return f"{key}_exact"


def is_invalid_partition_value(value: Column) -> Column:
    """Check whether the value is unusable as the name of a discoverable partition directory."""
    n_reserved = length(value) - length(translate(value, _RESERVED_CHARS, ""))
    # During staging, each reserved character is escaped twice and takes five bytes.
    has_invalid_length = ~(octet_length(value) + 4 * n_reserved).between(
        1, _MAX_LABEL_BYTES
    )
    # Readers treat names ending in ._COPYING_ as incomplete uploads and skip them.
    has_invalid_pattern = value.rlike(r"\p{Cntrl}|\._COPYING_\z")
    return ~value.rlike(r"\A[\w-]{1,100}+\z") & (
        has_invalid_length | has_invalid_pattern
    )


def _needs_placeholder(value: Column) -> Column:
    return value.startswith(PLACEHOLDER_PREFIX) | is_invalid_partition_value(value)


def original_value_if_replaced(value: Column) -> Column:
    """Return the value if its partition uses a placeholder label, otherwise null."""
    return when(_needs_placeholder(value), value)


def to_partition_label(value: Column) -> Column:
    """Return the value if it is usable as a directory name, otherwise its placeholder."""
    hashed = concat(lit(PLACEHOLDER_PREFIX), F.hex(xxhash64(value)))
    return (
        when(value == "", EMPTY_LABEL)
        .when(_needs_placeholder(value), hashed)
        .otherwise(value)
    )


def escape_label(label: Column) -> Column:
    """Escape the label as Spark does in partition paths."""
    escaped = reduce(
        lambda acc, char: replace(acc, lit(char), lit(f"%{ord(char):02X}")),
        _RESERVED_CHARS,
        label,
    )
    is_path_safe = label.rlike(r"\A[\w.-]*+\z")
    return coalesce(when(is_path_safe, label).otherwise(escaped), lit(NULL_LABEL))


def unescape(text: Column) -> Column:
    """Decode percent-encoded text, returning malformed input unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
