"""Delimited list parsing and string normalization."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
)

LIST_SEPARATOR = ";"

# Maps each accented Latin letter to its base letter.
_PLAIN_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x250))
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def has_text(col_name: str) -> Column:
    """Return true where the column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return nullif(col(col_name), lit(""))


def tokens(text: Column | str) -> Column:
    """Split a delimited list, preserving whitespace, duplicates and empty tokens."""
    return split(text, LIST_SEPARATOR)


def token_set(text: Column | str) -> Column:
    """Return distinct non-empty tokens sorted by code point, or an empty array for null."""
    all_tokens = tokens(coalesce(text, lit("")))
    return sort_array(array_distinct(array_remove(all_tokens, "")))


def normalize_case_and_whitespace(text: Column | str) -> Column:
    """Lowercase and trim the text, collapsing consecutive whitespace to a single space."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def strip_accents(text: Column | str) -> Column:
    translated = translate(
        text, "".join(_PLAIN_LETTERS), "".join(_PLAIN_LETTERS.values())
    )
    return regexp_replace(translated, r"[\u0300-\u036f]", "")
