"""Edit JSON objects as text, so that unmodified values are preserved verbatim."""

import re
from collections.abc import Collection, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    contains,
    get,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
)

from tarnflow.functions.binding import let

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR_PATTERN = rf"(?:{STRING_PATTERN}|[\w.+-]++)"
# Matches a delimiter (bracket, brace or comma) or all the text between two delimiters.
_TOKEN_PATTERN = rf'[\[\]{{}},]|(?:[^"\[\]{{}},]++|{STRING_PATTERN})++'


def strip_line_breaks(json_text: Column) -> Column:
    """Remove line breaks from valid JSON, where they can only occur between tokens."""
    has_breaks = contains(json_text, lit("\n")) | contains(json_text, lit("\r"))
    return when(has_breaks, regexp_replace(json_text, r"[\r\n]+", "")).otherwise(
        json_text
    )


def _tokenize_json(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _find_top_level_positions(tokens: Column, *delimiters: str) -> Column:
    """Return the 1-based token positions of `delimiters` at nesting depth 1."""

    def make_state(pos: Column, depth: Column, matches: Column) -> Column:
        return struct(pos.alias("place"), depth.alias("depth"), matches.alias("found"))

    def scan_token(acc: Column, token: Column) -> Column:
        pos = acc["place"] + 1
        depth = acc["depth"]
        matches = acc["found"]
        depth_delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        appended = when(
            (depth == 1) & token.isin(*delimiters), concat(matches, array(pos))
        )
        return make_state(pos, depth + depth_delta, appended.otherwise(matches))

    initial_state = make_state(lit(0), lit(0), array().cast("array<int>"))
    return aggregate(tokens, initial_state, scan_token)["found"]


def members(line: Column) -> Column:
    """Split a valid JSON object of any nesting depth into its top-level `"name": value` strings."""

    def split_members(tokens: Column, end_positions: Column) -> Column:
        def extract_member(end: Column, index: Column) -> Column:
            start = coalesce(get(end_positions, index - 1), lit(1)) + 1
            return array_join(F.slice(tokens, start, end - start), "")

        return F.filter(
            transform(end_positions, extract_member),
            lambda member: member.contains('"'),
        )

    return let(
        _tokenize_json(substr(line, instr(line, "{"))),
        lambda tokens: let(
            _find_top_level_positions(tokens, ",", "}"), partial(split_members, tokens)
        ),
    )


def extract_leading_object(text: Column) -> Column:
    """Return `text` through the closing brace of its first object, or null if there is none."""

    def join_object_tokens(tokens: Column) -> Column:
        return array_join(
            F.slice(tokens, 1, get(_find_top_level_positions(tokens, "}"), 0)), ""
        )

    return let(_tokenize_json(text), join_object_tokens)


def edit_object(
    line: Column,
    put: Mapping[str, Column],
    drop: Collection[str] = (),
    set_aside: str = "",
) -> Column:
    """Set the top-level fields in `put` and remove those in `drop` in a valid one-line JSON object.

    Null values in `put` are omitted, and at least one value must be non-null. An existing field
    named in `put` is overwritten or, if `set_aside` is given, renamed to a unique name with that
    prefix. The object is tokenized only if it may contain one of the names, possibly escaped.
    """
    new_fields = struct(*(value.alias(name) for name, value in put.items()))
    json_prefix = regexp_replace(
        to_json(new_fields, {"ignoreNullFields": "true"}), r"}\z", ""
    )
    to_rename, to_remove = (list(put), list(drop)) if set_aside else ([], [*put, *drop])

    def remove_or_rename_fields(text: Column) -> Column:
        # One regex search per name is many times faster than a single search with alternation.
        patterns = [*(re.escape(f'"{name}"') for name in (*put, *drop)), r"\\u00[2-7]"]
        rebuilt = let(
            members(text),
            lambda fields: _rebuild_object(fields, to_remove, to_rename, set_aside),
        )
        return when(reduce(or_, map(text.rlike, patterns)), rebuilt).otherwise(text)

    def prepend_new_fields(text: Column) -> Column:
        rest = substr(text, instr(text, "{") + 1)
        return concat(json_prefix, when(text.contains('"'), ",").otherwise(""), rest)

    return let(
        let(reduce(_remove_scalar_field, drop, line), remove_or_rename_fields),
        prepend_new_fields,
    )


def _remove_scalar_field(line: Column, name: str) -> Column:
    """Remove the field if it is a scalar, is not last, and no nested value precedes it."""
    key_pattern = re.escape(f'"{name}"') + r"\s*+:"
    prefix_pattern = rf'\A(\s*+\{{(?:[^"{{\[]++|(?!{key_pattern}){STRING_PATTERN})*+)'
    return regexp_replace(
        line, rf"{prefix_pattern}{key_pattern}\s*+{_SCALAR_PATTERN}\s*+,\s*+", "$1"
    )


def _parse_member_name(member: Column) -> Column:
    return try_parse_json(regexp_extract(member, STRING_PATTERN, 0)).try_cast("string")


def _rebuild_object(
    fields: Column, to_remove: list[str], to_rename: list[str], prefix: str
) -> Column:
    """Build a JSON object from `fields`, dropping `to_remove` and adding `prefix` to `to_rename`.

    New names are padded with underscores to avoid collisions.
    """

    def rename_member(member: Column) -> Column:
        base_name = concat(lit(prefix), _parse_member_name(member))
        conflicts = F.filter(
            transform(fields, _parse_member_name),
            lambda name: name.startswith(base_name),
        )
        max_length = array_max(transform(conflicts, lambda name: length(name)))
        unique_name = rpad(base_name, coalesce(max_length + 1, length(base_name)), "_")
        rest = regexp_replace(member, rf"\A\s*+{STRING_PATTERN}", "")
        renamed_member = concat(lit('"'), unique_name, lit('"'), rest)
        return when(
            _parse_member_name(member).isin(to_rename), renamed_member
        ).otherwise(member)

    output_fields = (
        F.filter(fields, lambda member: ~_parse_member_name(member).isin(to_remove))
        if to_remove
        else fields
    )
    output_fields = (
        transform(output_fields, rename_member) if to_rename else output_fields
    )
    return concat(lit("{"), array_join(output_fields, ","), lit("}"))
