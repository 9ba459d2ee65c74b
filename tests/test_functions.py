"""Edge case tests for column expressions. The malformed inputs are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tarnflow.functions import (
    encoding,
    folders,
    json_text,
    numbers,
    payloads,
    text,
    times,
)
from tarnflow.games.files import records_to_messages, routing_key
from tarnflow.games.market import parse_release_date
from tarnflow.games.messages import validate_games
from tarnflow.games.tiers import POPULARITY_TIERS, PRICE_TIERS
from tests.awkward_tables import INF, NAN, INVALID_JSON_OBJECTS
from tests.support import assert_same_rows, frame, collect_tuples, parse_utc


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = frame(spark, [(value,) for value in cases], f"x {input_type}")
        assert_same_rows(input_df.select("x", column_fn(col("x"))), list(cases.items()))

    return assert_cases


def test_is_object_accepts_only_a_single_strict_json_object(check):
    valid_objects = [
        "{}",
        ' \n{"a": [1, {"b": null}]}\r\n',
        '{"seal": 1}',
        '{"a": 1e999}',
    ]
    check(
        payloads.is_object,
        dict.fromkeys(INVALID_JSON_OBJECTS, False) | dict.fromkeys(valid_objects, True),
    )


def test_parse_object_keeps_last_value_for_duplicate_keys(check):
    cases = {'{"a": 1, "b": 5, "a": 2}': 2.0, '{"A": 1}': None}
    check(lambda x: payloads.as_double(payloads.parse_object(x)["a"]), cases)


def test_edit_object_preserves_formatting_of_other_values(check):
    cases = {
        "{}": '{"n":1}',
        ' { "p": 1.0, "y": 2020, "big": 1e999 } ': '{"n":1, "p": 1.0, "big": 1e999 } ',
        '{"s": "\\"y\\": 1,", "y": "a,}", "z": -0.0}': '{"n":1,"s": "\\"y\\": 1,", "z": -0.0}',
        '{"p": 10.0, "big": 1e400, "y": 1}': '{"n":1,"p": 10.0, "big": 1e400}',
        '{"o": [{"e": 1E2}, "]"], "y": {}, "l": 0.10}': '{"n":1,"o": [{"e": 1E2}, "]"], "l": 0.10}',
    }
    check(lambda x: json_text.edit_object(x, {"n": lit(1)}, ["y"]), cases)


def test_edit_object_modifies_only_top_level_fields(spark):
    lines = [
        '{"y": 1}',
        '{"a": 1, "y": 1}',
        '{"a": {"y": 1, "n": 2}, "y": [1], "b": null}',
        '{"y": 1, "y": 2, "n": 5, "a": "y"}',
        '{"\\u0079": 1, "a\\"y": 2, "b": 3}',
    ]
    edited_df = frame(spark, [(line,) for line in lines], "x string").select(
        "x", json_text.edit_object(col("x"), {"n": lit(1)}, ["y"])
    )
    for before, after in collect_tuples(edited_df):
        expected = {
            key: value for key, value in json.loads(before).items() if key != "y"
        }
        assert json.loads(after) == expected | {"n": 1}
        assert len(json.loads(after, object_pairs_hook=list)) == len(json.loads(after))


def test_edit_object_renames_conflicting_field_to_unused_key(check):
    cases = {
        '{"n": null}': '{"n":1,"old_n": null}',
        '{"old_n": 1.0, "\\u006e": [2]}': '{"n":1,"old_n": 1.0,"old_n_": [2]}',
        '{"x": {"n": 5}}': '{"n":1,"x": {"n": 5}}',
    }
    check(lambda x: json_text.edit_object(x, {"n": lit(1)}, set_aside="old_"), cases)


def test_as_text_preserves_numeric_precision(check):
    literals = [
        "12345678901234567890123",
        "2023",
        "2023.0",
        "0.1234567890123456789",
        "12345678.5",
    ]
    cases = {f'{{"a": {number}}}': number for number in literals}
    check(lambda x: payloads.as_text(payloads.parse_object(x)["a"]), cases)


def test_oversized_json_has_distinct_error_type(spark):
    long_key = f'{{"{"k" * 60_000}": 1}}'
    long_number = f'{{"n": {"7" * 1_200}}}'
    cases = [(long_key, "oversized_json"), (long_number, "oversized_json")]
    cases += [(long_number[:-1], "bad_json"), (f'{{"n": "{"7" * 1_200}"}}', None)]
    validated_df = validate_games(
        frame(spark, [case[:1] for case in cases], "payload string")
    )
    assert_same_rows(validated_df.select("payload", "error_type"), cases)


def test_nested_duplicate_keys_are_valid_regardless_of_session_config(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    messages_df = frame(
        strict_session, [('{"x": {"a": 1, "a": 2}, "price": 5}',)], "payload string"
    )
    validated_df = validate_games(messages_df)
    assert collect_tuples(validated_df.select("error_type", "price")) == [(None, 5.0)]


def test_price_overflowing_double_is_published_as_number(spark):
    rows = [(1, 1, "1e999"), (1, 2, "-1e999")]
    records_df = frame(spark, rows, "source_id int, row_no int, price string")
    messages_df = records_to_messages(records_df)
    prices = [
        json.loads(payload)["price"]
        for (payload,) in collect_tuples(messages_df.select("payload"))
    ]
    assert sorted(prices) == [-INF, INF]
    validated_df = validate_games(messages_df).select("error_type", "price")
    assert_same_rows(validated_df, [(None, price) for price in prices])


def test_parses_numeric_strings(check):
    invalid_cases = dict.fromkeys(
        ["", " ", "1d", "0x10", "inf", "Infinity", "1_0", "9,99", "1\n", None]
    )
    check(
        numbers.parse_decimal,
        {" -1.5e2 ": -150.0, "5.": 5.0, "NaN": None} | invalid_cases,
    )
    check(numbers.parse_numeric, {"+.5": 0.5, " NaN": NAN, "nan": None} | invalid_cases)
    boundary_cases = {str(-(2**63)): -(2**63), str(2**63): None}
    check(
        numbers.parse_integer,
        {" +007 ": 7, "5.0": None, "1e3": None} | boundary_cases | invalid_cases,
    )


def test_parses_rfc3339_timestamps(check):
    cases = {
        "2025-10-26T02:30:00.000+02:00": parse_utc("2025-10-26T00:30:00"),
        "2025-10-26T02:30:00+01:00": parse_utc("2025-10-26T01:30:00"),
        "2024-02-29T23:59:59.9999999999Z": parse_utc("2024-02-29T23:59:59.999999"),
        "2026-01-02T00:00:00+23:59": parse_utc("2026-01-01T00:01:00"),
        "2026-01-01T00:00:00-19:30": parse_utc("2026-01-01T19:30:00"),
        "1969-12-31T23:59:59.5-00:00": parse_utc("1969-12-31T23:59:59.5"),
    }
    invalid_inputs = [
        "2025-02-29T00:00:00Z",
        "2025-13-01T00:00:00+19:00",
        "2026-01-01T00:00:60Z",
    ]
    invalid_inputs += [
        "2026-01-01 00:00:00Z",
        "2026-01-01T00:00:00+0100",
        "2026-01-01T00:00:00.Z",
        None,
    ]
    check(times.parse_rfc3339, cases | dict.fromkeys(invalid_inputs))


def test_utc_fields_ignore_session_time_zone(check):
    timestamp_strings = (
        "2026-01-02T00:00:00.000001",
        "2026-03-31T23:59:59",
        "1969-12-31T23:00",
    )
    timestamps = [parse_utc(ts) for ts in timestamp_strings]
    check(times.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp")
    iso_cases = {ts: ts.isoformat(timespec="microseconds") for ts in timestamps}
    check(times.utc_iso_text, iso_cases, "timestamp")


def test_base64_round_trip_has_no_line_breaks(check):
    def round_trip(x):
        return encoding.decode_utf8(encoding.decode_base64(encoding.encode_base64(x)))

    check(round_trip, {value: value for value in ("", "a", "ñ🎲\n" * 200, None)})


def test_tier_boundaries(check):
    prices = {
        None: "Free",
        0.0: "Free",
        -1.0: "Budget",
        9.99: "Budget",
        10.0: "Standard",
    }
    prices |= {
        29.99: "Standard",
        30.0: "Premium",
        59.99: "Premium",
        60.0: "Deluxe",
        NAN: "Deluxe",
    }
    check(PRICE_TIERS.of, prices, "double")
    counts = {None: "New", 0: "New", -1: "Low", 99: "Low", 100: "Medium", 999: "Medium"}
    check(
        POPULARITY_TIERS.of,
        counts | {1000: "High", 9999: "High", 10000: "Very High"},
        "bigint",
    )


def test_count_overflowing_bigint_is_assigned_a_tier(spark):
    validated_df = validate_games(
        frame(spark, [('{"recommendations": 1e30}',)], "payload string")
    )
    result_df = validated_df.select("error_type", "recommendations", "popularity")
    assert collect_tuples(result_df) == [(None, None, "Very High")]


def test_tokenization_and_routing_keys(check):
    check(
        routing_key, {"Action;Indie": "Action", ";Indie": "", " A": " A", "": "Unknown"}
    )
    check(text.tokens, {"A;A; B;": ["A", "A", " B", ""], "": [""], None: None})
    check(text.token_set, {"B;A;A; B;": [" B", "A", "B"], "": [], None: []})


def test_parses_release_dates(check):
    valid_cases = dict.fromkeys(
        ["Mar 5, 2023", "05 Mar, 2023", "2023-03-05"], date(2023, 3, 5)
    )
    invalid_inputs = [
        "MAR 5, 2023",
        "Mar 32, 2023",
        "Feb 29, 2023",
        "Mar 5, 23",
        "2023-3-5",
        "2023",
        None,
    ]
    check(parse_release_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_partition_value_escaping_matches_spark(spark, tmp_path):
    values_df = frame(
        spark, [(f"a{chr(code)}b",) for code in range(32, 127)], "k string"
    )
    values_df.withColumn("v", lit("x")).write.partitionBy("k").text(
        str(tmp_path / "out")
    )
    partition_dirs = {
        f"k={value}"
        for (value,) in collect_tuples(values_df.select(folders.escape_label(col("k"))))
    }
    assert partition_dirs == {path.name for path in (tmp_path / "out").glob("k=*")}


def test_assert_same_rows_detects_mismatches():
    for mismatched_rows in (
        [(1, 1.001)],
        [(1, None)],
        [(1.0, 1.0)],
        [(1, 1.0)] * 2,
        [],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows([(1, 1.0)], mismatched_rows)
