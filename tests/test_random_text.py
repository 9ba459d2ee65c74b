"""Fuzz the text parsers against the standard library with thousands of randomly mutated inputs."""

import base64
import json
import random
import re
from datetime import datetime

from pyspark.sql.functions import coalesce, col, lit, when

from tarnflow.functions import json_text, payloads
from tarnflow.functions.times import parse_rfc3339
from tarnflow.operators.records import decode_records, with_fields
from tarnflow.sources.csv_files import split_records, with_cells
from tests import plain_python as plain
from tests.awkward_tables import INF
from tests.support import assert_same_rows, frame, collect_tuples

NUM_CASES = 4000


def mutate_text(rng: random.Random, text: str, tokens: str | list[str]) -> str:
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        insertion = rng.choice(["", rng.choice(tokens)])
        text = text[:position] + insertion + text[position + rng.randrange(2) :]
    return text


def make_random_object(rng: random.Random, depth: int = 0) -> dict:
    tokens = ["y", "n", "a", '"y"', '"y": 1,', "\\", "{", "}", "ñ", "\n", ""]

    def make_random_value():
        if depth < 2 and rng.random() < 0.15:
            nested = make_random_object(rng, depth + 1)
            return rng.choice([nested, [nested, 1]])
        return rng.choice([*tokens, 0, -1.5, 1e-9, 2**70, True, None])

    return {rng.choice(tokens): make_random_value() for _ in range(rng.randrange(5))}


def make_random_json(rng: random.Random) -> str:
    format_options = rng.choice([{}, {"indent": "\t"}, {"separators": (",", ":")}])
    return json.dumps(
        make_random_object(rng), ensure_ascii=rng.random() < 0.5, **format_options
    )


def make_text_df(spark, values, column_name="x"):
    return frame(spark, [(value,) for value in values], f"{column_name} string")


def test_csv_parsing(spark):
    rng = random.Random(1)
    tokens = [
        "a",
        "b",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "#",
        "\u2028",
    ]
    headers = ["a,b\n", '"b",a,b\r\n', ""]
    bodies = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(20)))
        for _ in range(NUM_CASES)
    ]
    expected = []
    for source_id, body in enumerate(bodies):
        header, rows = plain.parse_csv_rows(body)
        for row_no, row in enumerate(rows, start=1):
            cells = dict(zip(header, row + [""] * len(header)))
            expected.append(
                (source_id, row_no, len(row), cells.get("a", ""), cells.get("b", ""))
            )
    files_df = frame(spark, list(enumerate(bodies)), "source_id int, body string")
    records_df = with_cells(split_records(files_df, ["a", "b"]), ["a", "b"])
    assert_same_rows(
        records_df.select("source_id", "row_no", "n_cells", "a", "b"), expected
    )


def test_json_validation(spark):
    rng = random.Random(2)
    tokens = [*"{}[]\",:'\\/ \t\n\f0.e-+\u00a0", "null", "NaN", "/**/", "]}", ",{}"]
    cases = [mutate_text(rng, make_random_json(rng), tokens) for _ in range(NUM_CASES)]
    actual = make_text_df(spark, cases).select("x", payloads.is_object(col("x")))
    assert_same_rows(
        actual, [(text, plain.parse_json_object(text) is not None) for text in cases]
    )


def test_json_edits(spark):
    rng = random.Random(3)
    edited_col = json_text.edit_object(
        json_text.strip_line_breaks(col("x")), {"n": lit(7)}, ["y"]
    )
    cases_df = make_text_df(spark, [make_random_json(rng) for _ in range(NUM_CASES)])
    for before, after in collect_tuples(cases_df.select("x", edited_col)):
        expected = {
            name: value for name, value in json.loads(before).items() if name != "y"
        }
        assert (
            plain.parse_json_object(after) == expected | {"n": 7} and "\n" not in after
        )
        assert len(json.loads(after, object_pairs_hook=list)) == len(json.loads(after))


def test_number_and_numeric_string_parsing(spark):
    rng = random.Random(4)
    seeds = [
        "12",
        "-0.75",
        "1.5e3",
        "0.1234567890123456789",
        "NaN",
        "9223372036854775807",
    ]
    values = [
        mutate_text(rng, rng.choice(seeds), "09.+-eEdf _") for _ in range(NUM_CASES)
    ]
    cases = [
        f'{{"v": {quote}{value}{quote}}}' for value in values for quote in ("", '"')
    ]
    expected = []
    for text in cases:
        value = (plain.parse_json_object(text) or {}).get("v")
        int_value = plain.count(value) if value not in (INF, -INF) else None
        # Truncate the source text, since a float loses the trailing digits of a large number.
        if int_value is not None and (match := re.search(r": *(-?\d+)\.\d+ *}", text)):
            int_value = int(match[1])
        fits_bigint = int_value is not None and -(2**63) <= int_value < 2**63
        expected.append((text, plain.number(value), int_value if fits_bigint else None))
    field = col("fields")["v"]
    actual = with_fields(make_text_df(spark, cases), "x").select(
        "x", payloads.as_double(field), payloads.as_bigint(field)
    )
    assert_same_rows(actual, expected)


def test_rfc3339_timestamp_parsing(spark):
    rng = random.Random(5)
    seeds = [
        "2024-02-29T23:59:59.123+01:00",
        "1999-12-31T00:00:00Z",
        "2025-10-26T02:30:00-11:45",
    ]
    cases = [
        mutate_text(rng, rng.choice(seeds), "012369.:-+TZ ") for _ in range(NUM_CASES)
    ]
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"

    def parse_timestamp(text):
        try:
            return re.fullmatch(pattern, text) and datetime.fromisoformat(text)
        except ValueError:
            return None

    actual = make_text_df(spark, cases).select("x", parse_rfc3339(col("x")))
    assert_same_rows(actual, [(text, parse_timestamp(text)) for text in cases])


def test_base64_record_decoding(spark):
    rng = random.Random(6)
    valid_records = (
        base64.b64encode(make_random_json(rng).encode()).decode()
        for _ in range(NUM_CASES)
    )
    cases = [mutate_text(rng, data, "Aw9+/=-_ \n") for data in valid_records]
    decoded_df = with_fields(decode_records(make_text_df(spark, cases, "data")))
    error_type = coalesce("decode_error", when(col("fields").isNull(), "bad_json"))
    outcomes = [(data, plain.decode(data)) for data in cases]
    expected = [
        (data, outcome if isinstance(outcome, str) else None)
        for data, outcome in outcomes
    ]
    assert_same_rows(decoded_df.select("data", error_type), expected)
