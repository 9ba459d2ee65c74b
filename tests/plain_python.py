"""Row-by-row reference implementation of the record-level rules, using the standard library."""

import base64
import binascii
import csv
import io
import json
import re
from bisect import bisect_right

COLUMNS = (
    "appid name release_year release_date genres categories price recommendations developer "
    "publisher"
).split()

_DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
_INTEGER = re.compile(r" *[+-]?[0-9]+ *")


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json_object(text):
    try:
        value = json.loads(text, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_decimal(text):
    return float(text) if _DECIMAL.fullmatch(text) else None


def parse_integer(text):
    return (
        int(text)
        if _INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63
        else None
    )


def number(value):
    if isinstance(value, str):
        return float("nan") if value.strip(" ") == "NaN" else parse_decimal(value)
    return float(value) if type(value) in (int, float) else None


def count(value):
    if isinstance(value, str):
        return parse_integer(value)
    return int(value) if type(value) in (int, float) else None


def decode(payload):
    """Decode a base64-encoded JSON object, or return the error code of the first failed step."""
    try:
        text = base64.b64decode(payload, validate=True).decode()
    except UnicodeDecodeError:
        return "bad_utf8"
    except (TypeError, ValueError, binascii.Error):
        return "bad_base64"
    record = parse_json_object(text)
    return "bad_json" if record is None else record


def compute_tiers(game):
    """Return a game's price and popularity tiers, or None if either numeric field is invalid."""
    price = number(game.get("price", 0))
    recommendations = count(game.get("recommendations", 0))
    if price is None or recommendations is None:
        return None
    price_tier = ("Budget", "Standard", "Premium", "Deluxe")[
        bisect_right((10, 30, 60), price)
    ]
    popularity_tier = ("Low", "Medium", "High", "Very High")[
        bisect_right((100, 1000, 10000), recommendations)
    ]
    return {
        "price_category": price_tier if price else "Free",
        "popularity": popularity_tier if recommendations else "New",
    }


def parse_csv_rows(content):
    """Parse CSV content into a header and data rows, each a list of fields."""
    rows = [row for row in csv.reader(io.StringIO(content or "", newline="")) if row]
    return (rows[0], rows[1:]) if rows else ([], [])


def parse_csv_records(content):
    header, rows = parse_csv_rows(content)
    return [
        {name: dict(zip(header, row)).get(name, "") for name in COLUMNS} for row in rows
    ]


def normalize_record(record):
    numeric_fields = {
        "price": parse_decimal(record["price"] or "0"),
        "recommendations": parse_integer(record["recommendations"] or "0"),
    }
    return record | numeric_fields
