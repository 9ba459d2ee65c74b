"""Edge-case rows for every rule. All rows, including the corrupt ones, are synthetic test data."""

import base64
import json
import random
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tarnflow.sources.tables import table_path
from tests.support import parse_utc

NAN, INF = float("nan"), float("inf")
START_TIME = parse_utc("2026-03-31T23:50:00")

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{",
    '{"a": 1',
    "{'a': 1}",
    '[{"a": 1}]',
    '{"a": 1} trailing',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]',
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "raw\ttab"}',
    '{"a": "\\q"}',
    '\ufeff{"a": 1}',
]

TIMESTAMP_STRINGS = [
    "2025-10-26T02:30:00.000+02:00",
    "2025-10-26T02:30:00.000+01:00",
    "2025-10-26T00:30:00Z",
    "2025-10-26T00:35:00.0000019Z",
    "2025-10-25T21:10:00.5-03:30",
    "2026-02-01T00:05:00.000+01:00",
    "2026-02-30T00:00:00Z",
    "2026-02-01T24:00:00Z",
    "2026-02-01t00:05:00z",
    "2026-02-01T00:05:00",
    "2026-02-01T00:05:00Z\n",
    " 2026-02-01T00:05:00Z",
    "a/b=c%41:*",
    "__EMPTY__",
    "",
    None,
]

READING_PAYLOADS = [
    *INVALID_JSON_OBJECTS,
    "{}",
    ' {\n "tipo": "Real:Edge",\r\n "valor": 5, "timestamp_origen": "2026-01-01T00:00:00Z"\n}\n',
    '{"tipo": "Real:Edge", "valor": 5.0, "timestamp_origen": "2026-01-01T00:00:00Z"}',
    '{"tipo": "Real:Edge", "valor": " 5 ", "timestamp_origen": "2026-01-01T00:00:00Z"}',
    '{"tipo": "Prevista:Edge", "valor": "+.4e1", "timestamp_origen": "2026-01-01T01:00:00+01:00"}',
    '{"tipo": "Real:Nan", "valor": "NaN", "timestamp_origen": "2026-01-01", "porcentaje": "1d"}',
    '{"tipo": "Real:Nan", "valor": "NaN", "timestamp_origen": "2026-01-01", "porcentaje": "inf"}',
    '{"tipo": "Real:Zero", "valor": "-0.0", "timestamp_origen": ""}',
    '{"tipo": "Real:Zero", "valor": 0, "timestamp_origen": ""}',
    '{"tipo": 12, "valor": true, "timestamp_origen": 20260101, "porcentaje": [1]}',
    '{"Tipo": "Real:Case", "t\\u0069po": "Real:Escaped", "record_id": "own", "x": {"y": null}}',
    '{"tipo": "Real:Twice", "valor": 1, "side": {"a": 1, "a": 2}, "record_id": null}',
    *(
        json.dumps({"tipo": "Real:Times", "valor": 1, "timestamp_origen": ts})
        for ts in TIMESTAMP_STRINGS
    ),
]

_PRICES = [
    0,
    -1,
    0.01,
    9.99,
    10,
    29.99,
    30,
    59.99,
    60,
    "5",
    " 1e1 ",
    "NaN",
    None,
    "",
    "9,99",
    {},
]
_COUNTS = [
    0.9,
    -0.9,
    -1,
    99.9,
    100,
    999,
    1000,
    9999,
    10000,
    "+7 ",
    "5.0",
    None,
    True,
    "9" * 20,
]
_YEARS = [
    None,
    "",
    0,
    0.0,
    "0",
    2021,
    2023.0,
    "2023.0",
    "007",
    "a/b=c%41:*",
    "año",
    "y" * 300,
]

GAME_PAYLOADS = [
    *INVALID_JSON_OBJECTS,
    "{}",
    '{"release_year": "2020"}',
    '{"appid": "edge-1", "release_year": "2020"}',
    '{"appid": "edge-4", "side": [{"a": 1, "a": 2}], "price": 10.0, "release_year": 2020}',
    '{"x": {"release_year": 1}, "release_year": "2020", "popularity": "own", "price": 1.0}',
    '{"name": "\\"release_year\\": 1,", "rele\\u0061se_year": "2019", "genres": null}',
    '{\n"appid": "edge-2",\n"release_year": "__EMPTY__",\n"genres": ";A;A; B",\n"price": 0\n}',
    *(
        json.dumps({"appid": f"edge-{n}", "genres": f"P{n}", "price": price})
        for n, price in enumerate(_PRICES)
    ),
    *(
        json.dumps({"appid": "edge-3", "genres": "", "recommendations": n})
        for n in _COUNTS
    ),
    *(
        json.dumps({"release_year": year, "appid": "", "name": "🎲\n"})
        for year in _YEARS
    ),
]

CSV_BODIES = [
    None,
    "",
    "\n\r\n",
    "appid,name,price",
    '\n\nname,appid\r\n"a, ""b""\r\nc",1\r\n\r\nback\\slash\\,2\r\n"",\r\n""\r\n,\r\n \r\n',
    'appid,price,recommendations\n1,Free,x\n2,"9,99",1\n3, 1e1 , +7 \n4,1,5.0\n5, ,1\n6,NaN,1\n'
    "7,.5,9223372036854775808\n8\n9,1,2,extra\nappid,price,recommendations",
    '"genres", appid,Price,release_year\n;A;A; B,1,2,007\nx/y:z,,,a/b\n5" disk,,,\n',
    "name,genres\n" + '"' + 'long ""cell"",\n' * 5000 + '",' + "g" * 300,
]


def _make_series(title, values) -> dict:
    return {"attributes": {"title": title, "values": values}}


DOCUMENTS = [
    *INVALID_JSON_OBJECTS,
    "{}",
    '{"included": null}',
    '{"side": {"a": 1, "a": 2}, "included": [{"attributes": {"values": [{"value": 1}]}}]}',
    '{"included": {"attributes": {"title": "Real:Object", "values": [{"value": 1}]}}}',
    json.dumps(
        {
            "included": [
                None,
                7,
                {"attributes": []},
                _make_series("Real:NoList", {"value": 1}),
                _make_series("Real:Empty", []),
                _make_series(5, [{"value": 1, "datetime": 2026}]),
                _make_series(
                    "Real:Odd", [None, 3, {}, {"value": " 2.5", "percentage": "n/d"}]
                ),
                _make_series(
                    "Real:Nan",
                    [{"value": "NaN", "percentage": {"a": 1}, "datetime": "x"}],
                ),
                _make_series(
                    "",
                    [
                        {"value": 1e-7, "percentage": 1, "datetime": ts}
                        for ts in TIMESTAMP_STRINGS
                    ],
                ),
            ]
        },
        indent=2,
    ),
]


def make_base64_cases(payloads: list) -> list:
    valid = [
        base64.b64encode(text.encode()).decode()
        for text in payloads
        if text is not None
    ]
    invalid_utf8 = [
        base64.b64encode(raw).decode() for raw in (b'{"a": "\xff"}', b"\xed\xa0\x80")
    ]
    return [
        *valid,
        *invalid_utf8,
        None,
        "e30",
        "e3 0=",
        "e30=\n",
        "e3=0",
        "====",
        "e3-_",
        "é30=",
    ]


def _make_messages(payloads: list, ids: count) -> list[dict]:
    gaps = [timedelta(0), timedelta(minutes=15), timedelta(minutes=15, microseconds=1)]
    rows, arrived_at = [], START_TIME
    for index, payload in enumerate(payloads):
        arrived_at += gaps[index % 3]
        rows.append(
            {
                "record_id": next(ids),
                "partition_key": "",
                "arrived_at": arrived_at,
                "payload": payload,
            }
        )
    return rows


def _make_raw_readings(ids: count) -> list[dict]:
    rng = random.Random(1)
    titles = [
        "Real:Edge",
        "Prevista:Edge",
        "Real:",
        "Real:a:b",
        "real:Edge",
        "Real",
        "",
        None,
    ]
    readings = [
        (title, value, ts)
        for title in titles
        for value in (4.0, -2.0, 0.0, None, 3.0)
        for ts in TIMESTAMP_STRINGS
    ]
    readings += [
        ("Real:NotFinite", value, ts)
        for value, ts in zip((NAN, INF, -INF), TIMESTAMP_STRINGS[3:])
    ]
    for series_type in ("Real", "Prevista", "Programada"):
        for _ in range(400):
            seconds = rng.choice((300, 3600, 7.25)) * rng.randrange(100)
            ts = (START_TIME + timedelta(seconds=seconds)).isoformat()
            readings.append((f"{series_type}:Irregular", rng.uniform(40, 160), ts))
    rows = [
        {
            "record_id": next(ids),
            "tipo": title,
            "valor": value,
            "timestamp_origen": ts,
            "porcentaje": (
                NAN if value is NAN else rng.choice((0.0, 1.0, 1.5, -0.1, None))
            ),
            "processing_date": date(2026, 3, 30) + timedelta(rng.randrange(4)),
        }
        for title, value, ts in readings
    ]
    return rows + rows[::7]


def _make_raw_games(ids: count) -> list[dict]:
    rng = random.Random(2)
    choices = {
        "appid": ["edge-hot"] * 40 + [f"edge-{n}" for n in range(80)] + ["", None],
        "name": [
            "Twin",
            " twin ",
            "TWIN\t\r\n",
            "Twín",
            "ÉTÉ  2",
            "été 2",
            "🎲",
            " ",
            "",
            None,
        ],
        "release_date": [
            *(
                "Mar 5, 2023",
                "05 Mar, 2023",
                "2024-02-29",
                "2023-02-29",
                "Feb 30, 2024",
            ),
            *(
                "mar 5, 2023",
                "March 5, 2023",
                "Mar 5, 2023 ",
                "2023-3-5",
                "0 Mar, 2023",
                "",
                None,
            ),
        ],
        "genres": [
            "A;A; B",
            ";",
            "B;A",
            "x/y:z;%41",
            "g" * 300,
            "__EMPTY__;𝒜;ﬁ",
            "",
            None,
        ],
        "categories": ["Solo;Solo", "A;;Solo", "", None],
        "price": [0.0, 0.0, 10.0, 10.0, 10.0, 30.0, 60.0, -1.0, None],
        "recommendations": [0, 99, 100, 1000, 10000, -1, None],
        "developer": ["Edge", "EDGE ", "𝒜", "ﬁ", "", None],
        "publisher": ["Edge", "Other", "𝒜", "ﬁ", "", None],
        "release_year": [
            "2023",
            "2024",
            "2025",
            "2023.0",
            "0007",
            "unknown",
            "a/b",
            "",
        ],
        "processing_timestamp": [
            START_TIME + timedelta(days=-9 * n) for n in range(12)
        ],
    }
    rows = [dict(zip(choices, map(rng.choice, choices.values()))) for _ in range(400)]
    rows += [
        rows[0]
        | {"appid": str(price), "price": price, "genres": "Nan", "release_year": "1999"}
        for price in (NAN, INF, 5.0)
    ]
    rows += [
        rows[1]
        | {
            "appid": f"link-{n}",
            "developer": f"Chain {n}",
            "publisher": f"Chain {n + 1}",
        }
        for n in range(12)
    ]
    rows = [row | {"record_id": next(ids)} for row in rows]
    return rows + rows[::7]


def _make_lake_objects(ids: count) -> list[dict]:
    games_jsonl = "\n".join(text for text in GAME_PAYLOADS if text is not None)
    files = [
        ("raw/games/release_year=007/a.json", games_jsonl),
        (
            "raw/games/release_year=a=b %41+ñ:*/_b",
            '{"price": 1}\r\n\n{"price": 2}\r{"price": 3}',
        ),
        ("raw/games/release_year=broken/c", '\ufeff{"a": 1}\n'),
        ("raw/games/release_year=blank/d", " \n\t\n"),
        ("raw/games/release_year=blank/e", None),
        ("raw/games/release_year=empty/f", "\n\n"),
        ("raw/games/genre=RPG/g", '{"genre": 5, "Price": 1}\n'),
        ("raw/games/Release_Year=1999/g", '{"price": 7}\n'),
        (f"raw/games/release_year={'v' * 260}/g", '{"price": 8}\n{"cut\n'),
        (
            "raw/games_lines/k=${x}/g",
            '{"n${system:java.version}": 1, "n${env:HOME}": 2}\n',
        ),
        (
            "raw/Odd-Table/k=1/h",
            '{"big": 9223372036854775808, "whole": 1.0, "none": null}\n',
        ),
        (
            "raw/Odd-Table/k=1/i",
            '{"big": 1, "n": -9223372036854775808, "a.b`c": [], "m": true}',
        ),
        ("raw/Odd-Table/k=01/j", '{"m": 1, "o": {}, "e": 1e2}'),
        ("raw/_bare/k=1/k", "{}\n"),
        ("raw/_bare/k=__HIVE_DEFAULT_PARTITION__/k", "{}\n"),
        ("raw/two words/a.b c=1/k", '{"x": 1}\n'),
        ("raw/games/l", '{"stray": 1}\n'),
        ("raw/games/release_year=/m", '{"stray": 1}\n'),
        ("raw/games/release_year=2020/deeper/n", '{"stray": 1}\n'),
    ]
    return [
        {
            "object_id": next(ids),
            "object_path": path,
            "written_at": START_TIME + timedelta(minutes=10 * (index % 2)),
            "body": body,
        }
        for index, (path, body) in enumerate(files)
    ]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    ids = count(1)
    readings = _make_raw_readings(ids)
    games = _make_raw_games(ids)
    streams = {
        "energy": make_base64_cases(READING_PAYLOADS),
        "games": make_base64_cases(GAME_PAYLOADS),
    }
    streams["Games"] = ["e30="]
    failures = [
        (stream, record_id, data)
        for stream, records in streams.items()
        for record_id, data in [
            *((10**6 + index, data) for index, data in enumerate(records)),
            *((2 * 10**6, data) for data in ("e30=", None)),
            *((3 * 10**6, data) for data in (None, "e30=")),
            (readings[0]["record_id"], None),
            (games[0]["record_id"], "e30="),
        ]
    ]
    return {
        "raw_readings": readings,
        "raw_games": games,
        "energy_messages": _make_messages(READING_PAYLOADS, ids),
        "game_messages": _make_messages(GAME_PAYLOADS, ids),
        "partner_messages": _make_messages(INVALID_JSON_OBJECTS, count(1)),
        "lake_objects": _make_lake_objects(ids),
        "demand_documents": [
            {
                "document_id": next(ids),
                "file_name": "a.json",
                "fetched_at": START_TIME,
                "body": body,
            }
            for body in DOCUMENTS
        ],
        "catalog_files": [
            {
                "file_id": next(ids),
                "file_name": "a.csv",
                "uploaded_at": START_TIME,
                "body": body,
            }
            for body in CSV_BODIES
        ],
        "transform_batches": [
            {
                "batch_id": next(ids),
                "stream_name": stream,
                "invoked_at": START_TIME,
                "records": batch,
            }
            for stream, records in streams.items()
            for batch in (
                None,
                [],
                [None, *({"record_id": "same", "data": d} for d in records)],
            )
        ],
        "failed_records": [
            {
                "failure_id": next(ids),
                "stream_name": stream,
                "record_id": record_id,
                "arrived_at": START_TIME,
                "error_folder": "write-failed",
                "attempts": record_id % 5,
                "data": data,
            }
            for stream, record_id, data in failures
        ],
    }


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    for name, rows in _make_edge_case_rows().items():
        sample = pq.read_table(table_path(sample_dir, name))
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, table_path(str(output_dir), name))
