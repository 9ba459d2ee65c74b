"""Compare jobs on CSV files, documents and encoded records with a standard library reference."""

import base64
import json
from dataclasses import replace

import pytest

from tarnflow.expected_sql import load_expected_sql
from tarnflow.games import queries as games
from tarnflow.games.feed import GAMES
from tarnflow.games.files import records_to_messages
from tarnflow.plans import queries as plans
from tarnflow.plans import steps
from tarnflow.plans.publish import PublishReport, publish
from tarnflow.sources.csv_files import LargeCsvFiles
from tarnflow.sources.messages import read_messages
from tests import plain_python as plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
    collect_tuples,
)


def read_raw_catalog_records(data_dir):
    return [
        (file["file_id"], row_no, record)
        for file in read_table_rows(data_dir, "catalog_files")
        for row_no, record in enumerate(plain.parse_csv_records(file["body"]), start=1)
    ]


def read_valid_catalog_records(data_dir):
    normalized_rows = [
        (*position, plain.normalize_record(record))
        for *position, record in read_raw_catalog_records(data_dir)
    ]
    return [row for row in normalized_rows if None not in row[2].values()]


@pytest.mark.parametrize("limit", [7, 2000])
def test_limited_ingest_returns_first_records_unmodified(spark, awkward_dir, limit):
    expected = sorted(
        (*position, *record.values())
        for *position, record in read_raw_catalog_records(awkward_dir)
    )
    assert_same_rows(
        games.catalog_ingest_limit(spark, awkward_dir, limit), expected[:limit]
    )


def test_full_ingest_resumes_after_limited_ingest(spark, awkward_dir):
    expected = []
    sorted_records = sorted(
        read_raw_catalog_records(awkward_dir), key=lambda row: row[:2]
    )
    for index, (*position, record) in enumerate(sorted_records):
        game = plain.normalize_record(record)
        outcome = ("rejected", None, None, None, None)
        if None not in game.values():
            key = game["genres"].partition(";")[0] if game["genres"] else "Unknown"
            outcome = (
                "sent",
                key,
                game["appid"],
                game["price"],
                game["recommendations"],
            )
        expected.append((*position, 1 if index < 9 else 2, *outcome))
    assert_same_rows(plans.catalog_ingest_resume(spark, awkward_dir, limit=9), expected)


def test_all_records_are_read_and_normalized(spark, awkward_dir):
    records = read_raw_catalog_records(awkward_dir)
    raw_rows = [(*position, *record.values()) for *position, record in records]
    assert_same_rows(steps.csv_scan(spark, awkward_dir), raw_rows)
    normalized_rows = [
        (*position, *plain.normalize_record(record).values())
        for *position, record in records
    ]
    assert_same_rows(steps.normalize_games(spark, awkward_dir), normalized_rows)


@pytest.mark.parametrize("line_break", ["", "\n"])
def test_large_csv_messages_match_reference(spark, tmp_path, lake, line_break):
    body = f'name,price,genres\r\n"a, ""b""{line_break}c",,\r\nback\\slash,1.5,A;B\r\nx,Free,\r\n'
    (tmp_path / "games.csv").write_bytes(body.encode())
    files = LargeCsvFiles(str(tmp_path / "games.csv"), multi_line=bool(line_break))
    feed = replace(GAMES, to_messages=records_to_messages)
    stream = lake.stream("games")

    assert publish(spark, feed, files, stream, lake) == PublishReport(
        sent=2, rejected=1
    )
    payloads = sorted(collect_tuples(read_messages(spark, stream).select("payload")))
    sent_records = [json.loads(payload) for (payload,) in payloads]
    assert sent_records == [
        plain.normalize_record(record) for record in plain.parse_csv_records(body)[:2]
    ]


def test_file_audit_accounts_for_every_record(spark, awkward_dir):
    expected = []
    for file in read_table_rows(awkward_dir, "catalog_files"):
        header, rows = plain.parse_csv_rows(file["body"])
        records = [
            plain.normalize_record(record)
            for record in plain.parse_csv_records(file["body"])
        ]
        valid_price_records = [
            record for record in records if record["price"] is not None
        ]
        sent_records = [
            record
            for record in valid_price_records
            if record["recommendations"] is not None
        ]
        expected.append(
            (
                file["file_id"],
                len(records),
                len(sent_records),
                len(records) - len(valid_price_records),
                len(valid_price_records) - len(sent_records),
                sum(len(row) < len(header) for row in rows),
                sum(len(row) > len(header) for row in rows),
                ",".join(name for name in plain.COLUMNS if name not in header),
            )
        )
    assert_same_rows(games.catalog_file_audit(spark, awkward_dir), expected)


def test_published_games_match_valid_records(spark, awkward_dir):
    published_rows = collect_tuples(plans.games_publish(spark, awkward_dir))
    expected = [
        (
            *position,
            game["genres"].partition(";")[0] if game["genres"] else "Unknown",
            *game.values(),
        )
        for *position, game in read_valid_catalog_records(awkward_dir)
    ]
    assert_same_rows([row[:-1] for row in published_rows], expected)
    for row in published_rows:
        assert plain.parse_json_object(row[-1]) == dict(zip(plain.COLUMNS, row[3:-1]))


def test_published_readings_match_source_documents(spark, awkward_dir):
    published_df = plans.energy_publish(spark, awkward_dir)
    readings_df = published_df.drop("partition_key", "payload")
    assert_matches_sql(readings_df, awkward_dir, load_expected_sql("document_readings"))
    for key, tipo, payload in collect_tuples(
        published_df.select("partition_key", "tipo", "payload")
    ):
        assert key == tipo
        assert list(plain.parse_json_object(payload)) == readings_df.columns[3:]


def read_batch_records(data_dir, stream_name):
    null_record = {"record_id": None, "data": None}
    return {
        (batch["batch_id"], record_no): (record or null_record, batch["invoked_at"])
        for batch in read_table_rows(data_dir, "transform_batches")
        if batch["stream_name"] == stream_name
        for record_no, record in enumerate(batch["records"] or [], start=1)
    }


def decode_json_line(data):
    line = base64.b64decode(data, validate=True).decode()
    assert line.endswith("\n") and line.count("\n") == 1
    keys = [key for key, _ in json.loads(line, object_pairs_hook=list)]
    assert len(keys) == len(set(keys))
    return plain.parse_json_object(line)


def test_energy_batch_transform_preserves_payloads(spark, awkward_dir):
    inputs = read_batch_records(awkward_dir, "energy")
    responses_df = plans.energy_transform_batches(spark, awkward_dir)
    for batch_id, record_no, *response, data in collect_tuples(responses_df):
        record, invoked_at = inputs.pop((batch_id, record_no))
        reading = plain.decode(record["data"])
        if isinstance(reading, str):
            assert response == [record["record_id"], "ProcessingFailed", reading, None]
            assert data == record["data"]
        else:
            assert response == [record["record_id"], "Ok", None, str(invoked_at.date())]
            assert decode_json_line(data) == reading
    assert not inputs


def test_game_batch_transform_adds_tiers_and_drops_release_year(spark, awkward_dir):
    inputs = read_batch_records(awkward_dir, "games")
    responses_df = plans.games_transform_batches(spark, awkward_dir)
    for batch_id, record_no, *response, data in collect_tuples(responses_df):
        record, invoked_at = inputs.pop((batch_id, record_no))
        game = plain.decode(record["data"])
        if isinstance(game, str) or not (tiers := plain.compute_tiers(game)):
            error = game if isinstance(game, str) else "bad_value"
            assert response == [
                record["record_id"],
                "ProcessingFailed",
                error,
                None,
                None,
                None,
            ]
            assert data == record["data"]
        else:
            year = str(game.pop("release_year", None) or "unknown")
            timestamp_field = {
                "processing_timestamp": invoked_at.isoformat(timespec="microseconds")
            }
            assert response == [record["record_id"], "Ok", None, year, *tiers.values()]
            assert decode_json_line(data) == game | tiers | timestamp_field
    assert not inputs
