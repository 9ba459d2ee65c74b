"""Test replaying quarantined records with repair transforms. All malformed input is synthetic."""

import json
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import substring_index

from tarnflow.energy.feed import ENERGY
from tarnflow.games import upsert
from tarnflow.games.feed import GAMES
from tarnflow.plans.mending import mend_game_numbers, with_repairs, unwrap_objects
from tarnflow.plans.publish import publish
from tarnflow.plans.recovery import deliver_and_recover, recovery_outcomes
from tarnflow.plans.replay import read_quarantined_failures, replay, read_still_failing
from tarnflow.sources.files import InputFiles
from tarnflow.sources.messages import MESSAGE_SCHEMA
from tarnflow.sources.raw_zone import read_raw
from tarnflow.streaming.queries import quarantine_replay
from tests import plain_python as plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    failing_moves,
    frame,
    read_table_rows,
    collect_tuples,
    parse_utc,
    write_part_file,
)

LENIENT_GAMES = with_repairs(GAMES, unwrap_objects, mend_game_numbers)
NOON = parse_utc("2026-01-01T12:00")
STREAM_TABLES = {
    "energy": "energy_messages",
    "games": "game_messages",
    "partner": "partner_messages",
}


def unwrap_payload(payload):
    text = (payload or "").lstrip(" \t\r\n")
    try:
        value, end = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None
    if isinstance(value, list):
        return (
            plain.parse_json_object(text.rstrip(" \t\r\n")[1:-1])
            if not text[end:].strip()
            else None
        )
    return plain.parse_json_object(text[:end]) if "{" not in text[end:] else None


def repair_numbers(game):
    blank_fields = [
        name for name in ("price", "recommendations") if game.get(name, 0) in (None, "")
    ]
    game = game | dict.fromkeys(blank_fields, 0)
    if isinstance(price := game.get("price"), str):
        game["price"] = price.replace(",", ".")
    if isinstance(count := game.get("recommendations"), str):
        game["recommendations"] = re.sub(r"(?<=\d)\.\d*(?= *$)", "", count)
    return game


def get_rejection_reason(stream, record):
    if record is None:
        return "bad_json"
    return (
        "bad_value" if stream != "energy" and not plain.compute_tiers(record) else None
    )


def get_expected_outcome(stream, message):
    record = unwrap_payload(message["payload"])
    record = record if record is None or stream == "energy" else repair_numbers(record)
    if error := get_rejection_reason(stream, record):
        return error, None, None, None
    if stream == "energy":
        return "recovered", str(message["arrived_at"].date()), None, None
    year = str(record.get("release_year") or "unknown")
    price = plain.number(record.get("price"))
    count = plain.count(record.get("recommendations"))
    return "recovered", year, price, count


def test_replay_reports_outcome_for_every_rejected_record_in_all_streams(
    spark, awkward_dir
):
    expected = [
        (stream, message["record_id"], error, *get_expected_outcome(stream, message))
        for stream, table in STREAM_TABLES.items()
        for message in read_table_rows(awkward_dir, table)
        if (
            error := get_rejection_reason(
                stream, plain.parse_json_object(message["payload"])
            )
        )
    ]
    assert {row[3] for row in expected} == {"recovered", "bad_json", "bad_value"}
    assert_same_rows(quarantine_replay(spark, awkward_dir), expected)


def test_retrying_interrupted_recovery_writes_each_message_exactly_once(
    spark, tmp_path, lake
):
    cases = {
        '[ {"price": "9,5", "release_year": 1} ]': ("recovered", 9.5),
        '{"name": "}{", "price": null, "release_year": 2} } "thanks': (
            "recovered",
            0.0,
        ),
        '{"price": 1, "price": "", "x": {"y": {}}} -- end': ("recovered", 0.0),
        '{"price": 1} {"price": 2}': ("bad_json", None),
        '[{"price": 1}, {"price": 2}]': ("bad_json", None),
        'hello {"price": 1}': ("bad_json", None),
        '[{"price": "Free"}]': ("bad_value", None),
    }
    rows = [(record_id, "A", NOON, payload) for record_id, payload in enumerate(cases)]
    stream_path = write_part_file(
        make_arrow_table(rows, MESSAGE_SCHEMA), tmp_path / "stream", "messages"
    )
    with failing_moves(after=1, into="/replay-"), pytest.raises(OSError):
        deliver_and_recover(spark, GAMES, LENIENT_GAMES, stream_path, lake)
    deliver_and_recover(spark, GAMES, LENIENT_GAMES, stream_path, lake)

    outcomes_df = recovery_outcomes(spark, GAMES, lake).select(
        "record_id", "status", "price"
    )
    assert_same_rows(
        outcomes_df,
        [(record_id, *result) for record_id, result in enumerate(cases.values())],
    )


def test_records_rejected_by_publish_and_merge_can_be_replayed(spark, tmp_path, lake):
    (tmp_path / "games.csv").write_text('price,recommendations\n"1,5",5.0\nFree,1\n')
    publish(
        spark,
        GAMES,
        InputFiles(str(tmp_path / "games.csv")),
        lake.stream("games"),
        lake,
    )
    message = (77, "A", NOON, '{"appid": "1", "price": null}')
    upsert.merge_messages(frame(spark, [message], MESSAGE_SCHEMA), lake, "monday")

    replay(read_quarantined_failures(spark, lake, LENIENT_GAMES), LENIENT_GAMES, lake)
    recovered_df = read_raw(spark, GAMES, lake).select("price", "recommendations")
    assert_same_rows(recovered_df, [(1.5, 5), (0.0, None)])
    assert collect_tuples(
        read_still_failing(spark, GAMES, lake).select("error_type")
    ) == [("bad_value",)]


def test_malformed_document_is_replayed_as_individual_readings(spark, tmp_path, lake):
    body = json.dumps(
        {"included": [{"attributes": {"values": [{"value": 1}, {"value": 2}]}}]}
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(f"while(1);{body}")
    (tmp_path / "in" / "b.json").write_text(f"[{body}]")
    publish(
        spark, ENERGY, InputFiles(str(tmp_path / "in")), lake.stream("energy"), lake
    )

    def parse_without_prefix(files_df):
        return ENERGY.to_messages(
            files_df.withColumn("body", substring_index("body", ";", -1))
        )

    lenient_feed = replace(
        with_repairs(ENERGY, unwrap_objects), to_messages=parse_without_prefix
    )
    for _ in range(2):
        replay(read_quarantined_failures(spark, lake, lenient_feed), lenient_feed, lake)
    assert_same_rows(read_raw(spark, ENERGY, lake).select("valor"), [(1.0,), (2.0,)])
    assert collect_tuples(
        read_still_failing(spark, ENERGY, lake).select("error_type")
    ) == [("bad_json",)]
