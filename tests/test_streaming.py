"""Test streaming jobs with out-of-order data, multiple batches, restarts and batch replays.

Malformed payloads are synthetic and outages are simulated.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when

from tarnflow.energy.feed import ENERGY
from tarnflow.expected_sql import load_expected_sql
from tarnflow.games.feed import GAMES
from tarnflow.sinks.quarantine import read_quarantine
from tarnflow.sources.messages import MESSAGE_SCHEMA, stream_messages
from tarnflow.sources.raw_zone import read_raw
from tarnflow.sources.tables import MESSAGE_TABLES, read_table, table_path
from tarnflow.streaming import activity, energy, games
from tarnflow.streaming.delivery import deliver, start_delivery
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    failing_moves,
    run_duckdb,
    read_stored_lines,
    parse_utc,
    write_part_file,
)


def split_messages_randomly(data_dir, stream):
    messages = pq.read_table(table_path(data_dir, MESSAGE_TABLES[stream]))
    shuffled_indices = random.Random(0).sample(range(len(messages)), len(messages))
    return [messages.take(shuffled_indices[offset::2]) for offset in (0, 1)]


def delete_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = Path(lake.root).glob("progress/*/checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    for checksum in commits_dir.glob(f"*{last_commit.name}.crc*"):
        checksum.unlink()


def publish_payloads(stream_path, *payloads):
    arrived_at = parse_utc("2026-01-02T23:59:59.000001")
    rows = [
        (record_id, "key", arrived_at, payload)
        for record_id, payload in enumerate(payloads)
    ]
    return write_part_file(
        make_arrow_table(rows, MESSAGE_SCHEMA), stream_path, "messages"
    )


JOBS = {
    "stream_energy_daily": lambda streams, raw_df, lake: energy.daily_demand(
        streams["energy"], lake
    ),
    "stream_energy_dedup": lambda streams, raw_df, lake: energy.distinct_readings(
        streams["energy"], lake
    ),
    "stream_energy_sliding_hour": lambda streams, raw_df, lake: energy.sliding_hour(
        streams["energy"], lake
    ),
    "stream_real_vs_forecast": lambda streams, raw_df, lake: energy.forecast_deviation(
        streams["energy"], lake
    ),
    "stream_games_by_genre": lambda streams, raw_df, lake: games.genre_totals(
        streams["games"], lake
    ),
    "stream_price_drops": lambda streams, raw_df, lake: games.price_drop_alerts(
        streams["games"], raw_df, lake
    ),
    "stream_delivery_monitor": lambda streams, raw_df, lake: activity.throughput(
        streams, lake
    ),
    "stream_feed_sessions": lambda streams, raw_df, lake: activity.feed_sessions(
        streams["energy"], lake
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, lake, name
):
    raw_games_df = read_table(spark, awkward_dir, "raw_games")
    for batch_index in (0, 1):
        streams = {}
        for stream in MESSAGE_TABLES:
            batch = split_messages_randomly(awkward_dir, stream)[batch_index]
            streams[stream] = stream_messages(
                spark, write_part_file(batch, tmp_path / stream, str(batch_index))
            )
        result_df = JOBS[name](streams, raw_games_df, lake).result()
        delete_last_commit(lake)
    assert_matches_sql(result_df, awkward_dir, load_expected_sql(name))


def test_redelivered_readings_are_deduplicated(spark, awkward_dir, tmp_path, lake):
    messages = pq.read_table(table_path(awkward_dir, "energy_messages"))
    for name in ("first", "again"):
        stream_df = stream_messages(
            spark, write_part_file(messages, tmp_path / "stream", name)
        )
        result_df = energy.distinct_readings(stream_df, lake).result()
    assert_matches_sql(result_df, awkward_dir, load_expected_sql("stream_energy_dedup"))


@pytest.mark.parametrize("feed", [ENERGY, GAMES], ids=lambda feed: feed.name)
def test_delivery_is_exactly_once(spark, awkward_dir, tmp_path, lake, feed):
    first_batch, second_batch = split_messages_randomly(awkward_dir, feed.name)
    stream_path = write_part_file(first_batch, tmp_path / "stream", "first")
    with failing_moves(after=2), pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        deliver(spark, feed, stream_path, lake)
    write_part_file(second_batch, tmp_path / "stream", "second")
    deliver(spark, feed, stream_path, lake)
    delete_last_commit(lake)
    deliver(spark, feed, stream_path, lake)

    expected = run_duckdb(awkward_dir, load_expected_sql(f"{feed.name}_delivery"))
    assert_same_rows(
        read_raw(spark, feed, lake).select(*expected.column_names), expected
    )
    assert len(expected) + read_quarantine(spark, lake).count() == len(
        first_batch
    ) + len(second_batch)


def test_delivered_game_lines_preserve_all_fields_except_release_year(
    spark, tmp_path, lake
):
    game = {
        "release_year": 2021,
        "price": 10.0,
        "name": None,
        "extra": {"deep": [1, None]},
    }
    game["record_id"] = "the sender's own"
    payloads = json.dumps(game, indent=1), '{"price": "Free"}', "{"
    deliver(spark, GAMES, publish_payloads(tmp_path / "stream", *payloads), lake)

    (line,) = read_stored_lines(f"{lake.root}/raw/games/release_year=2021")
    assert json.loads(line) == {
        "record_id": 0,
        "payload_record_id": "the sender's own",
        "price": 10.0,
        "name": None,
        "extra": {"deep": [1, None]},
        "price_category": "Standard",
        "popularity": "New",
        "processing_timestamp": "2026-01-02T23:59:59.000001+00:00",
    }
    for error_type, payload in zip(("bad_value", "bad_json"), payloads[1:]):
        (rejected_line,) = read_stored_lines(f"{lake.root}/errors/{error_type}")
        assert json.loads(rejected_line)["payload"] == payload


def test_delivery_accepts_custom_transform(spark, tmp_path, lake):
    def reject_untitled(messages_df):
        error_type = when(col("fields")["tipo"].isNull(), "no_title")
        return ENERGY.transform(messages_df).withColumn("error_type", error_type)

    stream_path = publish_payloads(tmp_path / "stream", '{"tipo": "Real:A"}', "{}")
    deliver(spark, ENERGY, stream_path, lake, transform=reject_untitled)
    assert (
        len(read_stored_lines(f"{lake.root}/raw/readings/processing_date=2026-01-02"))
        == 1
    )
    assert len(read_stored_lines(f"{lake.root}/errors/no_title")) == 1


def test_continuous_delivery_triggers_every_minute(spark, tmp_path, lake):
    messages_df = stream_messages(spark, publish_payloads(tmp_path / "stream", "{}"))
    query = start_delivery(ENERGY, messages_df, lake, continuous=True)
    try:
        for _ in range(120):
            if query.awaitTermination(1) or query.lastProgress:
                break
        assert query.isActive
        assert query._jsq.streamingQuery().trigger().intervalMs() == 60_000
        assert read_stored_lines(lake.raw_zone) == ['{"record_id":0}']
    finally:
        query.stop()
