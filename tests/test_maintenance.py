"""Idempotency and recovery tests for rollups, replays, refreshes, merges and compaction.

The malformed records and outages are simulated.
"""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit, regexp_replace
from tarnflow.energy import readings, refresh
from tarnflow.energy.feed import ENERGY
from tarnflow.expected_sql import load_expected_sql
from tarnflow.games import upsert
from tarnflow.games.feed import GAMES
from tarnflow.games.reprocess import read_archived_game_lines, reprocess
from tarnflow.games.rollups import BY_GENRE
from tarnflow.plans import queries
from tarnflow.plans.compaction import CompactionError, archived_lines, compact
from tarnflow.plans.replay import read_quarantined_failures, replay
from tarnflow.sinks.quarantine import read_quarantine
from tarnflow.sinks.versioned import read_snapshot
from tarnflow.sources.messages import MESSAGE_SCHEMA
from tarnflow.sources.raw_zone import read_raw
from tarnflow.sources.tables import read_table
from tarnflow.streaming.delivery import land
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    failing_moves,
    frame,
    run_duckdb,
    read_stored_lines,
    read_table_rows,
    collect_tuples,
    parse_utc,
)

OBJECT_SCHEMA = "object_id bigint, object_path string, body string"


@pytest.mark.parametrize("feed", [ENERGY, GAMES], ids=lambda feed: feed.name)
def test_replay_retry_writes_no_duplicates(spark, awkward_dir, lake, feed):
    failures_df = read_table(spark, awkward_dir, "failed_records")
    existing_raw_df = read_table(spark, awkward_dir, f"raw_{feed.table}")
    with failing_moves(after=1), pytest.raises(OSError):
        replay(failures_df, feed, lake, existing_raw_df)
    replay(failures_df, feed, lake, existing_raw_df)

    expected_outcomes = run_duckdb(
        awkward_dir, load_expected_sql(f"{feed.name}_error_replay")
    )
    statuses = collect_tuples(expected_outcomes.select(["record_id", "status"]))
    recovered_ids = [
        (record_id,) for record_id, status in statuses if status == "recovered"
    ]
    assert_same_rows(read_raw(spark, feed, lake).select("record_id"), recovered_ids)
    still_failing_df = read_snapshot(
        spark, lake.processed(f"{feed.name}_still_failing")
    )
    expected = [row for row in statuses if row[1].startswith("bad_")]
    assert_same_rows(still_failing_df.select("record_id", "error_type"), expected)


def test_replay_with_lenient_transform_recovers_quarantined_records(spark, lake):
    message = (
        7,
        "A",
        parse_utc("2026-01-01T00:00"),
        '{"price": "Free", "release_year": 2024}',
    )
    land(
        frame(spark, [message], MESSAGE_SCHEMA), GAMES, lake, lake.progress("backfill")
    )

    def lenient_transform(messages_df):
        repaired_payload = regexp_replace("payload", '"Free"', "0")
        return GAMES.transform(messages_df.withColumn("payload", repaired_payload))

    replay(
        read_quarantined_failures(spark, lake, GAMES),
        replace(GAMES, transform=lenient_transform),
        lake,
    )
    landed_df = read_raw(spark, GAMES, lake).select(
        "record_id", "release_year", "price_category"
    )
    assert collect_tuples(landed_df) == [(7, "2024", "Free")]


def test_refresh_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    schema = "timestamp_origen string, tipo string, valor double, porcentaje double"
    first_load = [
        ("2026-01-01", "a", 1.0, 0.1),
        ("2026-01-02", "a", 2.0, 0.2),
        ("2026-01-02", "b", 8.0, None),
    ]
    second_load = [
        ("2026-01-02", "a", 4.0, 0.5),
        ("2026-01-02", "a", None, 0.5),
        (None, "a", 1.0, 1.0),
    ]
    path = str(tmp_path)
    refresh.apply_load(frame(spark, first_load, schema), path, "first")
    unaffected_files = list_data_files(tmp_path / "fecha=2026-01-01")
    original_bytes = unaffected_files[0].read_bytes()
    unaffected_files[0].write_text("made-up damage in a day that must not be read")
    original_write = refresh.write_partitions

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("made-up outage")

    with mock.patch.object(refresh, "write_partitions", write_then_fail), pytest.raises(
        OSError
    ):
        refresh.apply_load(frame(spark, second_load, schema), path, "second")
    for rows, load_id in (
        (second_load, "second"),
        (second_load, "second"),
        (first_load, "first"),
    ):
        refresh.apply_load(frame(spark, rows, schema), path, load_id)
    unaffected_files[0].write_bytes(original_bytes)

    expected = [
        ("2026-01-01", "a", 1, 1.0, 0.1, "kept"),
        ("2026-01-02", "a", 3, 6.0, 0.4, "updated"),
        ("2026-01-02", "b", 1, 8.0, None, "kept"),
        (None, "a", 1, 1.0, 1.0, "inserted"),
    ]
    assert_same_rows(refresh.read_refreshed(spark, path, "second"), expected)
    assert list_data_files(tmp_path / "fecha=2026-01-01") == unaffected_files


def test_merge_messages_is_idempotent(spark, awkward_dir, lake):
    messages_df = read_table(spark, awkward_dir, "game_messages")
    upsert.rebuild(read_table(spark, awkward_dir, "raw_games"), lake)
    first_merge_df = upsert.merge_messages(messages_df, lake, "monday")
    second_merge_df = upsert.merge_messages(messages_df, lake, "monday")

    assert_same_rows(second_merge_df, first_merge_df.withColumn("status", lit("kept")))
    assert_same_rows(
        upsert.get_current_table(spark, lake).read(), first_merge_df.drop("status")
    )
    validated_sql = load_expected_sql("checked_game_messages")
    invalid_ids_sql = (
        f"SELECT record_id FROM ({validated_sql}) WHERE error_type IS NOT NULL"
    )
    assert_matches_sql(
        read_quarantine(spark, lake).select("record_id"), awkward_dir, invalid_ids_sql
    )


def test_unusable_readings_are_written_to_separate_table(spark, awkward_dir, lake):
    readings.write_clean_readings(read_table(spark, awkward_dir, "raw_readings"), lake)
    usable_ids_sql = f"SELECT record_id FROM ({load_expected_sql('usable_readings')})"
    assert_matches_sql(
        read_snapshot(spark, lake.processed("unusable_readings")).drop("problem"),
        awkward_dir,
        f"SELECT * FROM raw_readings WHERE record_id NOT IN ({usable_ids_sql})",
    )


def test_reprocess_retains_invalid_lines_and_is_idempotent(spark, lake):
    body = '{"appid": "1", "release_year": "1999"}\n\n{"price": null}\n{"cut'
    objects_df = frame(
        spark, [(1, "raw/games/release_year=2020/a", body)], OBJECT_SCHEMA
    )
    for _ in range(2):
        stored_df = reprocess(read_archived_game_lines(objects_df), lake)
    assert collect_tuples(
        stored_df.select("appid", "release_year", "had_year_field")
    ) == [("1", "2020", True)]
    rejected_df = spark.read.parquet(lake.processed("games_typed_rejects")).drop(
        "error_type_exact"
    )
    assert_same_rows(
        rejected_df,
        [(1, 3, '{"price": null}', "bad_value"), (1, 4, '{"cut', "bad_json")],
    )


def test_compaction_preserves_all_lines_when_retried_after_failure(
    spark, awkward_dir, lake
):
    source_lines = archived_lines(read_table(spark, awkward_dir, "lake_objects"))
    with failing_moves(after=3), pytest.raises(OSError):
        compact(source_lines, lake)
    report = compact(source_lines, lake)

    folder_mapping = read_snapshot(spark, lake.processed("compaction")).select(
        "source_folder", "folder"
    )
    folder_mapping = dict(collect_tuples(folder_mapping))
    bodies_by_folder = {}
    for row in read_table_rows(awkward_dir, "lake_objects"):
        zone, *folders, _ = row["object_path"].split("/")
        if zone == "raw" and len(folders) == 2 and folders[1].partition("=")[2]:
            bodies_by_folder.setdefault("/".join([zone, *folders]), []).append(
                row["body"] or ""
            )
    expected = []
    for folder, bodies in bodies_by_folder.items():
        lines = sorted(line for body in bodies for line in body.split("\n") if line)
        assert (
            sorted(
                read_stored_lines(Path(lake.root, folder_mapping.get(folder, folder)))
            )
            == lines
        )
        if lines:
            n_bytes = sum(len(line.encode()) + 1 for line in lines)
            expected.append((folder, len(bodies), len(lines), n_bytes, 1))
    assert_same_rows(report, expected)


def test_compaction_splits_large_partition_and_detects_source_changes(spark, lake):
    rows = [(n, f"raw/t/k=1/{n}", "same line\n" * 100) for n in range(20)]
    report = compact(
        archived_lines(frame(spark, rows, OBJECT_SCHEMA)), lake, file_bytes=5000
    ).first()
    assert (report.n_objects_before, report.n_lines, report.n_bytes) == (
        20,
        2000,
        20000,
    )
    assert 1 < report.n_files_after == len(list_data_files(lake.raw_zone)) <= 4

    rows[0] = (0, "raw/t/k=1/0", "some line\n" * 100)
    with pytest.raises(CompactionError):
        compact(
            archived_lines(frame(spark, rows, OBJECT_SCHEMA)), lake, file_bytes=5000
        )


def test_compaction_rejects_non_empty_target_raw_zone(spark, lake):
    Path(lake.raw("games")).mkdir(parents=True)
    with pytest.raises(CompactionError, match="not empty"):
        compact(archived_lines(frame(spark, [], OBJECT_SCHEMA)), lake)
