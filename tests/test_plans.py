"""Test the scans and shuffles in the physical plans of the main jobs."""

import re

import pyarrow.parquet as pq
import pytest
from tarnflow.energy.feed import ENERGY
from tarnflow.games.feed import GAMES
from tarnflow.games.files import read_catalog_records
from tarnflow.games.rollups import BY_GENRE
from tarnflow.plans.replay import assess_failures
from tarnflow.sources.files import InputFiles
from tarnflow.sources.tables import read_table
from tarnflow.streaming.delivery import STAGE, route
from tests.support import make_arrow_table, get_executed_plan, collect_tuples


@pytest.mark.parametrize("feed", [ENERGY, GAMES], ids=lambda feed: feed.name)
def test_message_routing_does_not_shuffle(spark, sample_dir, feed):
    messages_df = read_table(spark, sample_dir, "game_messages")
    assert "Exchange" not in get_executed_plan(
        route(feed.transform(messages_df), feed, STAGE)
    )


def test_replay_filters_delivered_ids_before_shuffle(spark, sample_dir):
    failures_df = read_table(spark, sample_dir, "failed_records")
    delivered_df = read_table(spark, sample_dir, "raw_readings")
    plan_lines = get_executed_plan(
        assess_failures(failures_df, delivered_df, ENERGY).select("status")
    ).splitlines()
    join_index = next(
        i
        for i, line in enumerate(plan_lines)
        if re.search("BroadcastHashJoin.*LeftSemi", line)
    )
    scan_index = next(
        i for i in range(join_index, len(plan_lines)) if "FileScan" in plan_lines[i]
    )
    assert (
        "raw_readings" in plan_lines[scan_index]
        and "struct<record_id:bigint>" in plan_lines[scan_index]
    )
    assert not any("Exchange" in line for line in plan_lines[join_index:scan_index])


def test_ingest_does_not_read_file_bodies_beyond_limit(spark, tmp_path):
    path = tmp_path / "files.parquet"
    files = make_arrow_table(
        [(n, f"appid\n{n}") for n in range(1000)], "file_id bigint, body string"
    )
    pq.write_table(files, path, row_group_size=600)
    last_body_chunk = pq.read_metadata(path).row_group(1).column(1)
    with path.open("r+b") as parquet_file:
        parquet_file.seek(last_body_chunk.dictionary_page_offset)
        parquet_file.write(b"made-up damage" * 10)

    records_df = read_catalog_records(
        InputFiles(str(path), "file_id").read(spark), limit=100
    )
    assert sorted(collect_tuples(records_df.select("source_id"))) == [
        (n,) for n in range(100)
    ]
