"""End-to-end tests on standalone input files, using the library API and the CLI.

The malformed files and outages are simulated.
"""

import json
from dataclasses import astuple
from pathlib import Path

import pytest

from tarnflow import cli
from tarnflow.energy.feed import ENERGY
from tarnflow.functions.payloads import as_string
from tarnflow.games.feed import GAMES
from tarnflow.plans.publish import PublishReport, publish
from tarnflow.sinks.quarantine import read_quarantine
from tarnflow.sources.files import InputFiles
from tarnflow.sources.messages import read_messages
from tests.support import (
    failing_moves,
    frame,
    collect_tuples,
)


def write_document(input_dir: Path, filename: str, *values: float) -> InputFiles:
    timestamp = "2026-02-01T00:05:00.000+01:00"
    readings = [
        {"value": value, "percentage": 0.5, "datetime": timestamp} for value in values
    ]
    input_dir.mkdir(exist_ok=True)
    body = {"included": [{"attributes": {"title": "Real:A", "values": readings}}]}
    (input_dir / filename).write_text(json.dumps(body, indent=2))
    return InputFiles(str(input_dir))


def test_each_file_is_published_once_with_distinct_record_ids(spark, tmp_path, lake):
    files = write_document(tmp_path / "in", "a.json", 1, 1)
    stream = lake.stream("energy")
    (tmp_path / "in" / "cut off.json").write_text('{"included": [')
    assert publish(spark, ENERGY, files, stream, lake) == PublishReport(
        sent=2, rejected=1
    )
    assert publish(spark, ENERGY, files, stream, lake) == PublishReport(
        sent=0, rejected=0
    )
    write_document(tmp_path / "in", "b.json", 1)
    assert publish(spark, ENERGY, files, stream, lake) == PublishReport(
        sent=1, rejected=0
    )

    ids = collect_tuples(read_messages(spark, stream).select("record_id"))
    assert len(ids) == len(set(ids)) == 3
    rejected_df = read_quarantine(spark, lake).select(
        "stage", "error_type", "source_id", "payload"
    )
    path = (tmp_path / "in" / "cut off.json").as_uri()
    assert collect_tuples(rejected_df) == [
        ("publish", "bad_json", path, '{"included": [')
    ]


def test_limited_and_full_runs_process_each_record_exactly_once(spark, tmp_path, lake):
    input_dir = tmp_path / "in"
    stream = lake.stream("games")

    def write_csv(filename: str, *prices: object) -> None:
        input_dir.mkdir(exist_ok=True)
        (input_dir / filename).write_text("\n".join(["price", *map(str, prices)]))

    def run_publish(limit: int | None) -> tuple[int, int]:
        return astuple(
            publish(spark, GAMES, InputFiles(str(input_dir)), stream, lake, limit=limit)
        )

    write_csv("a.csv", 1, "Free", 2)
    write_csv("b.csv", 3, 4, "Gratis", 5)
    with failing_moves(after=0, into="games/batch="), pytest.raises(OSError):
        run_publish(2)
    assert [run_publish(2), run_publish(2), run_publish(None)] == [
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    write_csv("c.csv", 6, 7)
    assert [run_publish(1), run_publish(None), run_publish(None)] == [
        (1, 0),
        (1, 0),
        (0, 0),
    ]

    sent_rows = collect_tuples(
        read_messages(spark, stream).select("record_id", "payload")
    )
    assert sorted(
        json.loads(payload)["price"] for payload in dict(sent_rows).values()
    ) == [*range(1, 8)]
    assert read_quarantine(spark, lake).count() == 2


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns its stdout with spaces removed."""

    def run_command(*args: object) -> str:
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_command
