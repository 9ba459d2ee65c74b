"""Command-line interface with one subcommand per job, for use from a shell or scheduler."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tarnflow.catalog import crawler
from tarnflow.catalog.analyst_sql import run_sql, save_sql
from tarnflow.catalog.lake_tables import register_raw_table, register_rollups
from tarnflow.energy import refresh
from tarnflow.energy.feed import ENERGY
from tarnflow.feed import Feed
from tarnflow.games import upsert
from tarnflow.games.feed import GAMES
from tarnflow.games.files import records_to_messages
from tarnflow.games.reprocess import reprocess, read_lake_game_lines
from tarnflow.lake import Lake
from tarnflow.plans.compaction import compact, read_raw_zone_lines
from tarnflow.plans.flows import run_flow
from tarnflow.plans.mending import mend_game_numbers, with_repairs, unwrap_objects
from tarnflow.plans.publish import publish
from tarnflow.plans.replay import read_quarantined_failures, replay
from tarnflow.plans.rollups import run_crawled_rollups, run_daily_batch, run_rollups
from tarnflow.reports import REPORTS
from tarnflow.session import build_session
from tarnflow.sources.csv_files import LargeCsvFiles
from tarnflow.sources.files import FileSource, InputFiles
from tarnflow.sources.messages import read_messages
from tarnflow.sources.raw_zone import raw_export
from tarnflow.sources.tables import table_path
from tarnflow.streaming.delivery import deliver
from tarnflow.streaming.live import LIVE_TABLES, start_live_table

FEEDS = {feed.name: feed for feed in (ENERGY, GAMES)}
ROLLUPS = {
    rollup.name: (feed, rollup) for feed in FEEDS.values() for rollup in feed.rollups
}

_REPAIRS = {
    ENERGY.name: [unwrap_objects],
    GAMES.name: [unwrap_objects, mend_game_numbers],
}
_MAX_DISPLAY_ROWS = 50

# A trailing "?" marks the optional variant of an argument that other commands require.
_OPTIONS = {
    "feed": {"choices": FEEDS},
    "rollup": {"choices": ROLLUPS},
    "report": {
        "choices": REPORTS,
        "metavar": "NAME",
        "help": "see the command `reports`",
    },
    "table_name": {"choices": LIVE_TABLES},
    "question": {"help": "the SQL text"},
    "--lake": {"type": Lake, "required": True, "help": "the lake's root folder"},
    "--lake?": {
        "type": Lake,
        "help": "register the table from this lake's stored crawl",
    },
    "--lenient": {
        "action": "store_true",
        "help": "mend wrapped objects and careless numbers",
    },
    "--target": {"type": Lake, "required": True, "help": "the root folder of the copy"},
    "--input": {
        "required": True,
        "help": "a folder of input files, or an archive table",
    },
    "--id-column": {"help": "the archive table's id column; leave out for loose files"},
    "--limit": {
        "type": int,
        "help": "take only this many records; a later run takes the rest",
    },
    "--large-csv": {
        "choices": ("single-line", "multi-line"),
        "help": "read large CSV files that share a header; single-line ones are split among tasks",
    },
    "--stream": {
        "help": "the folder of the message stream; by default inside the lake"
    },
    "--continuous": {
        "action": "store_true",
        "help": "keep running, a batch every 60 seconds",
    },
    "--database": {"default": "lake", "help": "the catalog database (default: lake)"},
    "--table": {"required": True, "help": "the raw table's name in the catalog"},
    "--output-path": {"required": True, "help": "the folder of the roll-up"},
    "--mode": {"choices": ("overwrite", "append"), "default": "overwrite"},
    "--failures": {
        "help": "a Parquet table of failed records; by default the lake's error zone"
    },
    "--messages": {
        "required": True,
        "help": "a folder with one finished batch of game messages",
    },
    "--save-as": {
        "help": "keep the answer under this name in the lake's queries folder"
    },
    "--tables": {"required": True, "help": "the folder of the named input tables"},
    "--output": {
        "help": "a new folder for the whole result; by default its first rows are shown"
    },
}


def _resolve_input(args: argparse.Namespace) -> tuple[Feed, FileSource]:
    """Return the feed, configured for the input format, and the file source to publish."""
    if not args.large_csv:
        return FEEDS[args.feed], InputFiles(args.input, args.id_column)
    if args.feed != GAMES.name or args.limit is not None or args.id_column:
        raise SystemExit(
            "--large-csv is for the games feed, without --limit or --id-column"
        )
    csv_source = LargeCsvFiles(args.input, multi_line=args.large_csv == "multi-line")
    return replace(GAMES, to_messages=records_to_messages), csv_source


def _resolve_stream(args: argparse.Namespace) -> str:
    return args.stream or args.lake.stream(args.feed)


def _register_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    for feed in FEEDS.values():
        register_raw_table(spark, args.database, feed, args.lake)
        register_rollups(spark, args.database, feed, args.lake)


def _flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline from new input files to the processed zone."""
    run_flow(spark, *_resolve_input(args), args.lake, args.database, args.limit)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish new input files as keyed messages."""
    publish(
        spark,
        *_resolve_input(args),
        _resolve_stream(args),
        args.lake,
        args.continuous,
        args.limit,
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new messages into the raw zone."""
    deliver(
        spark,
        FEEDS[args.feed],
        _resolve_stream(args),
        args.lake,
        continuous=args.continuous,
    )


def _crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Discover and register raw-zone tables, and save their schemas to the lake."""
    columns = crawler.crawl_lake(spark, args.database, args.lake)
    columns.orderBy("table_name", "column_name").show(_MAX_DISPLAY_ROWS, truncate=False)


def _rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one roll-up of a catalog table or a table discovered by crawling --lake."""
    feed, rollup = ROLLUPS[args.rollup]
    rollup_args = args.database, args.table, {rollup: args.output_path}, args.mode
    if args.lake:
        run_crawled_rollups(spark, feed, args.lake, *rollup_args)
    else:
        run_rollups(spark, feed, *rollup_args)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all roll-ups of the lake and show their row counts."""
    _register_lake(spark, args)
    run_daily_batch(spark, list(FEEDS.values()), args.database, args.lake).show()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query against the lake's raw tables and roll-ups."""
    _register_lake(spark, args)
    if args.save_as:
        result = save_sql(spark, args.database, args.question, args.lake, args.save_as)
    else:
        result = run_sql(spark, args.database, args.question)
    result.show(_MAX_DISPLAY_ROWS)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay failed records that are valid and missing from the raw zone."""
    feed = FEEDS[args.feed]
    if args.lenient:
        feed = with_repairs(feed, *_REPAIRS[feed.name])
    if args.failures:
        failures = spark.read.parquet(args.failures)
    else:
        failures = read_quarantined_failures(spark, args.lake, feed)
    replay(failures, feed, args.lake).groupBy("status").count().show()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the daily demand roll-up from new raw files."""
    if loads := refresh.apply_new_files(spark, args.lake):
        groups = refresh.read_refreshed(
            spark, args.lake.processed(refresh.TABLE), loads[-1]
        )
        groups.filter(col("status") != "kept").show(_MAX_DISPLAY_ROWS)


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a live table from the message streams."""
    start_live_table(spark, args.table_name, args.lake, args.continuous).result().show(
        _MAX_DISPLAY_ROWS
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert game messages into the current-games table, which is initialized from the raw zone."""
    if not upsert.get_current_table(spark, args.lake).exists():
        upsert.rebuild(raw_export(spark, GAMES, args.lake), args.lake)
    messages = read_messages(spark, args.messages)
    batch_id = sha256(args.messages.encode()).hexdigest()
    upsert.merge_messages(messages, args.lake, batch_id).groupBy(
        "status"
    ).count().show()


def _reprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the typed games table from the raw files."""
    games = reprocess(read_lake_game_lines(spark, args.lake), args.lake)
    games.groupBy("release_year").count().show(_MAX_DISPLAY_ROWS)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compacted copy of the raw zone with fewer, larger files."""
    compact(read_raw_zone_lines(spark, args.lake), args.target).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a feed's raw zone as the typed input table for reports."""
    feed = FEEDS[args.feed]
    raw_export(spark, feed, args.lake).write.parquet(
        table_path(args.tables, f"raw_{feed.table}")
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named report on a directory of input tables."""
    result = REPORTS[args.report](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


_INPUT_OPTIONS = "feed --input --id-column --limit --large-csv"

_COMMANDS = {
    "flow": (_flow, f"{_INPUT_OPTIONS} --lake --database"),
    "publish": (_publish, f"{_INPUT_OPTIONS} --lake --stream --continuous"),
    "deliver": (_deliver, "feed --lake --stream --continuous"),
    "crawl": (_crawl, "--lake --database"),
    "rollup": (_rollup, "rollup --lake? --database --table --output-path --mode"),
    "daily": (_daily, "--lake --database"),
    "sql": (_sql, "question --lake --database --save-as"),
    "replay": (_replay, "feed --lake --failures --lenient"),
    "refresh": (_refresh, "--lake"),
    "live": (_live, "table_name --lake --continuous"),
    "merge": (_merge, "--lake --messages"),
    "reprocess": (_reprocess, "--lake"),
    "compact": (_compact, "--lake --target"),
    "export": (_export, "feed --lake --tables"),
    "report": (_report, "report --tables --output"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tarnflow", description="Run a job on a data lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option.removesuffix("?"), **_OPTIONS[option])
    subparsers.add_parser("reports", help="List the named reports.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "reports":
        for name, report in REPORTS.items():
            print(f"{name:30}{inspect.getdoc(report).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tarnflow").setLevel(logging.INFO)
    args.job(spark or build_session(f"tarnflow {args.command}"), args)
