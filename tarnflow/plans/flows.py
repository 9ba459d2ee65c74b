"""End-to-end pipeline for a feed, from input files to the processed zone.

Runs are incremental. A ledger stores the record count of every file already read and the subtotals
of all raw records, so the next run only opens files that have arrived since.
"""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tarnflow.catalog.lake_tables import (
    register_raw_table,
    register_rollups,
    typed_raw_rows,
)
from tarnflow.feed import Feed
from tarnflow.lake import Lake
from tarnflow.plans.publish import publish
from tarnflow.plans.rollups import RollupRun, lake_outputs, write_rollups
from tarnflow.session import run_concurrently
from tarnflow.sinks.quarantine import read_quarantine
from tarnflow.sinks.versioned import list_live_versions, stage_snapshot
from tarnflow.sources.files import FileSource
from tarnflow.sources.folders import RECURSIVE_LOOKUP, read_folder
from tarnflow.sources.messages import read_messages
from tarnflow.sources.raw_zone import read_raw_lines
from tarnflow.storage import FileSystem
from tarnflow.streaming import delivery

log = logging.getLogger(__name__)

# `n_own` counts the records that passed through this feed's stream and delivery stage.
_COUNTS_SCHEMA = "file string, n_records bigint, n_own bigint, zone string"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STREAM, _RAW, _ERRORS = "stream", "raw", "errors"


class CountMismatch(RuntimeError):
    """Records were lost or duplicated between two stages."""


@dataclass(frozen=True)
class FlowRun:
    """Record counts for each stage, cumulative across all runs on the lake.

    `read` exceeds `landed` by the number of records that replays and backfills added to the raw zone.
    """

    sent: int
    landed: int
    quarantined: int
    read: int
    rollups: list[RollupRun]


def run_flow(
    spark: SparkSession,
    feed: Feed,
    files: FileSource,
    lake: Lake,
    database: str,
    limit: int | None = None,
) -> FlowRun:
    """Publish, deliver, catalogue and roll up the new records in `files`, up to `limit` if set.

    Each stage resumes where it stopped, so a failed run can be retried with the same call.
    Stream and error files may be expired once a run has counted them.

    Raises:
        CountMismatch: If the sent count differs from landed plus quarantined, or if the roll-ups
            did not read every record in the raw zone. The ledger is left unchanged.
    """
    stream = lake.stream(feed.name)
    ledger_root = lake.progress(f"{feed.name}_books")
    publish(spark, feed, files, stream, lake, limit=limit)
    delivery.deliver(spark, feed, stream, lake)
    register_raw_table(spark, database, feed, lake)
    prev_ledger = next(
        (version.path for version in list_live_versions(spark, ledger_root)), None
    )
    tallies, subtotals = _update_ledger(spark, feed, lake, database, prev_ledger)
    counts: list[int] = []

    def write_and_reconcile(path: str) -> None:
        (stage_counts, stored), read = run_concurrently(
            spark,
            partial(_write_counts, tallies, path),
            partial(_write_subtotals, subtotals, path),
        )
        sent, landed, quarantined = stage_counts
        summary = f"{sent} sent, {landed} landed, {quarantined} quarantined; {read} of {stored} read"
        if sent != landed + quarantined or read != stored:
            raise CountMismatch(f"{feed.name}: {summary}")
        log.info("%s: %s", feed.name, summary)
        counts.extend([*stage_counts, read])

    path = stage_snapshot(spark, ledger_root, write_and_reconcile)
    reconciled = read_folder(spark, f"{path}/subtotals", "parquet", subtotals.schema)
    rollups = write_rollups(reconciled, lake_outputs(feed, lake), rows_read=counts[-1])
    register_rollups(spark, database, feed, lake)
    return FlowRun(*counts, rollups)


def _file_path() -> Column:
    """Return the folder and name of a row's source file. Filters on it prune files unopened."""
    return substring_index("_metadata.file_path", "/", -2)


def _update_ledger(
    spark: SparkSession, feed: Feed, lake: Lake, database: str, prev_ledger: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the per-file counts and subtotals from `prev_ledger`, updated with all new files."""
    FileSystem(spark, lake.root).make_folder(lake.error_zone)
    stream = lake.stream(feed.name)
    is_delivered = col("_metadata.file_name").startswith(delivery.STAGE)
    is_undeliverable = (col("stream_name") == feed.name) & (
        col("stage") == delivery.STAGE
    )
    zones = {
        _STREAM: (stream, read_messages(spark, stream), lit(True)),
        _RAW: (lake.raw(feed.table), read_raw_lines(spark, feed, lake), is_delivered),
        _ERRORS: (lake.error_zone, read_quarantine(spark, lake), is_undeliverable),
    }
    tallies = []
    is_new = dict.fromkeys(zones, lit(True))
    for zone, (folder, records, is_from_flow) in zones.items():
        if prev_ledger:
            known_files = read_folder(
                spark, f"{prev_ledger}/tallies", "parquet", _COUNTS_SCHEMA
            )
            known_files = known_files.filter(col("zone") == zone)
            listing = read_folder(
                spark, folder, "binaryFile", _LISTING_SCHEMA, RECURSIVE_LOOKUP
            )
            files = listing.select(_file_path().alias("file"))
            new_files = files.join(known_files, "file", "anti").collect()
            is_new[zone] = _file_path().isin([row.file for row in new_files])
            # Drop the counts of deleted raw files so that reconciliation detects the loss.
            tallies.append(
                known_files.join(files, "file", "semi") if zone == _RAW else known_files
            )
        by_file = records.filter(is_new[zone]).groupBy(_file_path().alias("file"))
        counts = by_file.agg(
            count("*").alias("n_records"), count_if(is_from_flow).alias("n_own")
        )
        tallies.append(counts.withColumn("zone", lit(zone)))

    subtotals = feed.subtotals(typed_raw_rows(spark, database, feed, is_new[_RAW]))
    if prev_ledger:
        sum_cols = [
            f.name for f in subtotals.schema if isinstance(f.dataType, NumericType)
        ]
        previous = read_folder(
            spark, f"{prev_ledger}/subtotals", "parquet", subtotals.schema
        )
        merged = subtotals.unionByName(previous)
        subtotals = merged.groupBy(merged.drop(*sum_cols).columns).agg(
            *(F.sum(c).alias(c) for c in sum_cols)
        )
    return reduce(DataFrame.unionByName, tallies), subtotals


def _write_counts(tallies: DataFrame, books: str) -> tuple[list[int], int]:
    """Write per-file counts to the ledger. Return [sent, landed, quarantined] and the raw total."""
    tallies.write.parquet(f"{books}/tallies")

    def sum_for_zone(name: str, zone: str) -> Column:
        return zeroifnull(F.sum(when(col("zone") == zone, col(name))))

    stored = read_folder(
        tallies.sparkSession, f"{books}/tallies", "parquet", _COUNTS_SCHEMA
    )
    stage_totals = [sum_for_zone("n_own", zone) for zone in (_STREAM, _RAW, _ERRORS)]
    *counts, raw_zone_count = stored.agg(
        *stage_totals, sum_for_zone("n_records", _RAW)
    ).first()
    return counts, raw_zone_count


def _write_subtotals(subtotals: DataFrame, books: str) -> int:
    """Write the subtotals to the ledger and return the number of raw rows they aggregate."""
    subtotals.write.parquet(f"{books}/subtotals")
    stored = read_folder(
        subtotals.sparkSession, f"{books}/subtotals", "parquet", subtotals.schema
    )
    return stored.agg(zeroifnull(F.sum("n_rows"))).first()[0]
