"""Replay failed records from the error zone."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tarnflow.feed import Feed
from tarnflow.functions.encoding import encode_base64
from tarnflow.lake import Lake
from tarnflow.operators.records import decode_records
from tarnflow.plans import publish
from tarnflow.session import run_concurrently
from tarnflow.sinks.quarantine import read_quarantine
from tarnflow.sinks.raw_zone import raw_folder, raw_line
from tarnflow.sinks.staging import append_lines
from tarnflow.sinks.versioned import list_live_versions, write_snapshot
from tarnflow.sources.folders import read_folder
from tarnflow.sources.raw_zone import read_landed_ids
from tarnflow.storage import materialize

# File name prefix for raw files written by a replay.
ORIGIN = "replay"
ALREADY_LANDED = "already_landed"
RECOVERED = "recovered"

# Maximum number of failed IDs (about 100 MB) to broadcast when filtering the raw zone.
_MAX_BROADCAST_IDS = 5_000_000
_STILL_FAILING_SCHEMA = "record_id bigint, failure_id bigint, arrived_at timestamp, data string, error_type string"


def read_quarantined_failures(spark: SparkSession, lake: Lake, feed: Feed) -> DataFrame:
    """Read the feed's quarantined records from all stages, in the schema `replay` expects.

    These records will fail again unless the feed has been made more lenient. Files that could not
    be published at all are reparsed with the feed's `to_messages`, and their message IDs are
    derived from the file's record ID. `final_error` flags failures that no transform can fix:
    files that are still unreadable and messages without a payload.
    """
    rejected_df = read_quarantine(spark, lake).filter(col("stream_name") == feed.name)
    is_file_failure = (col("stage") == publish.STAGE) & col("position").isNull()
    source_id = struct("record_id", "arrived_at").alias("source_id")
    failed_files = rejected_df.filter(is_file_failure).select(
        source_id, col("payload").alias("body")
    )
    file_id = col("source_id.record_id")
    reparsed_df = feed.to_messages(failed_files).select(
        when(isnull("position"), file_id).otherwise(xxhash64(file_id, "position")),
        "source_id.arrived_at",
        "payload",
        when(isnull("position"), col("error_type")),
    )
    missing_payload_error = when(isnull("payload"), col("error_type"))
    messages = rejected_df.filter(~is_file_failure).select(
        "record_id", "arrived_at", "payload", missing_payload_error.alias("final_error")
    )
    return messages.union(reparsed_df).select(
        col("record_id").alias("failure_id"),
        lit(feed.name).alias("stream_name"),
        "record_id",
        "arrived_at",
        encode_base64(col("payload")).alias("data"),
        "final_error",
    )


def assess_failures(
    failures: DataFrame, landed_ids: DataFrame, feed: Feed
) -> DataFrame:
    """Return one transformed row per failed record of the feed, with `n_failures` and `status`.

    Each record is evaluated using its latest failure, unless its `record_id` is in `landed_ids`.
    Those IDs come from the largest table, so a semi join first filters them to the failed IDs.
    """
    final_error = (
        "final_error" if "final_error" in failures.columns else lit(None).cast("string")
    )
    latest_failure = F.max(struct("failure_id", "arrived_at", "data")).alias("last")
    records = materialize(
        failures.filter(col("stream_name") == feed.name)
        .groupBy("record_id")
        .agg(
            count("*").alias("n_failures"),
            F.max(final_error).alias("final_error"),
            latest_failure,
        )
        .select("record_id", "n_failures", "final_error", "last.*"),
        "failures",
    )
    failed_ids = records.select("record_id")
    if records.count() <= _MAX_BROADCAST_IDS:
        failed_ids = broadcast(failed_ids)
    matched_ids = (
        landed_ids.select("record_id")
        .join(failed_ids, "record_id", "left_semi")
        .distinct()
    )
    flagged_df = records.join(
        matched_ids.withColumn("status", lit(ALREADY_LANDED)), "record_id", "left"
    )
    status = coalesce(
        "status", "final_error", "decode_error", "error_type", lit(RECOVERED)
    )
    return feed.transform(decode_records(flagged_df)).withColumn("status", status)


def replay(
    failures: DataFrame,
    feed: Feed,
    lake: Lake,
    external_landed_ids: DataFrame | None = None,
) -> DataFrame:
    """Write recoverable `failures` missing from the raw zone and return each record's outcome.

    `external_landed_ids` holds the record IDs of raw data stored outside `lake`. Records that
    fail again are written to the processed table `<feed>_still_failing`, partitioned by error
    type. Replays are idempotent: each one deduplicates against the raw zone, which includes the
    output of earlier replays.

    The result has `record_id`, `n_failures`, `status` and, for recovered records, the partition
    column and the `line` that was written.
    """
    spark = failures.sparkSession
    landed_ids = read_landed_ids(spark, feed, lake)
    if external_landed_ids is not None:
        landed_ids = landed_ids.unionByName(external_landed_ids.select("record_id"))

    is_recovered = col("status") == RECOVERED
    is_failing = ~col("status").isin(RECOVERED, ALREADY_LANDED)
    outcomes = assess_failures(failures, landed_ids, feed).select(
        "record_id",
        "n_failures",
        "status",
        when(is_recovered, col(feed.partition)).alias(feed.partition),
        when(is_recovered, raw_line(feed.partition)).alias("line"),
        when(is_failing, struct("failure_id", "arrived_at", "data")).alias("failure"),
    )
    outcomes = materialize(outcomes, "replay")

    lines = outcomes.filter(is_recovered).withColumn(
        "folder", raw_folder(feed.table, feed.partition)
    )
    staging_dir = f"{lake.progress(f'{feed.name}_replay')}/{uuid.uuid4().hex}"
    rejected_df = outcomes.filter(is_failing).select(
        "record_id", "failure.*", col("status").alias("error_type")
    )
    run_concurrently(
        spark,
        lambda: append_lines(lines, lake.root, staging_dir, ORIGIN),
        lambda: write_snapshot(
            rejected_df, _still_failing_path(feed, lake), "error_type"
        ),
    )
    return outcomes.drop("failure")


def read_still_failing(spark: SparkSession, feed: Feed, lake: Lake) -> DataFrame:
    """Read the records that failed in the latest replay, with their original base64 `data`."""
    latest_version, *_ = list_live_versions(spark, _still_failing_path(feed, lake))
    return read_folder(spark, latest_version.path, "parquet", _STILL_FAILING_SCHEMA)


def _still_failing_path(feed: Feed, lake: Lake) -> str:
    return lake.processed(f"{feed.name}_still_failing")
