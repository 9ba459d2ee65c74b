"""Ingest a message stream into the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tarnflow.feed import Feed, Transform
from tarnflow.lake import Lake
from tarnflow.operators.evaluation import spread
from tarnflow.sinks.quarantine import error_folder, error_line
from tarnflow.sinks.raw_zone import raw_folder, raw_line
from tarnflow.sinks.staging import append_lines
from tarnflow.sources.messages import MESSAGE_COLUMNS, stream_messages
from tarnflow.streaming.runner import batch_staging_path, start_batches

# Ingestion stages, used as the output file name prefix and recorded on rejected messages.
STAGE = "delivery"
BACKFILL = "backfill"


def route(transformed_df: DataFrame, feed: Feed, stage: str) -> DataFrame:
    """Return each message's `folder` and `line`, routed to the raw zone or the error zone.

    Each message produces exactly one line, so both zones are written in one pass and one commit.
    """
    is_valid = col("error_type").isNull()
    folder = when(is_valid, raw_folder(feed.table, feed.partition)).otherwise(
        error_folder()
    )
    rejected_line = error_line(feed.name, stage, MESSAGE_COLUMNS)
    line = when(is_valid, raw_line(feed.partition)).otherwise(rejected_line)
    return transformed_df.select(folder.alias("folder"), line.alias("line"))


def land(
    messages: DataFrame,
    feed: Feed,
    lake: Lake,
    staging_path: str,
    transform: Transform | None = None,
    stage: str = BACKFILL,
) -> None:
    """Transform and write a batch of messages. Idempotent per `staging_path`."""
    transformed_df = messages.transform(transform or feed.transform)
    append_lines(
        route(transformed_df, feed, stage), lake.root, staging_path, origin=stage
    )


def start_delivery(
    feed: Feed,
    messages: DataFrame,
    lake: Lake,
    transform: Transform | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Start ingesting the `messages` stream. `transform` overrides the feed's transform."""
    progress_path = lake.progress(f"{feed.name}_delivery")

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        land(
            spread(batch_df),
            feed,
            lake,
            batch_staging_path(progress_path, batch_id),
            transform,
            STAGE,
        )

    return start_batches(messages, progress_path, land_batch, continuous)


def deliver(
    spark: SparkSession,
    feed: Feed,
    stream_location: str,
    lake: Lake,
    transform: Transform | None = None,
    continuous: bool = False,
) -> None:
    """Ingest all messages at `stream_location` that earlier runs have not processed."""
    messages = stream_messages(spark, stream_location)
    start_delivery(feed, messages, lake, transform, continuous).awaitTermination()
