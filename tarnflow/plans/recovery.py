"""Deliver a stream and recover its rejected records with a corrected transform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarnflow.feed import Feed
from tarnflow.lake import Lake
from tarnflow.plans.flows import CountMismatch
from tarnflow.plans.replay import (
    ORIGIN,
    RECOVERED,
    read_quarantined_failures,
    replay,
    read_still_failing,
)
from tarnflow.session import run_concurrently
from tarnflow.sinks.quarantine import read_quarantine
from tarnflow.sources.messages import read_messages
from tarnflow.sources.raw_zone import read_raw, read_raw_lines
from tarnflow.streaming.delivery import deliver


def deliver_and_recover(
    spark: SparkSession, feed: Feed, lenient_feed: Feed, stream_path: str, lake: Lake
) -> None:
    """Deliver a stream to its own raw table with `feed`, then replay failures with `lenient_feed`.

    Safe to rerun at any point without writing duplicates.

    Raises:
        CountMismatch: If the delivered, recovered and still-failing counts do not add up to the
            input count.
    """
    deliver(spark, feed, stream_path, lake)
    replay(read_quarantined_failures(spark, lake, lenient_feed), lenient_feed, lake)
    n_sent, n_landed, n_failing = run_concurrently(
        spark,
        read_messages(spark, stream_path).count,
        read_raw_lines(spark, feed, lake).count,
        read_still_failing(spark, feed, lake).count,
    )
    if n_sent != n_landed + n_failing:
        raise CountMismatch(
            f"{feed.name}: {n_sent} sent, {n_landed} landed, {n_failing} still failing"
        )


def recovery_outcomes(spark: SparkSession, feed: Feed, lake: Lake) -> DataFrame:
    """Return each rejected record's original `error_type`, `status` and any recovered columns."""
    rejected_df = read_quarantine(spark, lake).filter(col("stream_name") == feed.name)
    recovered_df = read_raw(spark, feed, lake, ORIGIN).withColumn(
        "status", lit(RECOVERED)
    )
    failing_df = read_still_failing(spark, feed, lake).select("record_id", "error_type")
    outcomes = recovered_df.unionByName(
        failing_df.toDF("record_id", "status"), allowMissingColumns=True
    )
    return rejected_df.select("stream_name", "record_id", "error_type").join(
        outcomes, "record_id"
    )
