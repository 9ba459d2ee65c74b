"""Queries that run the lake's jobs against the named input tables in a scratch lake.

Jobs that write data read their output back and return it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from tarnflow.energy.feed import ENERGY
from tarnflow.energy.rollups import DAILY, MONTHLY
from tarnflow.feed import Feed, Rollup, Transform
from tarnflow.games.feed import GAMES
from tarnflow.games.files import CATALOG_COLUMNS, INGEST_LIMIT
from tarnflow.games.rollups import BY_GENRE, BY_YEAR
from tarnflow.lake import Lake
from tarnflow.operators.evaluation import spread
from tarnflow.operators.records import with_fields
from tarnflow.plans import monitoring
from tarnflow.plans.batches import transform_batches
from tarnflow.plans.compaction import archived_lines, compact
from tarnflow.plans.flows import run_flow
from tarnflow.plans.publish import is_from_limited_run, publish
from tarnflow.plans.replay import replay
from tarnflow.sinks.quarantine import read_quarantine
from tarnflow.sources.files import InputFiles
from tarnflow.sources.messages import read_messages
from tarnflow.sources.tables import (
    MESSAGE_TABLES,
    catalog_files,
    demand_documents,
    read_for_parsing,
    read_table,
)


def _publish_and_read(spark: SparkSession, feed: Feed, files: InputFiles) -> DataFrame:
    lake = Lake.scratch(spark)
    publish(spark, feed, files, lake.stream(feed.name), lake)
    return with_fields(read_messages(spark, lake.stream(feed.name)))


def energy_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the demand documents and return one message per reading, with parsed fields."""
    return _publish_and_read(spark, ENERGY, demand_documents(data_dir)).select(
        col("source_id").cast("bigint").alias("document_id"),
        col("position")[0].alias("series_no"),
        col("position")[1].alias("value_no"),
        "partition_key",
        *ENERGY.typed(),
        "payload",
    )


def games_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue files and return one message per valid record, with parsed fields."""
    return _publish_and_read(spark, GAMES, catalog_files(data_dir)).select(
        col("source_id").cast("bigint").alias("file_id"),
        col("position")[0].alias("row_no"),
        "partition_key",
        *GAMES.typed(*CATALOG_COLUMNS),
        "payload",
    )


def catalog_ingest_resume(
    spark: SparkSession, data_dir: str, limit: int = INGEST_LIMIT
) -> DataFrame:
    """Run a limited ingest, then a full one, and return each catalogue record with its run number.

    The full run processes only the remaining records, so each record appears exactly once, in
    either the stream or the error zone.
    """
    lake = Lake.scratch(spark)
    stream_path = lake.stream(GAMES.name)
    for run_limit in (limit, None):
        publish(
            spark, GAMES, catalog_files(data_dir), stream_path, lake, limit=run_limit
        )

    def select_with_status(
        df: DataFrame, status: str, *extra_columns: Column | str
    ) -> DataFrame:
        return df.select(
            col("source_id").cast("bigint").alias("file_id"),
            col("position")[0].alias("row_no"),
            when(is_from_limited_run(), 1).otherwise(2).alias("run_no"),
            lit(status).alias("status"),
            *extra_columns,
        )

    fields = GAMES.typed("appid", "price", "recommendations")
    sent_df = select_with_status(
        with_fields(read_messages(spark, stream_path)), "sent", "partition_key", *fields
    )
    rejected_df = select_with_status(read_quarantine(spark, lake), "rejected")
    return sent_df.unionByName(rejected_df, allowMissingColumns=True)


def energy_transform_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each demand record, key it by arrival date and re-encode it."""
    return transform_batches(
        read_for_parsing(spark, data_dir, "transform_batches"), ENERGY
    )


def games_transform_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and enrich each game record, key it by release year and re-encode it."""
    batches = read_for_parsing(spark, data_dir, "transform_batches")
    return transform_batches(batches, GAMES, "price_category", "popularity")


def _run_replay(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    failures = read_table(spark, data_dir, "failed_records")
    landed_df = read_table(spark, data_dir, f"raw_{feed.table}")
    return with_fields(replay(failures, feed, Lake.scratch(spark), landed_df), "line")


def energy_error_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay failed demand records and return the outcome for each.

    Most records failed only because their batch did. Valid records are written to the raw zone
    unless already present.
    """
    fields = ENERGY.typed("tipo", "valor", "timestamp_origen")
    outcomes = _run_replay(spark, data_dir, ENERGY)
    return outcomes.select(
        "record_id", "n_failures", "status", "processing_date", *fields
    )


def games_error_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay failed game records and return the outcome for each.

    Valid records are enriched as in normal delivery and written to the raw zone unless already
    present.
    """
    appid, *tiers = GAMES.typed("appid", "price_category", "popularity")
    outcomes = _run_replay(spark, data_dir, GAMES)
    return outcomes.select("record_id", "status", appid, "release_year", *tiers)


def raw_zone_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, line and byte counts per raw folder, before and after compaction.

    Delivering every minute produces many small files, which cost more to open than to read.
    """
    return compact(
        archived_lines(read_table(spark, data_dir, "lake_objects")), Lake.scratch(spark)
    )


def error_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failures by stream, error folder and day.

    Readable records are the ones a replay may be able to recover.
    """
    return monitoring.error_zone_summary(
        read_for_parsing(spark, data_dir, "failed_records")
    )


def _union_stream_reports(
    spark: SparkSession, data_dir: str, report: Transform
) -> DataFrame:
    energy_df, games_df = (
        report(read_table(spark, data_dir, table)).select(
            lit(name).alias("stream_name"), "*"
        )
        for name, table in MESSAGE_TABLES.items()
    )
    return energy_df.union(games_df)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and JSON types observed in each stream.

    New fields and type changes are listed with their first arrival time, so schema drift can be
    caught before it breaks a table.
    """
    return _union_stream_reports(
        spark, data_dir, lambda df: monitoring.field_history(spread(df))
    )


def message_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report routing key skew for each stream.

    A key with a large share of traffic or a high per-minute peak would create a hot partition on
    a broker.
    """
    return _union_stream_reports(spark, data_dir, monitoring.key_load)
