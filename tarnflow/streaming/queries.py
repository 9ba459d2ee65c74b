"""Streaming jobs that process the message tables to completion in a temporary lake."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnflow.energy.feed import ENERGY
from tarnflow.feed import Feed, Transform
from tarnflow.games.feed import GAMES, PARTNER
from tarnflow.lake import Lake
from tarnflow.plans.mending import mend_game_numbers, with_repairs, unwrap_objects
from tarnflow.plans.recovery import deliver_and_recover, recovery_outcomes
from tarnflow.session import run_concurrently
from tarnflow.sinks.quarantine import read_quarantine
from tarnflow.sources.messages import stream_messages
from tarnflow.sources.raw_zone import read_raw
from tarnflow.sources.tables import MESSAGE_TABLES, read_table, table_path
from tarnflow.streaming import activity, energy, games
from tarnflow.streaming.delivery import deliver, start_delivery


def _stream_location(data_dir: str, feed: Feed) -> str:
    return table_path(data_dir, MESSAGE_TABLES[feed.name])


def _read_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return stream_messages(spark, _stream_location(data_dir, feed))


def _deliver_and_read(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.scratch(spark)
    deliver(spark, feed, _stream_location(data_dir, feed), lake)
    return read_raw(spark, feed, lake)


def energy_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all demand messages and return the raw zone records."""
    return _deliver_and_read(spark, data_dir, ENERGY)


def games_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and deliver all game messages and return the raw zone records."""
    return _deliver_and_read(spark, data_dir, GAMES).select(
        "record_id",
        "release_year",
        "appid",
        "name",
        "genres",
        "price",
        "recommendations",
        "price_category",
        "popularity",
        "processing_timestamp",
    )


def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the energy and games streams and return the quarantined records.

    Rejected messages are stored unmodified so they can be inspected and replayed.
    """
    lake = Lake.scratch(spark)
    queries = [
        start_delivery(f, _read_stream(spark, data_dir, f), lake)
        for f in (ENERGY, GAMES)
    ]
    for query in queries:
        query.awaitTermination()
    return read_quarantine(spark, lake).drop("stage", "source_id", "position")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rejected messages of all three streams and return each message's outcome.

    Replay uses lenient parsing. It accepts an object in a single-element array or with trailing
    text, blank numbers as zero, decimal commas in prices, and fractional counts.
    """

    def replay_feed(feed: Feed, table: str, *repairs: Transform) -> DataFrame:
        lake = Lake.scratch(spark)
        deliver_and_recover(
            spark, feed, with_repairs(feed, *repairs), table_path(data_dir, table), lake
        )
        outcomes_df = recovery_outcomes(spark, feed, lake)
        return outcomes_df.withColumn("partition_value", col(feed.partition))

    outcome_dfs = run_concurrently(
        spark,
        partial(replay_feed, ENERGY, "energy_messages", unwrap_objects),
        partial(replay_feed, GAMES, "game_messages", unwrap_objects, mend_game_numbers),
        partial(
            replay_feed, PARTNER, "partner_messages", unwrap_objects, mend_game_numbers
        ),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs
    ).select(
        "stream_name",
        "record_id",
        "error_type",
        "status",
        "partition_value",
        "price",
        "recommendations",
    )


def stream_energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily demand incrementally from the stream.

    The result matches a batch aggregation, even with late or out-of-order messages.
    """
    return energy.daily_demand(
        _read_stream(spark, data_dir, ENERGY), Lake.scratch(spark)
    ).result()


def stream_energy_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings in the stream.

    Producers resend entire downloads. Those duplicates are dropped, while corrections are kept.
    """
    return energy.distinct_readings(
        _read_stream(spark, data_dir, ENERGY), Lake.scratch(spark)
    ).result()


def stream_energy_sliding_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max of each series over a one-hour sliding window.

    Windows use event time and slide every 15 minutes, which suits a live chart.
    """
    return energy.sliding_hour(
        _read_stream(spark, data_dir, ENERGY), Lake.scratch(spark)
    ).result()


def stream_real_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest deviation of actual from forecast demand per zone and timestamp.

    Either side may arrive first, with unbounded delay. A correction overwrites the pair's row.
    """
    return energy.forecast_deviation(
        _read_stream(spark, data_dir, ENERGY), Lake.scratch(spark)
    ).result()


def stream_games_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games by genre incrementally from the stream.

    Messages that delivery would reject are excluded, so the totals match the raw zone.
    """
    return games.genre_totals(
        _read_stream(spark, data_dir, GAMES), Lake.scratch(spark)
    ).result()


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming games priced below their latest price in the raw zone."""
    stream_df = _read_stream(spark, data_dir, GAMES)
    raw_df = read_table(spark, data_dir, "raw_games")
    return games.price_drop_alerts(stream_df, raw_df, Lake.scratch(spark)).result()


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute throughput for the energy and games streams.

    One row per delivery interval shows stalls, bursts, oversized payloads and faulty producers.
    """
    streams = {
        feed.name: _read_stream(spark, data_dir, feed) for feed in (ENERGY, GAMES)
    }
    return activity.throughput(streams, Lake.scratch(spark)).result()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each demand feed's messages into session windows.

    A session closes after more than 15 minutes of inactivity, which shows when producers started
    and stopped.
    """
    return activity.feed_sessions(
        _read_stream(spark, data_dir, ENERGY), Lake.scratch(spark)
    ).result()
