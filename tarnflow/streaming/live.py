"""Start live tables by name, reading from the lake's message streams."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.energy.feed import ENERGY
from tarnflow.feed import Feed
from tarnflow.games.feed import GAMES
from tarnflow.lake import Lake
from tarnflow.sources.messages import stream_messages
from tarnflow.sources.raw_zone import raw_export
from tarnflow.streaming import activity, energy, games
from tarnflow.streaming.tables import LiveTable

_SINGLE_STREAM_TABLES = {
    "energy_daily": (ENERGY, energy.daily_demand),
    "distinct_readings": (ENERGY, energy.distinct_readings),
    "sliding_hour": (ENERGY, energy.sliding_hour),
    "forecast_deviation": (ENERGY, energy.forecast_deviation),
    "feed_sessions": (ENERGY, activity.feed_sessions),
    "games_by_genre": (GAMES, games.genre_totals),
}

LIVE_TABLES = (*_SINGLE_STREAM_TABLES, "throughput", "price_drop_alerts")


def start_live_table(
    spark: SparkSession, name: str, lake: Lake, continuous: bool = False
) -> LiveTable:
    """Start one of `LIVE_TABLES`, resuming from its last checkpoint."""

    def read_stream(feed: Feed) -> DataFrame:
        return stream_messages(spark, lake.stream(feed.name))

    if name == "throughput":
        return activity.throughput(
            {f.name: read_stream(f) for f in (ENERGY, GAMES)}, lake, continuous
        )
    if name == "price_drop_alerts":
        raw_games = raw_export(spark, GAMES, lake)
        return games.price_drop_alerts(read_stream(GAMES), raw_games, lake, continuous)
    feed, start_table = _SINGLE_STREAM_TABLES[name]
    return start_table(read_stream(feed), lake, continuous)
