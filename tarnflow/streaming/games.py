"""Game catalog tables and alerts updated incrementally from the message stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tarnflow.functions.numbers import is_finite
from tarnflow.games.current import current_games
from tarnflow.games.messages import parse_valid_games
from tarnflow.games.rollups import explode_genres
from tarnflow.lake import Lake
from tarnflow.storage import materialize
from tarnflow.streaming.tables import (
    LiveTable,
    start_append_stream,
    start_upsert_stream,
)


def genre_totals(
    messages: DataFrame, lake: Lake, continuous: bool = False
) -> LiveTable:
    """Maintain the genre rollup without waiting for the raw zone and the nightly job."""
    genre_stats = (
        explode_genres(parse_valid_games(messages, "genres"))
        .groupBy("genre")
        .agg(
            count("*").alias("total_games"),
            avg("price").alias("avg_price"),
            F.sum("recommendations").alias("total_recommendations"),
            avg("recommendations").alias("avg_recommendations"),
        )
    )
    return start_upsert_stream(
        genre_stats, ["genre"], lake, "live_games_by_genre", continuous
    )


def price_drop_alerts(
    messages: DataFrame, raw_games: DataFrame, lake: Lake, continuous: bool = False
) -> LiveTable:
    """Emit an alert for each message that is newer and lower priced than its game's latest raw row.

    Baseline prices are materialized once at startup. Each micro-batch is joined to them as a
    batch query, so adaptive query execution can split partitions skewed by a hot `appid`.
    """
    baseline_prices = current_games(raw_games, "price").filter(
        is_finite("price") & (col("price") > 0)
    )
    baseline_prices = materialize(
        baseline_prices.select(
            "appid", "processing_timestamp", col("price").alias("stored_price")
        ),
        "stored-prices",
    )
    price = col("price")
    stored_price = col("stored_price")

    def detect_price_drops(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.join(baseline_prices, "appid")
            .filter(
                (col("arrived_at") > col("processing_timestamp"))
                & (price < stored_price)
            )
            .withColumn("discount", (stored_price - price) / stored_price)
            .select(
                "record_id", "appid", "arrived_at", "price", "stored_price", "discount"
            )
        )

    price_updates = parse_valid_games(messages, "appid").filter(price >= 0)
    return start_append_stream(
        price_updates,
        lake,
        "price_drop_alerts",
        continuous,
        per_batch=detect_price_drops,
    )
