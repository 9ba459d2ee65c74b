"""Price and popularity changes across game versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, when

from tarnflow.functions.numbers import is_finite
from tarnflow.games.current import VERSION_ORDER, get_game_versions
from tarnflow.games.tiers import POPULARITY_TIERS
from tarnflow.operators.ordered import number_runs


def build_price_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per game; the current period has a null `valid_to`.

    Each run of equal prices is replicated to its adjacent versions and aggregated, which avoids
    a lag/lead window over all versions of a game.
    """
    prices = get_game_versions(raw_df, "price").filter(is_finite("price")).distinct()
    offset = col("offset")
    return (
        number_runs(prices, "appid", VERSION_ORDER, "price")
        .withColumn("offset", explode(lit([-1, 0, 1])))
        .groupBy("appid", (col("run") + offset).cast("int").alias("version"))
        .agg(
            F.min(when(offset == 0, col("price"))).alias("price"),
            F.min(when(offset == 1, col("price"))).alias("previous_price"),
            F.min(when(offset == 0, col("start"))).alias("valid_from"),
            F.min(when(offset == -1, col("start"))).alias("valid_to"),
            F.sum(when(offset == 0, col("n_rows"))).alias("n_records"),
        )
        .filter(col("n_records").isNotNull())
    )


def count_popularity_transitions(raw_df: DataFrame) -> DataFrame:
    """Count games by the popularity tiers of their first and latest versions."""
    version = struct(*VERSION_ORDER, "recommendations")
    first_count = col("first.recommendations")
    last_count = col("last.recommendations")
    transitions = (
        get_game_versions(raw_df, "recommendations")
        .dropna(subset="recommendations")
        .groupBy("appid")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .filter(col("first.record_id") != col("last.record_id"))
        .groupBy(
            POPULARITY_TIERS.of(first_count).alias("from_popularity"),
            POPULARITY_TIERS.of(last_count).alias("to_popularity"),
        )
        .agg(
            count("*").alias("n_games"),
            F.sum(last_count - first_count).alias("total_gain"),
        )
    )
    share = col("n_games") / F.sum("n_games").over(
        Window.partitionBy("from_popularity")
    )
    return transitions.select(
        "from_popularity",
        "to_popularity",
        "n_games",
        share.alias("share_of_from"),
        "total_gain",
    )
