"""Genre analytics on current games: trends, top games, store categories and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    desc,
    explode,
    posexplode,
    row_number,
    size,
    try_divide,
    zeroifnull,
)

from tarnflow.functions.numbers import finite, is_finite
from tarnflow.functions.text import token_set
from tarnflow.games.current import current_games
from tarnflow.operators.percentiles import exact_percentiles
from tarnflow.storage import materialize


def _explode_distinct_genres(games: DataFrame) -> DataFrame:
    """Explode each game into one row per distinct, non-empty `genre`."""
    return games.withColumn("genre", explode(token_set("genres"))).drop("genres")


def compute_genre_trends(raw_df: DataFrame) -> DataFrame:
    """Compute release count, share, median price and year-over-year growth per genre and year."""
    games = current_games(raw_df, "release_year", "genres", "price")
    dated_games = games.filter(col("release_year").rlike(r"\A\d{4}\z"))
    dated_games = materialize(
        dated_games.select("release_year", "genres", "price"), "dated-games"
    )
    keys = ["genre", "release_year"]
    game_genres = _explode_distinct_genres(dated_games)
    genre_counts = game_genres.groupBy(*keys).agg(count("*").alias("n_games"))
    year_totals = dated_games.groupBy("release_year").agg(
        count("*").alias("year_games")
    )
    median_prices = exact_percentiles(
        game_genres.filter(is_finite("price")), keys, "price", {"median_price": 0.5}
    )
    prev_year_window = (
        Window.partitionBy("genre")
        .orderBy(col("release_year").cast("int"))
        .rangeBetween(-1, -1)
    )
    prev_year_count = zeroifnull(F.sum("n_games").over(prev_year_window))
    return (
        genre_counts.join(year_totals, "release_year")
        .join(median_prices, keys, "left")
        .select(
            *keys,
            "n_games",
            (col("n_games") / col("year_games")).alias("share_of_year"),
            "median_price",
            prev_year_count.alias("previous_games"),
            try_divide(col("n_games") - prev_year_count, prev_year_count).alias(
                "growth"
            ),
        )
    )


def get_top_games(raw_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most recommended games per genre and year.

    Spark applies the rank limit in each task before the shuffle, so only the top candidates
    are shuffled, even for a large genre.
    """
    games = current_games(
        raw_df, "release_year", "genres", "name", "price", "recommendations"
    )
    genre_year_window = Window.partitionBy("genre", "release_year")
    rank_window = genre_year_window.orderBy(desc("recommendations"), "appid")
    return (
        _explode_distinct_genres(games.dropna(subset="recommendations"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "genre",
            "release_year",
            "place",
            "appid",
            "name",
            "price",
            "recommendations",
        )
    )


def compute_genre_category_stats(raw_df: DataFrame) -> DataFrame:
    """Compute each store category's share, mean price and mean recommendations per genre.

    An empty-string sentinel category, which cannot occur otherwise, is added to every game so
    that the same aggregation also produces the genre totals.
    """
    games = current_games(raw_df, "genres", "categories", "price", "recommendations")
    stats = (
        _explode_distinct_genres(
            games.withColumn("categories", array_append(token_set("categories"), ""))
        )
        .withColumn("category", explode("categories"))
        .groupBy("genre", "category")
        .agg(
            count("*").alias("n_games"),
            avg(finite("price")).alias("avg_price"),
            avg("recommendations").alias("avg_recommendations"),
        )
    )
    share = col("n_games") / F.max("n_games").over(Window.partitionBy("genre"))
    stats_with_share = stats.withColumn("share_of_genre", share).filter(
        col("category") != ""
    )
    return stats_with_share.select(
        "genre",
        "category",
        "n_games",
        "share_of_genre",
        "avg_price",
        "avg_recommendations",
    )


def compute_genre_affinity(raw_df: DataFrame) -> DataFrame:
    """Compute lift and Jaccard similarity (`overlap`) for each pair of co-occurring genres.

    Games are pre-aggregated by genre set, and pairs are generated within each distinct set,
    which avoids a self-join on games.
    """
    genre_sets = (
        current_games(raw_df, "genres")
        .groupBy(token_set("genres").alias("genres"))
        .agg(count("*").alias("n"))
        .filter(size("genres") > 0)
    )
    genre_sets = materialize(genre_sets, "genre-lists")
    exploded = genre_sets.select("*", posexplode("genres").alias("index", "genre_a"))
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("n").alias("n_a"))
    remaining_genres = F.slice("genres", col("index") + 2, size("genres"))
    n_both = col("n_both")
    n_a = col("n_a")
    n_b = col("n_b")
    return (
        exploded.withColumn("genre_b", explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("n").alias("n_both"))
        .join(genre_counts, "genre_a")
        .join(genre_counts.toDF("genre_b", "n_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            n_both,
            n_a,
            n_b,
            (n_both / n_a * (genre_sets.agg(F.sum("n")).scalar() / n_b)).alias("lift"),
            (n_both / (n_a + n_b - n_both)).alias("overlap"),
        )
    )
