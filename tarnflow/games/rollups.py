"""Rollups of game counts, prices and recommendations by release year and by genre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, try_divide

from tarnflow.feed import Rollup
from tarnflow.functions.text import tokens


def _sum_aggregates(count_type: str) -> list[Column]:
    """Build sum and count aggregates, casting because catalog tables may store numbers as text."""
    price = col("price").try_cast("double")
    count = col("recommendations").try_cast(
        "bigint" if count_type.endswith("int") else "double"
    )
    return [
        F.count("*").alias("n_rows"),
        F.sum(price).alias("price_total"),
        F.count(price).alias("price_count"),
        F.sum(count).alias("recommendations_total"),
        F.count(count).alias("recommendations_count"),
    ]


def listing_subtotals(games: DataFrame) -> DataFrame:
    """Pre-aggregate counts and sums by year and genre list to reduce the rows to explode."""
    count_type = dict(games.dtypes)["recommendations"]
    return games.groupBy("release_year", "genres").agg(*_sum_aggregates(count_type))


def explode_genres(games: DataFrame) -> DataFrame:
    """Return one row per `genre` token as written: 'A;A' yields two rows and null yields none."""
    return games.withColumn("genre", explode(tokens("genres")))


def _aggregate_measures_by(subtotals: DataFrame, key: str) -> DataFrame:
    def mean(name: str) -> Column:
        return try_divide(F.sum(f"{name}_total"), F.sum(f"{name}_count")).alias(
            f"avg_{name}"
        )

    return subtotals.groupBy(key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_rows").alias("total_games"),
        mean("price"),
        F.sum("recommendations_total").alias("total_recommendations"),
        mean("recommendations"),
    )


def totals_by_year(subtotals: DataFrame) -> DataFrame:
    """Aggregate subtotals by release year. `total_games` counts raw rows, including duplicates."""
    return _aggregate_measures_by(subtotals, "release_year")


def totals_by_genre(subtotals: DataFrame) -> DataFrame:
    """Aggregate subtotals by genre, counting each raw row once per genre token."""
    return _aggregate_measures_by(explode_genres(subtotals), "genre")


BY_YEAR = Rollup(
    "games_by_year",
    "release_year",
    totals_by_year,
    lambda: [asc("release_year")],
    ("genres",),
)
BY_GENRE = Rollup(
    "games_by_genre",
    "genre",
    totals_by_genre,
    lambda: [desc("total_games"), asc("genre")],
    ("release_year",),
)
