"""Frequent itemsets and similarity search over game tags (genres and categories)."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    lit,
    size,
    sort_array,
    transform,
)

from tarnflow.functions.text import LIST_SEPARATOR, token_set
from tarnflow.games.current import current_games
from tarnflow.operators.itemsets import frequent_itemsets
from tarnflow.operators.similarity import nearest_sets
from tarnflow.storage import materialize


def game_tags() -> Column:
    """Return a game's categories prefixed 'c:' and genres prefixed 'g:', in code point order."""

    def prefix_tokens(prefix: str, col_name: str) -> Column:
        return transform(token_set(col_name), lambda token: concat(lit(prefix), token))

    return concat(prefix_tokens("c:", "categories"), prefix_tokens("g:", "genres"))


def find_frequent_tag_sets(
    raw_df: DataFrame, min_support: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Find tag sets of any size that occur in at least a `min_support` fraction of all games."""
    games = current_games(raw_df, "genres", "categories")
    baskets_df = games.groupBy(game_tags().alias("items")).agg(count("*").alias("n"))
    baskets_df = materialize(baskets_df, "tag-sets")
    n_games = baskets_df.agg(F.sum("n")).first()[0] or 0
    return frequent_itemsets(baskets_df, math.ceil(n_games * min_support)).select(
        array_join(sort_array("items"), LIST_SEPARATOR).alias("tags"),
        size("items").alias("n_tags"),
        col("n").alias("n_games"),
        (col("n") / n_games).alias("support"),
    )


def find_similar_games(
    raw_df: DataFrame, top_k: int = 5, **search_options: int
) -> DataFrame:
    """Find the `top_k` most similar games by tags for each game that has tags.

    `search_options` forwards `orders` and `per_subset` to `nearest_sets` to widen the search.
    """
    games = current_games(raw_df, "genres", "categories")
    tag_sets_df = games.select(col("appid").alias("id"), game_tags().alias("members"))
    neighbours_df = nearest_sets(tag_sets_df, top_k, **search_options)
    return neighbours_df.toDF("appid", "place", "similar_appid", "similarity")
