"""Entry points that run the catalog queries against the named input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnflow.games import (
    files,
    genres,
    history,
    market,
    models,
    quality,
    reach,
    studios,
    tags,
    upsert,
)
from tarnflow.games.reprocess import read_archived_game_lines, reprocess
from tarnflow.lake import Lake
from tarnflow.sinks.versioned import write_snapshot
from tarnflow.sources.tables import catalog_files, read_for_parsing, read_table


def _read_raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_games")


def catalog_ingest_limit(
    spark: SparkSession, data_dir: str, limit: int = files.INGEST_LIMIT
) -> DataFrame:
    """Return the first `limit` catalog records in file order, as strings.

    Intended for trial ingests. The limit is applied before validation, so invalid records count.
    """
    records = files.read_catalog_records(catalog_files(data_dir).read(spark), limit)
    return records.select(
        col("source_id").alias("file_id"), "row_no", *files.CATALOG_COLUMNS
    )


def catalog_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion results for each uploaded catalog file.

    Reports the number of sent, rejected and malformed records, and any missing columns.
    """
    uploads = catalog_files(data_dir).read(spark)
    return files.audit_files(uploads).withColumnRenamed("source_id", "file_id")


def games_raw_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the typed table from the archived raw game files.

    Legacy records lack tiers, and some duplicate the year partition column, which breaks SQL queries.
    """
    objects = read_for_parsing(spark, data_dir, "lake_objects")
    return reprocess(read_archived_game_lines(objects), Lake.scratch(spark)).select(
        "object_id",
        "line_no",
        "release_year",
        "had_year_field",
        "appid",
        "price",
        "recommendations",
        "price_category",
        "popularity",
    )


def games_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert game messages into the latest rows from the raw zone and return one row per game.

    An older message never overwrites a newer row, so late or replayed batches are safe.
    """
    lake = Lake.scratch(spark)
    upsert.rebuild(_read_raw_games(spark, data_dir), lake)
    return upsert.merge_messages(
        read_for_parsing(spark, data_dir, "game_messages"), lake, "all"
    )


def games_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each game's price history.

    Game versions are collapsed into validity periods to support point-in-time price lookups.
    """
    path = Lake.scratch(spark).processed("games_price_history")
    return write_snapshot(
        history.build_price_history(_read_raw_games(spark, data_dir)), path
    )


def games_popularity_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between popularity tiers.

    Each game with multiple versions is counted once, from its first version to its latest.
    """
    return history.count_popularity_transitions(_read_raw_games(spark, data_dir))


def games_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each text column per year.

    Nulls, blanks, padding and dominant values show which columns are safe to group by.
    """
    return quality.profile_columns(read_for_parsing(spark, data_dir, "raw_games"))


def games_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games listed under more than one ID.

    Rollups double-count these games. The listing with the most recommendations is the one to keep.
    """
    return quality.find_duplicate_listings(_read_raw_games(spark, data_dir))


def games_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games by year, price tier and popularity tier, with all subtotals.

    Each game is counted once, using its latest version, so one table covers every market segment.
    """
    return market.build_tier_cube(_read_raw_games(spark, data_dir))


def games_publisher_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishers by total recommendations.

    The cumulative share shows how concentrated recommendations are among the top publishers.
    """
    return market.rank_publishers(_read_raw_games(spark, data_dir))


def games_release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases per month.

    The month is parsed from the free-text date, which also exposes `release_year` mismatches.
    """
    return market.count_monthly_releases(_read_raw_games(spark, data_dir))


def games_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends for each genre.

    Reports release count, share of the year's releases, median price and growth.
    """
    return genres.compute_genre_trends(_read_raw_games(spark, data_dir))


def games_top_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recommended games per genre and year."""
    return genres.get_top_games(_read_raw_games(spark, data_dir))


def games_genre_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store category statistics for each genre.

    Shows which features are common in a genre, with the average price and recommendations of
    the games that have them.
    """
    return genres.compute_genre_category_stats(_read_raw_games(spark, data_dir))


def games_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence metrics for genre pairs.

    A lift above 1 means two genres co-occur more often than expected by chance; below 1, less
    often.
    """
    return genres.compute_genre_affinity(_read_raw_games(spark, data_dir))


def games_frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tag sets with a minimum support of 2% of games.

    Tags are genres and store categories; frequent combinations identify niches in the catalog.
    """
    return tags.find_frequent_tag_sets(_read_raw_games(spark, data_dir))


def games_more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five similar games to suggest for each game.

    Similarity is the exact fraction of shared tags, but the search is approximate and may miss
    a slightly better match.
    """
    return tags.find_similar_games(_read_raw_games(spark, data_dir))


def studio_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group studios into connected components based on shared games.

    Each game is an edge between its developer and publisher. Each component is named after its
    first member.
    """
    return studios.group_linked_studios(_read_raw_games(spark, data_dir))


def studio_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a studio name to a canonical name.

    Join the result to the games so that rollups do not split a studio by case, accents, legal
    suffixes or typos.
    """
    return studios.resolve_studio_names(_read_raw_games(spark, data_dir))


def studio_credit_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map studio names from both the manually entered credits and the games to canonical names.

    Credits add porting and audio studios, and typos. Either table can be joined on `spelling`.
    """
    studio_credits = read_table(spark, data_dir, "studio_credits")
    return studios.resolve_credit_names(
        studio_credits, _read_raw_games(spark, data_dir)
    )


def approx_genre_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct game and developer counts per genre and year.

    Comparing them with the exact row count shows how much resent records inflate the genre rollup.
    """
    return reach.estimate_genre_distinct_counts(
        read_for_parsing(spark, data_dir, "raw_games")
    )


def approx_games_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 30-day and cumulative distinct game counts from stored daily sketches.

    Distinct counts are not additive across days, but sketches are mergeable, so historical raw
    data is never rescanned.
    """
    return reach.estimate_distinct_games(
        reach.store_daily_sketches(
            _read_raw_games(spark, data_dir), Lake.scratch(spark)
        )
    )


def games_popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new game becomes popular.

    The model is trained on tags, prices and studios from other years, so a game can be scored
    before it has any recommendations.
    """
    return models.predict_popularity(_read_raw_games(spark, data_dir))


def games_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected price of each new game.

    The model is trained on tags and studios from other years; large residuals warrant review.
    """
    return models.predict_prices(_read_raw_games(spark, data_dir))
