"""Approximate distinct counts of games and developers using mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    unix_date,
    when,
)

from tarnflow.functions.text import has_text, null_if_empty, token_set
from tarnflow.functions.times import utc_date
from tarnflow.lake import Lake
from tarnflow.session import preferring
from tarnflow.sinks.versioned import KeyedTable
from tarnflow.storage import materialize

# 2**14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
_HLL_LG_CONFIG_K = 14
# By default, Spark falls back to sort-based aggregation above 128 groups per task.
# At this higher threshold, the sketches use at most 64 MB.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2048}

TRAILING_DAYS = 30


def _hll_sketch(col_name: str) -> Column:
    return hll_sketch_agg(null_if_empty(col_name), _HLL_LG_CONFIG_K)


def estimate_genre_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Count raw rows and estimate distinct games and developers per genre and year.

    The subtotal across all years has a null `release_year`.
    """
    yearly_df = (
        raw_df.withColumn("genre", explode(token_set("genres")))
        .groupBy("genre", "release_year")
        .agg(
            count("*").alias("n_rows"),
            _hll_sketch("appid").alias("games"),
            _hll_sketch("developer").alias("developers"),
        )
    )
    with preferring(raw_df.sparkSession, _SKETCH_AGG_CONF):
        yearly_df = materialize(yearly_df, "sketches")
    keys = ["genre", "release_year"]
    return yearly_df.groupingSets([keys, ["genre"]], *keys).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("games")).alias("approx_games"),
        hll_sketch_estimate(hll_union_agg("developers")).alias("approx_developers"),
    )


def store_daily_sketches(raw_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert one sketch of game ids per day and return the full table.

    `raw_df` must contain whole days, since each day's stored sketch is replaced.
    """
    daily_df = (
        raw_df.filter(has_text("appid"))
        .groupBy(utc_date("processing_timestamp").alias("arrival_date"))
        .agg(count("*").alias("n_rows"), _hll_sketch("appid").alias("games"))
    )
    path = lake.processed("games_seen_daily")
    table = KeyedTable(raw_df.sparkSession, path, ["arrival_date"], daily_df.schema)
    table.upsert(daily_df)
    return table.read()


def estimate_distinct_games(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct game counts.

    Dates are bucketed into 30-day periods. A day's trailing window covers its own period to
    date, so the cumulative count comes from merging its sketch with that of all earlier periods.
    """
    daily_df = daily_sketches.withColumn("day", unix_date("arrival_date"))
    period = floor(col("day") / TRAILING_DAYS).alias("period")
    is_current_day = col("age") == 0
    trailing_df = (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(TRAILING_DAYS - 1))))
        .groupBy((col("day") + col("age")).alias("day"))
        .agg(
            F.max(when(is_current_day, col("n_rows"))).alias("n_rows"),
            F.max(when(is_current_day, hll_sketch_estimate("games"))).alias(
                "games_day"
            ),
            hll_union_agg("games").alias("recent"),
        )
        .filter(col("n_rows").isNotNull())
        .select("*", period)
    )
    prior_periods_df = (
        daily_df.groupBy(period.alias("source"))
        .agg(hll_union_agg("games").alias("games"))
        .withColumn("last", daily_df.agg(F.max(period)).scalar())
        .filter(col("source") < col("last"))
        .withColumn("period", explode(sequence(col("source") + 1, "last")))
        .groupBy("period")
        .agg(hll_union_agg("games").alias("earlier"))
    )
    cumulative_sketch = coalesce(hll_union("recent", "earlier"), "recent")
    return trailing_df.join(prior_periods_df, "period", "left").select(
        date_from_unix_date("day").alias("arrival_date"),
        "n_rows",
        "games_day",
        hll_sketch_estimate("recent").alias("games_30_days"),
        hll_sketch_estimate(cumulative_sketch).alias("games_to_date"),
    )
