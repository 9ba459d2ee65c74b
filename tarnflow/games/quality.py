"""Catalog data quality checks: column profiling and duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, length, lit, struct, when

from tarnflow.functions.text import normalize_case_and_whitespace, has_text
from tarnflow.games.current import current_games
from tarnflow.operators.groups import with_group_totals
from tarnflow.storage import materialize

TEXT_COLUMNS = [
    "appid",
    "name",
    "release_date",
    "genres",
    "categories",
    "developer",
    "publisher",
]


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile the completeness and cardinality of each text column per year from value counts."""
    value, n = col("value"), col("n")
    value_counts = (
        raw_df.unpivot("release_year", TEXT_COLUMNS, "column_name", "value")
        .groupBy("release_year", "column_name", "value")
        .agg(count("*").alias("n"))
    )
    conditions = {
        "n_null": value.isNull(),
        "n_empty": value == "",
        "n_padded": value.startswith(" ") | value.endswith(" "),
    }
    return value_counts.groupBy("release_year", "column_name").agg(
        F.sum(n).alias("n_rows"),
        *(
            F.sum(when(cond, n).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
        count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
        F.min(when(value != "", struct(-n, value)))["value"].alias("top_value"),
        F.max(when(value != "", n).otherwise(0)).alias("top_count"),
    )


def find_duplicate_listings(raw_df: DataFrame) -> DataFrame:
    """Find games with the same name and developer after normalizing case and whitespace.

    `keep_appid` identifies the most recommended listing in each duplicate group.
    """
    keys = {
        f"{name}_key": normalize_case_and_whitespace(name)
        for name in ("name", "developer")
    }
    games = current_games(raw_df, "name", "developer", "recommendations")
    listings = games.withColumns(keys).select("appid", "name", "recommendations", *keys)
    listings = materialize(listings, "listings")
    rec_count = col("recommendations")
    sort_key = struct(rec_count.isNull(), bitwise_not(rec_count), "appid")
    groups = with_group_totals(
        listings.filter(has_text("name_key") & has_text("developer_key")),
        list(keys),
        "appid",
        sums={"group_size": lit(1)},
        minima={"best": sort_key},
    )
    return groups.filter(col("group_size") > 1).select(
        "appid", "name", col("best.appid").alias("keep_appid"), "group_size"
    )
