"""Market analytics on the current catalog: tiers, publisher rankings and monthly releases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    avg,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from tarnflow.functions.numbers import finite
from tarnflow.functions.text import has_text, null_if_empty
from tarnflow.games.current import current_games
from tarnflow.games.tiers import with_tiers
from tarnflow.operators.ordered import with_range_blocks, running_totals
from tarnflow.storage import materialize

# Month abbreviations used in release dates.
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def build_tier_cube(raw_df: DataFrame) -> DataFrame:
    """Build a cube over release year, price tier and popularity tier; null marks a subtotal."""
    dimensions = ["release_year", "price_category", "popularity"]
    base_agg = (
        with_tiers(current_games(raw_df, "release_year", "price", "recommendations"))
        .groupBy(*dimensions)
        .agg(count("*").alias("n"), F.sum("recommendations").alias("recommendations"))
    )
    base_agg = materialize(base_agg, "tier-cells")
    cube = base_agg.cube(*dimensions).agg(
        F.sum("n").alias("n_games"),
        zeroifnull(F.sum("recommendations")).alias("total_recommendations"),
    )
    return cube.withColumn(
        "share_of_all", col("n_games") / base_agg.agg(F.sum("n")).scalar()
    )


def rank_publishers(raw_df: DataFrame) -> DataFrame:
    """Aggregate games per publisher and rank publishers by total recommendations."""
    games = current_games(raw_df, "publisher", "developer", "price", "recommendations")
    rec_count = zeroifnull("recommendations")
    publishers = (
        games.filter(has_text("publisher"))
        .groupBy("publisher")
        .agg(
            count("*").alias("n_games"),
            count_distinct(null_if_empty("developer")).alias("n_developers"),
            count_if(col("developer") == col("publisher")).alias("n_self_published"),
            avg(finite("price")).alias("avg_price"),
            F.sum(rec_count).alias("total_recommendations"),
            F.min(struct(bitwise_not(rec_count), "appid"))["appid"].alias("top_appid"),
        )
    )
    order_by = [desc("total_recommendations"), asc("publisher")]
    blocks = with_range_blocks(publishers, order_by).withColumn("places", lit(1))
    share = try_divide("total_recommendations_so_far", "total_recommendations_overall")
    return running_totals(
        blocks, [], order_by, ["places", "total_recommendations"]
    ).select(
        "publisher",
        col("places_so_far").alias("place"),
        *publishers.drop("publisher").columns,
        share.alias("cumulative_share"),
    )


def parse_release_date(text: Column) -> Column:
    """Parse a date like 'Mar 5, 2023', '5 Mar, 2023' or '2023-03-05'; return null if invalid.

    Spark's date patterns are case-insensitive and too permissive, so the text is rearranged
    into ISO order and cast instead.
    """
    month_first = regexp_replace(text, r"\A(\d\d?) (\w{3}),", "$2 $1,")
    date_pattern = r"\A(\w{3}) (\d\d?), (?!0000)(\d{4})\z"
    month, day, year = (
        regexp_extract(month_first, date_pattern, group) for group in (1, 2, 3)
    )
    month_no = array_position(lit(_MONTHS), month).cast("string")
    is_iso = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z")
    return (
        when(is_iso, text)
        .otherwise(concat_ws("-", year, month_no, day))
        .try_cast("date")
    )


def count_monthly_releases(raw_df: DataFrame) -> DataFrame:
    """Count releases, free games and `release_year` mismatches per month of `release_date`."""
    games = current_games(raw_df, "release_date", "release_year", "price")
    dated_games = games.withColumn(
        "day", parse_release_date(col("release_date")).cast("string")
    )
    month = coalesce(substring("day", 1, 7), lit("unknown"))
    return dated_games.groupBy(month.alias("release_month")).agg(
        count("*").alias("n_games"),
        count_if(col("price") == 0).alias("n_free"),
        count_if(substring("day", 1, 4) != col("release_year")).alias(
            "n_year_mismatch"
        ),
    )
