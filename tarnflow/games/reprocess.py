"""Rebuild the typed games table from raw zone files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_contains_key, when, xxhash64

from tarnflow.functions.folders import PLACEHOLDER_PREFIX, exact_column
from tarnflow.functions.payloads import as_string
from tarnflow.games.feed import GAMES
from tarnflow.games.messages import validate_games
from tarnflow.lake import RAW_ZONE, Lake
from tarnflow.session import run_concurrently
from tarnflow.sinks.partitioned import read_partitions, write_partitions
from tarnflow.sources.objects import filter_table_objects, read_lines, split_lines
from tarnflow.storage import materialize

_DERIVED_COLUMNS = (
    "release_year",
    "price",
    "recommendations",
    "price_category",
    "popularity",
)


def read_archived_game_lines(objects_df: DataFrame) -> DataFrame:
    """Split archived raw game files into lines for `reprocess`."""
    return split_lines(_with_year_partition(objects_df, escaped=False))


def read_lake_game_lines(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read a lake's raw game lines for `reprocess`.

    `line_no` is null because large files are read in splits.
    """
    lines_df = read_lines(spark, lake.raw_zone, GAMES.table).filter(col("line") != "")
    lineage_cols = {
        "object_id": xxhash64("object_path"),
        "line_no": lit(None).cast("int"),
    }
    return _with_year_partition(lines_df, escaped=True).withColumns(lineage_cols)


def _with_year_partition(df: DataFrame, escaped: bool) -> DataFrame:
    games = df.filter(col("object_path").startswith(f"{RAW_ZONE}/games/release_year="))
    return filter_table_objects(games, escaped).withColumnRenamed(
        "partition_value", "release_year"
    )


def parse_raw_games(lines_df: DataFrame) -> DataFrame:
    """Parse raw game lines into typed columns and tiers, setting `error_type` on invalid lines.

    The year comes from the partition directory. Older lines repeat it as a field, which SQL would
    treat as a duplicate column; `had_year_field` flags them. The original `line` is retained only
    for invalid rows.
    """
    dir_year = col("release_year")
    exact_year = as_string(col("fields")[exact_column("release_year")])
    year = coalesce(when(dir_year.startswith(PLACEHOLDER_PREFIX), exact_year), dir_year)
    validated_df = validate_games(lines_df, "line").withColumn("release_year", year)
    return validated_df.select(
        "object_id",
        "line_no",
        map_contains_key("fields", "release_year").alias("had_year_field"),
        *GAMES.typed(*(name for name in GAMES.fields if name not in _DERIVED_COLUMNS)),
        *_DERIVED_COLUMNS,
        "error_type",
        when(col("error_type").isNotNull(), col("line")).alias("line"),
    )


def reprocess(raw_lines: DataFrame, lake: Lake) -> DataFrame:
    """Write valid rows to `games_typed` and return that table.

    Invalid rows are written to `games_typed_rejects`, partitioned by error type.
    """
    parsed_df = materialize(parse_raw_games(raw_lines), "raw-games")
    is_valid = col("error_type").isNull()
    valid_df = parsed_df.filter(is_valid).drop("error_type", "line")
    invalid_df = parsed_df.filter(~is_valid).select(
        "object_id", "line_no", "line", "error_type"
    )
    spark = parsed_df.sparkSession
    path = lake.processed("games_typed")
    run_concurrently(
        spark,
        lambda: write_partitions(valid_df, path, "release_year"),
        lambda: write_partitions(
            invalid_df, lake.processed("games_typed_rejects"), "error_type"
        ),
    )
    return read_partitions(spark, path, "release_year", valid_df.schema)
