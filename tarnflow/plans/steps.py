"""Run individual pipeline steps on the named input tables to inspect their row-level output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_size, col, lit, zeroifnull

from tarnflow.energy import messages as energy_messages
from tarnflow.energy import rollups as energy_rollups
from tarnflow.energy.feed import ENERGY
from tarnflow.functions.times import utc_iso_text
from tarnflow.games import files as game_files
from tarnflow.games import messages as game_messages
from tarnflow.games import rollups as game_rollups
from tarnflow.games.feed import GAMES
from tarnflow.games.tiers import with_tiers
from tarnflow.lake import Lake
from tarnflow.operators.records import json_objects
from tarnflow.plans.batches import encode_line, unpack_batches
from tarnflow.sinks.partitioned import read_partitions, write_partitions
from tarnflow.sources.messages import stream_messages
from tarnflow.sources.raw_zone import read_raw
from tarnflow.sources.tables import (
    catalog_files,
    demand_documents,
    read_for_parsing,
    read_table,
    table_path,
)
from tarnflow.streaming.delivery import land
from tarnflow.streaming.tables import start_append_stream


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all catalogue records as strings, using each file's own header."""
    records = game_files.read_catalog_records(catalog_files(data_dir).read(spark))
    file_id = col("source_id").alias("file_id")
    return records.select(file_id, "row_no", *game_files.CATALOG_COLUMNS)


def normalize_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric fields of each catalogue record; invalid values become null."""
    return game_files.normalize_games(csv_scan(spark, data_dir))


def json_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each demand document is readable, with its series and reading counts."""
    n_readings = aggregate(
        "all_series",
        lit(0),
        lambda acc, series: acc + zeroifnull(array_size(series["values"])),
    )
    return energy_messages.parse_documents(
        demand_documents(data_dir).read(spark)
    ).select(
        col("source_id").alias("document_id"),
        col("error_type").isNull().alias("is_readable"),
        zeroifnull(array_size("all_series")).alias("n_series"),
        zeroifnull(n_readings).alias("n_readings"),
    )


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the readable demand documents into one row per reading."""
    readings = energy_messages.flatten_series(demand_documents(data_dir).read(spark))
    valid_df = readings.filter(col("error_type").isNull()).drop("error_type", "body")
    return valid_df.withColumnRenamed("source_id", "document_id")


def routing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing key each raw game would have if republished."""
    key = game_files.routing_key(col("genres")).alias("partition_key")
    return read_table(spark, data_dir, "raw_games").select("record_id", "genres", key)


def stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the games stream, consuming each message once, and return the archive."""
    messages = stream_messages(spark, table_path(data_dir, "game_messages"))
    return start_append_stream(messages, Lake.scratch(spark), "game_messages").result()


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded payload or decode error for each record in the transform batches."""
    records = unpack_batches(read_table(spark, data_dir, "transform_batches"))
    return records.select(
        "batch_id", "record_no", "record_id", "decode_error", "payload"
    )


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid demand message as the base64 line that a transform returns."""
    messages = ENERGY.transform(read_for_parsing(spark, data_dir, "energy_messages"))
    valid_df = messages.filter(col("error_type").isNull())
    return valid_df.select("record_id", encode_line(col("line")).alias("data"))


def processing_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing timestamp that delivery adds to each game message."""
    timestamp = utc_iso_text("arrived_at").alias("processing_timestamp")
    return read_table(spark, data_dir, "game_messages").select("record_id", timestamp)


def processing_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone partition key for each demand message."""
    key = energy_messages.processing_date("arrived_at").alias("processing_date")
    return read_table(spark, data_dir, "energy_messages").select("record_id", key)


def release_year_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone partition key for each game message that is a JSON object."""
    key = game_messages.release_year_key(col("fields")["release_year"]).alias(
        "release_year"
    )
    messages = read_for_parsing(spark, data_dir, "game_messages")
    return json_objects(messages).select("record_id", key)


def price_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price tier of each raw game."""
    games = with_tiers(read_table(spark, data_dir, "raw_games"))
    return games.select("record_id", "price", "price_category")


def popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popularity tier of each raw game."""
    games = with_tiers(read_table(spark, data_dir, "raw_games"))
    return games.select("record_id", "recommendations", "popularity")


def raw_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the demand messages into the raw zone as a single batch and read them back."""
    messages = read_for_parsing(spark, data_dir, "energy_messages")
    lake = Lake.scratch(spark)
    land(messages, ENERGY, lake, lake.progress("backfill"))
    return read_raw(spark, ENERGY, lake)


def period_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and monthly rollup keys for each raw reading."""
    keys = [
        energy_rollups.period_key("timestamp_origen", grain).alias(grain)
        for grain in ("day", "month")
    ]
    return read_table(spark, data_dir, "raw_readings").select("record_id", *keys)


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw game into one row per genre it is aggregated under."""
    game_genres = game_rollups.explode_genres(read_table(spark, data_dir, "raw_games"))
    return game_genres.select("record_id", "appid", "genre")


def ordered_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the genre rollup in report order without writing it."""
    rollup = game_rollups.BY_GENRE
    totals = rollup.finish(GAMES.subtotals(read_table(spark, data_dir, "raw_games")))
    return totals.drop("n_rows").orderBy(*rollup.order())


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw games to Parquet, partitioned by routing key, and read them back."""
    key = game_files.routing_key(col("genres"))
    games = read_table(spark, data_dir, "raw_games").withColumn("partition_key", key)
    path = Lake.scratch(spark).processed("games_by_key")
    write_partitions(games, path, "partition_key")
    return read_partitions(spark, path, "partition_key", games.schema)
