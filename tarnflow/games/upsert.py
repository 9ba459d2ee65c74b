"""Upsert message batches into a current-state table with one row per game."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from tarnflow.functions.text import has_text
from tarnflow.games.current import current_games
from tarnflow.games.feed import GAMES
from tarnflow.games.messages import validate_games
from tarnflow.lake import Lake
from tarnflow.operators.latest import latest_per_key
from tarnflow.sinks.quarantine import quarantine
from tarnflow.sinks.versioned import KeyedTable, write_snapshot
from tarnflow.sources.messages import MESSAGE_COLUMNS
from tarnflow.storage import materialize

_TABLE_NAME = "games_current"
_SCHEMA = "appid string, name string, price double, recommendations bigint, updated_at timestamp"
_VALUE_COLUMNS = ("name", "price", "recommendations")


def get_current_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    return KeyedTable(
        spark, lake.processed(_TABLE_NAME), ["appid"], StructType.fromDDL(_SCHEMA)
    )


def rebuild(raw_df: DataFrame, lake: Lake) -> None:
    """Rebuild the table from the latest raw row for each game."""
    updated_at = col("processing_timestamp").alias("updated_at")
    games = current_games(raw_df, *_VALUE_COLUMNS).select(
        "appid", *_VALUE_COLUMNS, updated_at
    )
    write_snapshot(games, lake.processed(_TABLE_NAME))


def merge_messages(messages_df: DataFrame, lake: Lake, batch_id: str) -> DataFrame:
    """Upsert each game's latest valid message, unless the stored row is at least as recent.

    Only changed rows are written, so the merge is idempotent.
    Invalid messages are quarantined once per `batch_id`.

    Returns:
        The full table after the merge, with a `status` of 'inserted', 'updated' or 'kept'.
    """
    table = get_current_table(messages_df.sparkSession, lake)
    is_valid = col("error_type").isNull()
    validated_df = (
        validate_games(messages_df)
        .withColumn("payload", when(~is_valid, col("payload")))
        .select("*", *GAMES.typed("appid", "name"))
        .select(*MESSAGE_COLUMNS, "error_type", "appid", *_VALUE_COLUMNS)
    )
    validated_df = materialize(validated_df, "messages")
    staging_path = f"{lake.progress(_TABLE_NAME)}/batch-{quote(batch_id, safe='')}"
    quarantine(
        validated_df.select(*MESSAGE_COLUMNS, "error_type"),
        lake,
        GAMES.name,
        "merge",
        staging_path,
    )

    updates_df = validated_df.filter(is_valid & has_text("appid")).select(
        "appid", col("arrived_at").alias("updated_at"), "record_id", *_VALUE_COLUMNS
    )
    merged_df = materialize(_merged(table.read(), updates_df), "merge")
    table.upsert(merged_df.filter(col("status") != "kept").drop("status"))
    return merged_df


def _merged(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    row = struct(*_VALUE_COLUMNS, "updated_at")
    latest_df = latest_per_key(updates_df, ["appid"], ["updated_at", "record_id"])
    status = (
        when(col("old").isNull(), "inserted")
        .when(col("new.updated_at") > col("old.updated_at"), "updated")
        .otherwise("kept")
    )
    return (
        target_df.select("appid", row.alias("old"))
        .join(latest_df.select("appid", row.alias("new")), "appid", "full")
        .withColumn("status", status)
        .withColumn(
            "row", when(col("status") == "kept", col("old")).otherwise(col("new"))
        )
        .select("appid", "status", "row.*")
    )
