"""Current state of each game, derived from the raw zone's one row per received version."""

from pyspark.sql import DataFrame

from tarnflow.functions.text import has_text
from tarnflow.operators.latest import latest_per_key

VERSION_ORDER = ("processing_timestamp", "record_id")


def get_game_versions(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Select `appid`, the version ordering columns and `columns` from rows with an `appid`."""
    return raw_df.filter(has_text("appid")).select("appid", *VERSION_ORDER, *columns)


def current_games(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each game."""
    return latest_per_key(get_game_versions(raw_df, *columns), ["appid"], VERSION_ORDER)
