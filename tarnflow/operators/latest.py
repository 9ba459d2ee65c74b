"""Deduplicate records, keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, i.e. the one with the greatest `order_cols`.

    Uses an aggregate rather than a window, so the versions of a hot key are reduced before the
    shuffle. All columns are carried through, so select only the ones you need first.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = F.max(struct(*order_cols, *value_cols)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")
