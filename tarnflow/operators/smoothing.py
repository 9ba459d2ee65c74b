"""Exponential smoothing implemented with running sums."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    when,
)

# Lower bound on a decayed weight within one block. Keeps all products well within double range.
_MIN_WEIGHT = 1e-30


def with_smoothed(
    df: DataFrame, keys: Sequence[str], order: str, value: str, alpha: float
) -> DataFrame:
    """Add `smoothed`: `alpha * value + (1 - alpha) * previous smoothed`, seeded by the first value.

    A window function cannot reference its own output. Scaling each value to its weight at the end
    of its block of rows turns the recurrence into a running sum, with each earlier block
    contributing a single number. Intended for aggregated data, such as one row per day.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = int(math.log(_MIN_WEIGHT, decay))
    key_window = Window.partitionBy(*keys).orderBy(order)
    block_window = Window.partitionBy(*keys, floor(col("_index") / block_size)).orderBy(
        order
    )

    rows_to_end = block_size - 1 - col("_index") % block_size
    scale = F.pow(lit(decay), rows_to_end)
    weighted = when(col("_index") == 0, 1.0).otherwise(alpha) * scale * col(value)
    block_sums = collect_list(when(rows_to_end == 0, col("_sum"))).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = aggregate(
        "_block_sums", lit(0.0), lambda acc, x: (acc + x) * decay**block_size
    )
    return (
        df.withColumn("_index", row_number().over(key_window) - 1)
        .withColumn("_sum", F.sum(weighted).over(block_window))
        .withColumn("_block_sums", block_sums)
        .withColumn("smoothed", (carry + col("_sum")) / scale)
        .drop("_index", "_sum", "_block_sums")
    )
