"""Sort-based exact percentiles. Spark's `percentile` holds a whole group in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when, xxhash64

from tarnflow.operators.ordered import with_range_blocks, running_totals
from tarnflow.storage import materialize


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `n_values`, `mean` and the named, linearly interpolated percentiles per group.

    `value` must be finite. Scales to groups of any size by counting duplicate values first, then
    ranking the distinct values in equally sized blocks.
    """
    value_col = col(value)
    value_counts = rows.groupBy(value, *keys).agg(count("*").alias("n"))
    # Group order does not matter, and comparing a hash is faster than comparing the keys.
    blocks = with_range_blocks(value_counts, [xxhash64(*keys), value])

    def position(quantile: float) -> Column:
        return quantile * (col("n_overall") - 1)

    def value_at(rank: Column) -> Column:
        return F.min(when(col("n_so_far") > rank, value_col))

    def percentile(quantile: float) -> Column:
        low = value_at(floor(position(quantile)))
        high = value_at(ceil(position(quantile)))
        return low + (high - low) * (position(quantile) % 1)

    return (
        running_totals(blocks, keys, [value], ["n"])
        .groupBy(*keys, "n_overall")
        .agg(
            (F.sum(value_col * col("n")) / col("n_overall")).alias("mean"),
            *(percentile(quantile).alias(name) for name, quantile in quantiles.items()),
        )
        .withColumnRenamed("n_overall", "n_values")
    )


def with_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add each group's `median` and `n_values`, for groups of any size. `keys` must be non-null."""
    materialized = materialize(rows, "groups")
    medians = exact_percentiles(materialized, keys, value, {"median": 0.5}).drop("mean")
    return materialized.join(materialize(medians, "medians"), list(keys))
