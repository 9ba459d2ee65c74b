"""Running totals and consecutive-run detection for sequences too large for a single task.

A window sends all rows for a key to one task. These operators split each sequence into ordered
blocks instead. Windows run within each block, and blocks are combined using one summary row each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
)

from tarnflow.storage import materialize


def with_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` into blocks of similar size and add an ascending `block` number.

    Range boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    partitioned = df.repartitionByRange(*order)
    return materialize(partitioned.withColumn("block", spark_partition_id()), "blocks")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total `<amount>_so_far` and per-key total `<amount>_overall`.

    `df` must have a `block` column that is non-decreasing in `order` within each key.
    """
    key_window = Window.partitionBy(*keys).orderBy("block")
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        df.groupBy(*keys, "block")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *keys,
            "block",
            *(
                F.sum(name).over(all_blocks).alias(f"{name}_overall")
                for name in amounts
            ),
            *(F.sum(name).over(preceding_blocks).alias(name) for name in amounts),
            lit(False).alias("_is_row"),
        )
    )
    cumulative = (
        Window.partitionBy("block", *keys)
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {f"{name}_so_far": F.sum(name).over(cumulative) for name in amounts}
    totals |= {
        f"{name}_overall": first(f"{name}_overall").over(cumulative) for name in amounts
    }
    return (
        df.withColumn("_is_row", lit(True))
        .unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(totals)
        .filter("_is_row")
        .drop("_is_row")
    )


def number_runs(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """Number each key's runs of consecutive rows with the same non-null `value` (gaps and islands).

    Returns:
        One row per run segment: `key`, the 1-based `run`, `value`, `n_rows`, and `start`, the
        minimum of the first `order` column. A run has one segment for each block it spans.
    """
    block_window = Window.partitionBy(key, "block").orderBy(*order)
    segments = (
        with_range_blocks(df, [key, *order])
        .withColumn("changed", col(value) != lag(value).over(block_window))
        .withColumn("piece", count_if("changed").over(block_window))
        .groupBy(key, "block", "piece", value)
        .agg(F.min(order[0]).alias("start"), count("*").alias("n_rows"))
    )
    key_window = Window.partitionBy(key).orderBy("block")
    starts_run = ~col("first").eqNullSafe(lag("last").over(key_window))
    cumulative_runs = F.sum(col("opens_run").cast("int") + col("changes")).over(
        key_window
    )
    first_runs = (
        segments.groupBy(key, "block")
        .agg(
            min_by(value, "piece").alias("first"),
            max_by(value, "piece").alias("last"),
            F.max("piece").alias("changes"),
        )
        .withColumn("opens_run", starts_run)
        .select(key, "block", (cumulative_runs - col("changes")).alias("first_run"))
    )
    run = (col("first_run") + col("piece")).alias("run")
    return segments.join(first_runs, [key, "block"]).select(
        key, run, value, "n_rows", "start"
    )
