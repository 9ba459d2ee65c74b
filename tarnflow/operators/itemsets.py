"""Frequent itemset mining by pattern growth, with conditional databases stored as DataFrames.

MLlib's FP-growth processes baskets individually and builds each item's tree in one task's memory.
This implementation pre-aggregates identical baskets, and identical basket suffixes at every step,
which compresses the data like an FP-tree while keeping all the work in aggregations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from tarnflow.operators.evaluation import spread
from tarnflow.storage import materialize


def frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return each set of `items` found in at least `min_count` baskets, with its count as `n`.

    `baskets` is a materialized table; each row of distinct `items` represents `n` equal baskets.
    """

    def get_frequent(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.sum("n").alias("n")).filter(col("n") >= min_count)

    # The number of frequent items is bounded by mean basket size / minimum support, regardless of
    # the basket count. Sort the rarest first to maximize the number of shared basket suffixes.
    counts = get_frequent(baskets.withColumn("item", explode("items")), "item")
    rarest_first = counts.agg(
        sort_array(collect_list(struct("n", "item")))["item"]
    ).scalar()
    frontier = spread(baskets).select(
        F.slice("items", 1, 0).alias("items"),
        array_intersect(rarest_first, "items").alias("rest"),
        "n",
    )

    levels = []
    while not levels or not levels[-1].filter(size("rest") > 0).isEmpty():
        candidates = materialize(_extend_itemsets(frontier), "itemsets")
        frontier = candidates.join(
            get_frequent(candidates, "items"), "items", "left_semi"
        )
        levels.append(candidates)
    return get_frequent(reduce(DataFrame.union, levels), "items")


def _extend_itemsets(frontier: DataFrame) -> DataFrame:
    """Extend `items` with each item in `rest`; the suffix after it becomes the new `rest`."""
    return (
        frontier.select("*", posexplode("rest").alias("index", "item"))
        .groupBy(
            concat("items", array("item")).alias("items"),
            F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("n").alias("n"))
    )
