"""Helpers that control where expensive per-row expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but downstream filters reuse the result instead of recomputing it.

    Predicate pushdown inlines a column's expression into each pushed filter. Producing the column
    with a generator prevents this, because the optimizer cannot push those filters through it.
    """
    return df.withColumn(output_col, explode(array(expr)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)
