"""Sync catalog partitions with delivered data and compute partition statistics."""

import re
from functools import reduce
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, lit, when

from tarnflow.catalog.tables import (
    FILES,
    LINES,
    create_database,
    distinct_names,
    qualified,
    quote_name,
    register_table,
)
from tarnflow.functions.folders import NULL_LABEL, PLACEHOLDER_PREFIX, exact_column
from tarnflow.functions.payloads import as_string
from tarnflow.operators.records import with_fields
from tarnflow.sources.folders import LF_LINES, empty_dataframe
from tarnflow.sources.objects import FOLDER_COLUMNS
from tarnflow.storage import FileSystem, materialize

_LINE_SCHEMA = (
    "table_name string, partition_key string, partition_value string, line string"
)


def to_catalog_name(dir_name: str) -> str:
    """Convert a directory name to a table name, sanitizing and hash-suffixing it if invalid."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", dir_name.lower())
    if sanitized == dir_name and not sanitized.endswith((FILES, LINES)):
        return sanitized
    return f"{sanitized}_{sha256(dir_name.encode()).hexdigest()[:8]}"


def get_table_locations(spark: SparkSession, raw_zone: str) -> dict[str, str]:
    """Map each unescaped table name in a raw zone to its directory."""
    dir_names = FileSystem(spark, raw_zone).children(raw_zone)
    return {unquote(name): f"{raw_zone}/{name}" for name in dir_names}


def get_partition_columns(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each partition key in a table's directory names to its catalog column name."""
    dir_parts = (
        name.partition("=") for name in FileSystem(spark, location).children(location)
    )
    keys = sorted(
        {unquote(key) for key, _, value in dir_parts if key and value}, reverse=True
    )
    return dict(zip(keys, distinct_names(keys)))


def register_lines(
    spark: SparkSession, database: str, table: str, location: str
) -> dict[str, str]:
    """Register a directory's raw lines as `<name>_lines` and return its partition columns."""
    if keys := get_partition_columns(spark, location):
        name = to_catalog_name(table) + LINES
        register_table(
            spark, database, name, location, "_line string", [*keys], "text", LF_LINES
        )
    return keys


def register_line_tables(
    spark: SparkSession, database: str, raw_zone: str
) -> DataFrame:
    """Register a lines table for every raw-zone directory.

    No data is read or rewritten, so this is cheap enough to run after every delivery. Return the
    union of the registered tables as `table_name`, `partition_key`, `partition_value`, `line`.
    Partition values come from directory names; `compute_partition_stats` resolves placeholders.
    """
    create_database(spark, database)
    dfs = [empty_dataframe(spark, _LINE_SCHEMA)]
    for table, location in get_table_locations(spark, raw_zone).items():
        if keys := register_lines(spark, database, table, location):
            # Each directory sets one partition key; the other partition columns are null.
            partition_cols = {
                key: F.col(quote_name(column)) for key, column in keys.items()
            }
            key_candidates = [
                when(col.isNotNull(), key) for key, col in partition_cols.items()
            ]
            lines = spark.table(
                qualified(database, to_catalog_name(table) + LINES)
            ).select(
                lit(table),
                coalesce(*key_candidates, lit(min(keys))),
                coalesce(*partition_cols.values(), lit(NULL_LABEL)),
                "_line",
            )
            dfs.append(lines)
    return reduce(DataFrame.union, dfs)


def get_non_empty_partitions(lines: DataFrame) -> DataFrame:
    """Return a snapshot of the partitions that currently contain a non-blank line."""
    return materialize(
        _drop_blank_lines(lines).select(*FOLDER_COLUMNS).distinct(), "partitions"
    )


def compute_partition_stats(
    lines: DataFrame, previous_partitions: DataFrame
) -> DataFrame:
    """Count records and malformed lines per partition.

    `is_new` is true for partitions that are not in `previous_partitions`.
    """
    exact_value = F.col("fields")[concat("partition_key", lit(exact_column("")))]
    is_placeholder = F.col("partition_value").startswith(PLACEHOLDER_PREFIX)
    # Aggregating a string would force a sort aggregate, so group by the few exact values first
    # and combine them in a second aggregation.
    counts = (
        with_fields(_drop_blank_lines(lines), "line")
        .groupBy(
            *FOLDER_COLUMNS, when(is_placeholder, as_string(exact_value)).alias("exact")
        )
        .agg(count("fields").alias("n_records"), count("*").alias("n_lines"))
        .groupBy(*FOLDER_COLUMNS)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum(F.col("n_lines") - F.col("n_records")).alias("n_broken"),
            F.max("exact").alias("exact"),
        )
    )
    known_partitions = previous_partitions.withColumn("is_new", lit(False))
    stats = counts.join(known_partitions, FOLDER_COLUMNS, "left").fillna(
        {"is_new": True}
    )
    resolved_value = coalesce("exact", "partition_value")
    return stats.withColumn("partition_value", resolved_value).drop("exact")


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line").rlike(r"(?U)\S"))
