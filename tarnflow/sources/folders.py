"""Batch and streaming readers for folders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tarnflow.functions.folders import PLACEHOLDER_PREFIX, exact_column
from tarnflow.session import parallelism, preferring
from tarnflow.storage import FileSystem, escape_glob

# Only LF ends a line; a CR is part of the line's content.
LF_LINES = {"lineSep": "\n"}
# Reads a table with one folder per batch without inferring the batch as a partition column.
RECURSIVE_LOOKUP = {"recursiveFileLookup": "true"}

_BATCH_BYTES_PER_TASK = 128 * 1024 * 1024

# By default a file stream skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def _listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that run partition discovery with one task per core instead of per folder."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}


def read_folder(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
    below: str = "",
) -> DataFrame:
    """Read the files under `path`, optionally restricted to the relative glob `below`.

    Returns an empty DataFrame if nothing matches. The explicit schema prevents type inference,
    so a partition value such as '2023.0' stays a string.
    """
    pattern = f"{escape_glob(path)}/{below}" if below else escape_glob(path)
    if not FileSystem(spark, path).has_match(pattern):
        return empty_dataframe(spark, schema)
    with preferring(spark, _listing_settings(spark)):
        return spark.read.load(pattern, file_format, schema, **(options or {}))


def with_exact_key(df: DataFrame, key: str) -> DataFrame:
    """Replace placeholder partition values with the original values.

    The few placeholder partitions are scanned separately, so a later filter on `key` can still
    prune all other partitions.
    """
    exact_key = exact_column(key)
    if exact_key not in df.columns:
        return df
    is_placeholder = col(key).startswith(PLACEHOLDER_PREFIX).eqNullSafe(True)
    restored_df = df.filter(is_placeholder).withColumn(key, coalesce(exact_key, key))
    return df.filter(~is_placeholder).union(restored_df).drop(exact_key)


def stream_folder(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream existing and new files from `path`, which may be a folder or a single file.

    A backlog is processed in micro-batches of `batch_bytes`; the default scales with cluster size.
    """
    pattern = escape_glob(path)
    if FileSystem(spark, path).is_file(path):
        folder, slash, name = pattern.rpartition("/")
        pattern = f"{folder}{slash}{{{name}}}"
    batch_bytes = batch_bytes or _BATCH_BYTES_PER_TASK * parallelism(spark)
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.load(pattern, file_format, schema, **(options or {}))
