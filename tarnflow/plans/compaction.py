"""Compact the raw zone's small files into fewer, larger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    split,
    struct,
    when,
    xxhash64,
)

from tarnflow.functions.folders import to_partition_label, is_invalid_partition_value
from tarnflow.lake import Lake
from tarnflow.sinks.staging import commit_folders, stage_lines
from tarnflow.sinks.versioned import write_snapshot
from tarnflow.sources.objects import folder_path, filter_table_objects, read_lines
from tarnflow.storage import FileSystem, materialize

TARGET_FILE_BYTES = 64 * 1024 * 1024


class CompactionError(RuntimeError):
    """The compacted copy does not contain the same lines as its source."""


def archived_lines(objects: DataFrame) -> DataFrame:
    """Split archived raw files into lines for `compact`. An empty file yields one null line."""
    lines = posexplode_outer(array_remove(split("body", "\n"), ""))
    value = col("partition_value")
    label = when(
        is_invalid_partition_value(value), to_partition_label(value)
    ).otherwise(value)
    files = (
        filter_table_objects(objects)
        .withColumns({"source_folder": folder_path(), "partition_value": label})
        .withColumn("folder", folder_path())
    )
    return files.select(
        "source_folder", "folder", "object_id", lines.alias("line_id", "line")
    )


def read_raw_zone_lines(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read a lake's raw zone as lines for `compact`. Supports files of any size."""
    lines = read_lines(spark, lake.raw_zone).filter(col("line") != "")
    folder = regexp_extract("object_path", r"(?s)\A(.*)/", 1)
    return lines.select(
        folder.alias("source_folder"),
        folder.alias("folder"),
        col("object_path").alias("object_id"),
        monotonically_increasing_id().alias("line_id"),
        "line",
    )


def compact(
    lines: DataFrame, target: Lake, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Copy `lines` byte for byte to the same folders in `target`, in files of about `file_bytes`.

    Each folder is repartitioned into one task per output file, so folders can be of any size.
    Rerunning after an interruption resumes the same copy; if the source has grown since, use a new
    target. Archived partition values that are invalid as folder names get a substitute label. The
    target's processed table `compaction` maps each output folder to its source.

    Returns:
        One row per `folder`, with file counts before and after, and line and byte counts.

    Raises:
        CompactionError: If `target` already contains other raw data, or if a copied folder
            differs from its source when read back.
    """
    spark = lines.sparkSession
    staging = target.progress("compaction")
    storage = FileSystem(spark, target.root)
    if storage.children(target.raw_zone) and not storage.exists(staging):
        raise CompactionError(f"{target.raw_zone} is not empty")

    n_files = ceil(col("content.n_bytes") / file_bytes)
    source_stats = materialize(
        _summarize_folders(lines).withColumn("n_files", n_files), "compaction"
    )
    n_full_files = (
        source_stats.agg(F.sum("content.n_bytes")).first()[0] or 0
    ) // file_bytes
    # Use extra partitions: files in a folder that hash to the same partition merge into one file.
    n_partitions = spark.sparkContext.defaultParallelism + 4 * n_full_files
    repartitioned = (
        lines.dropna(subset="line")
        .join(source_stats.select("folder", "n_files"), "folder")
        .repartition(
            n_partitions, "folder", pmod(xxhash64("object_id", "line_id"), "n_files")
        )
    )
    commit_folders(spark, stage_lines(repartitioned, staging), target.root)

    target_stats = _summarize_folders(read_raw_zone_lines(spark, target)).drop(
        "source_folder"
    )
    joined = source_stats.join(
        target_stats.toDF("folder", "n_files_after", "copied"), "folder", "full"
    )
    comparison = write_snapshot(joined, target.processed("compaction"))
    if mismatch := comparison.filter(~col("content").eqNullSafe(col("copied"))).first():
        raise CompactionError(f"the copy of {mismatch.folder} differs from its source")
    folder = col("source_folder").alias("folder")
    n_before = col("n_objects").alias("n_objects_before")
    return comparison.select(
        folder, n_before, "copied.n_lines", "copied.n_bytes", "n_files_after"
    )


def _summarize_folders(lines: DataFrame) -> DataFrame:
    """Return the file count and an order-independent content fingerprint per non-empty folder."""
    line_hash = when(col("line").isNotNull(), xxhash64("line").cast("decimal(28,0)"))
    metrics = {
        "n_lines": count("line"),
        "n_bytes": F.sum(octet_length("line").cast("bigint") + 1),
        "checksum": F.sum(line_hash),
    }
    return (
        lines.groupBy("source_folder", "folder", "object_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("source_folder", "folder")
        .agg(
            count("*").alias("n_objects"),
            struct(*(F.sum(name).alias(name) for name in metrics)).alias("content"),
        )
        .filter(col("content.n_lines") > 0)
    )
