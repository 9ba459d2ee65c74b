"""Refresh the daily rollup incrementally, without rereading earlier loads."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from tarnflow.energy.feed import ENERGY
from tarnflow.energy.rollups import daily_subtotals, mean_percentage, sum_subtotals
from tarnflow.functions.folders import to_partition_label
from tarnflow.lake import Lake
from tarnflow.operators.records import json_objects
from tarnflow.sinks.partitioned import read_partitions, stored_schema, write_partitions
from tarnflow.sinks.staging import find_completed_attempt, stage_once
from tarnflow.sources.folders import (
    RECURSIVE_LOOKUP,
    LF_LINES,
    read_folder,
    stream_folder,
    with_exact_key,
)
from tarnflow.storage import FileSystem, materialize
from tarnflow.streaming.runner import start_batches

TABLE = "energy_daily_by_load"

# `last_load` is the latest load with rows for a group; `status` is the change that load made.
_ROLLUP_SCHEMA = (
    "fecha string, tipo string, n_rows bigint, valor_total double, porcentaje_total double, "
    "porcentaje_count bigint, porcentaje_promedio double, last_load string, status string"
)
_APPLIED = "_APPLIED"


def apply_load(readings_df: DataFrame, path: str, load: str) -> None:
    """Merge new readings into the rollup at `path`, using `load` as the idempotency key.

    Only the affected day partitions are read and rewritten. Their new contents are staged in a
    write-ahead journal, so an interrupted run resumes from the journal instead of double-counting
    the load.
    """
    spark = readings_df.sparkSession
    fs = FileSystem(spark, path)
    journal_dir = f"{path}/_loads"
    for entry_name in fs.children(journal_dir):
        _apply_journal_entry(spark, path, f"{journal_dir}/{entry_name}")

    entry = f"{journal_dir}/load-{quote(load, safe='')}"
    stage_once(
        spark,
        entry,
        lambda dest: _merge_affected_days(readings_df, path, load).write.parquet(dest),
    )
    _apply_journal_entry(spark, path, entry)


def apply_new_files(spark: SparkSession, lake: Lake) -> list[str]:
    """Merge unprocessed raw files into the lake's rollup and return the load names.

    Loads are tracked by file rather than by day, so files that a replay adds to an old partition
    are still picked up.
    """
    raw_path, load_names = lake.raw(ENERGY.table), []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_names.append(f"files-{batch_id}")
        readings_df = json_objects(batch_df, "line").select(*ENERGY.typed())
        apply_load(readings_df, lake.processed(TABLE), load_names[-1])

    FileSystem(spark, raw_path).make_folder(raw_path)
    stream_df = stream_folder(
        spark, raw_path, "text", "line string", LF_LINES | RECURSIVE_LOOKUP
    )
    start_batches(stream_df, lake.progress(TABLE), process_batch).awaitTermination()
    return load_names


def read_refreshed(spark: SparkSession, path: str, load: str) -> DataFrame:
    """Read the rollup with each group's `status` for `load`, which must be the latest load."""
    status = when(col("last_load") == load, col("status")).otherwise("kept")
    return read_partitions(
        spark, path, "fecha", StructType.fromDDL(_ROLLUP_SCHEMA)
    ).select(
        "fecha",
        "tipo",
        "n_rows",
        "valor_total",
        "porcentaje_promedio",
        status.alias("status"),
    )


def _merge_affected_days(readings_df: DataFrame, path: str, load: str) -> DataFrame:
    """Merge new readings with the stored subtotals and return all groups of the affected days."""
    incoming_df = materialize(daily_subtotals(readings_df), "load")
    existing_df = _read_affected_days(incoming_df, path)

    has_new_rows = count_if(col("last_load").isNull()) > 0
    change_type = when(count("last_load") > 0, "updated").otherwise("inserted")
    return (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("fecha", "tipo")
        .agg(
            *sum_subtotals(),
            when(has_new_rows, load).otherwise(F.max("last_load")).alias("last_load"),
            when(has_new_rows, change_type).otherwise(F.max("status")).alias("status"),
        )
        .select("*", mean_percentage())
    )


def _read_affected_days(incoming_df: DataFrame, path: str) -> DataFrame:
    """Read the stored groups for the days in `incoming_df`, using dynamic partition pruning.

    Spark prunes only if the other side of the join has a filter. Null join keys never match, so
    the null partition is read separately.
    """
    schema = stored_schema(StructType.fromDDL(_ROLLUP_SCHEMA), "fecha")
    existing_df = read_folder(incoming_df.sparkSession, path, "parquet", schema)
    day = col("fecha")
    labels_df = (
        incoming_df.filter("n_rows > 0")
        .select(to_partition_label(day).alias("fecha"))
        .distinct()
    )
    affected_df = existing_df.join(labels_df, "fecha", "semi")
    if not incoming_df.filter(day.isNull()).isEmpty():
        affected_df = affected_df.unionByName(existing_df.filter(day.isNull()))
    return with_exact_key(affected_df, "fecha")


def _apply_journal_entry(spark: SparkSession, path: str, entry: str) -> None:
    """Write a completed journal entry's partitions to the table, unless already applied."""
    fs = FileSystem(spark, path)
    staged_path = find_completed_attempt(spark, entry)
    if staged_path and not fs.exists(f"{staged_path}/{_APPLIED}"):
        write_partitions(
            spark.read.schema(_ROLLUP_SCHEMA).parquet(staged_path),
            path,
            "fecha",
            "update",
        )
        fs.touch(f"{staged_path}/{_APPLIED}")
