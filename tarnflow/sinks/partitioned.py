"""Read and write partitioned Snappy Parquet, preserving string partition values exactly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tarnflow.functions.folders import (
    exact_column,
    original_value_if_replaced,
    to_partition_label,
)
from tarnflow.session import preferring
from tarnflow.sources.folders import read_folder, with_exact_key
from tarnflow.storage import FileSystem

# Prevent AQE from coalescing a small write to many partitions into a single task: its cost comes
# from opening files, not from data volume.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


def write_partitions(
    rows: DataFrame,
    path: str,
    key: str,
    mode: str = "overwrite",
    rebalance: bool = True,
) -> None:
    """Write `rows` partitioned by the string column `key`; large partitions span multiple files.

    `overwrite` replaces the whole table, dropping partitions absent from `rows`. `update`
    replaces only the partitions present in `rows`, and `append` adds to them. No files are
    deleted: replaced partitions are archived under `_history`, which readers skip.

    Disable `rebalance` to avoid a shuffle when the rows are already evenly distributed and each
    task holds few distinct values of `key`.
    """
    value = col(key)
    labelled_df = rows.withColumns(
        {
            exact_column(key): original_value_if_replaced(value),
            key: to_partition_label(value),
        }
    )
    fs = FileSystem(rows.sparkSession, path)

    def write_parquet(target_path: str, save_mode: str) -> None:
        with preferring(rows.sparkSession, WRITE_SETTINGS):
            balanced_df = (
                labelled_df.hint("rebalance", key) if rebalance else labelled_df
            )
            balanced_df.write.parquet(
                target_path, mode=save_mode, partitionBy=key, compression="snappy"
            )

    def list_partitions(folder: str) -> set[str]:
        return {name for name in fs.children(folder) if name.startswith(f"{key}=")}

    if mode not in ("overwrite", "update"):
        return write_parquet(path, mode)
    if not fs.children(path):
        return write_parquet(path, "append")

    run_id = uuid.uuid4().hex
    staged_path = f"{path}/_staged/{run_id}"
    history_path = f"{path}/_history/{run_id}"
    write_parquet(staged_path, "errorifexists")
    new_partitions = list_partitions(staged_path)
    replaced_partitions = (
        list_partitions(path)
        if mode == "overwrite"
        else list_partitions(path) & new_partitions
    )
    fs.make_folder(history_path)
    fs.move_all(
        (f"{path}/{name}", f"{history_path}/{name}") for name in replaced_partitions
    )
    fs.move_all((f"{staged_path}/{name}", f"{path}/{name}") for name in new_partitions)


def stored_schema(schema: StructType, key: str) -> StructType:
    """Return the schema that `write_partitions` stores for the input `schema`."""
    return StructType([*schema, StructField(exact_column(key), StringType())])


def read_partitions(
    spark: SparkSession, path: str, key: str, schema: StructType
) -> DataFrame:
    """Read a table written by `write_partitions`, restoring the original partition values."""
    stored_df = read_folder(spark, path, "parquet", stored_schema(schema, key))
    return with_exact_key(stored_df, key).select(*schema.names)
