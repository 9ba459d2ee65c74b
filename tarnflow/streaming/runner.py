"""Start streaming queries whose output is unaffected by restarts.

After a failure, Spark retries a micro-batch with the same batch ID. Every sink here keys its
writes on that ID, so retries are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarnflow.session import is_local, preferring
from tarnflow.storage import FileSystem

DELIVERY_INTERVAL = "60 seconds"

_STREAM_SETTINGS = {
    # Late messages are never dropped, so state is never evicted. Store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Payloads compress well and are costly to parse, so even a small batch is worth splitting.
    "spark.sql.files.openCostInBytes": "512kb",
}


def start_batches(
    stream_df: DataFrame,
    progress_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    continuous: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, resuming from the checkpoint in `progress_dir`.

    If `continuous` is set, the query triggers every 60 seconds until stopped. Otherwise it
    processes the data available at startup and terminates.
    """
    trigger = (
        {"processingTime": DELIVERY_INTERVAL} if continuous else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{progress_dir}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    spark = stream_df.sparkSession
    settings = dict(_STREAM_SETTINGS)
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with preferring(spark, settings):
        return writer.start()


def batch_staging_path(progress_dir: str, batch_id: int) -> str:
    """Return the directory where a micro-batch's files are staged before they are committed."""
    return f"{progress_dir}/staging/{batch_id:010d}"


def list_staged_batches(spark: SparkSession, progress_dir: str) -> list[int]:
    """Return the IDs of the batches that have a directory at `batch_staging_path`."""
    return [
        int(name)
        for name in FileSystem(spark, progress_dir).children(f"{progress_dir}/staging")
    ]
