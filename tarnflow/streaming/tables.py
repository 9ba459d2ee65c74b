"""Incrementally update tables from a stream using upserts or appends."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarnflow.feed import Transform
from tarnflow.lake import Lake
from tarnflow.sinks.staging import find_completed_attempt, commit_batch, stage_once
from tarnflow.sinks.versioned import KeyedTable
from tarnflow.sources.folders import RECURSIVE_LOOKUP, read_folder
from tarnflow.streaming.runner import batch_staging_path, start_batches


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a `read` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def start_upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    lake: Lake,
    table_name: str,
    continuous: bool = False,
) -> LiveTable:
    """Upsert a streaming aggregation into the processed table `table_name`.

    Each micro-batch writes only the groups that it changed.
    """
    table = KeyedTable(
        agg_df.sparkSession, lake.processed(table_name), keys, agg_df.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_update(batch_id):
            _commit_batch_state(batch_df)
        table.upsert(batch_df, batch_id)

    query = start_batches(
        agg_df, lake.progress(table_name), upsert_batch, continuous, "update"
    )
    return LiveTable(query, table.read)


def start_append_stream(
    stream_df: DataFrame,
    lake: Lake,
    table_name: str,
    continuous: bool = False,
    per_batch: Transform = lambda df: df,
) -> LiveTable:
    """Apply `per_batch` to each micro-batch and append it to the Parquet table `table_name`."""
    spark = stream_df.sparkSession
    path = lake.processed(table_name)
    progress_dir = lake.progress(table_name)
    schema = per_batch(stream_df).schema

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = batch_staging_path(progress_dir, batch_id)
        if find_completed_attempt(spark, staging_dir):
            _commit_batch_state(batch_df)
        attempt_dir = stage_once(
            spark,
            staging_dir,
            lambda dest: per_batch(batch_df).write.parquet(f"{dest}/rows"),
        )
        commit_batch(spark, f"{attempt_dir}/rows", path, batch_id)

    query = start_batches(stream_df, progress_dir, append_batch, continuous, "update")
    return LiveTable(
        query, lambda: read_folder(spark, path, "parquet", schema, RECURSIVE_LOOKUP)
    )


def _commit_batch_state(batch_df: DataFrame) -> None:
    """Run an already written batch through a no-op sink; Spark commits state only on execution."""
    batch_df.write.format("noop").mode("overwrite").save()
