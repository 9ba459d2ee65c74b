"""Publish input files as keyed messages."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    isnull,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    spark_partition_id,
    when,
    zeroifnull,
)

from tarnflow.feed import Feed
from tarnflow.lake import Lake
from tarnflow.operators.evaluation import spread
from tarnflow.sinks.quarantine import quarantine
from tarnflow.sinks.staging import find_completed_attempt, commit_batch, stage_once
from tarnflow.sources.files import FileSource, InputFiles, read_first_records
from tarnflow.sources.folders import RECURSIVE_LOOKUP, read_folder
from tarnflow.sources.messages import MESSAGE_SCHEMA
from tarnflow.storage import FileSystem
from tarnflow.streaming.runner import (
    batch_staging_path,
    list_staged_batches,
    start_batches,
)

log = logging.getLogger(__name__)

STAGE = "publish"

# A record ID encodes the batch number, the task ID and the row index within that task.
_TASKS_PER_BATCH = 2**15
_ROWS_PER_TASK = 2**26

_STAGED_SCHEMA = f"{MESSAGE_SCHEMA}, source_id string, position array<int>, error_type string, sound boolean"
# Per-file offsets for a batch: the last position processed, plus sent and rejected counts.
_OFFSETS_SCHEMA = "file string, last array<int>, sent bigint, rejected bigint"
_FINISHED_MARKER = "_FINISHED"


@dataclass
class PublishReport:
    sent: int = 0
    rejected: int = 0


def publish(
    spark: SparkSession,
    feed: Feed,
    source: FileSource,
    stream_path: str,
    lake: Lake,
    continuous: bool = False,
    limit: int | None = None,
) -> PublishReport:
    """Publish unprocessed records and return the message counts for this run.

    If `limit` is set, process only that many records, valid or not, in file and position order.
    The next run resumes from that offset. Each record is processed exactly once, even across
    restarts. Unreadable input is quarantined in the error zone of `lake`, which must be on the
    same file system as the stream.
    """
    publisher = _Publisher(spark, feed, stream_path, lake)
    FileSystem(spark, stream_path).make_folder(stream_path)
    # Batch numbers count up from 0 for full runs and down from -1 for limited runs.
    batch_numbers = [0, *list_staged_batches(spark, publisher.progress)]
    min_batch_no = min(batch_numbers)
    max_batch_no = max(batch_numbers)
    if (limit is not None or min_batch_no < 0) and not isinstance(source, InputFiles):
        raise ValueError(
            "a limited run, and any after it, must know each record's position"
        )
    if limit is not None and continuous:
        raise ValueError("a limited run cannot be continuous")

    resumed_limited_run = min_batch_no < 0 and publisher.resume(min_batch_no)
    if limit is None:

        def publish_batch(batch_df: DataFrame, batch_no: int) -> None:
            publisher.send(
                publisher.untaken(spread(batch_df), by_batches="-*"), batch_no
            )

        start_batches(
            source.stream(spark), publisher.progress, publish_batch, continuous
        ).awaitTermination()
    elif not resumed_limited_run:
        publisher.resume(max_batch_no)
        first_records = read_first_records(
            source.read(spark), publisher.untaken, "position", limit
        )
        publisher.send(first_records, min_batch_no - 1)
    report = publisher.report
    log.info(
        "%s: %d messages sent, %d rejected", feed.name, report.sent, report.rejected
    )
    return report


def is_from_limited_run() -> Column:
    return col("record_id") < 0


@dataclass(frozen=True)
class _Publisher:
    """Publishes numbered batches. Every step of a batch is idempotent."""

    spark: SparkSession
    feed: Feed
    stream: str
    lake: Lake
    report: PublishReport = field(default_factory=PublishReport)

    @property
    def progress(self) -> str:
        return f"{self.stream}/_publisher"

    def untaken(self, files: DataFrame, by_batches: str = "*") -> DataFrame:
        """Return messages in `files` not processed by any batch matching the `by_batches` glob."""
        is_after_offset = (col("position") > col("last")).eqNullSafe(True)
        is_processed = (
            col("source_id").cast("string") == col("file")
        ) & ~is_after_offset
        return self.feed.to_messages(files).join(
            self._taken(by_batches), is_processed, "anti"
        )

    def send(self, messages: DataFrame, batch_no: int) -> None:
        flagged_df = _with_envelope(messages, batch_no).withColumn(
            "sound", isnull("error_type")
        )
        staging_dir = batch_staging_path(self.progress, batch_no)
        write = flagged_df.write.partitionBy("sound").parquet
        self._finish(stage_once(self.spark, f"{staging_dir}/messages", write), batch_no)

    def resume(self, batch_no: int) -> bool:
        """Commit the batch if it was interrupted after staging; return whether it was resumed."""
        staging_dir = batch_staging_path(self.progress, batch_no)
        staged_path = find_completed_attempt(self.spark, f"{staging_dir}/messages")
        if not staged_path or FileSystem(self.spark, staged_path).exists(
            f"{staged_path}/{_FINISHED_MARKER}"
        ):
            return False
        self._finish(staged_path, batch_no)
        return True

    def _finish(self, staged_path: str, batch_no: int) -> None:
        spark = self.spark
        staging_dir = batch_staging_path(self.progress, batch_no)
        messages = read_folder(spark, staged_path, "parquet", _STAGED_SCHEMA)
        is_valid = col("sound")
        offsets = messages.groupBy(col("source_id").alias("file")).agg(
            F.max("position").alias("last"),
            count_if(is_valid).alias("sent"),
            count_if(~is_valid).alias("rejected"),
        )
        write = offsets.write.parquet
        offsets_path = stage_once(
            spark, f"{staging_dir}/taken", lambda path: write(f"{path}/rows")
        )
        commit_batch(spark, f"{offsets_path}/rows", f"{self.progress}/taken", batch_no)
        totals = (zeroifnull(F.sum(name)) for name in ("sent", "rejected"))
        sent, rejected = self._taken(str(batch_no)).agg(*totals).first()
        if rejected:
            rejected_df = messages.filter(~is_valid).drop("sound")
            quarantine(
                rejected_df, self.lake, self.feed.name, STAGE, f"{staging_dir}/rejects"
            )
        commit_batch(spark, f"{staged_path}/sound=true", self.stream, batch_no)
        FileSystem(spark, staged_path).touch(f"{staged_path}/{_FINISHED_MARKER}")
        log.info(
            "%s: batch %d sent %d, rejected %d",
            self.feed.name,
            batch_no,
            sent,
            rejected,
        )
        self.report.sent += sent
        self.report.rejected += rejected

    def _taken(self, batch_glob: str) -> DataFrame:
        offsets_path = f"{self.progress}/taken"
        return read_folder(
            self.spark,
            offsets_path,
            "parquet",
            _OFFSETS_SCHEMA,
            RECURSIVE_LOOKUP,
            f"batch={batch_glob}",
        )


def _with_envelope(messages: DataFrame, batch_no: int) -> DataFrame:
    """Add `arrived_at` and a `record_id` that is unique within the stream, without a sort."""
    task_id = spark_partition_id().cast("bigint")
    row_index = monotonically_increasing_id() - shiftleft(task_id, 33)
    task_base_id = (batch_no * _TASKS_PER_BATCH + col("task")) * _ROWS_PER_TASK
    tuning_hint = (
        "raise spark.sql.shuffle.partitions and lower spark.sql.files.maxPartitionBytes"
    )
    record_id = when(col("row") < _ROWS_PER_TASK, task_base_id + col("row")).otherwise(
        raise_error(f"too many messages in one task; {tuning_hint}")
    )
    return (
        messages.coalesce(_TASKS_PER_BATCH)
        .withColumns(
            {
                "task": task_id,
                "row": row_index,
                "source_id": col("source_id").cast("string"),
            }
        )
        .withColumns({"record_id": record_id, "arrived_at": current_timestamp()})
        .drop("task", "row")
    )
