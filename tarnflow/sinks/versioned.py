"""Versioned tables: each write commits a numbered version, so readers never see partial writes.

A version is either a full snapshot or a delta of changed rows. Versions older than the latest
snapshot are no longer read and may be expired by the storage retention policy.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from tarnflow.operators.latest import latest_per_key
from tarnflow.session import preferring
from tarnflow.sinks.partitioned import read_partitions, write_partitions
from tarnflow.sinks.staging import find_completed_attempt, stage_once
from tarnflow.sources.folders import empty_dataframe, read_folder
from tarnflow.storage import FileSystem, escape_glob

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_VERSION = "_version"


@dataclass(frozen=True)
class Version:
    number: int
    is_snapshot: bool
    path: str


def list_live_versions(spark: SparkSession, path: str) -> list[Version]:
    """List the committed versions that make up the current table, newest first."""
    versions = []
    for name in reversed(FileSystem(spark, path).children(path)):
        number, _, kind = name.partition("-")
        if kind in (_SNAPSHOT, _CHANGES) and (
            data_path := find_completed_attempt(spark, f"{path}/{name}")
        ):
            versions.append(Version(int(number), kind == _SNAPSHOT, data_path))
            if kind == _SNAPSHOT:
                break
    return versions


def _next_version_number(spark: SparkSession, path: str) -> int:
    return (
        max((version.number for version in list_live_versions(spark, path)), default=-1)
        + 1
    )


def _version_folder(path: str, version_number: int, kind: str) -> str:
    return f"{path}/{version_number:010d}-{kind}"


def stage_snapshot(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Write a new snapshot, commit it only if `write_fn` succeeds, and return its path."""
    return stage_once(
        spark,
        _version_folder(path, _next_version_number(spark, path), _SNAPSHOT),
        write_fn,
    )


def write_snapshot(
    df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Write `df` as a new snapshot and return a DataFrame that reads it back.

    `rebalance` is passed to `write_partitions`.
    """
    spark = df.sparkSession
    if partition_by is None:
        snapshot_path = stage_snapshot(spark, path, df.write.parquet)
        return read_folder(spark, snapshot_path, "parquet", df.schema)
    write_fn = partial(
        write_partitions, df, key=partition_by, mode="append", rebalance=rebalance
    )
    return read_partitions(
        spark, stage_snapshot(spark, path, write_fn), partition_by, df.schema
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the table's latest snapshot."""
    versions = list_live_versions(spark, path)
    if not versions or not versions[-1].is_snapshot:
        raise FileNotFoundError(f"{path} holds no complete snapshot")
    with preferring(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        return spark.read.parquet(escape_glob(versions[-1].path))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Deltas are compacted into a snapshot every `fold_every` versions to bound read cost. With one
    micro-batch per minute, the default compacts four times a day.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType
    fold_every: int = 360

    def exists(self) -> bool:
        return bool(list_live_versions(self.spark, self.path))

    def has_update(self, version_number: int) -> bool:
        folder = _version_folder(self.path, version_number, _CHANGES)
        return find_completed_attempt(self.spark, folder) is not None

    def upsert(self, df: DataFrame, version_number: int | None = None) -> None:
        """Upsert `df`, which must have at most one row per key. Idempotent per `version_number`."""
        if version_number is None:
            version_number = _next_version_number(self.spark, self.path)
        changes = df.withColumn(_VERSION, lit(version_number).cast("bigint"))
        stage_once(
            self.spark,
            _version_folder(self.path, version_number, _CHANGES),
            changes.write.parquet,
        )
        if (version_number + 1) % self.fold_every == 0:
            folder = _version_folder(self.path, version_number, _SNAPSHOT)
            stage_once(self.spark, folder, self.read().write.parquet)

    def read(self) -> DataFrame:
        """Read the current table state. Later upserts are not visible in the result."""
        paths = [
            escape_glob(version.path)
            for version in list_live_versions(self.spark, self.path)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        # Snapshot rows have a null version, which sorts before every delta version.
        versioned_schema = StructType([*self.schema, StructField(_VERSION, LongType())])
        df = self.spark.read.schema(versioned_schema).parquet(*paths)
        if len(paths) > 1:
            df = latest_per_key(df, self.keys, [_VERSION])
        return df.select(*self.schema.names)
