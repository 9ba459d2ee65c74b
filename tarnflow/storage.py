"""Utilities for Spark-supported file systems and shared scratch space."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tarnflow.session import is_local

# Storage, especially object storage, has high latency but handles many concurrent requests.
STORAGE_THREADS = 32

# Paths written by `materialize` during this thread's innermost `materialize_result` call.
_intermediate_tables: ContextVar[list[str]] = ContextVar("working_tables")


class FileSystem:
    """A wrapper around the Hadoop file system for `location`, with no public delete operation."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute form of `path`."""
        return self._fs.makeQualified(self._path(path)).depth()

    def has_match(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._path(pattern)))

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        entries = self._fs.listStatus(path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def touch(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Run independent (source, target) moves concurrently."""
        with ThreadPoolExecutor(STORAGE_THREADS) as pool:
            list(pool.map(lambda move: self.move(*move), moves))

    def _remove_working_table(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnflow-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{shared_folder(spark)}/tarnflow/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.parquet(path, mode="errorifexists")
    _intermediate_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(build_fn: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the intermediate tables it materialized.

    Only tables created during this call are deleted, so the inputs of `build_fn` stay readable.
    On failure, the intermediate tables are left in place.
    """
    intermediate_paths: list[str] = []
    token = _intermediate_tables.set(intermediate_paths)
    try:
        df = build_fn()
    finally:
        _intermediate_tables.reset(token)
    materialized_df = materialize(df, label)
    for path in intermediate_paths:
        FileSystem(df.sparkSession, path)._remove_working_table(path)
    return materialized_df
