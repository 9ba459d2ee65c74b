"""Staged writes with exactly-once semantics across retries.

Each attempt writes to its own folder and adds a completion marker on success. Retries skip the
write if they find a marker. Failed attempts are never read and need no cleanup.
"""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from tarnflow.session import preferring
from tarnflow.sinks.partitioned import WRITE_SETTINGS
from tarnflow.storage import STORAGE_THREADS, FileSystem

_COMPLETE_MARKER = "_COMPLETE"
_FOLDER_PREFIX = "folder="

# About 64 MB of typical records.
_LINES_PER_FILE = 250_000


def find_completed_attempt(spark: SparkSession, staging_dir: str) -> str | None:
    """Return the path of the completed attempt under `staging_dir`, or None if there is none."""
    fs = FileSystem(spark, staging_dir)
    attempt_paths = (f"{staging_dir}/{name}" for name in fs.children(staging_dir))
    return next(
        (path for path in attempt_paths if fs.exists(f"{path}/{_COMPLETE_MARKER}")),
        None,
    )


def stage_once(
    spark: SparkSession, staging_dir: str, write: Callable[[str], None]
) -> str:
    """Call `write(path)` unless `staging_dir` has a completed attempt; return the staged path."""
    if completed_path := find_completed_attempt(spark, staging_dir):
        return completed_path
    attempt_path = f"{staging_dir}/{uuid.uuid4().hex}"
    write(attempt_path)
    FileSystem(spark, staging_dir).touch(f"{attempt_path}/{_COMPLETE_MARKER}")
    return attempt_path


def append_lines(
    lines: DataFrame, root: str, staging_dir: str, origin: str = "part"
) -> None:
    """Write each `line` to a file in its `folder` under `root`, exactly once per `staging_dir`.

    Rebalancing coalesces a small folder's lines into one file and splits large folders across
    several tasks. File names are prefixed with `origin` to identify the writer.
    """
    spark = lines.sparkSession
    with preferring(spark, WRITE_SETTINGS):
        balanced_df = lines.select("folder", "line").hint("rebalance", "folder")
        staged_path = stage_lines(
            balanced_df, staging_dir, maxRecordsPerFile=_LINES_PER_FILE
        )
    commit_folders(spark, staged_path, root, origin)


def stage_lines(lines: DataFrame, staging_dir: str, **options: object) -> str:
    """Stage each task's lines as text files partitioned by `folder` and return the staged path."""
    # Readers strip a byte order mark (BOM) at the start of a file, so prepend a newline to any
    # line that starts with one.
    line = col("line")
    bom_safe_line = when(line.startswith("\ufeff"), concat(lit("\n"), line)).otherwise(
        line
    )
    writer = lines.select("folder", bom_safe_line.alias("line")).write.partitionBy(
        "folder"
    )
    return stage_once(lines.sparkSession, staging_dir, writer.options(**options).text)


def commit_folders(
    spark: SparkSession, staged_path: str, root: str, origin: str = "part"
) -> None:
    """Move the files written by `stage_lines` to their folders under `root`, in parallel.

    Each file is always either staged or committed, never both, so a retry moves only the rest.
    """
    fs = FileSystem(spark, root)

    def prepare_moves(name: str) -> list[tuple[str, str]]:
        # Folder names come from data, so escape ".." to prevent path traversal outside the root.
        parts = unquote(name.removeprefix(_FOLDER_PREFIX)).split("/")
        target_path = "/".join(
            [root, *("%2E%2E" if part == ".." else part for part in parts)]
        )
        fs.make_folder(target_path)
        return [
            (
                f"{staged_path}/{name}/{file}",
                f"{target_path}/{origin}{file[4:].replace('.txt', '.json')}",
            )
            for file in fs.children(f"{staged_path}/{name}")
            if file.startswith("part-")
        ]

    partition_names = [
        name for name in fs.children(staged_path) if name.startswith(_FOLDER_PREFIX)
    ]
    with ThreadPoolExecutor(STORAGE_THREADS) as pool:
        fs.move_all(chain.from_iterable(pool.map(prepare_moves, partition_names)))


def commit_batch(
    spark: SparkSession, staged_path: str, table_path: str, batch_no: int
) -> None:
    """Commit `staged_path` to `table_path` with a single rename, unless already committed.

    On file systems with atomic renames, readers see either the whole batch or none of it.
    Readers must use `RECURSIVE_LOOKUP`.
    """
    fs = FileSystem(spark, table_path)
    target_path = f"{table_path}/batch={batch_no}"
    if not fs.exists(target_path):
        fs.make_folder(table_path)
        if fs.exists(staged_path):
            fs.move(staged_path, target_path)
    else:
        # Object stores rename one file at a time, so an earlier commit may be incomplete.
        missing_files = set(fs.children(staged_path)) - set(fs.children(target_path))
        fs.move_all(
            (f"{staged_path}/{name}", f"{target_path}/{name}") for name in missing_files
        )
