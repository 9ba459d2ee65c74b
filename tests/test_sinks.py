"""Test sinks under reruns and injected failures."""

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from tarnflow.sinks.partitioned import read_partitions, write_partitions
from tarnflow.sinks.staging import append_lines, commit_folders, stage_lines
from tarnflow.sinks.versioned import KeyedTable, list_live_versions, write_snapshot
from tarnflow.storage import FileSystem, materialize, materialize_result, shared_folder
from tests.support import (
    assert_same_rows,
    list_data_files,
    failing_moves,
    frame,
    read_stored_lines,
)

KEY_VALUE_SCHEMA = "k string, v int"
LINE_SCHEMA = "folder string, line string"


def test_partition_values_round_trip(spark, tmp_path):
    keys = [
        None,
        "",
        " ",
        "007",
        "2023.0",
        "a/b:c=%41",
        "ñ🎲",
        "x" * 999,
        "a\nb\0",
        "a._COPYING_",
    ]
    rows = [
        (key, n)
        for n, key in enumerate([*keys, "__EMPTY__", "__HIVE_DEFAULT_PARTITION__"])
    ]
    df = frame(spark, rows, KEY_VALUE_SCHEMA)
    path = str(tmp_path / "odd [name]")
    write_partitions(df, path, "k")

    stored_df = read_partitions(spark, path, "k", df.schema)
    assert_same_rows(stored_df, rows)
    filtered_df = stored_df.filter(col("k").isNull() | col("k").isin("", "007"))
    assert_same_rows(filtered_df, [rows[0], rows[1], rows[3]])
    assert len(list_data_files(path)) == len(rows)
    assert (
        pq.read_metadata(list_data_files(path)[0]).row_group(0).column(0).compression
        == "SNAPPY"
    )

    list_data_files(f"{path}/k=2023.0")[0].write_text(
        "made-up damage in a folder that must be pruned"
    )
    assert filtered_df.count() == 3


def test_update_replaces_only_affected_partitions(spark, tmp_path):
    (tmp_path / "_notes").write_text("kept")
    first_df = frame(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA)
    second_df = frame(spark, [("b", 3)], KEY_VALUE_SCHEMA)
    write_partitions(first_df, str(tmp_path), "k")
    write_partitions(second_df, str(tmp_path), "k", mode="update")
    write_partitions(second_df, str(tmp_path), "k", mode="append")

    stored_df = read_partitions(spark, str(tmp_path), "k", first_df.schema)
    assert_same_rows(stored_df, [("a", 1), ("b", 3), ("b", 3)])
    assert (tmp_path / "_notes").read_text() == "kept"


def test_overwrite_replaces_table_and_archives_old_files(spark, tmp_path):
    first_df = frame(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA)
    second_df = frame(spark, [("b", 3)], KEY_VALUE_SCHEMA)
    for df in (first_df, second_df):
        write_partitions(df, str(tmp_path), "k")
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("k", "v"), [("b", 3)])
    assert len(list(tmp_path.glob("_history/*/k=*/*.parquet"))) == 2


def test_commit_moves_files_in_same_folder_concurrently(spark, tmp_path):
    lines_df = frame(
        spark, [("t/k=1", str(n)) for n in range(4)], LINE_SCHEMA
    ).coalesce(1)
    staged = stage_lines(lines_df, str(tmp_path / "staging"), maxRecordsPerFile=1)
    original_move = FileSystem.move
    barrier = Barrier(4, timeout=30)

    def move_after_barrier(*args):
        barrier.wait()
        original_move(*args)

    with mock.patch.object(FileSystem, "move", move_after_barrier):
        commit_folders(spark, staged, str(tmp_path / "root"))
    assert sorted(read_stored_lines(tmp_path / "root")) == ["0", "1", "2", "3"]


def test_append_is_idempotent_after_write_and_move_failures(spark, tmp_path):
    lines_df = frame(spark, [(f"t/k={n % 4}", str(n)) for n in range(20)], LINE_SCHEMA)
    root = str(tmp_path / "root")
    staging_dir = str(tmp_path / "staging")

    with pytest.raises(Exception, match="made-up failure"):
        append_lines(
            lines_df.withColumn("line", raise_error("made-up failure")),
            root,
            staging_dir,
        )
    assert read_stored_lines(root) == []
    with failing_moves(after=2), pytest.raises(OSError):
        append_lines(lines_df, root, staging_dir)
    assert 0 < len(read_stored_lines(root)) < 20

    append_lines(lines_df, root, staging_dir)
    append_lines(lines_df, root, staging_dir)
    assert sorted(map(int, read_stored_lines(root))) == list(range(20))


def test_append_prevents_path_traversal(spark, tmp_path):
    lines_df = frame(spark, [("../outside", "x")], LINE_SCHEMA)
    append_lines(lines_df, str(tmp_path / "root"), str(tmp_path / "staging"))
    assert read_stored_lines(tmp_path / "root") == ["x"]


def test_keyed_table_compacts_changes_into_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["k"],
        frame(spark, [], KEY_VALUE_SCHEMA).schema,
        fold_every=3,
    )
    assert table.read().count() == 0
    for batch_id in range(4):
        table.upsert(
            frame(
                spark,
                [(None, batch_id), (f"new-{batch_id}", batch_id)],
                KEY_VALUE_SCHEMA,
            ),
            batch_id,
        )
    table.upsert(frame(spark, [(None, -1)], KEY_VALUE_SCHEMA), 3)
    (tmp_path / "0000000004-changes" / "died-halfway").mkdir(parents=True)

    assert_same_rows(table.read(), [(None, 3), *((f"new-{n}", n) for n in range(4))])
    assert [
        version.is_snapshot for version in list_live_versions(spark, str(tmp_path))
    ] == [False, True]


def test_snapshot_can_be_derived_from_previous_snapshot(spark, tmp_path):
    first_df = write_snapshot(
        frame(spark, [("a", 1)], KEY_VALUE_SCHEMA), str(tmp_path), "k"
    )
    second_df = write_snapshot(first_df.withColumn("k", lit("b")), str(tmp_path), "k")
    assert_same_rows(first_df.union(second_df), [("a", 1), ("b", 1)])


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        str(Path(shared_folder(spark).removeprefix("file:"))) in f for f in files
    )


def test_materialize_result_deletes_intermediates_but_keeps_inputs_and_result(spark):
    input_df = materialize(spark.range(3), "test")
    intermediate_dfs = []

    def duplicate_rows(df):
        intermediate_dfs.append(materialize(df.union(df), "test"))
        return intermediate_dfs[-1]

    def build():
        intermediate_dfs.append(
            materialize_result(lambda: duplicate_rows(input_df), "test")
        )
        return duplicate_rows(intermediate_dfs[-1])

    result_df = materialize_result(build, "test")
    fs = FileSystem(spark, shared_folder(spark))
    assert [fs.exists(df.inputFiles()[0]) for df in intermediate_dfs] == [False] * 3
    assert (input_df.count(), result_df.count()) == (3, 12)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
