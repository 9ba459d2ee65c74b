"""Test helpers for comparing results and building small input datasets."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.sources.tables import table_path
from tarnflow.storage import FileSystem


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_part_file(table: pa.Table, directory: Path, name: str) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    value_strings = [
        str(value) if isinstance(value, datetime) else repr(value) for value in row
    ]
    non_float_keys = [
        text for text, value in zip(value_strings, row) if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(got, expected) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        both_nan = math.isnan(got) and math.isnan(expected)
        return both_nan or math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-6)
    return type(got) is type(expected) and got == expected


def assert_same_rows(got, expected) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance."""
    got, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (got, expected)
    )
    for got_row, expected_row in zip(got, expected):
        assert len(got_row) == len(expected_row) and all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} != {expected_row}"
    assert len(got) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    got = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert got.column_names == expected.column_names
    assert [column.type.id for column in got.columns] == [
        c.type.id for c in expected.columns
    ]
    assert_same_rows(got, expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed `plan`."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    if plan.nodeName() == "Exchange":
        return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_total


def list_data_files(directory: str | Path) -> list[Path]:
    """List files under `directory`, skipping hidden paths ("." or "_" prefix) as readers do."""
    root = Path(directory)
    return sorted(
        path
        for path in root.rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(root).parts)
    )


def read_stored_lines(directory: str | Path) -> list[str]:
    texts = (path.read_bytes().decode() for path in list_data_files(directory))
    return [line for text in texts for line in text.split("\n") if line]


@contextmanager
def failing_moves(after: int, into: str = ""):
    """Simulate a storage outage: allow `after` moves to paths containing `into`, then fail them."""
    original_move = FileSystem.move
    call_counter = count()

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if into in target and next(call_counter) >= after:
            raise OSError("made-up outage")
        original_move(fs, source, target)

    with mock.patch.object(FileSystem, "move", move_or_fail):
        yield
