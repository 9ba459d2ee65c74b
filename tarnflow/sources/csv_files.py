"""RFC 4180 CSV readers that return every cell as a string.

Spark's CSV reader applies one header to all files and exposes neither a record's row number nor
its cell count. `LargeCsvFiles` uses it for large files that share a schema. `split_records`
and `with_cells` parse whole file bodies, using each file's own header.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    input_file_name,
    lit,
    nullifzero,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    transform,
    when,
)

from tarnflow.operators.evaluation import with_column_no_pushdown
from tarnflow.session import parallelism
from tarnflow.sources.folders import stream_folder
from tarnflow.storage import escape_glob

# All quantifiers are possessive, so matching is linear and long cells cannot overflow the stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"


@dataclass(frozen=True)
class LargeCsvFiles:
    """A source for CSV files of any size that share one header. A header mismatch is an error.

    If no cell contains a line break, set `multi_line` to False so Spark can split files across tasks.
    """

    location: str
    multi_line: bool = True

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream each record once, with its file's `source_id` and a null `row_no`."""
        options = {"header": True, "escape": '"', "multiLine": self.multi_line}
        schema = spark.read.csv(escape_glob(self.location), **options).schema
        options["enforceSchema"] = False
        lineage_columns = {
            "source_id": input_file_name(),
            "row_no": lit(None).cast("int"),
        }
        records = stream_folder(
            spark, self.location, "csv", schema, options
        ).withColumns(lineage_columns)
        # Multi-line files are not splittable, so repartition to parallelize downstream processing.
        return records.repartition(parallelism(spark)) if self.multi_line else records


def with_header(files: DataFrame) -> DataFrame:
    """Replace `body` with `header` (column names) and `records` (unparsed data records).

    Empty lines are skipped, and a null body is treated as an empty file.
    """
    matches = regexp_extract_all(coalesce("body", lit("")), lit(_RECORD), 0)
    lines = col("records")
    column_names = transform(_split_cells(get(lines, 0)), _unquote)
    return (
        with_column_no_pushdown(files, "records", matches)
        .withColumn("header", coalesce(column_names, array()))
        .withColumn("records", F.slice(lines, 2, size(lines)))
        .drop("body")
    )


def split_records(
    files: DataFrame, columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Explode files into one row per data `record`, with a 1-based `row_no` and header metadata.

    `header_size` is the header's cell count. `places` holds the header index of each of `columns`,
    or null if missing; duplicate names resolve to the last occurrence. With `keep_empty`, a file
    without records yields one row with a null record.
    """
    header_size = size("header")
    column_indices = transform(
        lit(list(columns)),
        lambda name: header_size - nullifzero(array_position(reverse("header"), name)),
    )
    parsed_files = (
        with_header(files)
        .withColumns(
            {"header_size": header_size, "places": column_indices.cast("array<int>")}
        )
        .drop("header")
    )
    explode = posexplode_outer if keep_empty else posexplode
    return (
        parsed_files.select("*", explode("records").alias("row_no", "record"))
        .withColumn("row_no", col("row_no") + 1)
        .drop("records")
    )


def with_cells(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `n_cells` and the `columns` passed to `split_records`. Missing cells default to ''."""
    raw_cells = {
        name: coalesce(get("cells", col("places")[index]), lit(""))
        for index, name in enumerate(columns)
    }
    return (
        with_column_no_pushdown(records, "cells", _split_cells(col("record")))
        .withColumns({"n_cells": array_size("cells"), **raw_cells})
        .withColumns({name: _unquote(col(name)) for name in columns})
        .drop("cells")
    )


def _split_cells(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)


def _unquote(cell: Column) -> Column:
    """Unquote and unescape a cell, preserving any malformed text after the closing quote."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
    content, suffix = (regexp_extract(cell, pattern, group) for group in (1, 2))
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"'), unquoted).otherwise(cell)
