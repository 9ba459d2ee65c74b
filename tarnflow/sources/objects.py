"""Helpers for raw-zone files represented as (`object_id`, `object_path`, `body`) rows.

Paths are relative to the lake root. A file belongs to a table if its path matches
raw/TABLE/KEY=VALUE/FILE.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    input_file_name,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
)

from tarnflow.functions.folders import escape_label, unescape
from tarnflow.lake import RAW_ZONE
from tarnflow.sources.folders import LF_LINES, read_folder
from tarnflow.storage import FileSystem

FOLDER_COLUMNS = ["table_name", "partition_key", "partition_value"]

_TABLE_FILE = rf"\A{RAW_ZONE}/([^/]+)/([^/=]+)=([^/]+)/[^/]+\z"


def read_lines(spark: SparkSession, raw_zone: str, table_glob: str = "*") -> DataFrame:
    """Read each `line` of the matching raw tables with its `object_path`. Large files are split."""
    options = {**LF_LINES, "recursiveFileLookup": "true"}
    lines = read_folder(
        spark, raw_zone, "text", "line string", options, below=table_glob
    )
    return lines.withColumn("object_path", _lake_path(spark, raw_zone))


def _lake_path(spark: SparkSession, raw_zone: str) -> Column:
    """Return each row's input file path, relative to the lake root."""
    depth = FileSystem(spark, raw_zone).depth(raw_zone)
    prefix_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}"
    return unescape(regexp_replace(input_file_name(), prefix_pattern, RAW_ZONE))


def filter_table_objects(objects: DataFrame, escaped: bool = False) -> DataFrame:
    """Keep objects that belong to a table, adding the table name, partition key and value.

    Set `escaped` for paths that come from storage, where special characters are encoded.
    """
    path = col("object_path")
    parts = [regexp_extract(path, _TABLE_FILE, group) for group in (1, 2, 3)]
    path_columns = dict(zip(FOLDER_COLUMNS, map(unescape, parts) if escaped else parts))
    return objects.filter(path.rlike(_TABLE_FILE)).withColumns(path_columns)


def folder_path(escaped: bool = False) -> Column:
    """Build the path raw/TABLE/KEY=VALUE, encoding special characters if `escaped` is set."""
    table, key, value = (
        escape_label(col(name)) if escaped else col(name) for name in FOLDER_COLUMNS
    )
    return concat(lit(f"{RAW_ZONE}/"), table, lit("/"), key, lit("="), value)


def split_lines(objects: DataFrame) -> DataFrame:
    """Explode `body` into non-empty `line` rows. The 1-based `line_no` also counts empty lines."""
    return (
        objects.select("*", posexplode(split("body", "\n")).alias("line_no", "line"))
        .filter(col("line") != "")
        .withColumn("line_no", col("line_no") + 1)
        .drop("body")
    )
