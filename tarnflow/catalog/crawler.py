"""Discover the tables, columns and partitions of a raw zone with no declared schema.

A crawled table is a schema-on-read view over the raw lines in its directory. Records that arrive
later with a mismatched type are therefore never dropped: at worst, the affected value is null.
"""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    concat,
    desc,
    explode,
    explode_outer,
    lit,
    lower,
    nullif,
    row_number,
    sort_array,
    when,
)

from tarnflow.catalog.lake_tables import typed_text
from tarnflow.catalog.partitions import (
    to_catalog_name,
    get_partition_columns,
    register_lines,
    get_table_locations,
)
from tarnflow.catalog.tables import (
    LINES,
    create_database,
    create_view,
    qualified,
    quote_name,
    quote_text,
)
from tarnflow.feed import Feed
from tarnflow.functions.folders import PLACEHOLDER_PREFIX, exact_column
from tarnflow.functions.payloads import STRICT_JSON, json_type
from tarnflow.lake import Lake
from tarnflow.operators.records import json_objects
from tarnflow.sinks.versioned import read_snapshot, write_snapshot
from tarnflow.sources.folders import empty_dataframe
from tarnflow.sources.objects import (
    FOLDER_COLUMNS,
    filter_table_objects,
    read_lines,
    split_lines,
)
from tarnflow.sources.raw_zone import parse_typed_records
from tarnflow.storage import materialize

# Maximum columns per view. Extra fields are still reported and remain available in `<name>_lines`.
MAX_COLUMNS = 1_000

# Maps the set of JSON types among a field's non-null values to a column type.
_COLUMN_TYPES = {
    ("integer",): "bigint",
    ("number",): "double",
    ("integer", "number"): "double",
    ("boolean",): "boolean",
    ("array",): "array",
    ("object",): "struct",
}

# Crawled lines are unvalidated, so preserve fractional values and accept only strings as text.
_UNCHECKED_KINDS = {"bigint": "double", "text": "string"}
_VIEW_SENTINEL = "tarnflow seal"


def _field_types(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return distinct `field` and JSON `type` pairs per group; both are null for empty records."""
    return (
        json_objects(lines, "line")
        .select(*group_cols, explode_outer("fields").alias("field", "value"))
        .select(*group_cols, "field", json_type(col("value")).alias("type"))
        .distinct()
    )


def infer_columns(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Infer the `data_type` of each table's columns from a full scan, without sampling."""
    return _resolve_column_types(_get_field_types_by_folder(spark, raw_zone))


def _get_field_types_by_folder(spark: SparkSession, raw_zone: str) -> DataFrame:
    types_by_file = _field_types(read_lines(spark, raw_zone), "object_path")
    is_exact_value_field = col("partition_value").startswith(PLACEHOLDER_PREFIX) & (
        col("field") == concat("partition_key", lit(exact_column("")))
    )
    field = when(~is_exact_value_field, col("field")).alias("field")
    return filter_table_objects(types_by_file, escaped=True).select(
        *FOLDER_COLUMNS, field, "type"
    )


def infer_archived_columns(objects: DataFrame) -> DataFrame:
    """Infer column types as in `infer_columns`, for raw files archived as table rows."""
    lines = split_lines(filter_table_objects(objects))
    return _resolve_column_types(_field_types(lines, "table_name", "partition_key"))


def _resolve_column_types(field_types: DataFrame) -> DataFrame:
    """Resolve column types. Partition keys are strings and shadow fields of the same name."""
    column_names = array_compact(array("field", "partition_key"))
    columns = (
        field_types.withColumn("column_name", explode(column_names))
        .groupBy("table_name", "column_name")
        .agg(
            sort_array(collect_set(nullif("type", lit("null")))).alias("types"),
            bool_or(col("column_name") == col("partition_key")).alias("is_partition"),
        )
    )
    data_type = when(col("is_partition"), "string")
    for json_types, column_type in _COLUMN_TYPES.items():
        data_type = data_type.when(col("types") == lit(list(json_types)), column_type)
    data_type = data_type.otherwise("string").alias("data_type")
    return columns.select("table_name", "column_name", data_type, "is_partition")


def crawl(spark: SparkSession, database: str, raw_zone: str) -> DataFrame:
    """Register one table per directory in `raw_zone` and return the inferred columns.

    Rerunning the crawl picks up new columns and partitions and is otherwise idempotent.
    """
    columns = materialize(infer_columns(spark, raw_zone), "crawl")
    _register_tables(columns, database, raw_zone)
    return columns


def crawl_lake(spark: SparkSession, database: str, lake: Lake) -> DataFrame:
    """Like `crawl`, but also save each partition's fields to the lake for `register_crawled`."""
    field_types = _get_field_types_by_folder(spark, lake.raw_zone).distinct()
    columns = _resolve_column_types(write_snapshot(field_types, lake.catalog(database)))
    _register_tables(columns, database, lake.raw_zone)
    return columns


def register_crawled(
    spark: SparkSession, database: str, lake: Lake, table: str | None = None
) -> None:
    """Register the tables from the last `crawl_lake`, or only `table`, with all current partitions.

    No raw files are opened, so a new session is ready immediately and needs no metastore.
    """
    field_types = read_snapshot(spark, lake.catalog(database))
    selected_types = (
        field_types.filter(col("table_name") == table) if table else field_types
    )
    _register_tables(_resolve_column_types(selected_types), database, lake.raw_zone)


def read_crawled_records(
    spark: SparkSession, feed: Feed, lake: Lake, database: str, table: str
) -> DataFrame:
    """Read the records of a registered crawled table that use the feed's partition key.

    The feed's schema is applied regardless of which fields and types the crawl inferred.
    """
    key = feed.partition
    matches_feed = (col("table_name") == table) & (col("partition_key") == key)
    if read_snapshot(spark, lake.catalog(database)).filter(matches_feed).isEmpty():
        lines = empty_dataframe(spark, f"line string, {key} string")
    else:
        partition_col = col(
            get_partition_columns(
                spark, get_table_locations(spark, lake.raw_zone)[table]
            )[key]
        )
        table_df = spark.table(qualified(database, to_catalog_name(table) + LINES))
        lines = (
            table_df.filter(partition_col.isNotNull())
            .select("_line", partition_col)
            .toDF("line", key)
        )
    field_types = {
        name: _UNCHECKED_KINDS.get(dtype, dtype) for name, dtype in feed.fields.items()
    }
    return parse_typed_records(lines, field_types, key)


def _register_tables(columns: DataFrame, database: str, raw_zone: str) -> None:
    spark = columns.sparkSession
    create_database(spark, database)
    locations = get_table_locations(spark, raw_zone)
    sort_cols = [desc("is_partition"), lower("column_name"), desc("column_name")]
    position = row_number().over(Window.partitionBy("table_name").orderBy(*sort_cols))
    view_columns = columns.withColumn("place", position).filter(
        col("place") <= MAX_COLUMNS
    )
    rows = view_columns.orderBy("table_name", "place").toLocalIterator()
    for table, column_rows in groupby(rows, key=lambda row: row.table_name):
        if table in locations and (
            keys := register_lines(spark, database, table, locations[table])
        ):
            _create_view(spark, database, to_catalog_name(table), keys, column_rows)


def _create_view(
    spark: SparkSession,
    database: str,
    name: str,
    keys: dict[str, str],
    column_rows: Iterable[Row],
) -> None:
    """Create a typed view over a table's raw lines, parsing them as in `parse_object`.

    The catalog is case-insensitive, so only the first of 'price' and 'Price' becomes a column.
    Partition keys that differ only in case are coalesced into one column.
    """
    case_variants: dict[str, list[str]] = {}
    for key in keys:
        case_variants.setdefault(key.lower(), []).append(key)
    fields: dict[str, Row] = {}
    for row in column_rows:
        if row.column_name.lower() not in case_variants:
            fields.setdefault(row.column_name.lower(), row)

    def get_field_expr(field_name: str) -> str:
        return f"_items[0].{quote_name(field_name)}"

    columns = {
        row.column_name: typed_text(get_field_expr(row.column_name), row.data_type)
        for row in fields.values()
    }
    exact_exprs = {
        first: get_field_expr(exact_column(first))
        for first, *_ in case_variants.values()
    }
    for variants in case_variants.values():
        columns[variants[0]] = (
            f"coalesce({', '.join(quote_name(keys[key]) for key in variants)})"
        )
    field_names = [
        *map(exact_column, exact_exprs),
        *(row.column_name for row in fields.values()),
        _VIEW_SENTINEL,
    ]
    fields_ddl = ", ".join(
        f"{quote_name(n)}: string" for n in {n.lower(): n for n in field_names}.values()
    )
    options = ", ".join(
        quote_text(part) for pair in STRICT_JSON.items() for part in pair
    )
    json_with_sentinel = f"""concat('[', _line, ',{{"{_VIEW_SENTINEL}":', string(xxhash64(_line)), '}}]')"""
    items = f"from_json({json_with_sentinel}, {quote_text(f'array<struct<{fields_ddl}>>')}, map({options}))"
    source = f"""(
        SELECT * FROM (
            SELECT *, explode(array({items})) AS _items FROM {qualified(database, name + LINES)}
        )
        WHERE get(_items, 0) IS NOT NULL
          AND get(_items, 1).{quote_name(_VIEW_SENTINEL)} = string(xxhash64(_line))
    )"""
    create_view(spark, qualified(database, name), "raw", source, columns, exact_exprs)
