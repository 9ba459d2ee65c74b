"""Partition layout and record format for the raw zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    instr,
    lit,
    regexp_replace,
    substr,
    to_json,
    when,
)

from tarnflow.functions.folders import (
    escape_label,
    exact_column,
    original_value_if_replaced,
    to_partition_label,
)
from tarnflow.functions.json_text import edit_object
from tarnflow.functions.payloads import allow_duplicate_keys, is_object
from tarnflow.lake import RAW_ZONE, Lake
from tarnflow.sinks.staging import append_lines
from tarnflow.sources.objects import folder_path, filter_table_objects, split_lines


def raw_folder(table: str, key: str) -> Column:
    """Return the partition folder for a record's `key` column, relative to the lake root."""
    return concat(
        lit(f"{RAW_ZONE}/{table}/{key}="), escape_label(to_partition_label(col(key)))
    )


def raw_line(key: str) -> Column:
    """Return the record's JSON `line` with the `record_id` that replays use to deduplicate.

    If the payload already has a `record_id` field, it is preserved as `payload_record_id`.
    """
    extra_fields = {
        "record_id": col("record_id"),
        exact_column(key): original_value_if_replaced(col(key)),
    }
    return edit_object(col("line"), extra_fields, set_aside="payload_")


def restore_objects(objects: DataFrame, lake: Lake, load_id: str) -> None:
    """Restore lines from archived raw files to their partitions, exactly once per `load_id`.

    When a partition needs a placeholder label, the original partition value is added to its
    records, as in normal delivery.
    """
    allow_duplicate_keys(objects.sparkSession)
    value = col("partition_value")
    line = col("line")
    labelled_df = filter_table_objects(objects).withColumns(
        {
            "exact": original_value_if_replaced(value),
            "partition_value": to_partition_label(value),
        }
    )
    original_value_map = create_map(
        concat("partition_key", lit(exact_column(""))), "exact"
    )
    enriched_line = concat(
        regexp_replace(to_json(original_value_map), r"}\z", ""),
        when(line.contains('"'), ",").otherwise(""),
        substr(line, instr(line, "{") + 1),
    )
    needs_original_value = col("exact").isNotNull() & is_object(line)
    lines = split_lines(
        labelled_df.withColumn("folder", folder_path(escaped=True))
    ).withColumn("line", when(needs_original_value, enriched_line).otherwise(line))
    append_lines(lines, lake.root, f"{lake.progress('restore')}/{load_id}")
