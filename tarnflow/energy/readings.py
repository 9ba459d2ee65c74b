"""Clean and deduplicate readings to one typed value per series and timestamp.

Series names have the form `<kind>:<zone>`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    instr,
    lag,
    struct,
    substr,
    substring,
    weekday,
    when,
)

from tarnflow.energy.rollups import period_key
from tarnflow.functions.numbers import is_finite
from tarnflow.functions.times import HOUR, MINUTE, floor_time, parse_rfc3339
from tarnflow.lake import Lake
from tarnflow.operators.evaluation import with_column_no_pushdown
from tarnflow.operators.latest import latest_per_key
from tarnflow.session import run_concurrently
from tarnflow.sinks.versioned import write_snapshot
from tarnflow.storage import materialize

# The kinds of series: measured, scheduled and forecast demand.
MEASURED = "Real"
SCHEDULED = "Programada"
FORECAST = "Prevista"

# Expected interval between consecutive readings of a series.
READING_INTERVAL = 5 * MINUTE

ARRIVAL_ORDER = ("processing_date", "record_id")

_VERSION_COLUMNS = (*ARRIVAL_ORDER, "valor", "porcentaje", "fecha")

# A series is dense if any day exceeds this many raw rows (more than one per second).
_DENSE_ROWS = 100_000

# Target rows per task, sized for two simultaneous sorts: one to deduplicate and one to write.
_TASK_ROWS = 200_000


def is_kind(kind: str) -> Column:
    return col("tipo").startswith(f"{kind}:")


def zone() -> Column:
    """Extract the zone: everything after the first colon in `tipo`."""
    return substr(col("tipo"), instr("tipo", ":") + 1).alias("zone")


def local_day() -> Column:
    return period_key("timestamp_origen").alias("fecha")


def local_hour() -> Column:
    """Extract the local hour. Both occurrences of 02:00 in a DST transition map to hour 2."""
    return substring("timestamp_origen", 12, 2).try_cast("int").alias("local_hour")


def local_weekday() -> Column:
    """Return the weekday of the reading's local date, from 1 (Monday) to 7 (Sunday)."""
    return (weekday(local_day().try_cast("date")) + 1).alias("weekday")


def with_reading_timestamp(df: DataFrame) -> DataFrame:
    """Add `reading_at`, parsed from `timestamp_origen`, or null if parsing fails."""
    return with_column_no_pushdown(
        df, "reading_at", parse_rfc3339(col("timestamp_origen"))
    )


def usable_readings(df: DataFrame) -> DataFrame:
    """Keep rows with a series name, a finite value and a valid timestamp, and add `reading_at`."""
    filtered_df = df.filter(col("tipo").isNotNull() & is_finite("valor"))
    return with_reading_timestamp(filtered_df).filter(col("reading_at").isNotNull())


def series_sizes(raw_df: DataFrame) -> DataFrame:
    """Materialize the row count (`n_rows`) and `is_dense` flag of each series.

    All versions are counted, so a heavily resent reading makes its series dense. Rows are grouped
    by local date string to avoid parsing; a UTC day overlaps at most three local dates.
    """
    daily_counts_df = raw_df.groupBy("tipo", local_day()).count()
    sizes_df = daily_counts_df.groupBy("tipo").agg(
        F.sum("count").alias("n_rows"), (F.max("count") > _DENSE_ROWS).alias("is_dense")
    )
    return materialize(sizes_df, "series-sizes")


def split_by_density(
    raw_df: DataFrame, sizes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (sparse, dense) series. Each day of a sparse series fits in one task."""
    # The broadcast holds only one name per dense series, regardless of the series' size.
    dense_keys_df = broadcast(sizes_df.filter("is_dense").select("tipo"))
    return raw_df.join(dense_keys_df, "tipo", "left_anti"), raw_df.join(
        dense_keys_df, "tipo", "left_semi"
    )


def latest_readings(
    raw_df: DataFrame, *extra: Column, by_hour: bool = False
) -> DataFrame:
    """Return the last `valor` to arrive for each `tipo` and `reading_at`, with `extra` columns.

    `by_hour` adds the UTC `hour` and repartitions by hour and series, so downstream hourly
    operations need no further shuffle. Use it only for sparse series.
    """
    # Put the timestamp first in the key because it sorts as a plain number.
    keys = ["reading_at", "tipo"]
    versions_df = usable_readings(raw_df).select(*keys, *ARRIVAL_ORDER, "valor", *extra)
    if by_hour:
        hour = floor_time("reading_at", HOUR)
        versions_df = versions_df.repartition(hour, "tipo").withColumn("hour", hour)
        keys = ["hour", "tipo", "reading_at"]
    return latest_per_key(versions_df, keys, ARRIVAL_ORDER).drop("processing_date")


def pivot_series(
    readings_df: DataFrame,
    kinds: Mapping[str, str],
    order: Sequence[str],
    *extra: Column,
) -> DataFrame:
    """Pivot to one row per `zone` and `reading_at`, with a struct column per entry in `kinds`.

    Each struct holds `valor` and `extra` from that kind's latest usable reading by `order`, or is
    null if there is none. A single aggregation replaces both deduplication and a join.
    """
    version = struct(*order, "valor", *extra)
    return (
        readings_df.filter(reduce(or_, map(is_kind, kinds.values())))
        .groupBy("reading_at", zone())
        .agg(
            *(
                F.max(when(is_kind(kind), version)).alias(name)
                for name, kind in kinds.items()
            )
        )
    )


def deduplicate_readings(raw_df: DataFrame) -> DataFrame:
    """Return each reading's latest version, its version count and whether its value changed.

    The result is partitioned by time, ready to be written by day. Sparse series need only one
    shuffle in total. Dense series are partially aggregated before shuffling by reading key.
    """
    sizes_df = series_sizes(raw_df)
    n_rows = sizes_df.filter("NOT is_dense").agg(F.sum("n_rows")).first()[0] or 0
    n_partitions = max(
        3 * raw_df.sparkSession.sparkContext.defaultParallelism, n_rows // _TASK_ROWS
    )

    # Adding zero normalizes -0.0 to 0.0, as `distinct` does.
    numeric_cols = {name: col(name) + 0 for name in ("valor", "porcentaje")}
    sparse_df, dense_df = (
        usable_readings(df).select(
            "reading_at", "tipo", *ARRIVAL_ORDER, *numeric_cols, local_day()
        )
        for df in split_by_density(raw_df, sizes_df)
    )
    sparse_df = sparse_df.withColumns(numeric_cols).repartitionByRange(
        n_partitions, "reading_at", "tipo"
    )
    return _select_latest_version(_drop_exact_duplicates(sparse_df)).unionByName(
        _select_latest_version(dense_df.distinct()).hint("rebalance", "fecha")
    )


def _drop_exact_duplicates(versions_df: DataFrame) -> DataFrame:
    """Drop duplicate rows using the sort that `_select_latest_version` already requires.

    Equivalent to `distinct`, but avoids a hash aggregation.
    """
    version = struct(*_VERSION_COLUMNS)
    previous = lag(version).over(
        Window.partitionBy("reading_at", "tipo").orderBy(*_VERSION_COLUMNS)
    )
    flagged_df = versions_df.withColumn("is_copy", version.eqNullSafe(previous))
    return flagged_df.filter("NOT is_copy").drop("is_copy")


def _select_latest_version(versions_df: DataFrame) -> DataFrame:
    """Select the latest version of each reading. Rows in `versions_df` must be distinct."""
    return (
        versions_df.groupBy("reading_at", "tipo")
        .agg(
            F.max(struct(*_VERSION_COLUMNS)).alias("latest"),
            count("*").alias("n_versions"),
            (F.min("valor") != F.max("valor")).alias("corrected"),
        )
        .select(
            "tipo",
            "reading_at",
            *(
                f"latest.{name}"
                for name in ("fecha", "record_id", "valor", "porcentaje")
            ),
            "n_versions",
            "corrected",
        )
    )


def unusable_readings(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows rejected by `usable_readings`, with the first failure as `problem`."""
    rejection_reason = (
        when(col("tipo").isNull(), "no_series")
        .when(~is_finite("valor").eqNullSafe(True), "no_value")
        .when(col("reading_at").isNull(), "bad_time")
    )
    flagged_df = with_reading_timestamp(raw_df).withColumn("problem", rejection_reason)
    return flagged_df.filter(col("problem").isNotNull()).drop("reading_at")


def write_clean_readings(raw_df: DataFrame, lake: Lake) -> DataFrame:
    """Write and return the deduplicated readings, partitioned by day.

    Rejected rows are written to a separate table.
    """
    path = lake.processed("clean_readings")
    clean_df, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: write_snapshot(
            deduplicate_readings(raw_df), path, "fecha", rebalance=False
        ),
        lambda: write_snapshot(
            unusable_readings(raw_df), lake.processed("unusable_readings")
        ),
    )
    return clean_df
